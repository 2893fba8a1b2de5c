"""Tests for job outputs, including after interruptions and reruns.

All input files and payloads, including malformed ones, are synthetic.
"""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sideline import InjuryPredictor, VersionedFolder
from sideline.jobs import dashboard, scoring
from sideline.jobs.explore import explore_files
from sideline.jobs.profile import RunningProfile
from sideline.jobs.revisions import MergeOnReadTable
from sideline.ml.stages import NotTrainedError
from tests.support import REVISION_SCHEMA, assert_rows


def stop(*_):
    raise InterruptedError


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliveries(tmp_path):
    input_dir = tmp_path / "new files"
    input_dir.mkdir()
    return input_dir


def test_dashboard_json_documents_survive_interrupted_refresh(
    spark, table, output, monkeypatch
):
    monkeypatch.setattr(dashboard, "LABELS_PER_DOCUMENT", 2)
    rows = [
        (1, "A", "2 days", "20"),
        (1, "A", "4", None),
        (2, "B", "?", "30"),
        (None, None, "1", None),
    ]
    raw_df = table(
        "player_id bigint, League string, Days string, `Player Age` string", *rows
    )
    dashboard.publish_dashboard(raw_df, output, ["league"])
    monkeypatch.setattr(dashboard, "_write_documents", stop)
    with pytest.raises(InterruptedError):
        dashboard.publish_dashboard(raw_df.limit(1), output, ["league"])

    published = VersionedFolder(spark, output).current()
    documents = [
        json.loads(Path(published.path("documents"), name).read_text())
        for name in published.notes["documents"]
    ]
    assert [
        [(kpi["label"], kpi["total_days"]) for kpi in page["kpis"]]
        for page in documents
    ] == [
        [("A", 6.0), (None, 1.0)],
        [("B", None)],
        [(None, 7.0)],
    ]
    assert published.table("records").count() == 4


def test_read_page_returns_only_the_requested_page(spark, output):
    dashboard.publish_pages(
        spark.range(100), [F.desc("id")], ["id"], output, page_size=3
    )
    assert dashboard.read_page(spark, output, 33).collect() == [
        (3, 97, 33),
        (2, 98, 33),
        (1, 99, 33),
    ]


def test_running_profile_resumes_and_skips_duplicate_batches(spark, table, output):
    first_batch_df = table("x double", (1e9 + 1,), (None,))
    assert RunningProfile(spark, output).add(first_batch_df, "monday")
    resumed_profile = RunningProfile(spark, output)
    assert not resumed_profile.add(first_batch_df, "monday")
    resumed_profile.add(table("x double"), "tuesday")
    resumed_profile.add(table("x double", (1e9 + 2,), (1e9 + 3,)), "wednesday")
    assert_rows(
        resumed_profile.current(), [("x", 3, 1, 1e9 + 2, 1.0, 1e9 + 1, 1e9 + 3)]
    )


def test_merge_is_atomic_and_idempotent(spark, table, output, monkeypatch):
    records_df = table("record_id bigint, days double", (1, 1.0), (2, 2.0), (3, 3.0))
    revised_at = datetime(2025, 1, 1, 12)
    revisions_df = table(
        REVISION_SCHEMA,
        (1, 9.0, revised_at, 7, False),
        (1, None, revised_at, 8, False),
        (2, 2.0, revised_at, 9, True),
        (4, 4.0, revised_at, 6, False),
    )
    target_table = MergeOnReadTable(spark, output)
    target_table.create(records_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeOnReadTable, "_settle", stop)
        target_table.merge(revisions_df)
    assert_rows(target_table.read().drop("revision_id"), records_df.collect())
    for _ in range(2):
        target_table.merge(revisions_df)
        target_table.create(records_df)
        assert_rows(target_table.read(), [(1, None, 8), (3, 3.0, None), (4, 4.0, 6)])


def test_scoring_rejects_untrained_predictor(spark, output):
    with pytest.raises(NotTrainedError):
        scoring.score_table(InjuryPredictor(), spark.range(1), output)
