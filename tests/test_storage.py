"""Tests for versioned output folders and the shared checkpoint directory."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sideline import VersionedFolder
from sideline.runtime import (
    build_session,
    free_shuffle_files,
    scratch_tables,
    session_settings,
    get_shared_folder,
    stored,
)
from sideline.sources.filesystem import FileSystem
from sideline.sources.versions import publish_table
from tests.support import assert_rows


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "out [1] é"))


def test_republish_replaces_contents_and_existing_readers_keep_snapshot(spark, folder):
    snapshot_df = publish_table(spark.range(2), folder.path, "rows")
    publish_table(spark.range(5, 6), folder.path, "rows")
    assert_rows(folder.current().table("rows"), [(5,)])
    assert_rows(snapshot_df, [(0,), (1,)])


def test_interrupted_publish_commits_nothing(spark, folder):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        folder.current()
    with pytest.raises(InterruptedError), folder.publish() as draft:
        draft.write("rows", spark.range(9))
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="never finished"):
        folder.current()
    publish_table(spark.range(1), folder.path, "rows")
    with pytest.raises(InterruptedError), folder.publish(inherit=True) as draft:
        draft.write("rows", spark.range(9), append=True)
        raise InterruptedError
    assert_rows(folder.current().table("rows"), [(0,)])


def test_concurrent_publish_fails_on_second_commit(spark, folder):
    with pytest.raises(FileExistsError), folder.publish():
        publish_table(spark.range(1), folder.path, "rows")
    assert_rows(folder.current().table("rows"), [(0,)])


def test_route_writes_each_row_to_one_table_and_supports_append(spark, folder):
    columns_by_table = {"small": ["id"], "large": ["id", "twice"], "unused": ["twice"]}
    target_table = F.when(F.col("id") < 2, "small").otherwise("large")
    for start in (0, 3):
        with folder.publish(inherit=True) as draft:
            draft.route(
                spark.range(start, start + 3).selectExpr("id", "id * 2 AS twice"),
                target_table,
                columns_by_table,
                append=True,
            )
    assert_rows(folder.current().table("small"), [(0,), (1,)])
    assert_rows(folder.current().table("large"), [(n, 2 * n) for n in range(2, 6)])
    assert_rows(folder.current().table("unused"), [])


def test_repeated_appends_are_compacted_and_avoid_directory_listing(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("sideline.sources.versions.PARTS_PER_MERGE", 3)
    for batch_id in range(20):
        with folder.publish(inherit=True) as draft:
            draft.write("rows", spark.range(batch_id, batch_id + 1, 1, 1), append=True)
        monkeypatch.setattr(FileSystem, "last_match", None)
        assert folder.current().number == batch_id + 1 and len(draft.parts["rows"]) <= 6
    assert_rows(draft.table("rows"), zip(range(20)))
    assert_rows(draft.newest_part("rows"), [(19,)])
    assert draft.n_appends("rows") == 20


def test_append_rejects_schema_mismatch(spark, folder):
    publish_table(spark.range(1), folder.path, "rows")
    with pytest.raises(ValueError, match="Cannot append"), folder.publish(
        inherit=True
    ) as draft:
        draft.write("rows", spark.range(1).selectExpr("string(id) AS id"), append=True)


def make_fake_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session, checkpoint_dirs = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(session) == "hdfs:///shared" and checkpoint_dirs == [
        "hdfs:///shared"
    ]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({})[0])


def test_shuffle_files_can_be_freed_after_result_is_materialized(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    totals_df = stored(spark.range(100).groupBy(F.expr("id % 2 AS odd")).count())
    last_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId() - 1
    free_shuffle_files(spark)
    deadline = time.monotonic() + 30
    while tracker.containsShuffle(last_shuffle_id) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not tracker.containsShuffle(last_shuffle_id)
    assert_rows(totals_df, [(0, 50), (1, 50)])


def test_scratch_tables_are_deleted_on_exit_and_other_tables_are_retained(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    with scratch_tables(spark) as materialize:
        totals_df = materialize(
            spark.range(100).groupBy(F.expr("id % 2 AS odd")).count()
        )
        assert not tracker.containsShuffle(
            spark.sparkContext._jsc.sc().newShuffleId() - 1
        )
        scratch_files = totals_df.inputFiles()
        retained_df = stored(totals_df)
    assert scratch_files and not any(map(FileSystem(spark).exists, scratch_files))
    assert_rows(retained_df, [(0, 50), (1, 50)])


def test_scratch_tables_are_deleted_on_exception(spark):
    with pytest.raises(LookupError), scratch_tables(spark) as materialize:
        scratch_files = materialize(spark.range(3)).inputFiles()
        raise LookupError
    assert scratch_files and not any(map(FileSystem(spark).exists, scratch_files))


def test_session_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_overlapping_session_settings_do_not_leak(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first_context, second_context = (
        session_settings(spark, {key: "5"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
    assert spark.conf.get(key, None) is None


def test_user_settings_override_library_defaults(spark):
    with session_settings(spark, {"spark.sql.codegen.hugeMethodLimit": "9000"}):
        assert build_session().conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"
