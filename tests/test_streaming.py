"""Tests for exactly-once processing in the streaming jobs across restarts.

All input files and payloads, including the malformed ones, are synthetic.
"""

import gzip
import os
import time
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from sideline import VersionedFolder
from sideline.jobs.revisions import MergeOnReadTable
from sideline.runtime import get_parallelism, session_settings
from sideline.streaming.delivery import backfill, run_available_now, publish_batches
from sideline.streaming.ingest import ingest_csv_stream, merge_revision_stream
from sideline.streaming.monitors import monitor_quality, track_kpis
from tests.support import REVISION_SCHEMA, assert_rows


@pytest.fixture(autouse=True)
def little_state(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def output(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def send(spark, table, tmp_path):
    """Return a function that appends rows to the landing folder and returns a stream over it."""

    def append_rows(schema, *rows):
        table(schema, *rows).write.mode("append").parquet(str(tmp_path / "landing"))
        return spark.readStream.schema(schema).parquet(str(tmp_path / "landing"))

    return append_rows


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request, spark, monkeypatch):
    """Return a function that runs a stream and fails its first batch before Spark commits it."""
    original_publish = VersionedFolder.publish

    @contextmanager
    def failing_publish(folder, inherit=False):
        with original_publish(folder, inherit) as draft:
            yield draft
            if request.param == "before publishing":
                raise InterruptedError("stopped")
        raise InterruptedError("stopped")

    def run_with_failure(writer):
        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(VersionedFolder, "publish", failing_publish)
            run_available_now(spark, writer)

    return run_with_failure


def test_backfill_processes_all_rows_in_multiple_batches(spark, output):
    def append_batch(draft, batch_df):
        draft.write("rows", batch_df, append=True)

    df = spark.range(100, numPartitions=1)
    backfill(
        df,
        lambda stream_df: publish_batches(stream_df, output.path, append_batch),
        batches=3,
    )
    assert output.current().notes["last_batch"] == 2
    assert_rows(output.current().table("rows"), zip(range(100)))


def test_stream_rejects_output_folder_without_matching_checkpoint(spark, output, send):
    with output.publish() as draft:
        draft.notes["last_batch"] = 7
    writer = publish_batches(send("id int", (1,)), output.path, lambda *_: None)
    with pytest.raises(StreamingQueryException, match="does not match"):
        run_available_now(spark, writer)


def test_each_input_file_is_cleaned_exactly_once(spark, output, crash, tmp_path):
    landing_dir = tmp_path / "new files"
    landing_dir.mkdir()

    def build_writer():
        return ingest_csv_stream(
            spark,
            str(landing_dir),
            output.path,
            StructType.fromDDL("days string"),
            ["days"],
        )

    (landing_dir / "first [1].csv").write_text("Days\n3 days\ntoo,many\n")
    crash(build_writer())
    (landing_dir / "second.csv").write_text("DAYS\nUnknown\n")
    run_available_now(spark, build_writer())
    assert_rows(output.current().table("records").select("days"), [(3.0,), (None,)])
    assert_rows(
        output.current().table("quarantine").select("raw_record"), [("too,many",)]
    )


def test_ingests_old_files_and_quarantines_empty_and_non_utf8_files(
    spark, output, tmp_path
):
    landing_dir = tmp_path / "new files"
    schema = StructType.fromDDL("days string")
    landing_dir.mkdir()

    def ingest_available_files():
        # Use a short interval so the second batch reads its file list from a compacted source log.
        with session_settings(
            spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
        ):
            writer = ingest_csv_stream(
                spark, str(landing_dir), output.path, schema, ["days"]
            )
            run_available_now(spark, writer)

    (landing_dir / "first.csv").write_text("Days\n3 days\n")
    ingest_available_files()
    (landing_dir / "late.csv").write_text("Days\n30 days\n")
    os.utime(landing_dir / "late.csv", (time.time() - 30 * 86_400,) * 2)
    (landing_dir / "no bytes.csv").touch()
    (landing_dir / "latin.csv").write_bytes("Days\n3 días\n".encode("latin-1"))
    ingest_available_files()
    ingest_available_files()
    assert_rows(output.current().table("records").select("days"), [(3.0,), (30.0,)])
    reasons_df = output.current().table("quarantine").select("reject_reason")
    assert_rows(reasons_df, [("empty",), ("not_utf8",)])


def test_quality_monitor_counts_duplicates_across_batches(spark, output, send, crash):
    schema = "record_id int, feed string, reported_at timestamp_ntz, days string, player_age string"
    sunday_row = (1, "app", datetime(2025, 1, 5, 23, 59), "?", "20")
    crash(monitor_quality(send(schema, sunday_row, sunday_row), output.path))
    run_available_now(
        spark,
        monitor_quality(
            send(schema, sunday_row, (2, "app", datetime(2001, 1, 1), "3", None)),
            output.path,
        ),
    )
    assert_rows(
        output.current().table("counts"),
        [
            ("app", date(2024, 12, 30), 3, 2, 3, 0, 1.0),
            ("app", date(2001, 1, 1), 1, 0, 0, 1, 0.0),
        ],
    )


def test_kpis_include_late_arriving_records(spark, output, send, crash):
    schema = "league string, injured_on date, days string"
    crash(
        track_kpis(
            send(schema, (None, date(2025, 1, 14), "?"), ("A", None, "9")),
            output.path,
            weeks=2,
        )
    )
    run_available_now(
        spark,
        track_kpis(
            send(schema, (None, date(2025, 1, 6), "4 days")), output.path, weeks=2
        ),
    )
    assert_rows(
        output.current().table("kpis"),
        [
            (None, date(2024, 12, 30), 1, 1, 4.0, 4.0),
            (None, date(2025, 1, 6), 2, 1, 4.0, 4.0),
            (None, date(2025, 1, 13), 1, 0, None, None),
        ],
    )


@pytest.mark.parametrize("pending_share", [0, 100])
def test_out_of_order_revision_does_not_restore_deleted_record(
    spark, table, output, send, crash, pending_share
):
    older_ts = datetime(2025, 1, 1)
    newer_ts = datetime(2025, 2, 1)
    target_table = MergeOnReadTable(spark, output.path, pending_share=pending_share)
    target_table.create(
        table("record_id bigint, days double", (1, 1.0), (2, 2.0), (3, 3.0))
    )
    crash(
        merge_revision_stream(
            send(
                REVISION_SCHEMA,
                (1, None, newer_ts, 10, True),
                (2, None, older_ts, 13, True),
            ),
            target_table,
        )
    )
    run_available_now(
        spark,
        merge_revision_stream(
            send(
                REVISION_SCHEMA,
                (1, 5.0, older_ts, 11, False),
                (2, 6.0, newer_ts, 12, False),
            ),
            target_table,
        ),
    )
    assert_rows(target_table.read(), [(2, 6.0, 12), (3, 3.0, None)])
    assert ("pending" in output.current().parts) == bool(pending_share)


def test_small_file_batch_is_listed_once_with_bounded_parallelism(
    spark, output, tmp_path
):
    landing_dir = tmp_path / "landing"
    n_files = 40 + get_parallelism(spark)
    landing_dir.mkdir()
    for n in range(n_files):
        (landing_dir / f"{n}.csv").write_text(f"n\n{n}\n")
    writer = ingest_csv_stream(
        spark, str(landing_dir), output.path, StructType.fromDDL("n int"), []
    )
    jvm_sc = spark.sparkContext._jsc.sc()
    first_job_id = jvm_sc.dagScheduler().numTotalJobs()
    run_available_now(spark, writer)
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        jvm_sc.statusStore().job,
        range(first_job_id, jvm_sc.dagScheduler().numTotalJobs()),
    )
    listing_task_counts = [
        job.numTasks() for job in jobs if "Listing leaf files" in str(job.description())
    ]
    assert listing_task_counts == [get_parallelism(spark)]
    assert_rows(output.current().table("records").select("n"), zip(range(n_files)))
