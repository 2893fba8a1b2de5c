"""Exactly-once delivery of streaming rows to a versioned output folder."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sideline.runtime import new_run_folder, session_settings, get_unset_settings
from sideline.sources.csv_records import listing_settings
from sideline.sources.filesystem import escape_glob
from sideline.sources.versions import DraftVersion, VersionedFolder

BACKFILL_BATCHES = 3

_CHECKPOINT_DIR = "_checkpoint"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 50_000

# State keys never expire, so keep state on disk in RocksDB and upload only its changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def publish_batches(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DraftVersion, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with a draft version and each micro-batch.

    The batch ID is committed with the data, so replaying a batch after a restart is idempotent.
    The streaming checkpoint is stored in the output folder to keep it in sync with the data.
    """
    folder = VersionedFolder(stream_df.sparkSession, output_dir)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == folder.latest().notes.get("last_batch"):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with folder.publish(inherit=True) as draft:
            if batch_id != draft.notes.get("last_batch", -1) + 1:
                raise RuntimeError(
                    f"The checkpoint in {output_dir} does not match its contents."
                )
            write_batch(draft, batch_df)
            draft.notes["last_batch"] = batch_id

    return stream_df.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", f"{folder.path}/{_CHECKPOINT_DIR}"
    )


def list_batch_files(draft: DraftVersion) -> list[str]:
    """List the source files of the micro-batch being written to ``draft``.

    Paths are read from the checkpoint's file source log, because empty files produce no rows.
    """
    batch_id = draft.notes.get("last_batch", -1) + 1
    log_glob = (
        f"{escape_glob(draft.root)}/{_CHECKPOINT_DIR}/sources/0/{batch_id}{{,.compact}}"
    )
    entries_df = draft.spark.read.json(log_glob, "path string, batchId bigint")
    return [
        unquote(entry.path)
        for entry in entries_df.filter(f"batchId = {batch_id}").collect()
    ]


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store unless the session sets another."""
    with session_settings(
        spark,
        get_unset_settings(spark, _ROCKSDB_STATE_SETTINGS | listing_settings(spark)),
    ):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all available input in as many micro-batches as needed, then stop the query."""
    query = start(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row for each key, regardless of how late its duplicates arrive.

    Streaming deduplication has no map-side partial step, so each Arrow batch is deduplicated
    before the shuffle to keep a hot key from skewing one partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key_col]), batch[key_col]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )


def backfill(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    batches: int = BACKFILL_BATCHES,
) -> None:
    """Run a streaming job over a stored table, replayed in several micro-batches.

    AQE cannot coalesce a stream's partitions, and each partition opens and commits a state store,
    so small tables use fewer shuffle partitions than the session setting.
    """
    spark, n_rows = df.sparkSession, df.count()
    landing_dir = new_run_folder(spark, "landing")
    df.write.option("maxRecordsPerFile", math.ceil(n_rows / batches)).parquet(
        landing_dir
    )
    n_files = len(
        spark.read.schema(df.schema).parquet(escape_glob(landing_dir)).inputFiles()
    )
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", math.ceil(n_files / batches))
        .parquet(escape_glob(landing_dir))
    )
    n_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), n_rows // _ROWS_PER_PARTITION + 2
    )
    with session_settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)}):
        run_available_now(spark, job(stream_df))
