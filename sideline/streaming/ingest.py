"""Incrementally update the clean table from incoming files and from a stream of revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sideline.jobs.ingest import store_parsed
from sideline.jobs.revisions import MergeOnReadTable
from sideline.sources.csv_files import parse_files
from sideline.sources.csv_records import listing_settings, read_files, small_files
from sideline.sources.filesystem import FileSystem, escape_glob
from sideline.sources.versions import DraftVersion
from sideline.streaming.delivery import list_batch_files, publish_batches

FILES_PER_BATCH = 10_000

# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "365000d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_csv_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    schema: StructType,
    columns_to_convert: Sequence[str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Ingest each new CSV file in ``landing_dir`` into ``records`` and ``quarantine`` exactly once.

    Each micro-batch reads at most ``files_per_batch`` files. Small files come from the stream's
    own scan, while large files are still split across tasks. ``columns_to_convert`` is explicit
    rather than inferred, because every batch must have the same schema regardless of its data.

    Files are ingested regardless of age, so the stream tracks every path, at about 300 bytes each.
    """

    def ingest_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        paths = [escape_glob(path) for path in list_batch_files(draft)]
        files = read_files(spark, paths, at_hand=batch_df)
        store_parsed(draft, parse_files(files, schema), columns_to_convert, append=True)

    stream_df = _read_file_stream(spark, landing_dir, files_per_batch)
    return publish_batches(small_files(stream_df), output_dir, ingest_batch)


def _read_file_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the files in a folder, listing them with one task per core rather than one per file.

    A file source reads its config from the session that created it for as long as it runs. It is
    therefore created in a cloned session that holds the listing settings, then rebound to ``spark``.
    """
    listing_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in listing_settings(spark).items():
        listing_session.conf.set(key, value)
    files_df = listing_session.readStream.load(
        FileSystem(spark).resolve(landing_dir),
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, files_df._jdf.logicalPlan()), spark
    )


def merge_revision_stream(
    revisions_df: DataFrame, table: MergeOnReadTable
) -> DataStreamWriter:
    """Merge a stream of cleaned revisions into a stored table. No other state is kept."""
    return publish_batches(revisions_df, table.folder.path, table.add_batch)
