"""Unpack the delivery archive, a ``file_id, dataset, body`` table with one CSV file per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.runtime import spread

# On a mounted filesystem, Hadoop would otherwise write a checksum file for every small file.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def unpack_deliveries(archive_df: DataFrame, dataset: str | None, folder: str) -> str:
    """Write archived files to a new shared folder, partitioned by ``file_id``.

    Only the files of ``dataset`` are written, or all files if it is ``None``.
    """
    files_df = (
        archive_df
        if dataset is None
        else archive_df.filter(F.col("dataset") == dataset)
    )
    writer = spread(files_df.select("file_id", "body")).write.options(
        **_NO_CHECKSUM_OPTIONS
    )
    writer.partitionBy("file_id").text(folder)
    return folder


def extract_file_id(path: Column | str) -> Column:
    """Extract the file ID from a path written by :func:`unpack_deliveries`, or null otherwise."""
    path_suffix = F.substring_index(path, "/file_id=", -1)
    return F.regexp_substr(path_suffix, F.lit(r"\A-?[0-9]+(?=/)")).try_cast("bigint")
