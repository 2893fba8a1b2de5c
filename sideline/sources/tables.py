"""Create DataFrames from Parquet files and from small in-memory datasets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sideline.sources.filesystem import FileSystem


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(FileSystem(spark).resolve(f"{data_dir}/{name}.parquet"))


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a single-row DataFrame for selecting literals."""
    return spark.range(0, 1, numPartitions=1)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model metrics, via Arrow so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame.

    Chunks are combined first because Spark stops reading at an empty chunk.
    """
    return spark.createDataFrame(
        table.combine_chunks() if table else table.schema.empty_table()
    )
