"""Lookup tables for per-category values: risk factors, model weights and one-hot indices.

Each table is keyed by ``term``, formatted as ``column=label``. Tables are kept as DataFrames, so
they need not fit on the driver: small ones are broadcast and large ones use a regular join.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sideline.functions.columns import column
from sideline.operators.joins import join_lookup, estimate_size_in_bytes
from sideline.sources.filesystem import FileSystem, escape_glob

_BYTES_PER_FILE = 128 * 2**20


def make_term(column_name: Column, label: Column) -> Column:
    """Build the exact-match lookup key ``column=label``, which is null if the label is null."""
    return F.concat(column_name, F.lit("="), label.cast("string"))


def _validate_table_size(table: DataFrame) -> int:
    duplicate_count = F.count("term") - F.count_distinct("term")
    n_bytes, n_duplicates = table.agg(
        estimate_size_in_bytes(table), duplicate_count
    ).first()
    if n_duplicates:
        raise ValueError(
            f"{n_duplicates} terms are listed again, which would repeat the rows scored."
        )
    return n_bytes


class TermTable(MLWritable, MLReadable):
    """A lookup table with one row per ``term`` and a cached size estimate for join planning."""

    def __init__(self, table: DataFrame, n_bytes: int | None = None) -> None:
        self.table = table
        self.n_bytes = _validate_table_size(table) if n_bytes is None else n_bytes

    def look_up(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Left join the table on each categorical column in ``output_cols``.

        ``output_cols`` maps each input column to a new struct column that holds the matching
        table row, or null if there is no match.
        """
        joined_df = df
        for input_col, output_col in output_cols.items():
            term = make_term(F.lit(input_col), column(input_col))
            lookup_df = self.table.select(
                F.col("term").alias("_term"), F.struct("*").alias(output_col)
            )
            keyed_df = joined_df.withColumn("_term", term)
            keys_df = df.select(term.alias("_term"))
            joined_df = join_lookup(
                keyed_df,
                lookup_df,
                ["_term"],
                how="left",
                n_bytes=self.n_bytes,
                keys=keys_df,
            ).drop("_term")
        return joined_df

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TermTableReader()


class _Writer(MLWriter):
    def __init__(self, terms: TermTable) -> None:
        super().__init__()
        self.terms = terms

    def saveImpl(self, path: str) -> None:
        n_files = self.terms.n_bytes // _BYTES_PER_FILE + 1
        self.terms.table.coalesce(n_files).write.parquet(f"{path}/terms")
        metadata = {
            "schema": self.terms.table.schema.jsonValue(),
            "n_bytes": self.terms.n_bytes,
        }
        FileSystem(self.sparkSession).create_text(
            f"{path}/terms.json", json.dumps(metadata)
        )


class _TermTableReader(MLReader):
    def load(self, path: str) -> TermTable:
        metadata = json.loads(
            FileSystem(self.sparkSession).read_text(f"{path}/terms.json")
        )
        reader = self.sparkSession.read.schema(StructType.fromJson(metadata["schema"]))
        return TermTable(
            reader.parquet(escape_glob(f"{path}/terms")), metadata["n_bytes"]
        )
