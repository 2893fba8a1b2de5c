"""Helpers for selecting columns by type and quoting names that contain special characters."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name."""
    return F.expr(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the columns with these exact names."""
    return [column(name) for name in names]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the integer, float and decimal columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing from the DataFrame."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"The table lacks the columns {missing_columns}; it has {df.columns}."
        )


def explode_column_stats(
    stats_by_column: Mapping[str, Sequence[Column]], *stat_names: str
) -> Column:
    """Stack ``stats_by_column`` into one row per key: ``column_name`` followed by its statistics.

    The statistics may be aggregates, so a single ``agg`` can profile every column of a DataFrame
    and still return one row per column.
    """
    stack_args = [
        expr
        for name, stats in stats_by_column.items()
        for expr in (F.lit(name), *stats)
    ]
    return F.stack(F.lit(len(stats_by_column)), *stack_args).alias(
        "column_name", *stat_names
    )
