"""Basic data quality metrics: table shape, null counts and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from sideline.functions.columns import (
    column,
    columns,
    quote_identifier,
    explode_column_stats,
)
from sideline.functions.missing import to_comparable, is_missing
from sideline.operators.cleaning import extract_numbers


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``, even for an empty table."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's null count and the table shape, in one scan without shuffling rows."""
    row_count = F.count("*")
    column_stats = {
        field.name: (F.count_if(is_missing(field)), row_count) for field in df.schema
    }
    return df.agg(explode_column_stats(column_stats, "null_count", "row_count")).select(
        "column_name", *_null_stat_columns(df)
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the table shape, ``distinct_rows`` and ``duplicate_rows`` (total minus distinct).

    Null and NaN are treated as equal; all other values are compared exactly.
    """
    distinct_df = df.groupBy(*[_to_grouping_key(field) for field in df.schema]).agg(
        _copies()
    )
    row_count = _total("_copies")
    distinct_count = F.count("*")
    return distinct_df.agg(
        row_count.alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        distinct_count.alias("distinct_rows"),
        (row_count - distinct_count).alias("duplicate_rows"),
    )


def quality_report(raw: DataFrame, convert: Sequence[str] = ()) -> DataFrame:
    """Report shape, duplicates and per-column null counts using one scan and one shuffle.

    Metrics are computed after the columns in ``convert`` are parsed as numbers;
    ``raw_null_count`` is the null count before parsing.
    """
    null_flags = {name: f"_was_missing_{index}" for index, name in enumerate(convert)}
    flagged_df = raw.withColumns(
        {flag: is_missing(raw.schema[name]) for name, flag in null_flags.items()}
    )
    cleaned_df = extract_numbers(flagged_df, convert)
    distinct_df = cleaned_df.groupBy(
        *[_to_grouping_key(cleaned_df.schema[name]) for name in raw.columns]
    ).agg(_copies(), *[F.count_if(flag).alias(flag) for flag in null_flags.values()])
    row_count = _total("_copies")
    duplicate_count = row_count - F.count("*")
    column_stats = {}
    for name in raw.columns:
        null_count = _total(f"if({quote_identifier(name)} IS NULL, _copies, 0)")
        column_stats[name] = (
            _total(null_flags[name]) if name in null_flags else null_count,
            null_count,
            row_count,
            duplicate_count,
        )
    return distinct_df.agg(
        explode_column_stats(
            column_stats, "raw_null_count", "null_count", "row_count", "duplicate_rows"
        )
    ).select(
        "column_name", "raw_null_count", *_null_stat_columns(raw), "duplicate_rows"
    )


def find_duplicate_groups(
    df: DataFrame, match_cols: Sequence[str], key_col: str, source_col: str
) -> DataFrame:
    """Find groups of rows that match on ``match_cols`` but have different keys.

    Rows with the same key must have the same source. Aggregating in three stages keeps every
    shuffle key either fine-grained or pre-aggregated, regardless of group size.
    """
    group_keys = columns(match_cols)
    first_key_col = f"first_{key_col}"
    last_key_col = f"last_{key_col}"
    per_key_df = df.groupBy(*group_keys, column(source_col), column(key_col)).agg(
        _copies()
    )
    per_source_df = per_key_df.groupBy(*group_keys, column(source_col)).agg(
        F.count("*").alias("n_records"),
        F.sum("_copies").alias("n_rows"),
        F.min(column(key_col)).alias(first_key_col),
        F.max(column(key_col)).alias(last_key_col),
    )
    groups_df = per_source_df.groupBy(*group_keys).agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias(f"n_{source_col}s"),
        F.min(column(first_key_col)).alias(first_key_col),
        F.max(column(last_key_col)).alias(last_key_col),
    )
    return groups_df.filter("n_records > 1")


def _to_grouping_key(field: StructField) -> Column:
    """Return the column as a grouping key, replacing long strings with a 64-character SHA-256."""
    if isinstance(field.dataType, StringType):
        quoted_name = quote_identifier(field.name)
        return F.expr(
            f"if(octet_length({quoted_name}) < 64, {quoted_name}, sha2({quoted_name}, 256)) AS {quoted_name}"
        )
    return to_comparable(field).alias(field.name)


def _copies() -> Column:
    return F.count("*").alias("_copies")


def _total(expression: str) -> Column:
    return F.expr(f"coalesce(sum({expression}), 0)")


def _null_stat_columns(df: DataFrame) -> list[Column]:
    return [
        F.col("null_count"),
        F.try_divide("null_count", "row_count").alias("null_fraction"),
        F.col("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
    ]
