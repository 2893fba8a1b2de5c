"""Missing-value analysis by row, by key range and by co-occurrence across columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sideline.functions.columns import (
    column,
    columns,
    quote_identifier,
    explode_column_stats,
)
from sideline.functions.missing import is_missing


def build_missing_matrix(table: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replace every non-key column with a boolean flag that is true where the value is missing."""
    return table.withColumns(
        {
            field.name: is_missing(field)
            for field in table.schema
            if field.name not in keys
        }
    )


def compute_null_fractions(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count ``n`` and ``null_fraction`` per group and non-grouping column."""
    n_rows = F.count("*")
    column_stats = {
        field.name: (n_rows, F.count_if(is_missing(field)) / n_rows)
        for field in table.schema
        if field.name not in by
    }
    return table.groupBy(*columns(by)).agg(
        explode_column_stats(column_stats, "n", "null_fraction")
    )


def missing_overview(table: DataFrame, key: str, n_buckets: int = 50) -> DataFrame:
    """Aggregate the missing-value matrix into equal-width buckets of an integer key for plotting.

    Rows with a null key go into a separate null bucket.
    """
    if not isinstance(table.schema[key].dataType, IntegralType):
        raise ValueError(
            f"The key must be an integer column: {table.schema[key].simpleString()}"
        )
    min_key, max_key = table.agg(F.min(column(key)), F.max(column(key))).first()
    min_key, key_range = (
        (min_key, max(max_key - min_key, 1)) if min_key is not None else (0, 1)
    )
    # Integer division keeps bucket edges exact; fall back to decimal if bigint would overflow.
    cast_type = "bigint" if key_range * n_buckets < 2**63 else "decimal(20, 0)"
    bucket_sql = f"(CAST({quote_identifier(key)} AS {cast_type}) - ({min_key})) * {n_buckets} div {key_range}"
    bucketed = table.withColumn(
        key,
        F.expr(f"int(if({bucket_sql} = {n_buckets}, {n_buckets - 1}, {bucket_sql}))"),
    )
    return compute_null_fractions(bucketed, [key]).withColumnRenamed(key, "bucket")


def missing_patterns(table: DataFrame) -> DataFrame:
    """Return each observed combination of missing columns with its row count and fraction."""
    n_rows = table.agg(F.count("*")).scalar()
    return _count_missing_patterns(table).select(
        F.array_join("missing", ",").alias("pattern"),
        F.size("missing").alias("n_missing_columns"),
        "n",
        (F.col("n") / n_rows).alias("row_fraction"),
    )


def missing_correlation(table: DataFrame) -> DataFrame:
    """Compute the correlation of missing flags for each pair of partly missing columns.

    Rows are aggregated by pattern first, so the work per pair does not grow with the row count.
    """
    cooccurrence_exprs = {
        name: [F.expr(f"sum(if(substring(flags, {position}, 1) = '1', n, 0))")]
        for position, name in enumerate(sorted(table.columns), 1)
    }
    pair_counts = (
        _count_missing_patterns(table)
        .withColumn("column_a", F.explode_outer("missing"))
        .groupBy("column_a")
        .agg(
            F.sum("n").alias("missing_a"),
            explode_column_stats(cooccurrence_exprs, "missing_both"),
        )
        .withColumnRenamed("column_name", "column_b")
        # A column's highest co-occurrence count is with itself, which is its own missing count.
        .withColumn(
            "missing_b", F.max("missing_both").over(Window.partitionBy("column_b"))
        )
        .withColumn("n", table.agg(F.count("*")).scalar())
    )
    n, n_a, n_b, n_both = (
        F.col(name).cast("double")
        for name in ("n", "missing_a", "missing_b", "missing_both")
    )
    correlation = F.try_divide(
        n * n_both - n_a * n_b, F.sqrt(n_a * (n - n_a) * n_b * (n - n_b))
    )
    return (
        pair_counts.filter(
            "column_a < column_b AND missing_a < n AND missing_b > 0 AND missing_b < n"
        )
        .withColumn("correlation", correlation)
        .select(
            "column_a",
            "column_b",
            "missing_a",
            "missing_b",
            "missing_both",
            "correlation",
        )
    )


def _count_missing_patterns(table: DataFrame) -> DataFrame:
    """Count rows by ``flags`` (a digit per column in name order) and list ``missing`` columns."""
    names = sorted(table.columns)
    flags = F.concat(
        *[F.when(is_missing(table.schema[name]), "1").otherwise("0") for name in names]
    )
    missing_names = F.filter(
        F.lit(names), lambda _, index: F.substring("flags", index + 1, 1) == "1"
    )
    pattern_counts = table.groupBy(flags.alias("flags")).agg(F.count("*").alias("n"))
    return pattern_counts.withColumn("missing", missing_names)
