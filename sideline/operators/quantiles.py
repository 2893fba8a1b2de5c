"""Exact quantiles computed without collecting a group's values in a single task.

Spark's built-in ``median`` and ``percentile`` hold every distinct value of a group in memory. This
module instead counts the values, computes a distributed running total of the counts, and uses a
regular aggregation to select the values on either side of each target position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns
from sideline.operators.ordering import with_running_totals

SKETCH_ACCURACY = 10_000


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the row count (``rows``) per group and ``value``, including null values."""
    return df.groupBy(*columns(group_cols), column(value_col).alias("value")).agg(
        F.count("*").alias("rows")
    )


def rank_value_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add per-group cumulative counts to :func:`value_counts` output, for :func:`quantile`.

    ``known`` is the row count of a non-null value. ``known_before`` sums it over the group's
    smaller values, and ``known_total`` over the whole group.
    """
    non_null_count = F.when(F.isnotnull("value"), F.col("rows")).otherwise(0)
    return with_running_totals(
        counts_df.withColumn("known", non_null_count),
        group_cols,
        [F.col("value")],
        ["known"],
    )


def quantile(probability: float) -> Column:
    """Return an aggregate expression for a quantile of :func:`rank_value_counts` output.

    The result is the linearly interpolated value at position ``probability * (n - 1)``.
    """
    position = (F.col("known_total") - 1) * float(probability)
    lower = F.max(F.when(F.col("known_before") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("known_before") <= F.ceil(position), F.col("value")))
    interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)


def compress_for_quantiles(
    df: DataFrame, column_names: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Reduce the cardinality of large double columns without changing the requested quantiles.

    A sketch bounds each quantile with a margin of three times its guaranteed rank error. Values
    outside these intervals are clamped to an interval boundary. This preserves their order, and
    therefore the exact quantiles, while leaving only a few thousandths of the distinct values to
    shuffle. Each column needs at least ``SKETCH_ACCURACY`` values for the margin to hold.
    """
    if not column_names:
        return df
    margin = 3 / SKETCH_ACCURACY
    bound_probabilities = [
        min(max(p + offset, 0.0), 1.0)
        for p in sorted(probabilities)
        for offset in (-margin, margin)
    ]
    sketches = [
        F.percentile_approx(column(name), bound_probabilities, SKETCH_ACCURACY)
        for name in column_names
    ]
    clamped_exprs = {}
    for name, bounds in zip(column_names, df.agg(*sketches).first(), strict=True):
        value = column(name)
        clamped_per_interval = [
            F.when(value >= lower, F.least(value, F.lit(upper)))
            for lower, upper in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        clamped_exprs[name] = F.when(
            value.isNotNull(), F.greatest(F.lit(bounds[0]), *clamped_per_interval)
        )
    return df.withColumns(clamped_exprs)
