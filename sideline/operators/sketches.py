"""Single-scan approximations using fixed-size sketches, for when exact results cost too much."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns, explode_column_stats
from sideline.functions.missing import to_comparable, fingerprint
from sideline.operators.measures import select_finite_measures
from sideline.operators.reshape import unpivot_labels

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def estimate_distinct_count(value: Column, log2_registers: int = 14) -> Column:
    """Return a HyperLogLog aggregate of distinct non-null values, capped at the non-null count.

    The standard error is 0.8% with 2**14 registers and 1.6% with 2**12.
    """
    sketch = F.hll_sketch_agg(fingerprint(value), log2_registers)
    return F.least(F.hll_sketch_estimate(sketch), F.count(value))


def approx_distinct_counts(table: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    normalized_exprs = {field.name: to_comparable(field) for field in table.schema}
    column_stats = {
        name: (F.count(value), estimate_distinct_count(value))
        for name, value in normalized_exprs.items()
    }
    return table.agg(explode_column_stats(column_stats, "n_values", "approx_distinct"))


def approx_quantiles(
    table: DataFrame,
    exclude: Collection[str] = (),
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate percentiles of each non-empty numeric column, within ``n / accuracy`` ranks."""
    measures_df = select_finite_measures(table, exclude)
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    column_stats = {
        name: (
            F.count(column(name)),
            F.percentile_approx(column(name), probabilities, accuracy),
        )
        for name in measures_df.columns
    }
    return (
        measures_df.agg(explode_column_stats(column_stats, "n", "estimates"))
        .select(
            "column_name", "n", F.posexplode("estimates").alias("index", "estimate")
        )
        .select(
            "column_name",
            F.get(F.lit(list(percentiles)), "index").alias("pct"),
            "n",
            "estimate",
        )
    )


def approx_frequent_values(
    table: DataFrame, column_names: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters: values with a relative frequency of ``min_support`` or more.

    False positives are possible, but never below half of ``min_support``. The sketch is sized so
    that its frequency error is less than a quarter of ``min_support``.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(16 / min_support)
    return (
        unpivot_labels(table, column_names)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.expr(f"approx_top_k(label, {top_k}, {max_items_tracked})").alias("top"),
        )
        .select(
            "column_name", F.inline("top").alias("label", "approx_count"), "n_values"
        )
        .filter(F.col("approx_count") >= F.col("n_values") * (0.75 * min_support))
        .select("column_name", "label", "n_values", "approx_count")
    )


def approx_kpi_summary(
    table: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    player_col: str = "player_id",
    accuracy: int = 1_000,
) -> DataFrame:
    """Return exact row counts and approximate median, p90 and distinct players for each group."""
    percentiles = F.percentile_approx(column(value_col), [0.5, 0.9], accuracy)
    return table.groupBy(*columns(group_cols)).agg(
        F.count("*").alias("n_records"),
        F.count(column(value_col)).alias("n_known"),
        percentiles[0].alias(f"median_{value_col}"),
        percentiles[1].alias(f"p90_{value_col}"),
        estimate_distinct_count(column(player_col), log2_registers=12).alias(
            "approx_players"
        ),
    )
