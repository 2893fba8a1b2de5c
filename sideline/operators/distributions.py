"""Distribution statistics for summaries, histograms, density curves, box plots and bar charts."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns
from sideline.operators.joins import join_null_safe
from sideline.operators.measures import (
    to_long_format,
    select_finite_measures,
    moments,
    with_std_dev,
)
from sideline.operators.ordering import top_k_per_group
from sideline.operators.quantiles import (
    SKETCH_ACCURACY,
    compress_for_quantiles,
    quantile,
    rank_value_counts,
    value_counts,
)
from sideline.operators.reshape import unpivot_labels
from sideline.runtime import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# This grid resolution and kernel cutoff keep the error within 1% of the peak density.
_CELLS_PER_BANDWIDTH = 40
_KERNEL_CUTOFF = 9


def numeric_summary(
    table: DataFrame, exclude: Collection[str] = (), narrow_from: int = 5_000_000
) -> DataFrame:
    """Compute count, mean, sample std dev, min, max and exact quartiles per numeric column.

    Columns with at least ``narrow_from`` values take an extra scan that avoids most of the shuffle.
    """
    measures = select_finite_measures(table, exclude)
    summary = materialize(with_std_dev(moments(measures)))
    large_columns = summary.filter(
        F.col("n") >= max(narrow_from, SKETCH_ACCURACY)
    ).collect()
    compressed = compress_for_quantiles(
        measures, [row.column_name for row in large_columns], list(QUARTILES.values())
    )
    counts = value_counts(to_long_format(compressed), ["column_name"], "value")
    quartiles = (
        rank_value_counts(counts, ["column_name"])
        .groupBy("column_name")
        .agg(*_quartile_exprs())
    )
    return summary.join(
        _broadcast_column_stats(quartiles), "column_name", "left"
    ).select(
        "column_name",
        "n",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def histograms(
    table: DataFrame, exclude: Collection[str] = (), bins: int = 10
) -> DataFrame:
    """Compute equal-width bins between each numeric column's min and max, including empty bins.

    A constant column has one bin, and a column without finite values has none. Requires two scans;
    only bin counts are shuffled.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}.")
    values = to_long_format(select_finite_measures(table, exclude))
    bounds = values.groupBy("column_name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    lo = F.col("lo")
    value_range = F.col("hi") - F.col("lo")
    bin_index = F.col("bin")
    last_bin = F.when(value_range == 0, 0).otherwise(bins - 1)
    bin_expr = F.least(
        F.floor(F.try_divide((F.col("value") - lo) * bins, value_range)), last_bin
    )
    return (
        values.join(_broadcast_column_stats(bounds), "column_name")
        .groupBy("column_name", "lo", "hi", bin_expr.cast("int").alias("bin"))
        .count()
        .groupBy("column_name", "lo", "hi")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "count_by_bin"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), last_bin)))
        .select(
            "column_name",
            "bin",
            (lo + bin_index * value_range / bins).alias("bin_lo"),
            (lo + (bin_index + 1) * value_range / bins).alias("bin_hi"),
            F.coalesce(F.try_element_at("count_by_bin", bin_index), F.lit(0)).alias(
                "n"
            ),
        )
    )


def density_curves(
    table: DataFrame, exclude: Collection[str] = (), points: int = 100
) -> DataFrame:
    """Estimate each numeric column's Gaussian kernel density on an even grid from min to max.

    The bandwidth follows Scott's rule. There is no sampling: values are binned into cells much
    narrower than the kernel, and each cell contributes to the points within the kernel cutoff.
    """
    if points < 2:
        raise ValueError(f"A curve needs at least two points, not {points}.")
    measures = select_finite_measures(table, exclude)
    kde_params = materialize(
        with_std_dev(moments(measures))
        .filter("std_dev > 0")
        .select(
            "column_name",
            "n",
            F.col("min_value").alias("lo"),
            (F.col("max_value") - F.col("min_value")).alias("width"),
            (F.col("std_dev") * F.pow("n", -0.2)).alias("bandwidth"),
        )
    )
    lo = F.col("lo")
    width = F.col("width")
    bandwidth = F.col("bandwidth")
    offset = F.col("offset")
    point = F.col("point")
    last_point = points - 1
    cells = (
        to_long_format(measures)
        .join(_broadcast_column_stats(kde_params), "column_name")
        .withColumn("offset", F.col("value") - lo)
        .groupBy(
            *kde_params.columns,
            F.floor(offset / bandwidth * _CELLS_PER_BANDWIDTH).alias("cell"),
        )
        .agg(F.count("*").alias("weight"), F.avg(offset).alias("offset"))
    )
    radius = bandwidth * _KERNEL_CUTOFF
    nearby_points = F.sequence(
        F.greatest(F.floor((offset - radius) / width * last_point), F.lit(0)).cast(
            "int"
        ),
        F.least(F.ceil((offset + radius) / width * last_point), F.lit(last_point)).cast(
            "int"
        ),
    )
    distance = (point * width / last_point - offset) / bandwidth
    kernel = F.exp(-0.5 * distance * distance) / (bandwidth * math.sqrt(2 * math.pi))
    grid_cols = ["column_name", "point", (lo + point * width / last_point).alias("x")]
    contributions = cells.withColumn("point", F.explode(nearby_points)).select(
        *grid_cols, (kernel * F.col("weight") / F.col("n")).alias("density")
    )
    zero_grid = kde_params.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(last_point)))
    ).select(*grid_cols, F.lit(0.0).alias("density"))
    return (
        contributions.unionByName(zero_grid)
        .groupBy("column_name", "point", "x")
        .agg(F.sum("density").alias("density"))
    )


def compute_box_plot_stats(
    table: DataFrame, by: Sequence[str], value_col: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, Tukey's whiskers and outlier counts per group."""
    ranked_counts = rank_value_counts(
        value_counts(table.filter(column(value_col).isNotNull()), by, value_col), by
    )
    quartiles = ranked_counts.groupBy(*columns(by)).agg(
        F.sum("rows").alias("n"), *_quartile_exprs()
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_factor
    is_below = F.col("value") < F.col("q1") - margin
    is_above = F.col("value") > F.col("q3") + margin
    inlier_value = F.when(~is_below & ~is_above, F.col("value"))
    return (
        join_null_safe(
            ranked_counts.select(*columns(by), "value", "rows"), quartiles, by
        )
        .groupBy(*columns(quartiles.columns))
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(is_below, F.col("rows")).otherwise(0)).alias("n_below"),
            F.sum(F.when(is_above, F.col("rows")).otherwise(0)).alias("n_above"),
        )
    )


def get_most_frequent_values(
    table: DataFrame, names: Sequence[str], k: int = 20
) -> DataFrame:
    """Return each column's top ``k`` values by frequency, with fractions and the distinct count."""
    counts = (
        unpivot_labels(table, names)
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_values"), F.count("*").alias("n_distinct")
    )
    top_values = top_k_per_group(
        counts, ["column_name"], [F.desc("n"), F.asc("label")], k
    )
    return top_values.join(_broadcast_column_stats(totals), "column_name").select(
        "column_name",
        "place",
        "label",
        "n",
        (F.col("n") / F.col("n_values")).alias("fraction"),
        "n_distinct",
    )


def _quartile_exprs() -> list[Column]:
    return [quantile(p).alias(name) for name, p in QUARTILES.items()]


def _broadcast_column_stats(stats_df: DataFrame) -> DataFrame:
    """Broadcast per-column statistics, whose size is bounded by the schema, not the row count."""
    return F.broadcast(stats_df)
