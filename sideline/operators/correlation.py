"""Measures of association between columns: Pearson, Spearman and explained variance."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.columns import column
from sideline.functions.weighted import squared_deviations
from sideline.operators import comoments
from sideline.operators.joins import join_lookup
from sideline.operators.measures import select_finite_measures
from sideline.operators.ordering import with_running_totals
from sideline.operators.reshape import unpivot_sections

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(comoments)


def correlation_matrix(table: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Compute Pearson's correlation for all ordered numeric column pairs, including the diagonal.

    Each pair uses the ``n`` rows where both values are finite, and is null if either column is
    constant on those rows. Requires one scan; each partition shuffles one row per pair.
    """
    measures = select_finite_measures(table, exclude)
    names = F.lit(measures.columns)
    n_cols = len(measures.columns)
    partials = _rename_by_position(measures).mapInArrow(
        comoments.partition_moments, comoments.COMOMENTS_SCHEMA
    )
    all_pairs = (
        table.sparkSession.range(0, n_cols * n_cols, numPartitions=1)
        .selectExpr(f"id div {n_cols} AS a", f"id % {n_cols} AS b", "0L AS n")
        .filter("a <= b")
    )
    partials = partials.filter("n > 0").unionByName(all_pairs, allowMissingColumns=True)

    # Centre on the largest partition's mean so that equal means give a delta of exactly zero.
    pair_window = Window.partitionBy("a", "b")
    mean_deltas = {
        mean: F.col(mean) - F.max_by(mean, "n").over(pair_window)
        for mean in ("mean_a", "mean_b")
    }
    merged = (
        partials.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n"),
            _pearson(
                _pool_comoments("products", "mean_a", "mean_b"),
                _pool_comoments("squares_a", "mean_a", "mean_a"),
                _pool_comoments("squares_b", "mean_b", "mean_b"),
            ).alias("correlation"),
        )
    )
    ordered_pairs = F.array_distinct(F.array(F.array("a", "b"), F.array("b", "a")))
    return merged.withColumn(
        "pair", F.explode(ordered_pairs.cast("array<array<int>>"))
    ).select(
        F.get(names, F.col("pair")[0]).alias("column_a"),
        F.get(names, F.col("pair")[1]).alias("column_b"),
        "n",
        "correlation",
    )


def _pool_comoments(comoment_col: str, delta_x_col: str, delta_y_col: str) -> Column:
    """Pool a co-moment by adding its within-partition and between-partition terms."""
    n = F.col("n")
    x = F.col(delta_x_col)
    y = F.col(delta_y_col)
    return (
        F.sum(comoment_col)
        + F.sum(n * x * y)
        - F.try_divide(F.sum(n * x) * F.sum(n * y), F.sum(n))
    )


def _pearson(products: Column, squares_x: Column, squares_y: Column) -> Column:
    ratio = F.try_divide(products, F.sqrt(squares_x) * F.sqrt(squares_y))
    return F.when(F.abs(ratio) <= 1, ratio).when(~F.isnan(ratio), F.signum(ratio))


def _rename_by_position(measures: DataFrame) -> DataFrame:
    return measures.toDF(*[f"x{position}" for position in range(len(measures.columns))])


def rank_correlations(table: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Compute Spearman's correlation for each pair of numeric columns, in name order.

    Both columns are ranked over only the ``n`` rows where both are finite, and ties get their
    average rank. Ranks are computed once per distinct value and joined back in a second scan, so
    rows are not duplicated per pair, and are not shuffled if the lookups can be broadcast. Larger
    lookups use a salted join to spread nulls and frequent values across tasks.
    """
    measures = select_finite_measures(table, exclude)
    names = measures.columns
    positions = range(len(measures.columns))
    if len(names) < 2:
        raise ValueError(f"Rank correlations need two numeric columns, not {names}.")
    ranked_df = values_df = _rename_by_position(measures)
    ranks = _compute_centred_ranks(ranked_df)
    distinct_counts = dict(ranks.groupBy("position").count().collect())
    for position in positions:
        lookup = ranks.filter(F.col("position") == position).select(
            F.col("value").alias(f"x{position}"),
            F.col("ranks").alias(f"ranks{position}"),
        )
        n_bytes = distinct_counts.get(position, 0) * 8 * (len(names) + 6)
        ranked_df = join_lookup(
            ranked_df,
            lookup,
            [f"x{position}"],
            how="left",
            n_bytes=n_bytes,
            keys=values_df,
        )

    stack_args = []
    for a, b in combinations(sorted(positions, key=names.__getitem__), 2):
        x, y = f"ranks{a}[{b}]", f"ranks{b}[{a}]"
        pair_filter = f"FILTER (WHERE x{a} IS NOT NULL AND x{b} IS NOT NULL)"
        pair_sums = F.expr(
            f"struct(count(*) {pair_filter} AS n, sum({x} * {y}) AS xy, "
            f"sum({x} * {x}) {pair_filter} AS xx, sum({y} * {y}) {pair_filter} AS yy)"
        )
        stack_args += [F.lit(names[a]), F.lit(names[b]), pair_sums]
    sums = ranked_df.agg(
        F.stack(F.lit(len(stack_args) // 3), *stack_args).alias(
            "column_a", "column_b", "sums"
        )
    )
    correlation = _pearson(F.col("sums.xy"), F.col("sums.xx"), F.col("sums.yy"))
    return sums.select(
        "column_a", "column_b", "sums.n", correlation.alias("correlation")
    )


def _compute_centred_ranks(df: DataFrame) -> DataFrame:
    """Return mean-centred ``ranks`` per column ``position`` and ``value``, one per column pair."""
    names = df.columns
    counts = (
        df.select("*", F.posexplode(F.array(*names)).alias("position", "value"))
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(*[F.count(name).alias(name) for name in names])
    )
    totals = with_running_totals(counts, ["position"], [F.col("value")], names)
    ranks = [F.expr(f"{name}_before + ({name} - {name}_total) / 2") for name in names]
    return totals.select("position", "value", F.array(*ranks).alias("ranks"))


def compute_explained_variance(
    table: DataFrame, label_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Compute ``eta_squared``, the between-group fraction of target variance, per label column."""
    non_null_df = table.filter(column(target_col).isNotNull()).withColumn(
        "_target", column(target_col)
    )
    group_stats = (
        unpivot_sections(non_null_df, label_cols, keep=["_target"])
        .groupBy("section", "label")
        .agg(
            F.count("*").alias("n"),
            F.avg("_target").alias("mean"),
            F.var_pop("_target").alias("variance"),
            F.min("_target").alias("lo"),
            F.max("_target").alias("hi"),
        )
    )
    ss_between = squared_deviations("mean", "n")
    ss_within = F.expr("sum(n * variance)")
    eta_squared = F.when(
        F.min("lo") < F.max("hi"), F.try_divide(ss_between, ss_between + ss_within)
    )
    return group_stats.groupBy(F.col("section").alias("column_name")).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_groups"),
        eta_squared.alias("eta_squared"),
    )
