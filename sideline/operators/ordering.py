"""Ranks and running totals over groups that may be too large for one task.

A plain window sends each group to a single task. Here the rows are first range-partitioned by
the sort order into partitions of similar size, so a large group spans many partitions. Each
partition is aggregated independently and then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.columns import columns
from sideline.operators.joins import join_null_safe
from sideline.runtime import materialize
from sideline.sources.tables import create_small_df

_SLICE = "_slice"


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    amounts: Sequence[str],
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Add per-group running sums of ``amounts`` and running maxima of ``peaks``.

    ``<amount>_before`` is the sum over the preceding rows, ``<amount>_total`` is the sum over the
    whole group, and ``<peak>_before`` is the maximum over the preceding rows. Rows that tie in
    ``order`` share a partition and are ordered nondeterministically, so large ties must be
    aggregated or broken first.
    """
    # Range boundaries are sampled, so checkpoint to keep them consistent across both uses below.
    partitioned = materialize(
        df.repartitionByRange(*columns(by), *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    window_aggs = _build_window_aggregates(
        amounts, peaks, columns([_SLICE, *by]), order
    )
    n_partitions = partitioned.rdd.getNumPartitions()
    if n_partitions <= 1:
        return partitioned.withColumns(window_aggs).drop(_SLICE)

    # Hash partitioning could put several ranges of a hot group in one task; this keeps one in each.
    local_totals = partitioned.repartitionById(n_partitions, _SLICE).withColumns(
        window_aggs
    )
    # Each boundary splits at most one group, so at most two rows per partition are broadcast.
    offsets_df = F.broadcast(_compute_slice_offsets(partitioned, by, amounts, peaks))
    offsets = F.col("_elsewhere")
    global_aggs = {
        name: F.col(name) + F.coalesce(offsets[name], F.lit(0)) for name in window_aggs
    }
    global_aggs |= {
        f"{peak}_before": F.greatest(f"{peak}_before", offsets[f"{peak}_before"])
        for peak in peaks
    }
    joined = join_null_safe(local_totals, offsets_df, [_SLICE, *by], "left")
    return joined.withColumns(global_aggs).drop(_SLICE, "_elsewhere")


def _build_window_aggregates(
    amounts: Sequence[str],
    peaks: Sequence[str],
    partition_cols: Sequence[Column],
    order: Sequence[Column],
) -> dict[str, Column]:
    prior_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = prior_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        f"{amount}_{suffix}": F.coalesce(F.sum(amount).over(window), F.lit(0))
        for amount in amounts
        for suffix, window in (("before", prior_window), ("total", full_window))
    }
    return sums | {f"{peak}_before": F.max(peak).over(prior_window) for peak in peaks}


def _compute_slice_offsets(
    partitioned: DataFrame,
    by: Sequence[str],
    amounts: Sequence[str],
    peaks: Sequence[str],
) -> DataFrame:
    """Compute the offsets to each partition's local aggregates for groups that span partitions."""
    partition_totals = partitioned.groupBy(_SLICE, *columns(by)).agg(
        *[F.sum(amount).alias(amount) for amount in amounts],
        *[F.max(peak).alias(peak) for peak in peaks],
    )
    window_aggs = _build_window_aggregates(amounts, peaks, columns(by), [F.col(_SLICE)])
    for amount in amounts:
        window_aggs[f"{amount}_total"] -= F.coalesce(amount, F.lit(0))
    offsets = F.struct(*[expr.alias(name) for name, expr in window_aggs.items()])
    n_partitions = F.count("*").over(Window.partitionBy(*columns(by)))
    return (
        partition_totals.withColumns({"_elsewhere": offsets, "_n_slices": n_partitions})
        .filter("_n_slices > 1")
        .select(_SLICE, *columns(by), "_elsewhere")
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based bigint row number within each group, or across the whole DataFrame.

    Without ``by``, no window is needed and the result is sorted across its partitions.
    """
    if by:
        running_counts = with_running_totals(
            df.withColumn("_one", F.lit(1)), by, order, ["_one"]
        )
        return running_counts.select(
            *columns(df.columns), F.expr("_one_before + 1").alias(output_col)
        )

    position_cols = {
        _SLICE: F.spark_partition_id(),
        "_line": F.monotonically_increasing_id(),
    }
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )
    # Only one row per partition is collected and broadcast.
    partition_stats = sorted(
        partitioned.groupBy(_SLICE).agg(F.count("*"), F.min("_line")).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, _, min_id), start in zip(
            partition_stats, starts, strict=False
        )
    ]
    offsets_df = F.broadcast(
        create_small_df(df.sparkSession, offsets, f"{_SLICE} int, _shift bigint")
    )
    return partitioned.join(offsets_df, _SLICE).select(
        *columns(df.columns), F.expr("_line + _shift").alias(output_col)
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Up to ``windowGroupLimitThreshold``, Spark limits each input partition to ``k`` rows per group
    before the shuffle, so hot groups stay small. A larger ``k`` falls back to range partitioning.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*columns(by)).orderBy(*order)
        return df.withColumn(output_col, F.row_number().over(window)).filter(
            F.col(output_col) <= k
        )
    numbered = with_row_number(df, order, by, output_col).filter(F.col(output_col) <= k)
    return numbered.withColumn(output_col, F.col(output_col).cast("int"))
