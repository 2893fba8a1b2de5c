"""Schema-driven table profiling and data quality alerts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from sideline.functions.columns import column, numeric_columns, explode_column_stats
from sideline.functions.missing import to_comparable, fingerprint, finite, nan_as_null
from sideline.operators.correlation import correlation_matrix
from sideline.operators.reshape import stack_columns
from sideline.sources.tables import create_single_row_df


def profile_table(table: DataFrame) -> DataFrame:
    """Return each column's kind, null count, exact distinct count and, if numeric, range and mean.

    All statistics are derived from per-column value counts, computed in a single scan. Columns of
    the same data type share one slot column, which keeps shuffled rows narrow for wide tables.
    """
    normalized_df = table.select(
        *[to_comparable(field).alias(field.name) for field in table.schema]
    )
    data_types = list(dict.fromkeys(field.dataType for field in normalized_df.schema))
    slots = [f"slot{index}" for index in range(len(data_types))]
    typed_nulls = [F.lit(None).cast(data_type) for data_type in data_types]
    slot_values = {
        field.name: [
            column(field.name) if data_type == field.dataType else typed_null
            for data_type, typed_null in zip(data_types, typed_nulls, strict=True)
        ]
        for field in normalized_df.schema
    }
    counts_df = (
        normalized_df.select(explode_column_stats(slot_values, *slots))
        .groupBy("column_name", *slots)
        .count()
    )

    frequency = F.col("count")
    is_null = F.expr(" AND ".join(f"{slot} IS NULL" for slot in slots))
    numeric_slots = numeric_columns(counts_df, exclude=["count"])
    numeric_value = F.coalesce(*map(finite, numeric_slots), F.lit(None).cast("double"))
    stats_df = counts_df.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(is_null, frequency)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        (
            F.sum(numeric_value * frequency)
            / F.sum(F.when(numeric_value.isNotNull(), frequency))
        ).alias("mean_value"),
        F.max(numeric_value).alias("max_value"),
    )
    column_kinds_df = create_single_row_df(table.sparkSession).select(
        explode_column_stats(
            {field.name: [F.lit(_classify_column(field))] for field in table.schema},
            "kind",
        )
    )
    # Safe to broadcast: the statistics have at most one row per column.
    return column_kinds_df.join(F.broadcast(stats_df), "column_name", "left").fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )


def _classify_column(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "numeric"
    return "text" if isinstance(field.dataType, StringType) else "other"


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for flagging a column as often missing, skewed or correlated with another."""

    missing_share: float = 0.2
    skewness: float = 2.0
    correlation: float = 0.9


def profile_alerts(
    table: DataFrame,
    ids: Collection[str] = (),
    limits: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return one row per alert, with ``alert``, ``column_name``, ``other_column`` and ``figure``.

    Any column can be flagged ``all_missing``, ``often_missing`` or ``constant``. Numeric columns
    not listed in ``ids`` can also be flagged ``infinite``, ``skewed`` or ``correlated``.
    """
    measure_cols = numeric_columns(table, ids)
    row_count = F.col("n")
    non_null_count = F.col("present")
    skewness = F.col("skewness")
    null_fraction = F.try_divide(row_count - non_null_count, row_count)
    infinite_count = F.col("infinite")
    checks = F.array(
        _build_alert_struct(
            "all_missing", (row_count > 0) & (non_null_count == 0), null_fraction
        ),
        _build_alert_struct(
            "often_missing",
            (non_null_count > 0) & (null_fraction >= limits.missing_share),
            null_fraction,
        ),
        _build_alert_struct("constant", F.col("constant"), non_null_count),
        _build_alert_struct("infinite", infinite_count > 0, infinite_count),
        _build_alert_struct(
            "skewed", ~F.isnan(skewness) & (F.abs(skewness) > limits.skewness), skewness
        ),
    )
    alerts_df = (
        _compute_column_stats(table, measure_cols)
        .select("column_name", F.inline(checks))
        .filter("applies")
        .select("alert", "column_name", F.lit("").alias("other_column"), "figure")
    )
    if len(measure_cols) < 2:
        return alerts_df
    correlated_pairs_df = correlation_matrix(table, ids).filter(
        (F.col("column_a") < F.col("column_b"))
        & (F.abs("correlation") >= limits.correlation)
    )
    return alerts_df.union(
        correlated_pairs_df.select(
            F.lit("correlated"), "column_a", "column_b", "correlation"
        )
    )


def _compute_column_stats(table: DataFrame, measure_cols: Collection[str]) -> DataFrame:
    """Compute the per-column statistics used for alerts. Non-measure columns are hashed first."""
    numeric_exprs, hash_exprs = {}, {}
    for field in table.schema:
        if field.name in measure_cols:
            numeric_exprs[field.name] = column(field.name).cast("double")
        else:
            hash_exprs[field.name] = fingerprint(to_comparable(field)).cast("double")
    unpivoted_df = stack_columns(
        table, numeric_exprs | hash_exprs, "column_name", "value"
    )
    value = nan_as_null(unpivoted_df.schema["value"])
    is_measure = F.col("column_name").isin(*numeric_exprs)
    return unpivoted_df.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.count(value).alias("present"),
        (F.min(value) == F.max(value)).alias("constant"),
        (F.count(value) - F.count(finite("value"))).alias("infinite"),
        F.when(is_measure, F.skewness(finite("value"))).alias("skewness"),
    )


def _build_alert_struct(alert_name: str, condition: Column, metric: Column) -> Column:
    return F.struct(
        F.lit(alert_name).alias("alert"),
        condition.alias("applies"),
        metric.cast("double").alias("figure"),
    )
