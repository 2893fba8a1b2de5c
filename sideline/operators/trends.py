"""Time series KPIs.

Rows are first aggregated to one per group and date or month, so window partitions are bounded by
the date range rather than by group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))


def compute_monthly_trend(
    df: DataFrame, group_cols: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Compute monthly count, total, month-over-month change and rolling 12-month total per group.

    Missing months between a group's first and last month are filled with zeros.
    """
    group_keys = columns(group_cols)
    month = F.col("month_start")
    window = Window.partitionBy(*group_keys).orderBy(month)
    monthly_df = (
        df.filter(column(date_col).isNotNull())
        .groupBy(*group_keys, F.trunc(column(date_col), "month").alias("month_start"))
        .agg(F.count("*").alias("n_records"), F.sum(column(value_col)).alias("_total"))
    )
    gap_end = F.coalesce(F.add_months(F.lead(month).over(window), -1), month)
    is_observed = F.col("_gap") == 0
    filled_df = (
        monthly_df.withColumn("_gaps", F.months_between(gap_end, month).cast("int"))
        .withColumn("_gap", F.explode(F.sequence(F.lit(0), "_gaps")))
        .select(
            *group_keys,
            F.add_months(month, "_gap").alias("month_start"),
            F.when(is_observed, F.col("n_records")).otherwise(0).alias("n_records"),
            F.coalesce(F.when(is_observed, F.col("_total")), F.lit(0.0)).alias(
                f"total_{value_col}"
            ),
        )
    )
    total = column(f"total_{value_col}")
    return filled_df.withColumns(
        {
            f"{value_col}_change": total - F.lag(total).over(window),
            f"{value_col}_12_months": F.sum(total).over(window.rowsBetween(-11, 0)),
        }
    )


def count_active_per_day(
    df: DataFrame, group_cols: Sequence[str], start_col: str, duration_col: str
) -> DataFrame:
    """Count active and newly started intervals per group and date.

    An interval runs from ``start_col`` for ``duration_col`` days, rounded up to whole days. Dates
    after the table's latest start date are not reported. Each interval is expanded to a +1 and a
    -1 event (a sweep line) rather than to one row per date.
    """
    group_keys = columns(group_cols)
    day = F.col("_day")
    start_day = F.unix_date(column(start_col))
    intervals_df = (
        df.filter(start_day.isNotNull() & (column(duration_col) > 0))
        .select(
            *group_keys, start_day.alias("_first"), column(duration_col).alias("_days")
        )
        .withColumn("_horizon", df.agg(F.max(start_day) + 1).scalar())
    )
    capped_duration = F.ceil(
        F.least("_days", F.col("_horizon") - F.col("_first"))
    ).cast("int")
    events = F.stack(
        F.lit(2), "_first", F.lit(1), F.col("_first") + capped_duration, F.lit(-1)
    )
    deltas_df = (
        intervals_df.select(*group_keys, events.alias("_day", "_step"))
        .groupBy(*group_keys, day)
        .agg(
            F.sum("_step").alias("_change"),
            F.count_if(F.col("_step") > 0).alias("n_new"),
        )
    )
    window = Window.partitionBy(*group_keys).orderBy(day)
    active_counts_df = deltas_df.withColumns(
        {"n_running": F.sum("_change").over(window), "_next": F.lead(day).over(window)}
    )
    return (
        active_counts_df.filter("n_running > 0")
        .withColumn("_covered", F.explode(F.sequence(day, F.col("_next") - 1)))
        .select(
            *group_keys,
            F.date_from_unix_date("_covered").alias("on_date"),
            "n_running",
            F.when(F.col("_covered") == day, F.col("n_new"))
            .otherwise(0)
            .alias("n_new"),
        )
    )


def compute_weekly_totals(
    df: DataFrame, group_cols: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Compute the row count, non-null count and ``total`` per group and ``week_start``.

    Supports streaming DataFrames.
    """
    return (
        df.filter(column(date_col).isNotNull())
        .groupBy(*columns(group_cols), week_start(column(date_col)).alias("week_start"))
        .agg(
            F.count("*").alias("n_records"),
            F.count(column(value_col)).alias("n_known"),
            F.sum(column(value_col)).alias("total"),
        )
    )


def compute_rolling_kpis(
    weekly_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    window_weeks: int = 4,
) -> DataFrame:
    """Aggregate :func:`compute_weekly_totals` output over sliding windows starting each Monday."""
    return (
        weekly_df.withColumn(
            "_back", F.explode(F.lit([7 * week for week in range(window_weeks)]))
        )
        .groupBy(
            *columns(group_cols),
            F.date_sub("week_start", "_back").alias("window_start"),
        )
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_known").alias("n_known"),
            F.sum("total").alias(f"total_{value_col}"),
            F.try_divide(F.sum("total"), F.sum("n_known")).alias(f"mean_{value_col}"),
        )
    )
