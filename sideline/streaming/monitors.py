"""Streaming data quality metrics and KPIs over raw injury reports.

Both queries keep one aggregate row per group and week. State grows with the number of weeks
rather than the number of reports, so each micro-batch can publish the full table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sideline.injuries import KEY_COLUMN, parse_unit_columns
from sideline.operators.trends import (
    compute_rolling_kpis,
    week_start,
    compute_weekly_totals,
)
from sideline.sources.versions import DraftVersion
from sideline.streaming.delivery import deduplicate_stream, publish_batches


def monitor_quality(records: DataFrame, output_dir: str) -> DataStreamWriter:
    """Publish ``counts`` of rows, duplicates and missing days and ages by feed and report week."""
    report_week = week_start(F.col("reported_at")).alias("week_start")
    parsed_df = parse_unit_columns(records).select(
        "feed", report_week, F.lit(1).alias("n"), "days", "player_age"
    )
    unique_keys_df = deduplicate_stream(
        records.select(KEY_COLUMN, "feed", report_week), KEY_COLUMN
    )
    n_rows = F.count("n")
    is_report_row = F.isnotnull("n")
    missing_days = F.count_if(is_report_row & F.isnull("days"))
    counts_df = (
        parsed_df.unionByName(unique_keys_df, allowMissingColumns=True)
        .groupBy("feed", "week_start")
        .agg(
            n_rows.alias("n"),
            (n_rows - F.count(KEY_COLUMN)).alias("duplicate_rows"),
            missing_days.alias("missing_days"),
            F.count_if(is_report_row & F.isnull("player_age")).alias("missing_age"),
            F.try_divide(missing_days, n_rows).alias("missing_days_fraction"),
        )
    )

    def write_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        draft.write("counts", batch_df)

    return publish_batches(counts_df, output_dir, write_batch).outputMode("complete")


def track_kpis(
    records: DataFrame,
    output_dir: str,
    group_cols: Sequence[str] = ("league",),
    weeks: int = 4,
) -> DataStreamWriter:
    """Publish ``kpis`` for days lost per group, over rolling windows of the injury date."""

    def write_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        draft.write("kpis", compute_rolling_kpis(batch_df, group_cols, "days", weeks))

    weekly_totals_df = compute_weekly_totals(
        parse_unit_columns(records), group_cols, "injured_on", "days"
    )
    return publish_batches(weekly_totals_df, output_dir, write_batch).outputMode(
        "complete"
    )
