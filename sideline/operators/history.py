"""Point-in-time features computed from a player's earlier reports.

Nearly all players have only a few reports, which a window handles in one shuffle. A single id
shared by many reports can cover a large part of the table, so players above a row threshold are
treated as hot keys and use running totals distributed across tasks. Both paths give the same
exact result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.operators.joins import broadcast_if_small, estimate_size_in_bytes
from sideline.operators.ordering import with_running_totals
from sideline.runtime import materialize

ROWS_PER_TASK = 100_000

_DAY = 86_400 * 1_000_000
_YEAR = 365 * _DAY


def build_player_history(
    records: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row per cleaned record, summarising the player's strictly earlier reports.

    ``n_prior`` counts all earlier reports, ``n_prior_year`` those at most 365 days old, and
    ``n_same_injury`` those with the same injury. ``prior_days`` sums their days, and
    ``days_since_last`` is the number of calendar days since the latest one. A record with a null
    ``player_id`` has no history.
    """
    reports = records.select(
        "record_id",
        "player_id",
        "injury",
        "days",
        _to_epoch_micros("reported_at").alias("at"),
    )
    report_counts = reports.filter("player_id IS NOT NULL").groupBy("player_id").count()
    hot_keys = materialize(
        report_counts.filter(F.col("count") > rows_per_task).select("player_id")
    )
    n_bytes = hot_keys.agg(estimate_size_in_bytes(hot_keys)).first()[0]
    if n_bytes == 0:
        return _history_via_window(reports.distinct())
    hot_keys = broadcast_if_small(hot_keys, n_bytes)
    regular_history = _history_via_window(
        reports.join(hot_keys, "player_id", "left_anti").distinct()
    )
    hot_key_history = _history_via_running_totals(
        reports.join(hot_keys, "player_id", "left_semi").distinct()
    )
    return regular_history.unionByName(hot_key_history)


def _to_epoch_micros(name: str) -> Column:
    """Convert wall-clock time to epoch microseconds, independent of the session time zone."""
    elapsed = f"CAST({name} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(f"bigint(CAST({elapsed} AS DECIMAL(20, 6)) * 1000000)")


def _day(epoch_micros: Column) -> Column:
    return ((epoch_micros - F.pmod(epoch_micros, F.lit(_DAY))) / _DAY).cast("int")


def _history_via_window(reports: DataFrame) -> DataFrame:
    # Each record with a null player_id gets its own window partition.
    partition_cols = [F.col("player_id"), F.col("alone")]
    prior_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    older_than_year_window = prior_window.rangeBetween(
        Window.unboundedPreceding, -_YEAR - 1
    )
    n_prior = F.count("*").over(prior_window)
    return reports.withColumn(
        "alone", F.when(F.isnull("player_id"), F.col("record_id"))
    ).select(
        "record_id",
        "player_id",
        n_prior.alias("n_prior"),
        (n_prior - F.count("*").over(older_than_year_window)).alias("n_prior_year"),
        F.count("injury")
        .over(prior_window.partitionBy(*partition_cols, "injury"))
        .alias("n_same_injury"),
        F.coalesce(F.sum("days").over(prior_window), F.lit(0.0)).alias("prior_days"),
        (_day(F.col("at")) - F.max(_day(F.col("at"))).over(prior_window)).alias(
            "days_since_last"
        ),
    )


def _history_via_running_totals(reports: DataFrame) -> DataFrame:
    """Expand each report into events and compute the features from their running totals.

    A report emits a query event (``asks``) at its timestamp, an increment that sorts just after
    the query, and a decrement of the yearly count 365 days later. Totals are computed per player,
    and per player and injury.
    """
    events = reports.withColumn("day", _day(F.col("at"))).selectExpr(
        "player_id",
        "record_id",
        f"""stack(5,
            false, NULL,   at,           true,  0,  0, NULL, NULL,
            false, NULL,   at,           false, 1,  1, days, day,
            false, NULL,   at + {_YEAR}, false, 0, -1, NULL, NULL,
            true,  injury, at,           true,  0,  0, NULL, NULL,
            true,  injury, at,           false, 1,  0, NULL, NULL
        ) AS (per_injury, scope, moment, asks, n, n_year, days_out, latest_day)""",
    )
    totals = with_running_totals(
        events.filter("scope IS NOT NULL OR NOT per_injury"),
        by=["player_id", "per_injury", "scope"],
        order=[F.asc("moment"), F.desc("asks"), F.asc("record_id")],
        amounts=["n", "n_year", "days_out"],
        peaks=["latest_day"],
    )
    is_player_level = ~F.col("per_injury")
    days_since = _day(F.col("moment")) - F.col("latest_day_before")
    return (
        totals.filter("asks")
        .groupBy("record_id", "player_id")
        .agg(
            F.max(F.when(is_player_level, F.col("n_before"))).alias("n_prior"),
            F.max(F.when(is_player_level, F.col("n_year_before"))).alias(
                "n_prior_year"
            ),
            F.max(F.when(is_player_level, 0).otherwise(F.col("n_before"))).alias(
                "n_same_injury"
            ),
            F.max(F.when(is_player_level, F.col("days_out_before"))).alias(
                "prior_days"
            ),
            F.max(F.when(is_player_level, days_since)).alias("days_since_last"),
        )
    )
