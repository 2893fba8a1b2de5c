"""Dashboard KPIs over cleaned records. Rows are grouped by exact value, including null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.bands import RISK_BANDS, Bands
from sideline.functions.columns import column, columns
from sideline.operators.joins import join_null_safe
from sideline.operators.ordering import top_k_per_group
from sideline.operators.quantiles import quantile, rank_value_counts, value_counts
from sideline.operators.reshape import group_by_sections_with_total
from sideline.sources.tables import create_single_row_df


def kpi_summary(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute row counts and the total, mean, exact median, min and max of a column per group."""
    total = F.sum(F.col("value") * F.col("rows"))
    n_known = F.sum("known")
    return (
        rank_value_counts(value_counts(df, by, value_col), by)
        .groupBy(*columns(by))
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("n_records"),
            F.coalesce(n_known, F.lit(0)).alias("n_known"),
            total.alias(f"total_{value_col}"),
            F.try_divide(total, n_known).alias(f"mean_{value_col}"),
            quantile(0.5).alias(f"median_{value_col}"),
            F.min("value").alias(f"min_{value_col}"),
            F.max("value").alias(f"max_{value_col}"),
        )
    )


def kpi_drilldown(
    df: DataFrame, levels: Sequence[str], value_col: str, player_col: str = "player_id"
) -> DataFrame:
    """Roll up the row count, distinct players, total and exact median along ``levels``.

    ``depth`` is the number of levels a row is grouped by, which distinguishes subtotals from null
    labels. Subtotals are aggregated from the deepest level's counts instead of the input rows.
    """
    group_cols = columns(levels)
    keys = ["depth", *levels]
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    counts = (
        value_counts(df, levels, value_col)
        .groupingSets(
            [[*group_cols[:n], "value"] for n in range(len(levels) + 1)],
            *group_cols,
            "value",
        )
        .agg(depth, F.sum("rows").alias("rows"))
    )
    # A zero-count row guarantees a grand total for empty input without affecting other results.
    placeholder_df = create_single_row_df(df.sparkSession).selectExpr(
        "0 AS depth", "0L AS rows"
    )
    counts = counts.unionByName(placeholder_df, allowMissingColumns=True)
    metrics = (
        rank_value_counts(counts, keys)
        .groupBy(*columns(keys))
        .agg(
            F.sum("rows").alias("n_records"),
            F.sum(F.col("value") * F.col("rows")).alias(f"total_{value_col}"),
            quantile(0.5).alias(f"median_{value_col}"),
        )
    )
    player_counts = (
        df.select(*group_cols, column(player_col))
        .distinct()
        .rollup(*group_cols)
        .agg(depth, F.count_distinct(column(player_col)).alias("n_players"))
    )
    joined = join_null_safe(metrics, player_counts, keys, "left").fillna(
        0, ["n_players"]
    )
    return joined.select(
        *columns(
            [
                *keys,
                "n_records",
                "n_players",
                f"total_{value_col}",
                f"median_{value_col}",
            ]
        )
    )


def compute_section_kpis(records: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Compute record and player counts, days lost and mean age, overall and per section label."""
    return group_by_sections_with_total(
        records, sections, keep=["player_id", "days", "player_age"]
    ).agg(
        F.count("row").alias("n_records"),
        F.count_distinct("player_id").alias("n_players"),
        F.count("days").alias("n_known"),
        F.sum("days").alias("total_days"),
        F.avg("days").alias("mean_days"),
        F.avg("player_age").alias("mean_age"),
    )


def get_top_players(records: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Return each group's top ``k`` players by days lost, with names from their latest records."""
    player_totals = (
        records.filter("player_id IS NOT NULL AND days IS NOT NULL")
        .groupBy(*columns(by), "player_id")
        .agg(
            F.max_by("player_name", "record_id").alias("player_name"),
            F.count("*").alias("n_records"),
            F.sum("days").alias("total_days"),
        )
    )
    return top_k_per_group(
        player_totals, by, [F.desc("total_days"), F.asc("player_id")], k
    ).select(
        *columns(by), "place", "player_id", "player_name", "n_records", "total_days"
    )


def compute_band_distribution(
    df: DataFrame, by: Sequence[str], value_col: str, bands: Bands = RISK_BANDS
) -> DataFrame:
    """Compute each group's count and fraction of non-null values by band, including empty bands."""
    band_counts = F.array(
        *[F.count_if(F.col("_band") == index) for index in range(len(bands))]
    )
    return (
        df.filter(column(value_col).isNotNull())
        .withColumn("_band", bands.index_of(column(value_col)))
        .groupBy(*columns(by))
        .agg(F.count("*").alias("_rows"), F.posexplode(band_counts).alias("_band", "n"))
        .select(
            *columns(by),
            bands.label_at(F.col("_band")).alias("risk_category"),
            "n",
            F.try_divide("n", "_rows").alias("fraction"),
        )
    )
