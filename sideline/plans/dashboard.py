"""Queries for the dashboard's KPIs and raw data explorer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.numbers import floor_to_multiple
from sideline.injuries import (
    AGE_GROUP_YEARS,
    KEY_COLUMN,
    TARGET_COLUMN,
    parse_unit_columns,
)
from sideline.jobs.dashboard import publish_dashboard, publish_pages
from sideline.operators import browse, kpis, sketches, trends
from sideline.runtime import new_run_folder
from sideline.sources.tables import read_table

BROWSED_COLUMNS = (
    KEY_COLUMN,
    "player_name",
    "club",
    "injured_on",
    "player_age",
    "injury",
    TARGET_COLUMN,
)
YOUNG_LONG_ABSENCE_FILTER = "days >= 29 AND player_age <= 23"


def _read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_unit_columns(read_table(spark, data_dir, "injury_records"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days lost per injury type, after parsing the free-text durations."""
    return kpis.kpi_summary(
        _read_cleaned_records(spark, data_dir), ["injury"], TARGET_COLUMN
    )


def kpi_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs by league, club and season, with subtotals and a grand total."""
    return kpis.kpi_drilldown(
        _read_cleaned_records(spark, data_dir),
        ["league", "club", "season"],
        TARGET_COLUMN,
    )


def kpi_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return injuries and days lost per league and month, with monthly change and 12-month total."""
    return trends.compute_monthly_trend(
        _read_cleaned_records(spark, data_dir), ["league"], "injured_on", TARGET_COLUMN
    )


def kpi_open_injuries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active injuries per league and day."""
    return trends.count_active_per_day(
        _read_cleaned_records(spark, data_dir), ["league"], "injured_on", TARGET_COLUMN
    )


def approx_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per league and season, with approximate percentiles and player counts."""
    return sketches.approx_kpi_summary(
        _read_cleaned_records(spark, data_dir), ["league", "season"], TARGET_COLUMN
    )


def top_players_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by days lost in each league and season."""
    return kpis.get_top_players(
        _read_cleaned_records(spark, data_dir), ["league", "season"]
    )


def risk_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of injuries across risk bands, by position and age group."""
    records_df = _read_cleaned_records(spark, data_dir).withColumn(
        "age_from", floor_to_multiple(F.col("player_age"), AGE_GROUP_YEARS)
    )
    return kpis.compute_band_distribution(
        records_df, ["player_position", "age_from"], TARGET_COLUMN
    )


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dashboard data from the raw records and return the KPIs for all sections."""
    raw_df = read_table(spark, data_dir, "injury_records")
    return publish_dashboard(
        raw_df, output_dir or new_run_folder(spark, "dashboard")
    ).table("kpis")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw records, ordered by key."""
    preview_df = browse.get_top_rows(
        read_table(spark, data_dir, "injury_records"), [F.asc(KEY_COLUMN)]
    )
    return preview_df.withColumn("place", F.col("place").cast("int"))


def browse_rows(
    spark: SparkSession,
    data_dir: str,
    where: Column | str = YOUNG_LONG_ABSENCE_FILTER,
    order: Sequence[Column] = (),
    page: int = 3,
    page_size: int = 25,
) -> DataFrame:
    """Return one page of cleaned records, sorted by default by date and then days, descending."""
    order = [
        *(order or (F.desc("injured_on"), F.desc(TARGET_COLUMN))),
        F.asc(KEY_COLUMN),
    ]
    page_df = browse.get_page(
        _read_cleaned_records(spark, data_dir), order, where, page, page_size
    )
    return page_df.select("place", *BROWSED_COLUMNS, "n_matches")


def browse_page_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the boundaries of each 50-row page, with records sorted by days descending."""
    published_pages = publish_pages(
        _read_cleaned_records(spark, data_dir).distinct(),
        order=[F.desc_nulls_last(TARGET_COLUMN), F.asc(KEY_COLUMN)],
        keys=[TARGET_COLUMN, KEY_COLUMN],
        output_dir=output_dir or new_run_folder(spark, "pages"),
    )
    return published_pages.table("index")


def search_rows(
    spark: SparkSession, data_dir: str, words: Sequence[str] = ("back", "turf")
) -> DataFrame:
    """Return the raw records that contain all of ``words``, each in any string column."""
    matches_df = browse.search(read_table(spark, data_dir, "injury_records"), words)
    return matches_df.select(
        KEY_COLUMN,
        "player_name",
        "player_position",
        "injury",
        "days",
        "matched_columns",
    )
