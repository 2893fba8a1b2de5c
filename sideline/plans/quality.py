"""Data quality queries for missing values, duplicates and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.injuries import (
    KEY_COLUMN,
    SCREENING_ID_COLUMNS,
    UNIT_COLUMNS,
    parse_unit_columns,
)
from sideline.operators import cleaning_audit, missingness, profile, quality
from sideline.operators.joins import union_with_table_name
from sideline.sources.tables import read_table

RAW_TABLES = ("injury_records", "screenings", "score_requests", "open_cases")
GENERIC_TABLES = ("lineitem", "orders", "events")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of ``injury_records``."""
    return quality.table_shape(read_table(spark, data_dir, "injury_records"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of ``screenings``."""
    return quality.null_counts(read_table(spark, data_dir, "screenings"))


def duplicate_rows(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Return the shape and the number of exact duplicate rows for each raw table."""
    return union_with_table_name(
        {
            name: quality.duplicate_rows(read_table(spark, data_dir, name))
            for name in tables
        }
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the injury records' shape, duplicates, and null counts before and after cleaning."""
    return quality.quality_report(
        read_table(spark, data_dir, "injury_records"), UNIT_COLUMNS
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with different IDs but the same player, date, injury and days after cleaning."""
    records = (
        parse_unit_columns(read_table(spark, data_dir, "injury_records"))
        .filter("player_id IS NOT NULL AND injured_on IS NOT NULL")
        .withColumn("injury", F.lower(F.trim("injury")))
    )
    return quality.find_duplicate_groups(
        records, ["player_id", "injured_on", "injury", "days"], KEY_COLUMN, "feed"
    )


def quality_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable values by feed and month to locate data quality regressions."""
    records = read_table(spark, data_dir, "injury_records")
    return cleaning_audit.compute_monthly_quality(
        records, UNIT_COLUMNS, "feed", "reported_at"
    )


def missing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a boolean flag per cleaned record and column, true where the value is missing."""
    return missingness.build_missing_matrix(
        parse_unit_columns(read_table(spark, data_dir, "injury_records")), [KEY_COLUMN]
    )


def missing_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing values in ``screenings`` across 50 ``screening_id`` range buckets."""
    return missingness.missing_overview(
        read_table(spark, data_dir, "screenings"), "screening_id"
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of ``screenings`` for each combination of missing columns."""
    return missingness.missing_patterns(read_table(spark, data_dir, "screenings"))


def missing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise missingness correlations between the columns of ``screenings``."""
    return missingness.missing_correlation(read_table(spark, data_dir, "screenings"))


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the columns of ``screenings`` that need attention before modelling."""
    return profile.profile_alerts(
        read_table(spark, data_dir, "screenings"), SCREENING_ID_COLUMNS
    )


def profile_any_table(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = GENERIC_TABLES
) -> DataFrame:
    """Profile every column of the given tables without assuming a particular schema."""
    return union_with_table_name(
        {
            name: profile.profile_table(read_table(spark, data_dir, name))
            for name in tables
        }
    )
