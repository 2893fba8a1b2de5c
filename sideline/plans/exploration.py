"""Exploratory queries for value distributions and associations between columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.injuries import (
    KEY_COLUMN,
    SCREENING_ID_COLUMNS,
    TARGET_COLUMN,
    UNIT_COLUMNS,
    parse_unit_columns,
)
from sideline.jobs.profile import RunningProfile
from sideline.operators import browse, correlation, measures, sketches
from sideline.operators import distributions as charts
from sideline.operators.association import compute_categorical_associations
from sideline.runtime import new_run_folder
from sideline.sources.filesystem import escape_glob
from sideline.sources.tables import read_table

GROUPING_COLUMNS = (
    "club",
    "league",
    "season",
    "player_position",
    "injury",
    "match_day",
    "feed",
)
HIGH_CARDINALITY_COLUMNS = ("player_id", "player_name", "club", "injury", "notes")


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of ``screenings`` based on its schema."""
    return measures.select_numeric(read_table(spark, data_dir, "screenings"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each screening measure."""
    return charts.numeric_summary(
        read_table(spark, data_dir, "screenings"), SCREENING_ID_COLUMNS
    )


def distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram for each screening measure."""
    return charts.histograms(
        read_table(spark, data_dir, "screenings"), SCREENING_ID_COLUMNS
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each screening measure, to overlay on its histogram."""
    return charts.density_curves(
        read_table(spark, data_dir, "screenings"), SCREENING_ID_COLUMNS
    )


def box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of days out for each injury type."""
    return charts.compute_box_plot_stats(
        parse_unit_columns(read_table(spark, data_dir, "injury_records")),
        ["injury"],
        TARGET_COLUMN,
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each categorical column in the injury records."""
    return charts.get_most_frequent_values(
        read_table(spark, data_dir, "injury_records"),
        ["player_name", *GROUPING_COLUMNS],
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between screening measures, using pairwise-complete rows."""
    return correlation.correlation_matrix(
        read_table(spark, data_dir, "screenings"), SCREENING_ID_COLUMNS
    )


def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations of injury measures; ranks are more robust to unit errors."""
    records = parse_unit_columns(read_table(spark, data_dir, "injury_records"))
    return correlation.rank_correlations(
        records.select(*UNIT_COLUMNS, "games_missed", "minutes_played")
    )


def target_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of variance in days out explained by each categorical column."""
    records = parse_unit_columns(read_table(spark, data_dir, "injury_records"))
    return correlation.compute_explained_variance(
        records, GROUPING_COLUMNS, TARGET_COLUMN
    )


def label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise associations between categorical columns to identify redundant ones."""
    return compute_categorical_associations(
        read_table(spark, data_dir, "injury_records"), GROUPING_COLUMNS
    )


def incremental_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cumulative numeric profile of the injury records after each yearly batch."""
    records = parse_unit_columns(read_table(spark, data_dir, "injury_records"))
    batches = records.select(*UNIT_COLUMNS, F.year("reported_at").alias("year"))
    # Partition by year so that adding a batch scans only its own partition.
    staging_dir = new_run_folder(spark, "yearly-batches")
    batches.write.partitionBy("year").parquet(staging_dir)
    staged_df = spark.read.schema(batches.schema).parquet(escape_glob(staging_dir))

    profile = RunningProfile(spark, output_dir or new_run_folder(spark, "profile"))
    calendar_years = staged_df.agg(F.collect_set("year")).first()[0]
    for year in sorted(calendar_years):
        profile.add(
            staged_df.filter(F.col("year") == year), str(year), exclude=["year"]
        )
    history = profile.history().withColumn("batch_id", F.col("batch_id").cast("int"))
    return history.withColumnRenamed("batch_id", "batch_year")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles for each screening measure in a single scan."""
    return sketches.approx_quantiles(
        read_table(spark, data_dir, "screenings"), SCREENING_ID_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each injury record column, whether ID, category or free text."""
    return sketches.approx_distinct_counts(
        read_table(spark, data_dir, "injury_records")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (frequency of at least 1%) in each high-cardinality column."""
    return sketches.approx_frequent_values(
        read_table(spark, data_dir, "injury_records"), HIGH_CARDINALITY_COLUMNS
    )


def chart_sample(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Deterministically sample up to ``size`` rows per position for an age vs. days scatter plot."""
    points = (
        parse_unit_columns(read_table(spark, data_dir, "injury_records"))
        .filter("player_age IS NOT NULL AND days IS NOT NULL")
        .select(KEY_COLUMN, "player_position", "player_age", TARGET_COLUMN)
    )
    return browse.stratified_sample(
        points.distinct(), ["player_position"], KEY_COLUMN, size
    )
