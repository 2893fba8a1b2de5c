"""Measures: a table's numeric columns as doubles, excluding missing and infinite values."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns, numeric_columns
from sideline.functions.missing import finite
from sideline.operators.reshape import stack_columns
from sideline.sources.tables import create_single_row_df


def select_numeric(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Select the integer, float and decimal columns based on the schema, without casting them."""
    return df.select(*columns(numeric_columns(df, exclude)))


def select_finite_measures(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Select the numeric columns as finite or null doubles. Use ``exclude`` to skip id columns."""
    names = numeric_columns(df, exclude)
    if not names:
        raise ValueError(
            f"No numeric column to measure among {df.columns}; clean the table first."
        )
    return df.select(*[finite(name).alias(name) for name in names])


def to_long_format(measures: DataFrame) -> DataFrame:
    """Unpivot to one ``(column_name, value)`` row per non-null value."""
    return _unpivot_measures(measures).filter("value IS NOT NULL")


def _unpivot_measures(measures: DataFrame) -> DataFrame:
    return stack_columns(
        measures,
        {name: column(name) for name in measures.columns},
        "column_name",
        "value",
    )


def moments(measures: DataFrame) -> DataFrame:
    """Compute each column's count, null count, mean, sum of squared deviations, min and max."""
    # Add one null per column, excluded from the counts, so empty input still gives it a row.
    placeholder_df = create_single_row_df(measures.sparkSession).select(
        F.explode(F.lit(measures.columns)), F.lit(None).cast("double")
    )
    return (
        _unpivot_measures(measures)
        .union(placeholder_df)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n"),
            F.expr("count(*) - count(value) - 1").alias("null_count"),
            F.avg("value").alias("mean_value"),
            F.expr("var_pop(value) * count(value)").alias("squared_deviations"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def merge_moments(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the :func:`moments` of two datasets without rescanning either one.

    Uses the pairwise update of Chan, Golub and LeVeque, which is numerically stable for large
    values.
    """
    n = F.col("n").cast("double")
    mean = F.col("mean_value")
    ss_between = (F.max(mean) - F.min(mean)) ** 2 * F.try_divide(
        F.min(n) * F.max(n), F.sum(n)
    )
    return (
        left.unionByName(right)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            F.sum("null_count").alias("null_count"),
            F.try_divide(F.sum(n * mean), F.sum(n)).alias("mean_value"),
            (F.sum("squared_deviations") + ss_between).alias("squared_deviations"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def with_std_dev(summary: DataFrame) -> DataFrame:
    """Replace ``squared_deviations`` from :func:`moments` with the sample ``std_dev``."""
    variance = F.when(F.col("min_value") == F.col("max_value"), 0.0).otherwise(
        F.try_divide("squared_deviations", F.col("n") - 1)
    )
    std_dev = F.when(F.col("n") > 1, F.sqrt(variance))
    return summary.withColumn("squared_deviations", std_dev).withColumnRenamed(
        "squared_deviations", "std_dev"
    )
