"""Data quality reports for data providers on raw values that cleaning would lose or misparse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns, explode_column_stats
from sideline.functions.labels import plain_label
from sideline.functions.numbers import first_number, is_unparseable, extract_unit
from sideline.functions.weighted import weighted_mean
from sideline.operators.joins import join_null_safe
from sideline.operators.reshape import unpivot_labels


def find_unparseable_values(
    raw_df: DataFrame, column_names: Sequence[str], key: str
) -> DataFrame:
    """Return each raw value that cleaning turns into null, with its frequency and lowest key."""
    unpivoted_df = raw_df.unpivot(
        [column(key)], columns(column_names), "column_name", "raw_text"
    )
    n_rows = raw_df.agg(F.count("*")).scalar()
    return (
        unpivoted_df.filter(is_unparseable(F.col("raw_text")))
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("n"), F.min(column(key)).alias("_first"))
        .select(
            "column_name",
            "raw_text",
            "n",
            (F.col("n") / n_rows).alias("row_fraction"),
            F.col("_first").alias(f"first_{key}"),
        )
    )


def profile_units(raw_df: DataFrame, expected_units: Mapping[str, str]) -> DataFrame:
    """Return the count, minimum, mean and maximum of the values for each column and unit.

    Cleaning strips units without converting them, so values whose unit is not ``expected`` are
    treated as if they were in the column's expected unit.
    """
    # Manually entered values repeat, so aggregate first and parse each distinct value once.
    counts_df = (
        unpivot_labels(raw_df, list(expected_units))
        .groupBy("column_name", "label")
        .count()
    )
    unit_map = F.map_from_arrays(
        F.lit(list(expected_units)), F.lit(list(expected_units.values()))
    )
    unit = F.col("unit")
    return (
        counts_df.withColumns(
            {"value": first_number("label"), "unit": extract_unit("label")}
        )
        .withColumn(
            "expected", (unit == "") | unit.startswith(unit_map[F.col("column_name")])
        )
        .groupBy("column_name", "unit", "expected")
        .agg(
            F.expr("sum(count) FILTER (WHERE value IS NOT NULL)").alias("n"),
            F.min("value").alias("min_value"),
            weighted_mean("value", "count").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
        .filter("n > 0")
    )


def find_spelling_variants(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Pair each spelling variant with the most frequent spelling, ``usual_label``, and count both.

    Labels are variants if they differ only in case, whitespace or a trailing bracketed remark.
    """
    counts_df = (
        unpivot_labels(df, column_names)
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("n"))
    )
    normalized_df = counts_df.withColumn("plain", plain_label("label"))
    canonical_df = normalized_df.groupBy("column_name", "plain").agg(
        F.min_by("label", F.struct(-F.col("n"), "label")).alias("usual_label"),
        F.max("n").alias("n_usual"),
    )
    joined_df = join_null_safe(normalized_df, canonical_df, ["column_name", "plain"])
    return joined_df.filter("label <> usual_label").drop("plain")


def compute_monthly_quality(
    raw_df: DataFrame, column_names: Sequence[str], source_col: str, time_col: str
) -> DataFrame:
    """Count null and unparseable values per source, month and column.

    Also reports the monthly missing rate and the source's overall missing rate for each column.
    """
    agg_exprs = {
        name: (
            F.count("*"),
            F.count_if(column(name).isNull()),
            F.count_if(is_unparseable(column(name))),
        )
        for name in column_names
    }
    month = F.trunc(column(time_col).cast("date"), "month").alias("month_start")
    monthly_df = raw_df.groupBy(column(source_col), month).agg(
        explode_column_stats(agg_exprs, "n", "n_null", "n_unreadable")
    )
    n_missing = F.col("n_null") + F.col("n_unreadable")
    source_window = Window.partitionBy(column(source_col), "column_name")
    return monthly_df.withColumns(
        {
            "missing_fraction": n_missing / F.col("n"),
            f"{source_col}_fraction": F.sum(n_missing).over(source_window)
            / F.sum("n").over(source_window),
        }
    )
