"""Job that profiles a CSV dataset in one run and writes the results to a report folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sideline.explorer import Explorer
from sideline.functions.columns import numeric_columns
from sideline.functions.names import standardize_names
from sideline.operators.cleaning import (
    get_unit_column_names,
    extract_numbers,
    standardize_columns,
)
from sideline.operators.joins import union_all
from sideline.operators.missingness import compute_null_fractions
from sideline.operators.quality import duplicate_rows, null_counts
from sideline.runtime import cached
from sideline.sources.csv_files import accepted, parse_files
from sideline.sources.csv_records import read_files
from sideline.sources.versions import Version, VersionedFolder


def explore_files(
    spark: SparkSession,
    dataset_path: str,
    report_dir: str,
    units: Sequence[str] = (),
    ids: Sequence[str] = (),
    schema: StructType | None = None,
    convert: Sequence[str] = (),
) -> Version:
    """Parse the files once and publish one table per report section.

    The sections are ``preview``, ``shape``, ``nulls`` and ``missing``, which has each column's
    null fraction per file to trace missing values to their source. ``distributions`` and
    ``correlation`` are added if any non-id column is numeric after cleaning. ``skipped`` counts
    unparseable records by file and reason.
    """
    parsed_df = standardize_columns(
        parse_files(read_files(spark, dataset_path), schema)
    )
    with cached(extract_numbers(parsed_df, standardize_names(convert))) as cached_df:
        valid_df = accepted(cached_df)
        unit_columns = (
            get_unit_column_names(valid_df.drop("_file"), units) if units else []
        )
        cleaned_df = extract_numbers(valid_df, unit_columns)
        explorer = Explorer(cleaned_df.drop("_file"), ids=ids)
        sections = {
            "preview": explorer.head(),
            "shape": duplicate_rows(explorer.df),
            "nulls": null_counts(explorer.df),
            "skipped": _count_rejected_rows(cached_df),
            "missing": compute_null_fractions(cleaned_df, ["_file"]).withColumnRenamed(
                "_file", "source_file"
            ),
        }
        if numeric_columns(explorer.df, explorer.ids):
            sections |= {
                chart: explorer.visualize(chart)
                for chart in ("distributions", "correlation")
            }
        with VersionedFolder(spark, report_dir).publish() as draft:
            draft.write_all(sections)
    return draft


def _count_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.filter("_reason IS NOT NULL")
    return rejected_df.groupBy(
        F.expr("_file AS source_file"), F.expr("_reason AS reason")
    ).count()


def flatten_report(report: Version) -> DataFrame:
    """Flatten a published report into a long-format table of ``section, item, detail, figure``."""
    shape_columns = {
        "rows": "row_count",
        "columns": "column_count",
        "duplicates": "duplicate_rows",
    }
    empty_detail = F.lit("")
    section_columns: dict[str, tuple[str, Column, str]] = {
        "shape": ("item", empty_detail, "figure"),
        "nulls": ("column_name", empty_detail, "null_count"),
        "distributions": ("column_name", F.col("bin"), "n"),
        "correlation": ("column_a", F.col("column_b"), "correlation"),
        "missing": ("column_name", F.col("source_file"), "null_fraction"),
    }
    tables = {
        section: report.table(section)
        for section in section_columns
        if section in report.parts
    }
    count_columns = [F.col(name).alias(item) for item, name in shape_columns.items()]
    tables["shape"] = tables["shape"].unpivot([], count_columns, "item", "figure")
    return union_all(
        tables[section].select(
            F.lit(section).alias("section"),
            F.col(item_column).alias("item"),
            detail_expr.cast("string").alias("detail"),
            F.col(value_column).cast("double").alias("figure"),
        )
        for section, (item_column, detail_expr, value_column) in section_columns.items()
        if section in tables
    )
