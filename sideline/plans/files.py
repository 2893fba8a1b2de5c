"""Queries over the source CSV files archived in the ``dataset_files`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sideline.explorer import Explorer
from sideline.injuries import (
    INGEST_SCHEMA,
    KEY_COLUMN,
    UNIT_COLUMNS,
    UNITS,
    parse_unit_columns,
)
from sideline.jobs import explore, ingest
from sideline.runtime import new_run_folder, spread
from sideline.sources.csv_checks import check_files, header_fields
from sideline.sources.csv_files import accepted, open_csv, parse_files
from sideline.sources.csv_records import read_files
from sideline.sources.deliveries import extract_file_id, unpack_deliveries
from sideline.sources.tables import read_table
from sideline.sources.versions import publish_table

RAW_CSV_SCHEMA = (
    "record_id bigint, season string, club string, player_age string, player_position string, "
    "injury string, days string, games_missed int, weight string, height string, "
    "`played_(min.)` double, notes string"
)
REQUIRED_COLUMNS = {"injuries": ("days", "player_age")}
EXPORTED_COLUMNS = (
    KEY_COLUMN,
    "club",
    "injured_on",
    "player_age",
    "injury",
    "days",
    "notes",
)


def unpack_dataset(
    spark: SparkSession, data_dir: str, dataset: str | None = "injuries"
) -> str:
    """Extract a dataset's archived files (all if ``None``) to a new folder and return its path."""
    folder = f"{new_run_folder(spark, 'deliveries')}/files as delivered"
    return unpack_deliveries(
        read_table(spark, data_dir, "dataset_files"), dataset, folder
    )


def replace_path_with_file_id(
    records: DataFrame, path_column: str = "source_file"
) -> DataFrame:
    """Replace the unpacked file's path with a leading column holding its archive ``file_id``."""
    return records.select(extract_file_id(path_column).alias("file_id"), "*").drop(
        path_column
    )


def load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all well-formed injury records with an explicit schema, preserving their raw text."""
    files = read_files(spark, unpack_dataset(spark, data_dir))
    records = accepted(parse_files(files, StructType.fromDDL(RAW_CSV_SCHEMA)))
    return replace_path_with_file_id(records, "_file").withColumnRenamed(
        "played_(min.)", "played_min"
    )


def open_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DataFrame that ``Explorer`` loads from the injury files with default options."""
    return Explorer(unpack_dataset(spark, data_dir), spark=spark).df


def load_csv_as_written(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all records using each file's own header and publish a report of rejected records."""
    parsed_csv = open_csv(spark, unpack_dataset(spark, data_dir, None))
    publish_table(
        parsed_csv.set_aside(),
        output_dir or new_run_folder(spark, "opened"),
        "set_aside",
    )
    records = parsed_csv.cells().selectExpr(
        "file", "reason IS NOT NULL AS set_aside", "cells"
    )
    return replace_path_with_file_id(records, "file")


def infer_csv_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each dataset's schema from all of its records and store it for reuse."""
    archive = read_table(spark, data_dir, "dataset_files")
    schemas = ingest.store_schemas(
        spread(archive), output_dir or new_run_folder(spark, "schemas")
    )
    return schemas.table("columns").drop("position")


def validate_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a per-file validation report so issues can be raised with senders before loading."""
    archive = read_table(spark, data_dir, "dataset_files")
    report = check_files(archive, REQUIRED_COLUMNS)
    return publish_table(
        report, output_dir or new_run_folder(spark, "file-checks"), "report"
    )


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized name of each header field in each file, flagging name collisions."""
    return header_fields(read_table(spark, data_dir, "dataset_files"))


def load_and_clean_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    units: Sequence[str] = UNITS,
) -> DataFrame:
    """Ingest the injury files into a cleaned table, quarantining anything that fails to load."""
    output_dir = output_dir or new_run_folder(spark, "clean")
    ingested = ingest.ingest_injuries(
        spark, unpack_dataset(spark, data_dir), output_dir, units
    )
    return replace_path_with_file_id(ingested.table("records"))


def explore_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all metrics from the exploration report on the injury files, by section."""
    report = explore.explore_files(
        spark,
        unpack_dataset(spark, data_dir),
        output_dir or new_run_folder(spark, "exploration"),
        ids=[KEY_COLUMN],
        schema=INGEST_SCHEMA,
        convert=UNIT_COLUMNS,
    )
    detail = F.when(
        F.col("section") == "missing", extract_file_id("detail").cast("string")
    )
    return explore.flatten_report(report).withColumn(
        "detail", detail.otherwise(F.col("detail"))
    )


def export_clean_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned records to CSV and read them back."""
    records = parse_unit_columns(read_table(spark, data_dir, "injury_records")).select(
        *EXPORTED_COLUMNS
    )
    exported = ingest.export_csv(
        spread(records), output_dir or new_run_folder(spark, "export")
    )
    return ingest.read_export(spark, exported.root)
