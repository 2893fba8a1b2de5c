"""Queries that clean, validate and revise manually entered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline import injuries
from sideline.functions.units import (
    IN_DAYS,
    IN_KILOGRAMS,
    height_in_centimetres,
    quantity,
)
from sideline.injuries import (
    KEY_COLUMN,
    TARGET_COLUMN,
    UNIT_COLUMNS,
    UNITS,
    parse_unit_columns,
)
from sideline.jobs.ingest import screen_records
from sideline.jobs.revisions import MergeOnReadTable
from sideline.ml.cleaner import Cleaner, FittedCleaner
from sideline.ml.store import load_model, save_model
from sideline.operators import cleaning, cleaning_audit
from sideline.operators.joins import union_with_table_name
from sideline.runtime import new_run_folder
from sideline.sources.tables import read_table

UNITS_BY_TABLE = {"injury_records": UNITS, "dose_log": ("mg", "kg")}
REVISABLE_COLUMNS = (KEY_COLUMN, *injuries.CORE_INPUTS, TARGET_COLUMN)


def detect_unit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect string columns holding numbers with units in the injury records and dose log.

    The result includes the counts behind each decision.
    """
    return union_with_table_name(
        {
            table_name: cleaning.detect_unit_columns(
                read_table(spark, data_dir, table_name), units
            )
            for table_name, units in UNITS_BY_TABLE.items()
        }
    )


def extract_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numbers from the free-text amount, body mass and course of each dose."""
    free_text_cols = ["amount", "body_mass", "course"]
    doses_df = read_table(spark, data_dir, "dose_log").select(
        "dose_id", *free_text_cols, "lab_value"
    )
    return cleaning.extract_numbers(doses_df, free_text_cols)


def extract_numeric_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each dose using its decimal separator, flagging rows where default parsing differs."""
    doses_df = read_table(spark, data_dir, "dose_log")
    parsed_df = cleaning.extract_localized_numbers(
        doses_df, ["amount", "body_mass"], "decimal_mark"
    )
    return parsed_df.select("dose_id", "amount", "body_mass", "misread")


def coerce_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's measures with ``Unknown``, ``none`` and NaN coerced to null."""
    records_df = parse_unit_columns(read_table(spark, data_dir, "injury_records"))
    return records_df.select(KEY_COLUMN, *UNIT_COLUMNS, "minutes_played", "scan_grade")


def coerce_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable strings that cleaning coerces to null, with their counts."""
    return cleaning_audit.find_unparseable_values(
        read_table(spark, data_dir, "injury_records"), UNIT_COLUMNS, KEY_COLUMN
    )


def unit_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units observed in each converted column, flagging unexpected ones."""
    return cleaning_audit.profile_units(
        read_table(spark, data_dir, "injury_records"), injuries.EXPECTED_UNITS
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's duration, weight and height to days, kilograms and centimetres."""
    return read_table(spark, data_dir, "injury_records").select(
        KEY_COLUMN,
        quantity(F.col("days"), IN_DAYS).alias("days"),
        quantity(F.col("weight"), IN_KILOGRAMS).alias("weight_kg"),
        height_in_centimetres(F.col("height")).alias("height_cm"),
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one injury or position into several KPI groups."""
    records_df = read_table(spark, data_dir, "injury_records")
    return cleaning_audit.find_spelling_variants(
        records_df, injuries.CATEGORICAL_COLUMNS
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unit columns in the injury records from their values and extract the numbers.

    The output schema does not depend on detection: the four measures are always doubles, and any
    other detected column remains a string.
    """
    records_df = cleaning.standardize_columns(
        read_table(spark, data_dir, "injury_records")
    )
    detected_cols = cleaning.get_unit_column_names(records_df, UNITS)
    return parse_unit_columns(
        cleaning.extract_number_texts(
            records_df, set(detected_cols) - set(UNIT_COLUMNS)
        )
    )


def clean_with_frozen_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the open cases with a persisted cleaner fitted on the injury records.

    As in :func:`clean_table`, the detected columns affect the values but never the schema.
    """
    model_dir = output_dir or new_run_folder(spark, "cleaner")
    fitted_cleaner = Cleaner(UNITS, exclude=[TARGET_COLUMN]).fit(
        read_table(spark, data_dir, "injury_records")
    )
    measure_cols = [name for name in UNIT_COLUMNS if name != TARGET_COLUMN]
    string_cols = [name for name in fitted_cleaner.numbers if name not in measure_cols]
    save_model(
        spark,
        FittedCleaner(measure_cols, dict.fromkeys(string_cols, "string"), string_cols),
        model_dir,
    )
    cases_df = load_model(spark, model_dir).transform(
        read_table(spark, data_dir, "open_cases")
    )
    return cases_df.select("case_id", *injuries.ALL_INPUTS, "notes")


def validate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every out-of-range or missing value that caused a record to be quarantined."""
    records_df = read_table(spark, data_dir, "injury_records")
    validation_output = screen_records(
        records_df,
        injuries.PLAUSIBLE_RANGES,
        output_dir or new_run_folder(spark, "screened"),
    )
    return validation_output.table("quarantine").select(
        KEY_COLUMN, F.inline("problems")
    )


def get_or_create_revised_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> MergeOnReadTable:
    """Return the target table for revisions, creating it from the cleaned records if needed."""
    table = MergeOnReadTable(spark, output_dir or new_run_folder(spark, "revised"))
    table.create(
        parse_unit_columns(read_table(spark, data_dir, "injury_records")).select(
            *REVISABLE_COLUMNS
        )
    )
    return table


def merge_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updated, new and withdrawn records into the stored clean table and return it."""
    table = get_or_create_revised_table(spark, data_dir, output_dir)
    table.merge(parse_unit_columns(read_table(spark, data_dir, "injury_revisions")))
    return table.read()
