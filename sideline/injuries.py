"""Domain definitions for injury reports: units, valid ranges and schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from sideline.operators.cleaning import extract_numbers
from sideline.operators.validation import Range

KEY_COLUMN = "record_id"
TARGET_COLUMN = "days"
SCREENING_ID_COLUMNS = ("screening_id", "player_id")
AGE_GROUP_YEARS = 5

# Known only after the player returns, so never used as features (target leakage).
OUTCOME_COLUMNS = (TARGET_COLUMN, "games_missed")

# Columns entered as text with a unit, mapped to their expected unit.
EXPECTED_UNITS = {"player_age": "year", "days": "day", "weight": "kg", "height": "cm"}
UNIT_COLUMNS = tuple(EXPECTED_UNITS)
UNITS = tuple(EXPECTED_UNITS.values())

# Values outside these ranges are data entry errors or use a different unit.
DAYS_RANGE = Range("days", 0, 1000, required=True)
AGE_RANGE = Range("player_age", 14, 50, required=True)
WEIGHT_RANGE = Range("weight", 40, 130)
HEIGHT_RANGE = Range("height", 140, 220)
PLAUSIBLE_RANGES = (DAYS_RANGE, AGE_RANGE, WEIGHT_RANGE, HEIGHT_RANGE)

# Every request includes the core features; reports also include body measurements and workload.
CATEGORICAL_COLUMNS = ("player_position", "injury")
CORE_INPUTS = ("player_age", *CATEGORICAL_COLUMNS)
BODY_INPUTS = (*CORE_INPUTS, "weight", "height")
ALL_INPUTS = (*BODY_INPUTS, "minutes_played")

# The source file columns used to build the clean table.
INGEST_SCHEMA = StructType(
    [
        StructField(KEY_COLUMN, LongType()),
        *[
            StructField(name, StringType())
            for name in (*CORE_INPUTS, "days", "weight", "height", "match_day")
        ],
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("player_age", DoubleType()),
        *[StructField(name, StringType()) for name in CATEGORICAL_COLUMNS],
    ]
)


def parse_unit_columns(df: DataFrame) -> DataFrame:
    """Parse the known unit columns present in ``df`` as numbers, without a detection pass."""
    return extract_numbers(df, [name for name in UNIT_COLUMNS if name in df.columns])


def get_labelled_records(df: DataFrame) -> DataFrame:
    """Return the cleaned records with a non-null target, including duplicates."""
    return parse_unit_columns(df).filter(f"{TARGET_COLUMN} IS NOT NULL")


def build_training_examples(
    df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return distinct labelled rows with the key, parsed target and unparsed ``extra_columns``."""
    parsed_df = extract_numbers(
        df.select(KEY_COLUMN, TARGET_COLUMN, *extra_columns), [TARGET_COLUMN]
    )
    return parsed_df.filter(f"{TARGET_COLUMN} IS NOT NULL").distinct()
