"""Tests for column name standardization, number parsing and unit column detection."""

from datetime import date
from math import nan

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from sideline import Cleaner, clean
from sideline.functions.names import standard_name, standardize_name_expr
from sideline.functions.numbers import first_number, localized_number
from sideline.operators.cleaning import get_unit_column_names
from sideline.plans.cleaning import clean_table, clean_with_frozen_columns
from sideline.sources.tables import read_table
from tests.support import assert_rows


def test_cleaner_parses_unit_columns_without_fitting(table):
    raw_df = table(
        "Age string, Duration string",
        ("20 years", "10 days"),
        ("25", "5 days"),
        ("30 years", "Unknown"),
    )
    cleaned_df = Cleaner(["year", "day"]).transform(raw_df)
    assert cleaned_df.dtypes == [("age", "double"), ("duration", "double")]
    assert_rows(cleaned_df, [(20.0, 10.0), (25.0, 5.0), (30.0, None)])


def test_clean_preserves_name_punctuation_and_all_missing_columns(table):
    raw_df = table(
        "`Dose per kg. (Units)` string, Empty double",
        ("100mg", nan),
        ("200kg", nan),
        ("none", nan),
    )
    cleaned_df = clean(raw_df, ["mg", "kg"])
    assert cleaned_df.columns == ["dose_per_kg._(units)", "empty"]
    assert_rows(cleaned_df, [(100.0, None), (200.0, None), (None, None)])


def test_clean_rejects_colliding_column_names(table):
    with pytest.raises(ValueError, match="collide"):
        clean(table("`Player Age` string, player_age string"))


def test_name_standardization_matches_in_python_and_spark(table):
    expected = {
        " División": "división",
        "PLAYED \t(MIN.)\n": "played_(min.)",
        "a\xa0b": "a\xa0b",
        "": "",
    }
    assert {raw: standard_name(raw) for raw in expected} == expected
    assert all(standard_name(name) == name for name in expected.values())
    df = table("raw string", *zip(expected)).select(
        "raw", standardize_name_expr(F.col("raw"))
    )
    assert_rows(df, expected.items())


def test_first_number_extracts_from_any_position(table):
    expected = {
        "72.5kg": 72.5,
        "-3 days": -3.0,
        ".5 kg": 0.5,
        "3-5 days": 3.0,
        "1,200 mg": 1.0,
        "1e3": 1.0,
        "x" * 50_000 + "7": 7.0,
        "１２": None,
        "": None,
        None: None,
    }
    assert_rows(
        table("text string", *zip(expected)).select("text", first_number("text")),
        expected.items(),
    )


def test_localized_number_uses_per_row_decimal_mark(table):
    df = table(
        "text string, mark string",
        ("1,200 mg", "."),
        ("1.250,5 mg", ","),
        ("7,5", None),
    )
    assert_rows(
        df.select(localized_number("text", F.col("mark"))),
        [(1200.0,), (1250.5,), (75.0,)],
    )


def test_clean_supports_decimal_comma(table):
    raw_df = table("Amount string", ("1.250,5 mg",))
    assert_rows(clean(raw_df, ["mg"], decimal_mark=","), [(1250.5,)])


def test_cleaning_query_schemas_do_not_depend_on_data(spark, tiny_data_dir, tmp_path):
    overrides = {"height": F.lit(None).cast("string"), "notes": F.lit("about 05 days")}
    for name in ("injury_records", "open_cases"):
        df = read_table(spark, tiny_data_dir, name).withColumns(overrides)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (clean_table, clean_with_frozen_columns):
        result_df = query(spark, str(tmp_path)).select("height", "notes")
        assert result_df.dtypes == [("height", "double"), ("notes", "string")]
        assert_rows(result_df.distinct(), [(None, "05")])


def test_detects_only_columns_with_unit_values(table):
    raw_df = table(
        "half string, weekday string, injury string, lot string, remark string, share string",
        ("3 DAYS", "Saturday", "Grade 2 sprain", "001", "rest 2 days", "5 (%)"),
        ("?", "Sunday", "Knock", "002", "fine", "7"),
        (None, "Monday", "Knock", "003", "fine", "9"),
    )
    assert get_unit_column_names(raw_df, ["day", "(%)"]) == ["half", "share"]


def test_units_must_be_a_list_of_words(table):
    with pytest.raises(ValueError, match="list of non-empty words"):
        clean(table("a string"), "day")


def test_clean_is_idempotent_and_passes_through_other_types(table):
    passthrough_values = (" Keep ", date(2024, 2, 29), [1], 3)
    raw_df = table(
        "Days string, Club string, On date, Tags array<int>, N int",
        ("2 days", *passthrough_values),
        ("2 days", *passthrough_values),
    )
    cleaned_df = clean(raw_df, ["day"])
    assert_rows(cleaned_df, [(2.0, *passthrough_values)] * 2)
    assert_rows(clean(cleaned_df, ["day"]), cleaned_df.collect())
    assert clean(raw_df.select("N"), ["day"]).dtypes == [("n", "int")]


def test_reloaded_pipeline_converts_fitted_columns_regardless_of_batch(table, tmp_path):
    train_df = table(
        "Age string, Weight string, Height string, Notes string, Days string",
        ("20 years", "70kg", "180 cm", "fine", "3 days"),
    )
    cleaner = Cleaner(["year", "kg", "cm", "day"], exclude=["Days"])
    Pipeline(stages=[cleaner]).fit(train_df).save(str(tmp_path / "model"))
    batch_df = table(
        "age int, WEIGHT string, notes string", (31, "82", "Review in 5 days")
    )
    cleaned_df = PipelineModel.load(str(tmp_path / "model")).transform(batch_df)
    assert cleaned_df.dtypes == [
        ("age", "double"),
        ("weight", "double"),
        ("notes", "string"),
        ("height", "double"),
    ]
    assert_rows(cleaned_df, [(31.0, 82.0, "Review in 5 days", None)])
