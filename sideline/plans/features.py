"""Queries that prepare injury records for modelling: features, splits, preprocessing and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline import injuries
from sideline.functions.numbers import floor_to_multiple
from sideline.functions.splits import fold_of, is_holdout
from sideline.injuries import KEY_COLUMN, TARGET_COLUMN, parse_unit_columns
from sideline.jobs.training import publish_features, publish_split, side_of
from sideline.ml.drift import compute_categorical_drift
from sideline.ml.features import RISK_INDEX, FeatureEngineer, RiskIndex
from sideline.ml.store import save_model
from sideline.ml.target_codes import TargetEncoder
from sideline.ml.terms import TermTable
from sideline.operators.history import build_player_history
from sideline.runtime import new_run_folder
from sideline.sources.tables import read_table

TARGET_ENCODING_FOLDS = 5


def risk_index(spark: SparkSession, data_dir: str) -> RiskIndex:
    """Build the risk index transformer from the ``risk_factors`` table."""
    return RiskIndex(TermTable(read_table(spark, data_dir, "risk_factors")))


def composite_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's risk index: age in decades times the injury and position factors."""
    records = parse_unit_columns(read_table(spark, data_dir, "injury_records"))
    risk_df = risk_index(spark, data_dir).transform(records)
    return risk_df.select(KEY_COLUMN, *injuries.CORE_INPUTS, TARGET_COLUMN, RISK_INDEX)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all model input features for each record; none is derived from its target."""
    engineer = FeatureEngineer([*injuries.ALL_INPUTS, "match_day", RISK_INDEX])
    risk_df = risk_index(spark, data_dir).transform(
        read_table(spark, data_dir, "injury_records")
    )
    return engineer.transform(risk_df).select(KEY_COLUMN, *engineer.outputs)


def encode_labels_by_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode player, club and injury as smoothed out-of-fold means of training days out."""
    output_columns = {
        "player_id": "player_code",
        "club": "club_code",
        "injury": "injury_code",
    }
    fold = F.when(~is_holdout(KEY_COLUMN), fold_of(KEY_COLUMN, TARGET_ENCODING_FOLDS))
    records = injuries.build_training_examples(
        read_table(spark, data_dir, "injury_records"), list(output_columns)
    )
    examples = records.withColumns({"side": side_of(), "fold": fold})
    model = TargetEncoder(
        output_columns, TARGET_COLUMN, "fold", TARGET_ENCODING_FOLDS
    ).fit(examples.filter("side = 'train'"))
    save_model(spark, model, output_dir or new_run_folder(spark, "codes"))
    return model.out_of_fold(examples, "fold").select(
        KEY_COLUMN, "side", *output_columns.values()
    )


def player_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features from each player's prior injuries, as of the report time."""
    return build_player_history(
        parse_unit_columns(read_table(spark, data_dir, "injury_records"))
    )


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the train/holdout split and return each labelled record's split and risk band."""
    records = read_table(spark, data_dir, "injury_records").select(
        KEY_COLUMN, TARGET_COLUMN, *injuries.ALL_INPUTS
    )
    splits = publish_split(records, output_dir or new_run_folder(spark, "split"))
    combined_df = splits.table("train").unionByName(splits.table("holdout"))
    return combined_df.select(
        KEY_COLUMN, "side", TARGET_COLUMN, "risk_class", "risk_category"
    )


def preprocess_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return standardized numeric features and one-hot indices, fit on the training split only."""
    input_columns = injuries.BODY_INPUTS
    records = parse_unit_columns(read_table(spark, data_dir, "injury_records"))
    examples = injuries.build_training_examples(records, input_columns)
    published = publish_features(
        examples, input_columns, output_dir or new_run_folder(spark, "features")
    )
    return published.table("features").selectExpr(
        KEY_COLUMN,
        "side",
        "player_age_z AS age_z",
        "weight_z",
        "height_z",
        "player_position_slot AS position_slot",
        "injury_slot",
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift from training records to open cases and flag unseen categories."""
    age_group = floor_to_multiple(F.col("player_age"), injuries.AGE_GROUP_YEARS)
    training_df = injuries.get_labelled_records(
        read_table(spark, data_dir, "injury_records")
    )
    open_cases_df = parse_unit_columns(read_table(spark, data_dir, "open_cases"))
    return compute_categorical_drift(
        training_df.withColumn("player_age", age_group),
        open_cases_df.withColumn("player_age", age_group),
        injuries.CORE_INPUTS,
    )
