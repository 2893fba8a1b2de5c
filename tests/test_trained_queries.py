"""Check model training queries against NumPy reference solutions or by holdout accuracy."""

import numpy as np
import pytest

from sideline import RISK_BANDS
from sideline.plans import features
from sideline.plans.cleaning_sql import CONVERTED_QUANTITIES
from sideline.plans.files_sql import CLEAN_DELIVERED_RECORDS
from sideline.plans.shared_sql import (
    SPLIT_EXPR,
    CLEANED_WITH_DAYS,
    band,
    with_predictions,
)

LABELS = list(RISK_BANDS.labels)
PROBABILITY_COLUMNS = [f"p_{label.lower()}" for label in LABELS]


def key_hash_sql(key):
    return f"('0x' || left(md5('42:' || {key}), 8))::BIGINT"


@pytest.fixture(scope="module")
def examples(duck):
    return duck.sql(
        f"""SELECT DISTINCT record_id, {SPLIT_EXPR} AS side, {key_hash_sql("player_id")} % 5 AS fold, season,
            player_age, player_position, injury, days, {band("days")} AS band,
            predicted_days AS stored_days, risk_category AS stored_band
        FROM {with_predictions(CLEANED_WITH_DAYS)} ORDER BY record_id"""
    ).df()


@pytest.fixture(scope="module")
def train(examples):
    return examples[examples.side == "train"]


@pytest.fixture(scope="module")
def holdout(examples):
    return examples[examples.side == "holdout"].reset_index(drop=True)


def align_with_holdout(result_df, holdout):
    result_pdf = result_df.toPandas().sort_values("record_id", ignore_index=True)
    assert result_pdf.record_id.tolist() == holdout.record_id.tolist()
    return result_pdf


def mae(predicted, actual):
    return np.abs(np.asarray(predicted) - np.asarray(actual)).mean()


def build_design_matrix(pdf, train_pdf):
    """Return a matrix with an intercept, standardized age and one-hot encoded categories."""
    mean_age = train_pdf.player_age.mean()
    scaled_age = (
        pdf.player_age.fillna(mean_age) - mean_age
    ) / train_pdf.player_age.fillna(mean_age).std()
    indicators = [
        pdf[column] == category
        for column in ("player_position", "injury")
        for category in train_pdf[column].dropna().unique()
    ]
    return np.column_stack([np.ones(len(pdf)), scaled_age, *indicators])


def ridge_predictions(train_pdf, test_pdf, reg_param):
    x = build_design_matrix(train_pdf, train_pdf)
    penalty_matrix = np.diag([0] + [reg_param] * (x.shape[1] - 1))
    return build_design_matrix(test_pdf, train_pdf) @ np.linalg.solve(
        x.T @ x / len(x) + penalty_matrix, x.T @ train_pdf.days / len(x)
    )


def assert_predictions_track_injuries(predictions_pdf, prediction_col, examples):
    injury_stats = examples.groupby("injury").agg(
        n=("days", "size"),
        mean=("days", "mean"),
        usual=("band", lambda bands: bands.mode()[0]),
    )
    matched_pdf = predictions_pdf.join(
        injury_stats[injury_stats.n >= 30], on="injury", how="inner"
    )
    assert (
        np.isfinite(predictions_pdf[prediction_col]).all()
        and matched_pdf[prediction_col].corr(matched_pdf["mean"]) >= 0.9
    )
    return matched_pdf


def test_engineered_features_preserve_row_count_and_normalize_injury_names(
    spark, data_dir, duck
):
    n_rows, n_spellings = duck.sql(
        "SELECT count(*), count(DISTINCT injury) FROM injury_records"
    ).fetchall()[0]
    result_pdf = features.engineer_features(spark, data_dir).toPandas()
    assert (
        len(result_pdf) == n_rows and result_pdf.injury_name.nunique() < n_spellings / 2
    )
    expected_pdf = duck.sql(CONVERTED_QUANTITIES).df()
    for column in ("weight_kg", "height_cm"):
        np.testing.assert_allclose(
            np.sort(result_pdf[column]), np.sort(expected_pdf[column])
        )
    assert not {"days", "games_missed"} & set(result_pdf.columns)
