"""Automated regression: fit a model and build a report from a table, its ID columns and target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from sideline.functions.columns import (
    columns,
    quote_identifier,
    require_columns,
    text_columns,
)
from sideline.functions.missing import finite
from sideline.functions.splits import is_holdout
from sideline.ml.fitting import MAX_ITERATIONS, fit_to_convergence
from sideline.ml.models import RegressionPipelineModel
from sideline.ml.preprocessing import Preprocessor
from sideline.ml.stages import Stage
from sideline.operators.sketches import approx_distinct_counts
from sideline.runtime import (
    WIDE_TABLE_SETTINGS,
    cached,
    run_concurrently,
    session_settings,
)
from sideline.sources.tables import create_small_df

# SQL templates that convert non-numeric, non-string columns to numeric values.
_NUMERIC_CONVERSIONS = {
    BooleanType: "double({})",
    ArrayType: "array_size({})",
    MapType: "array_size(map_keys({}))",
    DateType: "unix_date({})",
    TimestampType: "unix_seconds({})",
    TimestampNTZType: "unix_date(date({}))",
}

_FREE_TEXT_DISTINCT_RATIO = 0.5


@dataclass(eq=False)
class NumericConverter(Stage):
    """Adds one numeric column per entry of ``formulas``, which maps names to SQL expressions."""

    formulas: Mapping[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: F.expr(formula) for name, formula in self.formulas.items()}
        )


class AutoModel(NamedTuple):
    """The best model, a feature selection report, and each candidate's validation error."""

    model: PipelineModel
    columns: DataFrame
    candidates: DataFrame


def default_candidates() -> dict[str, Estimator]:
    """Return a linear model for smooth effects and a tree for thresholds and interactions."""
    return {
        "ridge": LinearRegression(regParam=0.001, maxIter=MAX_ITERATIONS),
        "tree": DecisionTreeRegressor(maxDepth=6, minInstancesPerNode=10, seed=42),
    }


def fit_auto_regressor(
    train_df: DataFrame,
    target_col: str,
    id_cols: Sequence[str],
    output_col: str = "predicted",
    candidates: Mapping[str, Estimator] | None = None,
) -> AutoModel:
    """Select features, compare candidates on a validation split, and refit the best on all rows.

    The first ID column is the key for the 20% validation split. Rows without a finite target are
    excluded from training; no row is dropped because of any other value.
    """
    require_columns(train_df, [target_col, *id_cols])
    spark = train_df.sparkSession
    candidates = candidates or default_candidates()
    fields = [
        field for field in train_df.schema if field.name not in (target_col, *id_cols)
    ]
    converter = _build_numeric_converter(fields)
    labelled_df = train_df.filter(finite(target_col).isNotNull())
    with session_settings(spark, WIDE_TABLE_SETTINGS), cached(labelled_df):
        df = converter.transform(labelled_df)
        excluded = {
            target_col: "target",
            **dict.fromkeys(id_cols, "id"),
            **_find_unusable_columns(df, fields),
        }
        features = [
            _get_feature_name(field) for field in fields if field.name not in excluded
        ]
        if not features:
            # With no usable features, a constant input makes every candidate predict the mean.
            converter, features = NumericConverter({"_constant": "0D"}), ["_constant"]
            df = converter.transform(labelled_df)
        preprocessor = Preprocessor(features)
        errors = _compute_validation_errors(
            df, target_col, id_cols[0], preprocessor, candidates
        )
        best_name = min(errors, key=lambda name: errors[name] or 0.0)
        fitted_preprocessor = preprocessor.fit(df)
        features_df = _select_features_and_label(
            fitted_preprocessor.transform(df), target_col
        )
        model = fit_to_convergence(candidates[best_name], features_df)
    for field in fields:
        if _get_feature_name(field) not in fitted_preprocessor.effective_inputs:
            excluded.setdefault(field.name, "no_usable_spread")
    return AutoModel(
        PipelineModel(
            [converter, RegressionPipelineModel(fitted_preprocessor, model, output_col)]
        ),
        create_small_df(
            spark,
            [
                (name, name not in excluded, excluded.get(name))
                for name in train_df.columns
            ],
            "column_name string, used boolean, reason string",
        ),
        create_small_df(
            spark,
            [(name, error, name == best_name) for name, error in errors.items()],
            "model string, validation_mae double, winner boolean",
        ),
    )


def _build_numeric_converter(fields: Sequence[StructField]) -> NumericConverter:
    formulas = {
        _get_feature_name(field): _NUMERIC_CONVERSIONS[type(field.dataType)].format(
            quote_identifier(field.name)
        )
        for field in fields
        if type(field.dataType) in _NUMERIC_CONVERSIONS
    }
    return NumericConverter(formulas)


def _get_feature_name(field: StructField) -> str:
    return (
        f"{field.name}_as_number"
        if type(field.dataType) in _NUMERIC_CONVERSIONS
        else field.name
    )


def _find_unusable_columns(
    df: DataFrame, fields: Sequence[StructField]
) -> dict[str, str]:
    """Map each column that is unusable as a feature to the reason for excluding it."""
    supported_fields = [
        field
        for field in fields
        if isinstance(field.dataType, (NumericType, StringType, *_NUMERIC_CONVERSIONS))
    ]
    reasons = {
        field.name: "unsupported_type"
        for field in fields
        if field not in supported_fields
    }
    if supported_fields:
        text_cols = text_columns(df)
        source_by_feature = {
            _get_feature_name(field): field.name for field in supported_fields
        }
        finite_df = df.withColumns(
            {name: finite(name) for name in source_by_feature if name not in text_cols}
        )
        for counts in approx_distinct_counts(
            finite_df.select(*columns(source_by_feature))
        ).collect():
            reason = _reason(counts, is_text=counts.column_name in text_cols)
            if reason:
                reasons[source_by_feature[counts.column_name]] = reason
    return reasons


def _reason(counts: Row, is_text: bool) -> str | None:
    if counts.n_values == 0:
        return "all_missing"
    if counts.approx_distinct == 1:
        return "constant"
    if is_text and counts.approx_distinct > _FREE_TEXT_DISTINCT_RATIO * counts.n_values:
        return "free_text"
    return None


def _select_features_and_label(encoded_df: DataFrame, target_col: str) -> DataFrame:
    return encoded_df.select("features", finite(target_col).alias("label"))


def _compute_validation_errors(
    df: DataFrame,
    target_col: str,
    key_col: str,
    preprocessor: Preprocessor,
    candidates: Mapping[str, Estimator],
) -> dict[str, float | None]:
    """Return each candidate's mean absolute error, or None if there are too few rows to split."""
    is_validation = F.coalesce(is_holdout(key_col, seed="validation"), F.lit(False))
    if not df.agg(F.min(is_validation) < F.max(is_validation)).first()[0]:
        return dict.fromkeys(candidates)
    encoded_df = preprocessor.fit(df.filter(~is_validation)).transform(df)
    validation_df = _select_features_and_label(
        encoded_df.filter(is_validation), target_col
    )

    def evaluate_candidate(candidate: Estimator) -> float:
        predictions_df = fit_to_convergence(candidate, train_df).transform(
            validation_df
        )
        return predictions_df.selectExpr("avg(abs(prediction - label))").first()[0]

    with cached(
        _select_features_and_label(encoded_df.filter(~is_validation), target_col)
    ) as train_df:
        errors = run_concurrently(
            df.sparkSession,
            [
                partial(evaluate_candidate, candidate)
                for candidate in candidates.values()
            ],
        )
    return dict(zip(candidates, errors, strict=True))
