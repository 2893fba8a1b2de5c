"""Predict days out, risk band, band probabilities and the risk index from raw injury records.

Effects on recovery time are multiplicative (an older player takes proportionally longer, whatever
the injury), so days are regressed on a log scale. Bands are ranges of the same target, so their
probabilities come from a second regression on the residual scale. Neither fit is iterative:
training makes a fixed number of passes over the data, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.bands import RISK_BANDS, Bands
from sideline.functions.columns import columns, numeric_columns, require_columns
from sideline.functions.missing import finite
from sideline.functions.names import standardize_names
from sideline.injuries import (
    CORE_INPUTS,
    CATEGORICAL_COLUMNS,
    OUTCOME_COLUMNS,
    TARGET_COLUMN,
    UNIT_COLUMNS,
    UNITS,
)
from sideline.ml.cleaner import Cleaner, FittedCleaner
from sideline.ml.features import RISK_INDEX, FeatureEngineer, RiskIndex
from sideline.ml.fitting import Ridge
from sideline.ml.models import (
    BAND_OUTPUT_COLUMNS,
    BandClassificationModel,
    RegressionPipelineModel,
    select_output_columns,
    add_class_labels,
)
from sideline.ml.preprocessing import Preprocessor
from sideline.ml.spread import SpreadClassifier
from sideline.ml.stages import Stage, Trainer, check_no_leakage
from sideline.operators.cleaning import extract_numbers, standardize_columns
from sideline.operators.validation import Range
from sideline.runtime import cached

PREDICTED_DAYS = "predicted_days"
# Ridge penalties are in units of rows, so regularization weakens as the data grows. A normalized
# category takes effect from a single row, while a raw spelling captures only its difference from
# the other spellings. Numeric features are penalized most: the risk index is derived from the
# categories and would otherwise absorb their effect.
_LABEL_PENALTY = 0.02
_SPELLING_PENALTY = 2.0
_NUMBER_PENALTY = 10.0


@dataclass(eq=False)
class TrainedPredictor(Stage):
    """Scores a batch or streaming DataFrame of raw records, keeping every row.

    Adds ``predicted_days``, plus ``risk_category`` and ``risk_probabilities`` if there is a
    classifier, and ``composite_risk_index`` if there is a risk index. The target and input columns
    may be missing. ``n_days_moved`` counts the training rows whose days were clipped to the
    estimator's ``days_range``.
    """

    cleaner: FittedCleaner
    risk_index: RiskIndex | None
    feature_engineer: FeatureEngineer
    regressor: RegressionPipelineModel
    classifier: SpreadClassifier | BandClassificationModel | None
    n_days_moved: int = 0

    def estimate(self, dataset: DataFrame) -> DataFrame:
        """Return cleaned records with features, predicted days and, if fitted, residual scale."""
        preprocessor = self.regressor.preprocessor
        features_df = _engineer_features(
            dataset, self.cleaner, self.risk_index, self.feature_engineer
        )
        predictions_df = self.regressor.predict(preprocessor.encode(features_df))
        if isinstance(self.classifier, SpreadClassifier):
            return self.classifier.with_scale(predictions_df, preprocessor)
        return predictions_df

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.estimate(dataset)
        output_cols = [PREDICTED_DAYS]
        if isinstance(self.classifier, SpreadClassifier):
            scored_df = self.classifier.with_bands(scored_df, F.col(PREDICTED_DAYS))
        elif self.classifier:
            scored_df = self.classifier.transform(scored_df)
        if self.classifier:
            output_cols += BAND_OUTPUT_COLUMNS
        if self.risk_index:
            output_cols.append(RISK_INDEX)
        return select_output_columns(
            scored_df, self.cleaner.complete(dataset), output_cols
        )


@dataclass(eq=False)
class InjuryPredictor(Trainer):
    """Fits cleaning, feature engineering, preprocessing and both models on the labelled rows.

    ``regressor`` and ``classifier`` accept any MLlib estimator in place of the linear defaults;
    the classifier must output probabilities, and both receive all features and rows. With
    ``bands=None`` only the regressor is fitted. If ``days_range`` is set, training days are clipped
    to it, so that an outlier such as a phone number entered as days cannot skew its injury's fit.
    """

    inputs: Sequence[str] = CORE_INPUTS
    risk_index: RiskIndex | None = None
    bands: Bands | None = RISK_BANDS
    units: Sequence[str] = UNITS
    regressor: Estimator | None = None
    classifier: Estimator | None = None
    days_range: tuple[float, float] | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        check_no_leakage(self.inputs, OUTCOME_COLUMNS)
        self.inputs = standardize_names(self.inputs)
        self.bands = self.bands and Bands.of(self.bands)
        if self.risk_index and not set(self.risk_index.inputs) <= set(self.inputs):
            raise ValueError(
                f"The risk index needs {self.risk_index.inputs} among the inputs."
            )

    def _fit(self, dataset: DataFrame) -> TrainedPredictor:
        labelled_df = select_labelled_rows(dataset, self.inputs)
        cleaner = fit_input_cleaner(labelled_df, self.inputs, self.units)
        engineer = FeatureEngineer(
            [*self.inputs, RISK_INDEX] if self.risk_index else self.inputs
        )
        features = engineer.outputs
        normalized_cols = [name for name in features if name not in CATEGORICAL_COLUMNS]
        engineered_df = _engineer_features(
            labelled_df, cleaner, self.risk_index, engineer
        )
        with cached(
            engineered_df.select(TARGET_COLUMN, *columns(features))
        ) as features_df:
            preprocessor = Preprocessor(
                features, soft_tails=True, with_unknown=normalized_cols
            ).fit(features_df)
            ridge = Ridge(
                preprocessor, preprocessor.encode(features_df).drop(*features)
            )

        train_df = ridge.rows.withColumn("n", F.lit(1.0))
        n_clipped = 0
        if self.days_range:
            valid_range = Range(TARGET_COLUMN, *self.days_range)
            days = F.col(TARGET_COLUMN)
            n_clipped = train_df.filter(~valid_range.holds(days)).count()
            train_df = train_df.withColumn(TARGET_COLUMN, valid_range.nearest(days))
        regressor = self._fit_days(
            ridge, train_df.withColumn("label", F.asinh(TARGET_COLUMN))
        )
        classifier = self._fit_bands(ridge, train_df, regressor) if self.bands else None
        return TrainedPredictor(
            cleaner, self.risk_index, engineer, regressor, classifier, n_clipped
        )

    def _fit_days(self, ridge: Ridge, train_df: DataFrame) -> RegressionPipelineModel:
        preprocessor = ridge.preprocessor
        penalties = dict.fromkeys(preprocessor.scales, _NUMBER_PENALTY)
        for name in preprocessor.n_labels:
            penalties[name] = (
                _SPELLING_PENALTY if name in CATEGORICAL_COLUMNS else _LABEL_PENALTY
            )
        if self.regressor:
            model = self.regressor.fit(preprocessor.assemble(train_df))
        else:
            model = [ridge.solve(train_df, penalties)]
        return RegressionPipelineModel(
            preprocessor, model, PREDICTED_DAYS, log_scale=True
        )

    def _fit_bands(
        self, ridge: Ridge, train_df: DataFrame, regressor: RegressionPipelineModel
    ) -> SpreadClassifier | BandClassificationModel:
        days = F.col(TARGET_COLUMN)
        if not self.classifier:
            predictions_df = regressor.predict(train_df)
            return SpreadClassifier.fit(
                ridge, predictions_df, days, F.col(PREDICTED_DAYS), self.bands
            )
        indexed_df, band_counts = add_class_labels(
            train_df.withColumn("band", self.bands.index_of(days))
        )
        model = self.classifier.fit(ridge.preprocessor.assemble(indexed_df))
        return BandClassificationModel(
            ridge.preprocessor, model, list(band_counts), self.bands
        )


def _engineer_features(
    raw_df: DataFrame,
    cleaner: FittedCleaner,
    risk_index: RiskIndex | None,
    engineer: FeatureEngineer,
) -> DataFrame:
    """Add features, then parse the numeric columns. Parsing runs last because it strips units."""
    aligned_df = cleaner.complete(raw_df)
    enriched_df = risk_index.transform(aligned_df) if risk_index else aligned_df
    return extract_numbers(engineer.transform(enriched_df), cleaner.numbers)


def select_labelled_rows(raw_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Select the parsed target and ``keep_cols`` for rows whose target is a finite number."""
    standardized_df = standardize_columns(raw_df)
    require_columns(standardized_df, [TARGET_COLUMN, *keep_cols])
    parsed_df = extract_numbers(
        standardized_df.select(TARGET_COLUMN, *columns(keep_cols)), [TARGET_COLUMN]
    )
    return parsed_df.filter(finite(TARGET_COLUMN).isNotNull())


def fit_input_cleaner(
    train_df: DataFrame, inputs: Sequence[str], units: Sequence[str] = UNITS
) -> FittedCleaner:
    """Fit a cleaner that records which inputs are numeric, scanning only unknown string columns."""
    numeric_cols = [
        name for name in inputs if name in (*UNIT_COLUMNS, *numeric_columns(train_df))
    ]
    unknown_cols = [
        name for name in inputs if name not in (*numeric_cols, *CATEGORICAL_COLUMNS)
    ]
    if unknown_cols:
        numeric_cols += (
            Cleaner(units).fit(train_df.select(*columns(unknown_cols))).numbers
        )
    dtypes = dict(train_df.dtypes)
    return FittedCleaner(
        numeric_cols,
        {name: dtypes[name] for name in inputs if name not in numeric_cols},
    )
