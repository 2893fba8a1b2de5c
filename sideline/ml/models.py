"""Fitted models bundled with their preprocessing.

Models are fitted with MLlib. Linear models are then stored as weights, which are faster to
apply and human-readable when saved; all others are stored as MLlib models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.bands import Bands, array_argmax
from sideline.functions.columns import columns
from sideline.ml.preprocessing import FittedPreprocessor
from sideline.ml.stages import Stage
from sideline.ml.weights import PlainWeights, WeightTable, linear_scores, sized_for

BAND_OUTPUT_COLUMNS = ("risk_category", "risk_probabilities")


def select_output_columns(
    df: DataFrame, original_df: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Select the original columns and ``output_cols``, dropping intermediate columns."""
    return df.select(*columns(dict.fromkeys([*original_df.columns, *output_cols])))


def add_band_predictions(
    df: DataFrame, bands: Bands, scores: Sequence[Column]
) -> DataFrame:
    """Add the softmax of the per-band scores as ``risk_probabilities``, a map keyed by label.

    Also adds ``risk_category``: the highest-scoring band, with ties going to the lower band.
    """
    score_cols = [f"_band{index}" for index in range(len(bands))]
    # Subtract the max score to avoid overflow in exp, even for a birth year entered as age.
    exp_scores = {
        f"{name}_power": F.expr(f"exp({name} - greatest({', '.join(score_cols)}))")
        for name in score_cols
    }
    probabilities = [
        F.expr(f"{exp_col} / ({' + '.join(exp_scores)})") for exp_col in exp_scores
    ]
    map_entries = zip(map(F.lit, bands.labels), probabilities, strict=True)
    output_exprs = {
        "risk_category": bands.label_at(array_argmax(F.array(*score_cols))),
        "risk_probabilities": F.create_map(
            *[expr for entry in map_entries for expr in entry]
        ),
    }
    scored_df = df.withColumns(dict(zip(score_cols, scores, strict=True)))
    return (
        scored_df.withColumns(exp_scores)
        .withColumns(output_exprs)
        .drop(*score_cols, *exp_scores)
    )


@dataclass(eq=False)
class RegressionPipelineModel(Stage):
    """Applies preprocessing and a regression model, adding the column named by ``output``.

    ``model`` is an MLlib model or the weights of a single-output linear model. ``log_scale`` means
    it was fitted to the target's inverse hyperbolic sine (a log-like transform defined at zero),
    so its predictions are transformed back to the original scale.
    """

    preprocessor: FittedPreprocessor
    model: Transformer | PlainWeights | WeightTable
    output: str
    log_scale: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if isinstance(self.model, LinearRegressionModel):
            self.model = [
                [self.model.intercept, *self.model.coefficients.toArray().tolist()]
            ]
        if not isinstance(self.model, Transformer):
            self.model = sized_for(self.preprocessor, self.model)

    def predict(self, encoded_df: DataFrame, into: str | None = None) -> DataFrame:
        """Add the prediction to rows that the preprocessor has already encoded."""
        if isinstance(self.model, Transformer):
            features_df = self.preprocessor.assemble(encoded_df)
            df = self.model.transform(features_df)
            prediction = F.col("prediction")
        else:
            df, (prediction,) = linear_scores(encoded_df, self.preprocessor, self.model)
        output_col = into or self.output
        predictions_df = df.withColumn(
            output_col, F.sinh(prediction) if self.log_scale else prediction
        )
        return (
            predictions_df
            if df is encoded_df
            else select_output_columns(predictions_df, encoded_df, [output_col])
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return select_output_columns(
            self.predict(self.preprocessor.encode(dataset)), dataset, [self.output]
        )


@dataclass(eq=False)
class BandClassificationModel(Stage):
    """Applies preprocessing and a classifier, adding ``risk_category`` and ``risk_probabilities``.

    The classes are the bands at the indexes in ``present``; all other bands get probability 0.
    ``model`` is an MLlib model or the weights of a linear model with one output per class.
    """

    preprocessor: FittedPreprocessor
    model: Transformer | PlainWeights | WeightTable
    present: Sequence[int]
    bands: Bands

    def __post_init__(self) -> None:
        super().__post_init__()
        self.bands = Bands.of(self.bands)
        if isinstance(self.model, LogisticRegressionModel):
            self.model = self._logistic_weights()
        if not isinstance(self.model, Transformer):
            self.model = sized_for(self.preprocessor, self.model)

    def _logistic_weights(self) -> PlainWeights:
        zeros = [0.0] * (1 + self.preprocessor.n_features)
        if len(self.present) == 1:
            return [zeros]
        intercepts = self.model.interceptVector.toArray()
        coefficients = self.model.coefficientMatrix.toArray()
        weights = [
            [intercept, *row]
            for intercept, row in zip(
                intercepts.tolist(), coefficients.tolist(), strict=True
            )
        ]
        # A binomial model uses its first class as the reference, with weights fixed at zero.
        return [zeros] * (len(self.present) - len(weights)) + weights

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self.preprocessor.encode(dataset)
        if isinstance(self.model, Transformer):
            df = self.model.transform(self.preprocessor.assemble(df))
            df = df.withColumn("probability", vector_to_array("probability"))
            scores = [
                F.expr(f"coalesce(ln(probability[{i}]), double('-inf'))")
                for i in range(len(self.present))
            ]
        else:
            df, scores = linear_scores(df, self.preprocessor, self.model)
        scores_by_band = dict(zip(self.present, scores, strict=True))
        all_scores = [
            scores_by_band.get(band, F.lit(float("-inf")))
            for band in range(len(self.bands))
        ]
        return select_output_columns(
            add_band_predictions(df, self.bands, all_scores),
            dataset,
            BAND_OUTPUT_COLUMNS,
        )


def add_class_labels(counts_df: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Add ``label``, a zero-based class index over the distinct values of ``band``.

    Also returns each band's total row count (the sum of ``n``), in label order.
    """
    band_counts = dict(sorted(counts_df.groupBy("band").sum("n").collect()))
    label = F.array_position(F.lit(list(band_counts)), F.col("band")) - 1
    return counts_df.withColumn("label", label.cast("double")), band_counts
