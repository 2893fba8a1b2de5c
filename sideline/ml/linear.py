"""Linear models with explicit objective functions, so other tools can reproduce the results.

Rows with identical inputs are aggregated into one weighted row before fitting. This leaves all
statistics and the optimum unchanged, and the table is scanned only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.bands import RISK_BANDS, Bands
from sideline.functions.columns import columns
from sideline.injuries import CORE_INPUTS, OUTCOME_COLUMNS, TARGET_COLUMN
from sideline.ml.cleaner import FittedCleaner
from sideline.ml.fitting import MAX_ITERATIONS, Ridge, fit_to_convergence
from sideline.ml.models import (
    BandClassificationModel,
    RegressionPipelineModel,
    add_class_labels,
)
from sideline.ml.predictor import (
    PREDICTED_DAYS,
    fit_input_cleaner,
    select_labelled_rows,
)
from sideline.ml.preprocessing import Preprocessor
from sideline.ml.stages import Stage, Trainer, check_no_leakage
from sideline.ml.weights import WeightTable
from sideline.runtime import materialize


def aggregate_days_stats(cleaned_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's row count ``n``, mean days and sum of squared deviations ``scatter``."""
    return cleaned_df.groupBy(*columns(group_cols)).agg(
        F.count("*").alias("n"),
        F.avg(TARGET_COLUMN).alias("label"),
        (F.var_pop(TARGET_COLUMN) * F.count("*")).alias("scatter"),
    )


def fit_ridge_models(
    stats_df: DataFrame, inputs: Sequence[str], penalties: Sequence[float]
) -> list[RegressionPipelineModel]:
    """Fit a preprocessor and one ridge model per penalty on :func:`aggregate_days_stats` output."""
    preprocessor = Preprocessor(inputs, weight="n").fit(stats_df)
    ridge = Ridge(preprocessor, preprocessor.encode(stats_df))
    scaled_penalties = [
        dict.fromkeys(inputs, penalty * preprocessor.n_rows) for penalty in penalties
    ]
    solutions = [ridge.solve(ridge.rows, penalty) for penalty in scaled_penalties]
    return [
        RegressionPipelineModel(preprocessor, [weights], PREDICTED_DAYS)
        for weights in solutions
    ]


@dataclass(eq=False)
class DaysRidgeRegression(Trainer):
    """Fits cleaning, preprocessing and a ridge model of days as one pipeline on the same rows.

    Minimizes the mean squared error plus ``penalty`` times the sum of squared feature weights.
    """

    inputs: Sequence[str] = CORE_INPUTS
    penalty: float = 0.001

    def __post_init__(self) -> None:
        super().__post_init__()
        check_no_leakage(self.inputs, OUTCOME_COLUMNS)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        labelled_df = select_labelled_rows(dataset, self.inputs)
        cleaner = fit_input_cleaner(labelled_df, self.inputs)
        stats_df = materialize(
            aggregate_days_stats(cleaner.transform(labelled_df), self.inputs)
        )
        return PipelineModel(
            [cleaner, *fit_ridge_models(stats_df, self.inputs, [self.penalty])]
        )


@dataclass(eq=False)
class BandLogisticModel(Stage):
    """Adds ``risk_category`` and ``risk_probabilities`` to raw records."""

    cleaner: FittedCleaner
    classifier: BandClassificationModel
    iterations: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.classifier.transform(self.cleaner.transform(dataset))

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return one ``weight`` per ``term`` and ``risk_category``.

        Weights of numeric features are per standard deviation.
        """
        classifier = self.classifier
        preprocessor = self.classifier.preprocessor
        weight_table = classifier.model
        if not isinstance(weight_table, WeightTable):
            weight_table = WeightTable.of(spark, preprocessor, weight_table)
        labels = F.lit([classifier.bands.labels[band] for band in classifier.present])
        band_weights = F.explode(F.map_from_arrays(labels, "weights")).alias(
            "risk_category", "weight"
        )
        return weight_table.by_term(preprocessor).select("term", band_weights)


@dataclass(eq=False)
class BandLogisticRegression(Trainer):
    """Fits a multinomial logistic regression of the risk band to convergence.

    Minimizes the mean log loss plus ``penalty`` times the sum of squared feature weights. Raises
    ``NotConvergedError`` if the optimizer has not converged after ``max_iterations``.
    """

    inputs: Sequence[str] = CORE_INPUTS
    penalty: float = 0.005
    bands: Bands = RISK_BANDS
    tolerance: float = 1e-9
    max_iterations: int = MAX_ITERATIONS

    def __post_init__(self) -> None:
        super().__post_init__()
        check_no_leakage(self.inputs, OUTCOME_COLUMNS)
        self.bands = Bands.of(self.bands)

    def _fit(self, dataset: DataFrame) -> BandLogisticModel:
        labelled_df = select_labelled_rows(dataset, self.inputs)
        cleaner = fit_input_cleaner(labelled_df, self.inputs)
        band = self.bands.index_of(F.col(TARGET_COLUMN)).alias("band")
        counts_df = materialize(
            cleaner.transform(labelled_df)
            .groupBy(*columns(self.inputs), band)
            .agg(F.count("*").alias("n"))
        )
        preprocessor = Preprocessor(self.inputs, weight="n").fit(counts_df)
        indexed_df, band_counts = add_class_labels(counts_df)
        # MLlib's penalty is half the sum of squares times regParam.
        estimator = LogisticRegression(
            family="multinomial",
            regParam=2 * self.penalty,
            standardization=False,
            tol=self.tolerance,
            maxIter=self.max_iterations,
            weightCol="n",
        )
        features_df = materialize(
            preprocessor.transform(indexed_df).select("features", "label", "n")
        )
        model = fit_to_convergence(estimator, features_df)
        classifier = BandClassificationModel(
            preprocessor, model, list(band_counts), self.bands
        )
        return BandLogisticModel(cleaner, classifier, model.summary.totalIterations)
