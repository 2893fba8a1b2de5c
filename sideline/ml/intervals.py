"""Prediction intervals for days out, using split conformal prediction (Lei et al., 2018)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.splits import is_holdout
from sideline.injuries import CORE_INPUTS, KEY_COLUMN, TARGET_COLUMN
from sideline.ml.models import select_output_columns
from sideline.ml.predictor import (
    PREDICTED_DAYS,
    InjuryPredictor,
    TrainedPredictor,
    select_labelled_rows,
)
from sideline.ml.spread import SCALE
from sideline.ml.stages import Stage, Trainer
from sideline.operators.quantiles import quantile, rank_value_counts, value_counts
from sideline.runtime import cached

INTERVAL_COLUMNS = ("low_days", "high_days")


@dataclass(eq=False)
class DaysIntervalModel(Stage):
    """Adds the interval bounds ``low_days`` and ``high_days``.

    In asinh space, the bounds are the prediction plus or minus ``reach`` times the residual scale.
    """

    predictor: TrainedPredictor
    reach: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centre = F.asinh(PREDICTED_DAYS)
        half_width = F.col(SCALE) * self.reach
        bounds = [
            F.greatest(F.sinh(bound), F.lit(0.0))
            for bound in (centre - half_width, centre + half_width)
        ]
        bound_exprs = dict(zip(INTERVAL_COLUMNS, bounds, strict=True))
        intervals_df = self.predictor.estimate(dataset).withColumns(bound_exprs)
        return select_output_columns(
            intervals_df, self.predictor.cleaner.complete(dataset), INTERVAL_COLUMNS
        )


@dataclass(eq=False)
class DaysIntervalEstimator(Trainer):
    """Fits intervals that contain the actual days for a ``coverage`` fraction of new records.

    The records are split by ``key``: 80% fit the days and residual scale models, and the rest
    calibrate the interval width. If there are too few records to split, all are used for both.
    """

    coverage: float = 0.8
    inputs: Sequence[str] = CORE_INPUTS
    key: str = KEY_COLUMN

    def _fit(self, dataset: DataFrame) -> DaysIntervalModel:
        if not 0 < self.coverage < 1:
            raise ValueError(
                f"The coverage must lie between 0 and 1, not {self.coverage}."
            )
        is_calibration = F.coalesce(
            is_holdout(self.key, seed="calibration"), F.lit(False)
        )
        with cached(
            select_labelled_rows(dataset, [self.key, *self.inputs])
        ) as labelled_df:
            n_rows, n_calibration = labelled_df.agg(
                F.count("*"), F.count_if(is_calibration)
            ).first()
            train_df, calibration_df = labelled_df.filter(
                ~is_calibration
            ), labelled_df.filter(is_calibration)
            if n_calibration in (0, n_rows):
                train_df, calibration_df, n_calibration = (
                    labelled_df,
                    labelled_df,
                    n_rows,
                )
            predictor = InjuryPredictor(self.inputs).fit(train_df)
            scaled_error = F.abs(
                F.asinh(TARGET_COLUMN) - F.asinh(PREDICTED_DAYS)
            ) / F.col(SCALE)
            errors_df = predictor.estimate(calibration_df).select(
                scaled_error.alias("error")
            )
            quantile_level = min(
                self.coverage * (n_calibration + 1) / n_calibration, 1.0
            )
            error_quantile = (
                rank_value_counts(value_counts(errors_df, [], "error"), [])
                .agg(quantile(quantile_level))
                .first()[0]
            )
        return DaysIntervalModel(predictor, error_quantile)


def compute_interval_metrics(intervals_df: DataFrame) -> DataFrame:
    """Compute the empirical coverage (bounds inclusive) and the mean interval width."""
    return intervals_df.agg(
        F.count("*").alias("n_holdout"),
        F.avg(
            F.col(TARGET_COLUMN).between(*map(F.col, INTERVAL_COLUMNS)).cast("int")
        ).alias("coverage"),
        F.avg(F.col("high_days") - F.col("low_days")).alias("mean_width"),
    )
