"""Cross-validation and backtesting for models that predict injury duration in days."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sideline.functions.columns import column
from sideline.functions.splits import fold_of
from sideline.injuries import CORE_INPUTS, OUTCOME_COLUMNS, TARGET_COLUMN
from sideline.ml.evaluation import mean_absolute_error
from sideline.ml.linear import aggregate_days_stats, fit_ridge_models
from sideline.ml.predictor import fit_input_cleaner, select_labelled_rows
from sideline.ml.stages import check_no_leakage
from sideline.runtime import cached, materialize, run_concurrently
from sideline.sources.tables import create_small_df

PENALTIES = (0.0001, 0.001, 0.01, 0.1)


class TuningResult(NamedTuple):
    """The RMSE per penalty and fold, the best penalty, and the model refitted on all rows."""

    scores: DataFrame
    penalty: float
    model: PipelineModel


def tune_penalty(
    df: DataFrame,
    inputs: Sequence[str] = CORE_INPUTS,
    penalties: Sequence[float] = PENALTIES,
    group_col: str = "player_id",
    n_folds: int = 5,
) -> TuningResult:
    """Tune the ridge penalty with k-fold cross-validation, grouped by ``group_col``.

    Preprocessing is refitted for every fold. The input is aggregated once into per-fold sufficient
    statistics, which are reused for all fitting and evaluation. Ties go to the larger penalty.
    """
    check_no_leakage(inputs, OUTCOME_COLUMNS)
    spark = df.sparkSession
    labelled_df = select_labelled_rows(df, [group_col, *inputs]).filter(
        column(group_col).isNotNull()
    )
    cleaner = fit_input_cleaner(labelled_df, inputs)
    folds_df = cleaner.transform(labelled_df).withColumn(
        "fold", fold_of(group_col, n_folds)
    )
    cells = materialize(aggregate_days_stats(folds_df, ["fold", *inputs]))
    fold_sizes = dict(cells.groupBy("fold").sum("n").collect())

    # A single fold leaves no training data, so evaluation is skipped and all penalties tie.
    test_folds = list(fold_sizes) if len(fold_sizes) > 1 else []
    tasks = [
        partial(_evaluate_fold, cells, fold, inputs, penalties) for fold in test_folds
    ]
    rmse = {
        (penalty, fold): error
        for fold, errors in zip(test_folds, run_concurrently(spark, tasks), strict=True)
        for penalty, error in zip(penalties, errors, strict=True)
    }
    total_rmse = {
        penalty: sum(rmse[penalty, fold] for fold in test_folds)
        for penalty in penalties
    }
    best_penalty = min(sorted(penalties, reverse=True), key=total_rmse.get)
    rows = [
        (penalty, fold, n_rows, rmse.get((penalty, fold)), penalty == best_penalty)
        for penalty in penalties
        for fold, n_rows in sorted(fold_sizes.items())
    ]
    scores_df = create_small_df(
        spark,
        rows,
        "penalty double, fold int, n_test bigint, rmse double, best boolean",
    )
    return TuningResult(
        scores_df,
        best_penalty,
        PipelineModel([cleaner, *fit_ridge_models(cells, inputs, [best_penalty])]),
    )


def _evaluate_fold(
    cells: DataFrame, fold: int, inputs: Sequence[str], penalties: Sequence[float]
) -> list[float]:
    """Fit one model per penalty on the other folds and return their RMSEs on the held-out fold."""
    models = fit_ridge_models(cells.filter(F.col("fold") != fold), inputs, penalties)
    test_df = models[0].preprocessor.encode(cells.filter(F.col("fold") == fold))
    rmse_exprs = []
    for index, model in enumerate(models):
        test_df = model.predict(test_df, into=f"_guess{index}")
        rmse_exprs.append(
            F.expr(f"sqrt(sum(scatter + n * pow(label - _guess{index}, 2)) / sum(n))")
        )
    return list(test_df.agg(*rmse_exprs).first())


def backtest(
    trainer: Estimator,
    examples_df: DataFrame,
    period: str = "season",
    max_periods: int = 1_000,
) -> DataFrame:
    """Run an expanding-window backtest, reporting the MAE for each period after the first.

    ``examples_df`` must have a numeric target column. The baseline predicts the mean target of all
    earlier periods. One model is fitted per period, so ``ValueError`` is raised if there are more
    than ``max_periods``.
    """
    spark = examples_df.sparkSession
    with cached(examples_df.filter(column(period).isNotNull())) as rows:
        period_stats = _collect_period_stats(rows, period, max_periods)
        tasks = [
            partial(
                _evaluate_period,
                trainer,
                rows,
                period,
                period_stats[index],
                period_stats[:index],
            )
            for index in range(1, len(period_stats))
        ]
        results = run_concurrently(spark, tasks)
    period_type = examples_df.schema[period].dataType.simpleString()
    schema = f"period {period_type}, n_train bigint, n_test bigint, baseline_mae double, mae double"
    return create_small_df(spark, results, schema).withColumnRenamed("period", period)


def _collect_period_stats(rows: DataFrame, period: str, max_periods: int) -> list[Row]:
    """Collect each period's ``name``, row count ``n`` and target sum ``total``, sorted by name."""
    stats_df = rows.groupBy(column(period).alias("name")).agg(
        F.count("*").alias("n"), F.sum(TARGET_COLUMN).alias("total")
    )
    period_stats = stats_df.orderBy("name").limit(max_periods + 1).collect()
    if len(period_stats) > max_periods:
        raise ValueError(
            f"{period!r} has over {max_periods} values, and each would need a model."
        )
    return period_stats


def _evaluate_period(
    trainer: Estimator,
    rows: DataFrame,
    period: str,
    current: Row,
    earlier: Sequence[Row],
) -> tuple:
    model = trainer.fit(rows.filter(column(period) < current.name))
    n_train = sum(stats.n for stats in earlier)
    baseline = F.lit(sum(stats.total for stats in earlier) / n_train)
    predictions_df = model.transform(rows.filter(column(period) == current.name))
    errors = predictions_df.agg(
        mean_absolute_error(baseline), mean_absolute_error()
    ).first()
    return current.name, n_train, current.n, *errors
