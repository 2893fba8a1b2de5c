"""Smoothed target encoding for high-cardinality categorical columns (Micci-Barreca, 2001)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column
from sideline.ml.models import select_output_columns
from sideline.ml.stages import Stage, Trainer, check_no_leakage
from sideline.ml.terms import TermTable, make_term
from sideline.operators.joins import estimate_size_in_bytes
from sideline.operators.reshape import unpivot_sections
from sideline.runtime import stored


def _add_join_keys(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Write a null-safe join key for each categorical column to its output column."""
    join_keys = {
        output_col: F.coalesce(
            F.concat(F.lit(":"), column(input_col).cast("string")), F.lit("")
        )
        for input_col, output_col in outputs.items()
    }
    return df.withColumns(join_keys)


@dataclass(eq=False)
class TargetEncoderModel(Stage):
    """Adds a target-encoded column for each entry in ``outputs``. No target column is required.

    ``codes`` and ``means`` hold one out-of-fold value per fold, followed by one computed from all
    training rows. Unseen categories fall back to the global mean, or to null if there were no
    training rows to compute it from.
    """

    outputs: Mapping[str, str]
    codes: TermTable
    means: list[float | None]

    def out_of_fold(self, dataset: DataFrame, fold_col: str | None) -> DataFrame:
        """Apply out-of-fold encodings, using the full training set for rows with no fold."""
        fold_index = F.coalesce(
            column(fold_col) if fold_col else F.lit(None), F.lit(len(self.means) - 1)
        )
        lookup_cols = {
            output_col: f"_codes{i}"
            for i, output_col in enumerate(self.outputs.values())
        }
        global_means = F.lit(self.means).cast("array<double>")
        encodings = {
            name: F.coalesce(f"{lookup_col}.codes", global_means)[fold_index]
            for name, lookup_col in lookup_cols.items()
        }
        encoded_df = self.codes.look_up(
            _add_join_keys(dataset, self.outputs), lookup_cols
        ).withColumns(encodings)
        return select_output_columns(encoded_df, dataset, list(encodings))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.out_of_fold(dataset, None)


@dataclass(eq=False)
class TargetEncoder(Trainer):
    """Estimator for the mean ``target`` per category, smoothed towards the global mean.

    ``prior_rows`` is the weight of the global mean, in rows. ``outputs`` maps each categorical
    column to its output column. ``fold`` names a column of fold indices below ``n_folds``; training
    rows are encoded out of fold to prevent target leakage. A single aggregation covers all columns
    and folds.
    """

    outputs: Mapping[str, str]
    target: str
    fold: str
    n_folds: int
    prior_rows: float = 10.0

    def _fit(self, dataset: DataFrame) -> TargetEncoderModel:
        check_no_leakage(self.outputs, [self.target])
        df = dataset.withColumns(
            {"_target": column(self.target), "_fold": column(self.fold)}
        )
        output_cols = list(self.outputs.values())
        unpivoted_df = unpivot_sections(
            _add_join_keys(df, self.outputs), output_cols, ["_target", "_fold"]
        )
        fold_indices = range(self.n_folds + 1)
        oof_targets = [
            F.when(F.col("_fold") != fold, F.col("_target")) for fold in fold_indices
        ]
        totals_df = stored(
            unpivoted_df.groupBy("section", "label").agg(
                F.array(*map(F.count, oof_targets)).alias("n"),
                F.array(
                    *[F.coalesce(F.sum(target), F.lit(0.0)) for target in oof_targets]
                ).alias("total"),
            )
        )
        mean_exprs = [
            f"try_divide(sum(total[{fold}]), sum(n[{fold}]))" for fold in fold_indices
        ]
        global_means = list(
            totals_df.filter(F.col("section") == output_cols[0])
            .selectExpr(*mean_exprs)
            .first()
        )
        encodings = [
            (F.col("total")[fold] + F.lit(mean) * self.prior_rows)
            / (F.col("n")[fold] + self.prior_rows)
            for fold, mean in enumerate(global_means)
        ]
        term = make_term(F.col("section"), F.col("label")).alias("term")
        lookup_df = totals_df.select(term, F.array(*encodings).alias("codes"))
        n_bytes = lookup_df.agg(
            estimate_size_in_bytes(lookup_df) + F.count("*") * 8 * len(encodings)
        ).first()[0]
        return TargetEncoderModel(
            self.outputs, TermTable(lookup_df, n_bytes), global_means
        )
