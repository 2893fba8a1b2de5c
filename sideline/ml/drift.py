"""Feature drift detection between training data and scoring data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.operators.reshape import unpivot_sections


def compute_categorical_drift(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (PSI) and each category's contribution.

    Every distinct value, including null, is a category, so bin numeric features first. Counts are
    smoothed by adding 0.5, which keeps the terms finite for categories seen in only one dataset.
    """
    unpivoted_dfs = [
        unpivot_sections(df, features).withColumn("is_open", F.lit(is_open))
        for df, is_open in ((train_df, False), (scoring_df, True))
    ]
    counts_df = (
        unpivoted_dfs[0]
        .unionByName(unpivoted_dfs[1])
        .groupBy(F.col("section").alias("feature"), "label")
        .agg(
            F.count_if(~F.col("is_open")).alias("n_train"),
            F.count_if("is_open").alias("n_open"),
        )
    )
    smoothed_train = F.col("n_train") + 0.5
    smoothed_scoring = F.col("n_open") + 0.5
    log_ratio = F.log(smoothed_scoring / smoothed_train)

    def mean_log_ratio(weight: Column) -> Column:
        return F.sum(weight * log_ratio) / F.sum(weight)

    # One row per feature, so the broadcast size is bounded by the number of features.
    totals_df = counts_df.groupBy("feature").agg(
        F.sum(smoothed_train).alias("all_training"),
        F.sum(smoothed_scoring).alias("all_open"),
        (mean_log_ratio(smoothed_scoring) - mean_log_ratio(smoothed_train)).alias(
            "feature_psi"
        ),
    )
    train_ratio = smoothed_train / F.col("all_training")
    scoring_ratio = smoothed_scoring / F.col("all_open")
    return counts_df.join(F.broadcast(totals_df), "feature").select(
        *counts_df.columns,
        (F.col("n_train") == 0).alias("unseen"),
        ((scoring_ratio - train_ratio) * F.log(scoring_ratio / train_ratio)).alias(
            "psi_term"
        ),
        "feature_psi",
    )
