"""Permutation importance: the increase in model error when one feature is permuted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns
from sideline.injuries import TARGET_COLUMN
from sideline.ml.evaluation import mean_absolute_error
from sideline.runtime import cached
from sideline.sources.tables import create_small_df

ROWS_PER_RING = 1_000


def add_permuted_columns(
    df: DataFrame, col_names: Sequence[str], key_col: str, seed: int = 42
) -> DataFrame:
    """Add a ``donor`` struct with the given columns from another random row, using each row once.

    Rows are hashed by their unique key into buckets of bounded size, and values are shifted
    cyclically by one row within each bucket. This gives a deterministic permutation at the cost
    of a single, evenly distributed shuffle.
    """
    key_hash = F.xxhash64(F.lit(seed), column(key_col))
    n_buckets = df.count() // ROWS_PER_RING + 1
    bucketed_df = df.withColumn("_ring", F.pmod(key_hash, F.lit(n_buckets)))
    window = Window.partitionBy("_ring").orderBy(key_hash, column(key_col))
    values = F.struct(*columns(col_names))
    permuted_values = F.coalesce(
        F.lead(values).over(window), F.first(values).over(window)
    )
    # An explicit partition count prevents AQE coalescing; downstream scoring needs the parallelism.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        bucketed_df.repartition(n_partitions, "_ring")
        .withColumn("donor", permuted_values)
        .drop("_ring")
    )


def permutation_importance(
    model: Transformer,
    holdout_df: DataFrame,
    features: Sequence[str],
    key_col: str,
    seed: int = 42,
) -> DataFrame:
    """Rank features by the increase in mean absolute error, scoring all permutations in one pass."""
    variants = [None, *features]
    permuted_feature = F.col("_shuffled")
    feature_exprs = {
        name: F.when(permuted_feature == name, F.col("donor")[name]).otherwise(
            column(name)
        )
        for name in features
    }
    with cached(holdout_df.select(*columns([key_col, TARGET_COLUMN, *features]))) as df:
        exploded_df = add_permuted_columns(df, features, key_col, seed).withColumn(
            "_shuffled", F.explode(F.lit(variants))
        )
        scored_df = model.transform(exploded_df.withColumns(feature_exprs))
        errors = dict(
            scored_df.groupBy(permuted_feature).agg(mean_absolute_error()).collect()
        )
    if not errors:
        raise ValueError("There are no holdout rows to measure the features on.")
    baseline_mae = errors[None]
    ranked_features = sorted(
        features, key=lambda name: (baseline_mae - errors[name], name)
    )
    return create_small_df(
        holdout_df.sparkSession,
        [
            (name, baseline_mae, errors[name] - baseline_mae, rank)
            for rank, name in enumerate(ranked_features, 1)
        ],
        "feature string, base_mae double, mae_increase double, place int",
    )
