"""Association measures for categorical columns: Pearson's chi-squared and Cramer's V."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column
from sideline.operators.joins import join_lookup
from sideline.runtime import stored
from sideline.sources.tables import create_small_df


def compute_categorical_associations(
    df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Compute chi-squared and Cramer's V for each pair of columns, with one row per pair.

    The columns in a pair are ordered by name, and ``n`` counts the rows where both are non-null.
    Categories are matched exactly, and the statistics are null if either column has fewer than
    two. Chi-squared is computed as ``sum(count ** 2 / expected) - n``, so the contingency table
    can stay sparse regardless of cardinality.
    """
    pairs = list(combinations(sorted(column_names), 2))
    if not pairs:
        raise ValueError(f"Associations need two columns, not {list(column_names)}.")
    pair_structs = [
        F.struct(
            column(a).cast("string").alias("a"), column(b).cast("string").alias("b")
        )
        for a, b in pairs
    ]
    exploded_df = df.select(
        F.posexplode(F.array(*pair_structs)).alias("pair", "labels")
    )
    contingency_df = stored(
        exploded_df.select("pair", "labels.*")
        .dropna()
        .groupBy("pair", "a", "b")
        .count()
    )

    pairs_df = create_small_df(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, column_a string, column_b string",
    )
    joined_df = contingency_df
    for side in "ab":
        marginals_df = stored(
            contingency_df.groupBy("pair", side).agg(F.sum("count").alias(f"n_{side}"))
        )
        joined_df = join_lookup(
            joined_df, marginals_df, ["pair", side], ["a", "b"], keys=contingency_df
        )
        cardinality_df = marginals_df.groupBy("pair").agg(
            F.count("*").alias(f"labels_{side}")
        )
        pairs_df = pairs_df.join(cardinality_df, "pair", "left")
    totals_df = joined_df.groupBy("pair").agg(
        F.sum("count").alias("n"),
        F.expr("greatest(sum(count / n_a * count / n_b) - 1, 0)").alias("phi_squared"),
    )
    min_dof = F.least("labels_a", "labels_b") - 1
    statistics = {
        "chi_squared": F.col("n") * F.col("phi_squared"),
        "cramers_v": F.sqrt(F.least(F.col("phi_squared") / min_dof, F.lit(1))),
    }
    return (
        pairs_df.join(totals_df, "pair", "left")
        .fillna(0, ["n", "labels_a", "labels_b"])
        .withColumns(
            {name: F.when(min_dof > 0, value) for name, value in statistics.items()}
        )
        .select("column_a", "column_b", "n", "labels_a", "labels_b", *statistics)
    )
