"""Connected components, both distributed in Spark and task-local in NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.operators.joins import join_lookup, estimate_size_in_bytes
from sideline.runtime import stored

EDGE_SCHEMA = "left bigint, right bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (``left``, ``right``) to one star graph per component, rooted at its minimum id.

    The result has one row per non-root member, with the root in ``left`` and the member in
    ``right``. Each iteration moves edges from their endpoints to those endpoints' smallest
    neighbours (Liu and Tarjan, 2019), which halves long chains. Adjacency lists are never
    collected in one place.
    """
    while True:
        ordered = edges.selectExpr(
            "least(left, right) AS left", "greatest(left, right) AS right"
        )
        edges = stored(ordered.filter("left < right").distinct())
        adjacency = edges.selectExpr(
            "stack(2, left, right, right, left) AS (node, neighbour)"
        )
        # In a star graph, only leaves have a smaller neighbour, and they have degree 1.
        unconverged = stored(
            adjacency.groupBy("node")
            .agg(F.min("neighbour").alias("parent"), F.count("*").alias("degree"))
            .filter("parent < node AND degree > 1")
            .drop("degree")
        )
        n_bytes = unconverged.agg(estimate_size_in_bytes(unconverged)).first()[0]
        if not n_bytes:
            return edges
        for join_key, other_col in (("left", "right"), ("right", "left")):
            parents = unconverged.toDF(join_key, f"{join_key}_parent")
            edges = join_lookup(
                edges, parents, [join_key], [other_col], "left", n_bytes
            )
        edges = edges.selectExpr(
            "coalesce(left_parent, left) AS left",
            "if(right_parent < left, right_parent, right) AS right",
        )


def add_component_ids(df: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id`` from ``connected_components`` output. Isolated nodes use their own id."""
    members = components.select(
        F.col("right").alias(id_col), F.col("left").alias("component_id")
    )
    joined = join_lookup(df, members, [id_col], df.columns, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", id_col))


def build_spanning_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(ids[left], ids[right])`` to a forest with the same components."""
    roots = np.arange(len(ids))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    non_root = roots != np.arange(len(ids))
    return ids[roots[non_root]], ids[non_root]
