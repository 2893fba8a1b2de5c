"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Spark builds and traverses the top of the tree. Each group starts as one node; a node too large
for a task is split around centres sampled from its points, and node pairs are pruned or accepted
in full based on their covering radii. For each remaining leaf pair, a task traverses two local
trees.

No match is missed, so the cost depends on the data: clustered vectors are pruned early, while
uniformly distributed high-dimensional vectors take time quadratic in the group size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column
from sideline.llm.arrays import combine_hashes, to_list_array
from sideline.llm.components import (
    connected_components,
    build_spanning_edges,
    add_component_ids,
)
from sideline.llm.cover_tree import (
    CHORD_TOLERANCE,
    CoverTree,
    chord_distance,
    close_pairs,
    assign_level_centres,
)
from sideline.llm.vectors import to_matrix, is_valid_vector, normalize_rows
from sideline.operators.joins import join_lookup, join_salted, union_all
from sideline.operators.ordering import top_k_per_group
from sideline.runtime import materialize, stored

MAX_CHILDREN = 64
MAX_LEVELS = 8
# Every split shrinks a node, so only indistinguishable rows reach this depth.
MAX_SPLITS = 64
# A node's points are assigned to its children in shards of about this many times ``leaf_rows``.
_LEAVES_PER_SHARD = 4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    leaf_rows: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their cosine similarity is at least ``threshold`` and they have the same
    ``group_col``. ``component_id`` is the smallest id in the connected component, and that row is
    kept. A row has no links if its id or group is null, or its vector is null, zero or contains a
    null or non-finite element. Distinct rows must have distinct ids; duplicate rows link to each
    other. Shorter vectors are zero-padded, and other columns are ignored.
    """
    if not -1 <= threshold <= 1 or leaf_rows < 1:
        raise ValueError("threshold must be a cosine and leaf_rows positive.")
    df = vectors.select(
        column(id_col).cast("bigint").alias("vec_id"),
        column(vector_col).alias("vector"),
        (column(group_col) if group_col else F.lit(0)).cast("string").alias("group"),
    )
    is_valid = is_valid_vector(F.col("vector")) & F.expr(
        "vec_id IS NOT NULL AND group IS NOT NULL"
    )
    digest = F.md5(F.concat("group", F.col("vector").cast("string")))
    df = stored(df.withColumn("digest", F.when(is_valid, digest)))
    # Collapse exact duplicates into one point with a copy count.
    points = stored(
        df.filter("digest IS NOT NULL")
        .groupBy("digest", "group", "vector")
        .agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
    )
    matches = stored(_link_similar_points(points, threshold, leaf_rows))
    components = connected_components(
        matches.selectExpr("root AS left", "point AS right")
    )
    degrees = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    with_degrees = points.select("digest", "point", "copies").join(
        degrees, "point", "left"
    )
    duplicates = stored(
        add_component_ids(
            with_degrees.filter("copies > 1 OR n_links > 0"), components, "point"
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    joined = join_lookup(
        df.select("vec_id", "digest"), duplicates, ["digest"], ["vec_id"], "left"
    )
    return joined.select(
        "vec_id",
        F.expr("coalesce(n_links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _link_similar_points(
    points: DataFrame, threshold: float, leaf_rows: int
) -> DataFrame:
    """Return rows of a linked ``point``, a partial ``n_links`` count, and a connected ``root``."""
    dim = points.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0]
    members = points.selectExpr("group AS node", "point", "copies", "vector")
    nodes = stored(members.groupBy("node").count())
    pairs = nodes.selectExpr("node AS left", "node AS right")
    matches = []
    for level in range(MAX_SPLITS):
        if nodes.filter(F.col("count") > leaf_rows).isEmpty():
            break
        members = stored(_split_nodes(members, nodes, dim, leaf_rows, level))
        nodes = stored(
            members.groupBy("parent", "node").agg(
                F.count("*").alias("count"),
                F.sum("copies").alias("n_rows"),
                F.max("distance").alias("radius"),
                F.any_value("centre", True).alias("centre"),
            )
        )
        candidate_pairs = stored(
            _find_child_pairs(pairs, nodes, float(chord_distance(threshold)))
        )
        matches.append(
            _link_all_node_members(members, candidate_pairs.filter("is_certain"))
        )
        pairs = candidate_pairs.filter("NOT is_certain").select("left", "right")
        active_nodes = pairs.selectExpr(
            "explode(array(left, right)) AS node"
        ).distinct()
        nodes = stored(nodes.select("node", "count").join(active_nodes, "node"))
    else:
        raise ValueError(
            "A group cannot be divided: do many different vectors share an id?"
        )
    leaves = join_lookup(members, nodes, ["node"], ["point"])
    return union_all([*matches, _traverse_leaves(leaves, pairs, dim, threshold)])


def _split_nodes(
    members: DataFrame, nodes: DataFrame, dim: int, leaf_rows: int, level: int
) -> DataFrame:
    """Assign each point to the nearest centre sampled from its node. Small nodes get one centre."""
    size = F.col("count")
    n_children = F.least(F.ceil(1.5 * size / leaf_rows), F.lit(MAX_CHILDREN))
    split_plans = nodes.select(
        "node",
        F.when(size > leaf_rows, n_children).otherwise(1).alias("n_children"),
        F.ceil(size / (_LEAVES_PER_SHARD * leaf_rows)).alias("n_shares"),
    )
    points = members.select("node", "point", "copies", "vector")
    with_plans = join_lookup(points, split_plans, ["node"], ["point"])
    point_hash = F.xxhash64("point", F.lit(level))
    centres = stored(
        top_k_per_group(with_plans, ["node"], [point_hash], MAX_CHILDREN).filter(
            "place <= n_children"
        )
    ).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)))
    shards = with_plans.withColumn("share", F.pmod(point_hash, "n_shares"))

    def assign_to_centres(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        ids = shard["point"].to_numpy()
        centre_ids = candidates["point"].to_numpy()
        unit_vectors, centre_vectors = (
            normalize_rows(to_matrix(t["vector"], dim)) for t in (shard, candidates)
        )
        # Hash-based jitter spreads tied points across centres; each centre is assigned to itself.
        jitter = (
            combine_hashes(ids.view(np.uint64)[:, None], centre_ids.view(np.uint64))
            / 2**104
        )
        nearest = (
            unit_vectors @ centre_vectors.T + jitter + (ids[:, None] == centre_ids)
        ).argmax(axis=1)
        is_centre = ids == centre_ids[nearest]
        centre = to_list_array(
            unit_vectors[is_centre].ravel(), np.full(is_centre.sum(), dim)
        )
        return pa.table(
            {
                "parent": shard["node"],
                "node": pa.array(centre_ids[nearest]).cast(pa.string()),
                "point": ids,
                "copies": shard["copies"],
                "vector": shard["vector"],
                "distance": np.linalg.norm(
                    unit_vectors - centre_vectors[nearest], axis=1
                ),
                "centre": centre.take(
                    pa.array(np.cumsum(is_centre) - 1, mask=~is_centre)
                ),
            }
        )

    schema = (
        "parent string, node string, point bigint, copies bigint, "
        f"vector {dict(members.dtypes)['vector']}, distance double, centre array<double>"
    )
    cogrouped = shards.groupBy("node", "share").cogroup(
        centres.groupBy("node", "share")
    )
    return cogrouped.applyInArrow(assign_to_centres, schema)


def _find_child_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: float
) -> DataFrame:
    """Return the distinct child pairs whose bounding balls are within ``max_distance``.

    ``is_certain`` is true if even their farthest points are within that distance.
    """
    child = F.struct("node", "n_rows", "radius", "centre")
    left_children = nodes.select(F.col("parent").alias("left"), child.alias("a"))
    right_children = nodes.select(F.col("parent").alias("right"), child.alias("b"))
    squared_diffs = F.zip_with("a.centre", "b.centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        pairs.join(left_children, "left")
        .join(right_children, "right")
        .filter("left <> right OR a.node <= b.node")
        .withColumns(
            {
                "distance": distance,
                "spread": F.expr("a.radius + b.radius") + CHORD_TOLERANCE,
            }
        )
        .filter(F.expr("distance - spread") <= max_distance)
        .withColumn("is_certain", F.expr("distance + spread") <= max_distance)
        .select("a.node", "b.node", "a.n_rows", "b.n_rows", "is_certain")
        .toDF("left", "right", "n_left", "n_right", "is_certain")
    )


def _link_all_node_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Link all points across each node pair without computing pairwise similarities.

    A node's id is its centre's point id, so points link to their centre and centres to each other.
    """
    reversed_pairs = pairs.filter("left <> right").select("right", "n_left")
    neighbour_sizes = pairs.selectExpr("left AS node", "n_right AS n").union(
        reversed_pairs
    )
    totals = neighbour_sizes.groupBy("node").agg(F.sum("n").alias("n"))
    self_pairs = pairs.filter("left = right").selectExpr(
        "left AS node", "true AS counts_itself"
    )
    linked = join_lookup(
        members, totals.join(self_pairs, "node", "left"), ["node"], ["point"]
    )
    return linked.selectExpr(
        "point", "n - if(counts_itself, copies, 0) AS n_links", "bigint(node) AS root"
    ).union(pairs.selectExpr("bigint(left)", "0L", "bigint(right)"))


def _traverse_leaves(
    members: DataFrame, pairs: DataFrame, dim: int, threshold: float
) -> DataFrame:
    # Aim for a final radius below half the match distance, so tight clusters are accepted in full.
    n_levels = min(
        math.ceil(2 - math.log2(chord_distance(threshold) + CHORD_TOLERANCE)),
        MAX_LEVELS,
    )

    def build_serialized_tree(leaf: pa.Table) -> pa.Table:
        unit_vectors = normalize_rows(to_matrix(leaf["vector"], dim))
        metadata = np.vstack(
            [
                leaf["point"],
                leaf["copies"],
                assign_level_centres(unit_vectors, n_levels),
            ]
        )
        return pa.table(
            {
                "node": leaf["node"][:1],
                "tree": [metadata.tobytes() + unit_vectors.tobytes()],
            }
        )

    def deserialize_tree(
        serialized: pa.Scalar,
    ) -> tuple[np.ndarray, np.ndarray, CoverTree]:
        values = np.frombuffer(serialized.as_py(), np.int64).reshape(
            2 + n_levels + dim, -1
        )
        unit_vectors = values[-dim:].view(np.float64).reshape(-1, dim)
        return values[0], values[1], CoverTree(unit_vectors, values[2:-dim])

    def traverse_tree_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized_pair in zip(*batch.columns, strict=True):
                ids, copies, trees = zip(
                    *map(deserialize_tree, serialized_pair), strict=True
                )
                a, b = close_pairs(*trees, threshold)
                if serialized_pair[0] == serialized_pair[1]:
                    a, b = a[a < b], b[a < b]
                else:
                    b += len(ids[0])
                yield _aggregate_edges(
                    np.concatenate(ids), np.concatenate(copies), a, b
                )

    leaves = members.select("node", "point", "copies", "vector").groupBy("node")
    trees = materialize(
        leaves.applyInArrow(build_serialized_tree, "node string, tree binary")
    )
    tree_pairs = join_salted(
        pairs, trees.toDF("left", "left_tree"), ["left"], ["right"]
    )
    tree_pairs = join_salted(
        tree_pairs, trees.toDF("right", "right_tree"), ["right"], ["left"]
    )
    schema = "point bigint, n_links bigint, root bigint"
    return tree_pairs.select("left_tree", "right_tree").mapInArrow(
        traverse_tree_pairs, schema
    )


def _aggregate_edges(
    ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    """Aggregate edges ``(a, b)`` into one row per linked point, with its link count and root."""
    n_links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    roots = np.arange(len(ids))
    parents, children = build_spanning_edges(roots, a, b)
    roots[children] = parents
    columns = {"point": ids, "n_links": n_links.astype(np.int64), "root": ids[roots]}
    return pa.record_batch(columns).filter(n_links > 0)
