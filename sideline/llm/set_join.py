"""Exact Jaccard similarity join across existing connected components of documents.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): two sufficiently similar sets must share one
of their rarest shingles. Documents that only share boilerplate are filtered out individually, so
they never form candidate pairs. The rest are compared in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.llm.arrays import find_sorted
from sideline.llm.components import EDGE_SCHEMA, build_spanning_edges
from sideline.operators.joins import broadcast_if_small, join_lookup
from sideline.runtime import stored

BLOCK_DOCUMENTS = 256
SHINGLES_PER_BLOCK = 2**19
_MATRIX_COLUMNS = 8192


def find_cross_component_edges(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return edges connecting all documents in different components that meet the threshold.

    ``sets_df`` has ``doc_id``, ``digest``, ``component_id``, ``n_shingles`` and ``shingles``.
    """
    prefixes_df = stored(_find_shared_prefixes(sets_df, threshold_pct))
    if prefixes_df.isEmpty():
        return prefixes_df.selectExpr("doc_id AS left", "doc_id AS right")
    blocks_df = stored(_assign_blocks(prefixes_df))
    pairs_df = _find_candidate_block_pairs(
        prefixes_df.join(broadcast_if_small(blocks_df), "doc_id")
    )
    pair_sides_df = stored(
        pairs_df.selectExpr(
            "*", "stack(2, true, first, false, second) AS (is_first, block)"
        )
    )
    pair_docs_df = join_lookup(pair_sides_df, blocks_df, ["block"], ["first", "second"])
    pair_sets_df = sets_df.select("doc_id", "shingles").join(
        broadcast_if_small(pair_docs_df), "doc_id"
    )

    def compare_blocks(pair: pa.Table) -> pa.Table:
        first = pair.filter(pair["is_first"])
        second = pair.filter(pc.invert(pair["is_first"]))
        overlap = _compute_intersection_sizes(first["shingles"], second["shingles"])
        sizes = [
            pc.list_value_length(side["shingles"]).to_numpy()
            for side in (first, second)
        ]
        rows, columns = np.nonzero(
            100 * overlap >= threshold_pct * (np.add.outer(*sizes) - overlap)
        )
        ids = np.concatenate([first["doc_id"].to_numpy(), second["doc_id"].to_numpy()])
        return pa.table(
            list(build_spanning_edges(ids, rows, columns + len(first))),
            ["left", "right"],
        )

    return pair_sets_df.groupBy("first", "second").applyInArrow(
        compare_blocks, EDGE_SCHEMA
    )


def _find_shared_prefixes(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each document's prefix shingles that also occur in another component.

    A prefix shingle is one that could be the rarest shingle shared with a similar document.
    ``reach`` is the size of the largest set that can still meet the threshold in that case.
    """
    postings_df = sets_df.select(
        "doc_id",
        "digest",
        "component_id",
        "n_shingles",
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles_df = stored(
        postings_df.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("component_id") < F.max("component_id")).alias("crosses"),
        )
        .filter("crosses")
        .drop("crosses")
    )
    frequency_window = Window.partitionBy("doc_id", "digest").orderBy(
        F.desc("frequency"), "shingle"
    )
    return (
        join_lookup(postings_df, shared_shingles_df, ["shingle"], ["doc_id"])
        .withColumn("overlap", F.row_number().over(frequency_window).cast("bigint"))
        .filter(f"100 * overlap >= {threshold_pct} * n_shingles")
        .withColumn(
            "reach",
            F.expr(f"overlap * {100 + threshold_pct} div {threshold_pct} - n_shingles"),
        )
        .drop("digest", "overlap")
    )


def _assign_blocks(prefixes_df: DataFrame) -> DataFrame:
    """Group documents by their most frequent prefix shingle and hash each group into blocks.

    A component large enough to fill a block gets dedicated blocks, which do not need to be
    compared with each other.
    """
    docs_df = stored(
        prefixes_df.groupBy("doc_id", "component_id").agg(
            F.max(F.struct("frequency", "shingle"))["shingle"].alias("anchor"),
            (F.max("n_shingles") / SHINGLES_PER_BLOCK + 1 / BLOCK_DOCUMENTS).alias(
                "load"
            ),
        )
    )
    loads_df = docs_df.groupBy("anchor", "component_id").agg(
        F.sum("load").alias("load")
    )
    large_component_id = F.when(F.col("load") >= 1, F.col("component_id"))
    loads_df = stored(
        loads_df.withColumn("family", F.xxhash64("anchor", large_component_id))
    )
    block_counts_df = loads_df.groupBy("family").agg(
        F.ceil(F.sum("load")).alias("n_blocks")
    )
    assigned_df = join_lookup(
        docs_df, loads_df.drop("load"), ["anchor", "component_id"], ["doc_id"]
    )
    assigned_df = join_lookup(
        assigned_df, stored(block_counts_df), ["family"], ["doc_id"]
    )
    block_id = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    return assigned_df.select("doc_id", block_id.alias("block"))


def _find_candidate_block_pairs(prefixes_df: DataFrame) -> DataFrame:
    """Return the block pairs that may contain an edge between two components.

    Blocks containing only a shingle's largest component appear on just one side of the self-join,
    so they are never paired with each other, however many there are.
    """
    stats_df = stored(
        prefixes_df.groupBy("shingle", "block").agg(
            F.min("component_id").alias("lowest"),
            F.max("component_id").alias("highest"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("reach"),
        )
    )
    block_counts_df = (
        stats_df.filter("lowest = highest").groupBy("shingle", "lowest").count()
    )
    largest_df = block_counts_df.groupBy("shingle").agg(
        F.expr("max(struct(count, lowest)).lowest AS largest")
    )
    probe_df = join_lookup(
        stats_df, stored(largest_df), ["shingle"], ["block"], "left"
    ).filter("lowest < highest OR lowest <> largest")
    other_stats_df = stats_df.toDF(
        "shingle", *[f"other_{name}" for name in stats_df.columns[1:]]
    )
    return (
        join_lookup(other_stats_df, probe_df, ["shingle"], ["other_block"])
        .filter("reach >= other_smallest AND other_reach >= smallest")
        .filter("least(lowest, other_lowest) < greatest(highest, other_highest)")
        .selectExpr(
            "least(block, other_block) AS first",
            "greatest(block, other_block) AS second",
        )
        .distinct()
    )


def _compute_intersection_sizes(
    first: pa.ChunkedArray, second: pa.ChunkedArray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two blocks of shingle sets."""
    sides = [side.combine_chunks() for side in (first, second)]
    shingles = [side.flatten().to_numpy() for side in sides]
    row_indices = [pc.list_parent_indices(side).to_numpy() for side in sides]
    shared_shingles = np.intersect1d(*shingles)
    column_indices = [find_sorted(shared_shingles, values) for values in shingles]
    sizes = np.zeros((len(first), len(second)), np.int64)
    for start in range(0, len(shared_shingles), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(shared_shingles) - start)
        matrices = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, rows, columns in zip(
            matrices, row_indices, column_indices, strict=True
        ):
            in_chunk = (columns >= start) & (columns < start + width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes
