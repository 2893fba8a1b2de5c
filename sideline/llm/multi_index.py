"""Maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is assigned to a cell defined by two centroids, one per half of the vector. A query
probes cells best-first until it reaches its candidate budget, and the candidates are reranked
exactly. The required budget depends on the data, so it is calibrated against brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column
from sideline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from sideline.llm.codebooks import Codebooks
from sideline.llm.vectors import to_matrix, is_valid_vector
from sideline.operators.joins import broadcast_if_small, join_lookup
from sideline.operators.ordering import top_k_per_group
from sideline.runtime import get_parallelism, spread, stored

# A task holds one shard of this many vector components and one block of queries at a time.
SHARD_VALUES = 2**22
BLOCK_QUERIES = 1024
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class MultiIndex:
    """Index entries (``vec_id``, ``vector``, ``cell``) with their codebooks and cell sizes."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    width: int


def build_multi_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_entries: int = 32,
    max_centroids: int = 512,
    max_sample_values: int = 2**22,
) -> MultiIndex:
    """Index all valid vectors, in cells of about ``cell_entries`` if ``max_centroids`` allows.

    Only the codebooks use a sample, of at most ``max_sample_values`` components. Rows with a null
    id and vectors that are null, zero or contain null or non-finite components are skipped. Rows
    are deduplicated, shorter vectors are zero-padded, and other columns are ignored.
    """
    valid_vectors = stored(_get_valid_vectors(vectors, id_col, vector_col))
    n_rows, dim = valid_vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample = _sample_by_hash(valid_vectors, max(max_sample_values // dim, 1))
    sample_matrix = to_matrix(sample["vector"], dim) if n_rows else np.zeros((1, dim))
    n_centroids = min(math.isqrt(n_rows // cell_entries) + 1, max_centroids)
    codebooks = Codebooks.fit(sample_matrix, n_centroids)

    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(to_matrix(batch, dim)))

    entries = stored(
        valid_vectors.withColumn("cell", F.arrow_udf(assign_cells, "bigint")("vector"))
    )
    cells, counts = entries.groupBy("cell").count().toArrow().columns
    cell_sizes = np.zeros(codebooks.n_cells, np.int64)
    cell_sizes[cells.to_numpy()] = counts.to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes, dim)


def estimate_search_budget(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    n_trials: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> int:
    """Estimate how many entries a query must scan to reach the target ``recall`` at ``k``.

    Uses a sample of ``n_trials`` queries, whose exact neighbours are found in one full scan.
    """
    trial_queries = _sample_by_hash(
        _get_valid_vectors(queries, id_col, vector_col), n_trials
    )
    query_ids = trial_queries["vec_id"].to_numpy()
    dim = index.width
    query_vectors = to_matrix(trial_queries["vector"], dim)

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry_arrays = to_matrix(batch["vector"], dim), batch["vec_id"].to_numpy()
            top_k = [
                _select_top_k(*entry_arrays, *query, k)
                for query in zip(query_vectors, query_ids, strict=True)
            ]
            if top_k:
                indices, scores = map(np.concatenate, zip(*top_k, strict=True))
                trial_ids = np.repeat(
                    np.arange(len(top_k)), [len(hits) for hits, _ in top_k]
                )
                values = [
                    trial_ids,
                    entry_arrays[1][indices],
                    batch["cell"].take(indices),
                    scores,
                ]
                yield pa.record_batch(values, ["trial", "vec_id", "cell", "score"])

    candidates = index.entries.mapInArrow(
        search_brute_force, "trial bigint, vec_id bigint, cell bigint, score double"
    )
    ground_truth = top_k_per_group(
        candidates, ["trial"], [F.desc("score"), F.col("vec_id")], k
    ).toArrow()
    scan_depths = []
    for trial_id, vector in enumerate(query_vectors):
        probe_order = np.fromiter(index.codebooks.traverse(vector), np.int64)
        cell_offsets = np.empty_like(probe_order)
        cell_offsets[probe_order] = lengths_to_offsets(index.cell_sizes[probe_order])[
            :-1
        ]
        scan_depths.extend(
            cell_offsets[
                ground_truth["cell"].to_numpy()[
                    ground_truth["trial"].to_numpy() == trial_id
                ]
            ]
        )
    return int(np.quantile(scan_depths or [0], recall, method="higher")) + 1


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    budget: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query probes whole cells until it has scanned ``budget`` entries and never matches its own id.
    The score is the exact inner product, with ties broken by the smaller id. Queries are validated
    like index entries; if either input is empty, so is the result.

    To limit skew, entries are ordered by cell and divided into equal shards, which splits large
    cells. Queries are routed in blocks only to the shards they probe, which splits hot shards too.
    """
    spark = queries.sparkSession
    sizes = index.cell_sizes
    dim = index.width
    rows_per_shard = max(
        min(SHARD_VALUES // dim, math.ceil(sizes.sum() / get_parallelism(spark))), 1
    )
    valid_queries = spread(stored(_get_valid_vectors(queries, id_col, vector_col)))
    probes = stored(
        _build_probes(index, valid_queries, max(budget, k + 1), rows_per_shard)
    )
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / BLOCK_QUERIES).alias("n_blocks")
    )
    block_counts = stored(block_counts)

    layout = {
        "cell": np.arange(len(sizes)),
        "start": lengths_to_offsets(sizes)[:-1],
        "size": sizes,
    }
    # Safe to broadcast: at most max_centroids ** 2 rows.
    cells = F.broadcast(spark.createDataFrame(pa.table(layout).filter(sizes > 0)))
    shard = F.expr(
        f"(start + pmod(xxhash64(vec_id), size)) div {rows_per_shard}"
    ).alias("shard")
    sharded = index.entries.join(cells, "cell").select(
        shard, "cell", "vec_id", "vector"
    )
    shard_blocks = sharded.join(broadcast_if_small(block_counts), "shard").selectExpr(
        *sharded.columns, "explode(sequence(0, n_blocks - 1)) AS block"
    )
    query_blocks = join_lookup(
        probes, block_counts, ["shard"], ["query_id"]
    ).withColumn("block", F.pmod(F.xxhash64("query_id"), "n_blocks"))

    def rerank(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        entries = entries.sort_by("cell")
        matrix = to_matrix(entries["vector"], dim)
        ids = entries["vec_id"].to_numpy()
        entry_cells = entries["cell"].to_numpy()
        matches = []
        query_arrays = (
            to_matrix(query_block["vector"], dim),
            query_block["query_id"].to_numpy(),
        )
        for vector, query_id, cell_list in zip(
            *query_arrays, query_block["cells"], strict=True
        ):
            probed_cells = cell_list.values.to_numpy()
            starts = entry_cells.searchsorted(probed_cells)
            rows = concat_ranges(
                starts, entry_cells.searchsorted(probed_cells, side="right") - starts
            )
            indices, scores = _select_top_k(
                matrix[rows], ids[rows], vector, query_id, k
            )
            values = [np.full(len(indices), query_id), ids[rows[indices]], scores]
            matches.append(pa.record_batch(values, _MATCH_SCHEMA))
        return pa.Table.from_batches(matches, _MATCH_SCHEMA).combine_chunks()

    cogrouped = shard_blocks.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        rerank, "query_id bigint, vec_id bigint, score double"
    )
    ranked = top_k_per_group(
        candidates, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _get_valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = vectors.select(
        column(id_col).cast("bigint").alias("vec_id"),
        column(vector_col).alias("vector"),
    )
    return df.filter(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("vector"))
    ).distinct()


def _sample_by_hash(df: DataFrame, n_rows: int) -> pa.Table:
    """Collect the rows with the smallest id hashes, selecting ids first to move fewer vectors."""
    id_hash = F.xxhash64("vec_id")
    sampled_ids = F.broadcast(df.select("vec_id").orderBy(id_hash).limit(n_rows))
    return (
        df.join(sampled_ids, "vec_id", "left_semi")
        .orderBy(id_hash)
        .limit(n_rows)
        .toArrow()
    )


def _build_probes(
    index: MultiIndex, queries: DataFrame, budget: int, rows_per_shard: int
) -> DataFrame:
    """Return one row per query and probed shard, with the ``cells`` to scan in that shard."""
    codebooks = index.codebooks
    dim = index.width
    sizes = index.cell_sizes.tolist()
    offsets = lengths_to_offsets(index.cell_sizes)
    first_shards = offsets[:-1] // rows_per_shard
    last_shards = (offsets[1:] - 1) // rows_per_shard

    def select_cells(query: np.ndarray) -> np.ndarray:
        cells, remaining = [], budget
        for cell in codebooks.traverse(query):
            if sizes[cell]:
                cells.append(cell)
                if (remaining := remaining - sizes[cell]) <= 0:
                    break
        return np.sort(np.array(cells, np.int32))

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(to_matrix(batch["vector"], dim)):
                cells = select_cells(query)
                n_shards = last_shards[cells] - first_shards[cells] + 1
                shards = concat_ranges(first_shards[cells], n_shards)
                starts = find_run_starts(shards)
                shard_cells = to_list_array(
                    np.repeat(cells, n_shards), np.diff(starts, append=len(shards))
                )
                values = [
                    *batch.take(np.full(len(starts), row)).columns,
                    shards[starts],
                    shard_cells,
                ]
                yield pa.record_batch(values, ["query_id", "vector", "shard", "cells"])

    vector_type = queries.schema["vector"].dataType.simpleString()
    schema = f"query_id bigint, vector {vector_type}, shard bigint, cells array<int>"
    return queries.mapInArrow(route_queries, schema)


def _select_top_k(
    matrix: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` rows, excluding the query's own id.

    A matrix product shortlists the candidates. Its rounding depends on row position, so their
    scores are recomputed by sequential summation to make equal vectors tie exactly in every task.
    """
    indices = np.flatnonzero(ids != query_id)
    if len(indices) > k:
        approx_scores = (matrix @ query)[indices]
        indices = indices[
            approx_scores
            >= np.partition(approx_scores, -k)[-k] - 1e-9 * np.abs(approx_scores).max()
        ]
    scores = np.cumsum(matrix[indices] * query, axis=1)[:, -1]
    order = np.lexsort((ids[indices], -scores))[:k]
    return indices[order], scores[order]
