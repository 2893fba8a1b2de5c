"""Near-duplicate document detection using fast similarity sketches, LSH and exact verification.

1. Documents with identical shingle sets are linked by digest, and only one is processed further.
2. Each band of a sketch maps to an LSH bucket. Members are compared on their full shingle sets
   against the bucket's leader only, so the cost is linear in the bucket size.
3. Members of buckets that still span several components go through an exact set similarity join.

Every similar pair that shares a bucket ends up in the same component, with no cap on bucket size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column
from sideline.llm.arrays import to_list_array
from sideline.llm.components import connected_components, add_component_ids
from sideline.llm.set_join import find_cross_component_edges
from sideline.llm.shingles import ShingleSets
from sideline.llm.words import iter_text_chunks
from sideline.operators.joins import broadcast_if_small, join_lookup, join_salted
from sideline.runtime import stored

_DIGEST_COLUMNS = ["digest", "digest_low"]


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle size in words (``width``), Jaccard threshold (``percent``) and LSH band settings.

    A pair with similarity ``s`` shares no bucket with probability about
    ``(1 - s ** band_bins) ** n_bands``: by default 5 in a million at 0.75, and 5e-8 at 0.8.
    """

    width: int = 5
    percent: int = 75
    n_bands: int = 32
    band_bins: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.width, self.percent, self.n_bands, self.band_bins) < 1
            or self.percent > 100
        ):
            raise ValueError(f"{self} is out of range.")


DEFAULT_MINHASH_CONFIG = MinHashConfig()


def near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = DEFAULT_MINHASH_CONFIG,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows
    with a null id, a null text or no words never match. Rows that share an id are treated as one
    document, which can match through any of its texts. Other columns are ignored.
    """
    texts = documents.select(
        column(id_col).cast("bigint").alias("doc_id"),
        column(text_col).cast("string").alias("text"),
    )

    def compute_band_keys(shingle_sets: ShingleSets) -> pa.Array:
        keys = shingle_sets.band_keys(config.n_bands, config.band_bins)
        return to_list_array(keys.ravel(), np.full(len(keys), config.n_bands))

    sketches = stored(
        _compute_set_features(texts, config.width, "buckets", compute_band_keys)
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = _pair_with_min_id(valid_sketches, _DIGEST_COLUMNS)
    duplicate_keys = exact_duplicates.select("doc_id", *_DIGEST_COLUMNS)
    deduplicated = valid_sketches.join(
        broadcast_if_small(duplicate_keys), duplicate_keys.columns, "left_anti"
    )
    candidates = _pair_with_min_id(
        deduplicated.withColumn("bucket", F.explode("buckets")), ["bucket"]
    )

    pairs = stored(
        candidates.selectExpr("leader AS left", "doc_id AS right").distinct()
    )
    shingle_sets = _get_candidate_shingles(texts, pairs, config.width)
    exact_edges = exact_duplicates.selectExpr("leader AS left", "doc_id AS right")
    components = connected_components(
        exact_edges.union(_verify_pairs(pairs, shingle_sets, config.percent))
    )
    unresolved = _find_unresolved_members(
        add_component_ids(candidates, components, "doc_id")
    )
    if not unresolved.isEmpty():
        unresolved_sets = shingle_sets.join(broadcast_if_small(unresolved), "doc_id")
        extra_edges = find_cross_component_edges(unresolved_sets, config.percent)
        components = connected_components(components.union(extra_edges))
    clustered = add_component_ids(
        sketches.select("doc_id", "n_shingles"), components, "doc_id"
    )
    return clustered.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = DEFAULT_MINHASH_CONFIG,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``near_duplicates`` marks as kept, with all of their columns."""
    clustered = near_duplicates(documents, config, id_col, text_col)
    duplicate_ids = broadcast_if_small(
        stored(clustered.filter("NOT kept").select("doc_id"))
    )
    is_duplicate = documents[documents.columns.index(id_col)] == duplicate_ids["doc_id"]
    return documents.join(duplicate_ids, is_duplicate, "left_anti")


def _compute_set_features(
    texts: DataFrame,
    width: int,
    feature_col: str,
    feature_fn: Callable[[ShingleSets], pa.Array],
) -> DataFrame:
    """Compute the size, digest and ``feature_fn`` array of each text's shingle set."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            shingle_sets = ShingleSets.of(chunk_texts, width)
            values = [
                chunk["doc_id"],
                shingle_sets.sizes,
                *shingle_sets.digests().T,
                feature_fn(shingle_sets),
            ]
            yield pa.record_batch(
                values, ["doc_id", "n_shingles", *_DIGEST_COLUMNS, feature_col]
            )

    base_schema = ", ".join(
        f"{field} bigint" for field in ["doc_id", "n_shingles", *_DIGEST_COLUMNS]
    )
    return texts.mapInArrow(
        process_batches, f"{base_schema}, {feature_col} array<bigint>"
    )


def _pair_with_min_id(df: DataFrame, keys: list[str]) -> DataFrame:
    """Pair each document with the smallest id in its key group (``leader``), omitting self-pairs."""
    members = df.select(*keys, "doc_id")
    leaders = stored(
        members.groupBy(*keys)
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .filter("leader < last")
        .drop("last")
    )
    return stored(
        join_lookup(members, leaders, keys, ["doc_id"]).filter("leader < doc_id")
    )


def _get_candidate_shingles(
    texts: DataFrame, pairs: DataFrame, width: int
) -> DataFrame:
    """Compute shingles for candidates only, as storing all of them would exceed the corpus size."""
    candidate_ids = pairs.select(F.explode(F.array("left", "right")).alias("doc_id"))
    candidate_texts = texts.join(
        broadcast_if_small(stored(candidate_ids.distinct())), "doc_id", "left_semi"
    )

    def get_shingle_hashes(shingle_sets: ShingleSets) -> pa.Array:
        return to_list_array(shingle_sets.hashes.view(np.int64), shingle_sets.sizes)

    return stored(
        _compute_set_features(candidate_texts, width, "shingles", get_shingle_hashes)
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    # Salt the skewed leader join: a member has at most one leader per band, but a leader may be
    # paired with a third of the corpus.
    member_sets = shingle_sets.selectExpr("doc_id AS right", "shingles AS own")
    leader_sets = shingle_sets.selectExpr("doc_id AS left", "shingles AS led")
    return (
        join_salted(pairs.join(member_sets, "right"), leader_sets, ["left"], ["right"])
        .withColumn("common", F.size(F.array_intersect("own", "led")).cast("bigint"))
        .filter(
            f"{100 + threshold_percent} * common >= {threshold_percent} * (bigint(size(own)) + size(led))"
        )
        .select("left", "right")
    )


def _find_unresolved_members(candidates: DataFrame) -> DataFrame:
    """Return the non-leader members that share a bucket with one from another component."""
    mixed_buckets = stored(
        candidates.groupBy("bucket")
        .agg((F.min("component_id") < F.max("component_id")).alias("is_mixed"))
        .filter("is_mixed")
    )
    members = join_lookup(candidates, mixed_buckets, ["bucket"], ["doc_id"])
    return stored(members.select("doc_id", "component_id").distinct())
