"""Tests for nearest-neighbour search and embedding deduplication against brute-force results."""

import math

import numpy as np
import pytest

from sideline.llm.codebooks import Codebooks
from sideline.llm.cover_tree import CoverTree, close_pairs, assign_level_centres
from sideline.llm.embedding_dedup import find_near_duplicate_vectors
from sideline.llm.multi_index import (
    estimate_search_budget,
    build_multi_index,
    find_nearest_neighbours,
)
from sideline.llm.queries import embedding_duplicates, embedding_neighbours
from sideline.llm.vectors import normalize_rows
from tests.llm.made_up import connected_component_roots
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def make_clustered_vectors(seed, n_vectors, dim, noise):
    rng = np.random.default_rng(seed)
    centres = normalize_rows(rng.normal(size=(12, dim)))
    return (
        centres[rng.integers(12, size=n_vectors)]
        + rng.normal(size=(n_vectors, dim)) * noise
    )


def brute_force_neighbours(rows, query_ids, k):
    vectors = {row[0]: row[1] for row in rows}
    expected = []
    for query_id in query_ids:
        scores = [
            (-math.fsum(np.multiply(vectors[query_id], v)), i)
            for i, v in vectors.items()
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        expected += [
            (query_id, rank, id_, -score) for rank, (score, id_) in enumerate(top_k, 1)
        ]
    return expected


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def brute_force_groups(rows, threshold):
    ids, vectors, labels = (np.array(values) for values in zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = connected_component_roots(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, n, roots[i], roots[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(1).tolist())
    ]


def test_neighbour_query_meets_recall_target_with_exact_scores(spark, data_dir, duck):
    rows = duck.sql("SELECT * FROM embeddings").fetchall()
    vectors = {row[0]: row[1] for row in rows}
    expected = brute_force_neighbours(
        rows, [id_ for id_ in vectors if id_ % 20 == 0], 20
    )
    actual = embedding_neighbours(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert recall(actual, expected) >= 0.9
    dot_products = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(dot_products, abs=1e-14)


def test_estimated_search_budget_generalizes_to_unseen_queries(table):
    points = (
        make_clustered_vectors(1, 3000, 16, 0.1) * np.linspace(0.8, 1.2, 3000)[:, None]
    )
    rows = [(id_, point, 0) for id_, point in enumerate(points.tolist())]
    vectors_df = table(VECTOR_SCHEMA, *rows)
    index = build_multi_index(vectors_df, cell_entries=4)
    budget = estimate_search_budget(index, vectors_df.filter("vec_id % 20 = 1"), 10)
    actual = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 50 = 0"), 10, budget
    ).collect()
    assert budget < len(rows) / 5
    assert recall(actual, brute_force_neighbours(rows, range(0, 3000, 50), 10)) >= 0.9


def test_full_budget_is_exact_with_ties_invalid_rows_and_small_shards(
    table, monkeypatch
):
    monkeypatch.setattr("sideline.llm.multi_index.SHARD_VALUES", 100)
    monkeypatch.setattr("sideline.llm.multi_index.BLOCK_QUERIES", 4)
    points = make_clustered_vectors(2, 150, 5, 0.3).tolist()
    rows = [(id_, points[0 if id_ % 3 == 0 else id_], None) for id_ in range(150)]
    invalid_rows = [
        *[(200 + 10 * n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)],
        (None, points[0], 0),
    ]
    vectors_df = table(
        VECTOR_SCHEMA, *rows, *rows[:20], *invalid_rows
    ).withColumnRenamed("label", "cell")
    result_df = find_nearest_neighbours(
        build_multi_index(vectors_df), vectors_df.filter("vec_id % 10 = 0"), 7, 150
    )
    assert_rows(result_df, brute_force_neighbours(rows, range(0, 150, 10), 7))


@pytest.mark.parametrize("n_rows", [0, 3])
def test_search_handles_fewer_than_k_candidates(table, n_rows):
    rows = [(id_, [id_ - 1.5], 0) for id_ in range(n_rows)]
    vectors_df = table(VECTOR_SCHEMA, *rows)
    index = build_multi_index(vectors_df)
    result_df = find_nearest_neighbours(
        index, vectors_df, 20, estimate_search_budget(index, vectors_df, 20)
    )
    assert_rows(result_df, brute_force_neighbours(rows, range(n_rows), 20))


def test_traversal_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(3)
    codebooks = Codebooks(*rng.normal(size=(2, 9, 4)))
    query = rng.normal(size=8)
    distances = -np.add.outer(
        codebooks.front @ query[:4], codebooks.back @ query[4:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(distances).tolist()


def test_duplicate_query_matches_brute_force(spark, data_dir, duck):
    expected = brute_force_groups(duck.sql("SELECT * FROM embeddings").fetchall(), 0.93)
    assert_rows(embedding_duplicates(spark, data_dir), expected)


def test_finds_all_pairs_in_groups_exceeding_leaf_size(table):
    points = make_clustered_vectors(4, 900, 8, 0.2)
    points[:150] = points[0]
    points[150:300] = points[150] * np.arange(1, 151)[:, None]
    rows = [
        (id_ * 7 % 900, point, int(id_ % 5 == 0))
        for id_, point in enumerate(points.tolist())
    ]
    result_df = find_near_duplicate_vectors(
        table(VECTOR_SCHEMA, *rows), 0.93, group_col="label", leaf_rows=100
    )
    assert_rows(result_df, brute_force_groups(rows, 0.93))


def test_tight_cluster_is_merged_without_pairwise_comparison(table, monkeypatch):
    monkeypatch.setattr("sideline.llm.embedding_dedup.close_pairs", None)
    points = 1 + np.random.default_rng(7).normal(size=(400, 8)) / 100
    rows = [(id_, points[id_ % 400].tolist(), id_ % 2) for id_ in range(500)]
    result_df = find_near_duplicate_vectors(
        table(VECTOR_SCHEMA, *rows), 0.93, group_col="label", leaf_rows=50
    )
    assert_rows(result_df, brute_force_groups(rows, 0.93))


def test_invalid_vectors_and_null_keys_never_match(table):
    unmatched_rows = [
        (id_, vector, 1) for id_, vector in enumerate(INVALID_VECTORS * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (None, [1.0, 1.0], 1),
    ]
    matched_rows = [
        (31, [1e-200, 1e-200], 1),
        (30, [1e200, 1e200, 0.0], 1),
        (31, [1e-200, 1e-200], 1),
    ]
    vectors_df = table(VECTOR_SCHEMA, *unmatched_rows, *matched_rows).selectExpr(
        "*", "1 AS digest", "2 AS point"
    )
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows]
    expected += [(row[0], 2, 30, row[0] == 30) for row in matched_rows]
    assert_rows(
        find_near_duplicate_vectors(vectors_df, 0.93, group_col="label"), expected
    )


def test_deduplication_handles_empty_input(table):
    assert find_near_duplicate_vectors(table(VECTOR_SCHEMA), 0.93).isEmpty()


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.93, 0.999])
@pytest.mark.parametrize("noise", [0.003, 0.1, 1.0])
def test_dual_tree_traversal_matches_brute_force(threshold, noise):
    left, right = np.split(
        normalize_rows(make_clustered_vectors(5, 700, 6, noise)), [400]
    )
    pairs = close_pairs(
        *(CoverTree(side, assign_level_centres(side, 4)) for side in (left, right)),
        threshold
    )
    assert sorted(zip(*pairs)) == sorted(zip(*np.nonzero(left @ right.T >= threshold)))


def test_cover_tree_levels_are_nested_with_halving_radii():
    points = normalize_rows(make_clustered_vectors(6, 500, 4, 0.2))
    levels = assign_level_centres(points, 4)
    for depth, level in enumerate(CoverTree(points, levels).levels[1:-1]):
        assert level.radii.max() <= 0.5**depth
    assert all(set(upper) <= set(lower) for upper, lower in zip(levels, levels[1:]))
