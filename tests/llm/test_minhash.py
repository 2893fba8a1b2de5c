"""Tests for MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sideline.llm.components import connected_components
from sideline.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from sideline.llm.queries import document_duplicates
from sideline.llm.shingles import ShingleSets
from tests.llm.made_up import random_words, connected_component_roots, tokenize
from tests.support import assert_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def brute_force_groups(documents):
    shingle_sets = {}
    for doc_id, text in documents:
        words = tokenize(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if 0 < 3 * max(len(left), len(right)) <= 4 * min(len(left), len(right))
        and 175 * len(left & right) >= 75 * (len(left) + len(right))
    ]
    roots = connected_component_roots(list(shingle_sets), edges)
    return [
        (id_, len(shingle_sets[id_]), roots[id_], roots[id_] == id_)
        for id_, _ in documents
    ]


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited[position] = f"x{rng.randrange(3)}"
    return edited


def test_query_matches_brute_force(spark, data_dir, duck):
    expected = brute_force_groups(
        duck.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert_rows(document_duplicates(spark, data_dir), expected)


def test_finds_all_duplicates_in_skewed_buckets(table, monkeypatch):
    monkeypatch.setattr("sideline.llm.set_join.BLOCK_DOCUMENTS", 16)
    rng = random.Random(1)
    shared_prefix, original, window_source = (
        random_words(rng, n) for n in (60, 100, 160)
    )
    texts = [shared_prefix + random_words(rng, rng.randint(5, 60)) for _ in range(120)]
    texts += [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(120)]
    texts += [window_source[start : start + 80] for start in range(0, 80, 8)]
    rng.shuffle(texts)
    documents = [(i - 50, " ".join(words)) for i, words in enumerate(texts)]
    assert_rows(
        near_duplicates(table(DOCUMENT_SCHEMA, *documents)),
        brute_force_groups(documents),
    )


def test_edge_case_texts_and_threshold_boundary_without_broadcast(table, no_broadcast):
    words = random_words(random.Random(2), 200_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É a",
        "é a",
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 74/100 is just below it.
    texts += [
        " ".join(part) for part in (words[:7], words[:8], words[20:98], words[20:124])
    ]
    texts += ["a " * 9, "a " * 500, " ".join(words), " ".join(words[500:])]
    documents = [*enumerate(texts), (4, "One two")]
    result_df = near_duplicates(table(DOCUMENT_SCHEMA, *documents, (None, "one two")))
    assert_rows(result_df, [*brute_force_groups(documents), (None, 1, None, True)])


def test_drop_near_duplicates_preserves_columns_with_conflicting_names(table):
    rows = [(7, "a b c", "x", 1), (3, "A B C", "y", 2), (5, None, None, 3)]
    documents_df = table("id bigint, body string, doc_id string, kept int", *rows)
    assert_rows(
        drop_near_duplicates(documents_df, id_col="id", text_col="body"), rows[1:]
    )


def test_handles_empty_input(table):
    assert near_duplicates(table(DOCUMENT_SCHEMA)).isEmpty()


@pytest.mark.parametrize("n_shingles", [4, 40, 4000])
def test_sketches_fill_all_bins_and_estimate_jaccard_with_low_variance(n_shingles):
    rng = random.Random(3)
    texts = []
    for _ in range(100):
        words = random_words(rng, n_shingles, 10**12)
        texts += [" ".join(words), " ".join(words[: n_shingles * 3 // 4])]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(128)
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.015)
    assert jaccard_estimates.std() < 1.2 * np.sqrt(0.75 * 0.25 / 128)


def test_rejects_out_of_range_config():
    with pytest.raises(ValueError, match="out of range"):
        MinHashConfig(percent=0)


def test_connected_components_handles_chains_stars_and_loops(table):
    rng = random.Random(4)
    ids = rng.sample(range(-500, 500), 400)
    edges = [*zip(ids[:60], ids[1:61]), *[(ids[100], leaf) for leaf in ids[100:250]]]
    edges += [tuple(rng.choices(ids[250:], k=2)) for _ in range(90)]
    expected = [
        (root, id_)
        for id_, root in connected_component_roots(ids, edges).items()
        if root != id_
    ]
    assert_rows(
        connected_components(table("left bigint, right bigint", *edges)), expected
    )
