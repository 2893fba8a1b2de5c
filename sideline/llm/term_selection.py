"""Feature selection for terms that discriminate between positive and negative examples.

An insult is often just a few words in a long text. Using all terms would retrieve examples on the
same topic, so the nearest-neighbour search is restricted to terms that predict the label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.arrays import combine_hashes
from sideline.llm.terms import TERM_CHUNK_BYTES, count_terms
from sideline.llm.words import iter_text_chunks

# Log-likelihood ratio thresholds, in nats, for candidacy (p < 0.0006) and for selection.
MIN_EVIDENCE = 6.0
MIN_GAIN = 0.5
# Multiplier applied to a positive example's weight each time a selected term covers it.
DISCOUNT = 0.6


def find_candidate_terms(
    examples_df: DataFrame, prior: float, n_candidates: int
) -> list[str]:
    """Return the terms most associated with ``label`` 1, ranked by log-likelihood ratio.

    ``prior`` is the overall fraction of positive examples.
    """

    def count_docs_by_label(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, TERM_CHUNK_BYTES):
            term_counts = count_terms(texts)
            flat_indices = (
                term_counts.terms * 2 + chunk["label"].to_numpy()[term_counts.rows]
            )
            counts = np.bincount(
                flat_indices, minlength=2 * len(term_counts.vocabulary)
            ).reshape(-1, 2)
            yield pa.record_batch(
                [term_counts.vocabulary, *counts.T], ["term", "negative", "positive"]
            )

    n_positive = F.sum("positive")
    n_negative = F.sum("negative")
    positive_rate = n_positive / (n_positive + n_negative)
    negative_llr = F.coalesce(
        n_negative * F.log((1 - positive_rate) / (1 - prior)), F.lit(0)
    )
    llr = F.when(
        positive_rate > prior, n_positive * F.log(positive_rate / prior) + negative_llr
    )
    ranked_df = (
        examples_df.mapInArrow(
            count_docs_by_label, "term string, negative bigint, positive bigint"
        )
        .groupBy("term")
        .agg(llr.alias("evidence"))
        .filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), F.length("term").desc(), "term")
    )
    return [row.term for row in ranked_df.take(n_candidates)]


def select_terms(
    rows: np.ndarray,
    term_ids: np.ndarray,
    labels: np.ndarray,
    prior: float,
    max_terms: int,
) -> list[int]:
    """Greedily select candidate terms, where example ``rows[i]`` contains ``term_ids[i]``.

    Each selection downweights the positive examples it covers, so the ordinary words of a heavily
    duplicated example cannot dominate the vocabulary. Terms that occur in exactly the same
    examples, such as a word and its stems, are selected together.
    """
    n_terms = term_ids.max(initial=-1) + 1
    fingerprints = np.bincount(
        term_ids, combine_hashes(rows.astype(np.uint64), 1) >> 34, n_terms
    )
    is_positive = labels[rows] == 1
    n_negative = np.bincount(term_ids[~is_positive], minlength=n_terms)
    rows = rows[is_positive]
    term_ids = term_ids[is_positive]
    weights, selected_ids = np.ones(len(labels)), []
    while len(selected_ids) < min(max_terms, n_terms):
        positive_weight = np.bincount(term_ids, weights[rows], n_terms)
        rate = np.clip(
            positive_weight / np.maximum(positive_weight + n_negative, 1e-12),
            prior,
            1 - 1e-12,
        )
        gains = positive_weight * np.log(rate / prior) + n_negative * np.log(
            (1 - rate) / (1 - prior)
        )
        gains[selected_ids] = 0
        if gains.max() < MIN_GAIN:
            break
        best_id = gains.argmax()
        selected_ids += np.flatnonzero(fingerprints == fingerprints[best_id]).tolist()
        weights[rows[term_ids == best_id]] *= DISCOUNT
    return selected_ids[:max_terms]
