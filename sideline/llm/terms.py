"""Term extraction for retrieval: whole words, plus word prefixes as approximate stems."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sideline.llm.arrays import count_pairs, lengths_to_offsets, concat_ranges
from sideline.llm.words import TokenizedTexts

STEM_LENGTHS = range(3, 9)
# Extracted terms use about 40 times the memory of their text, so count them in small chunks.
TERM_CHUNK_BYTES = 2 * 2**20
# Suffix that distinguishes a whole word from an identical prefix of a longer word.
WORD_END_MARKER = "$"


@dataclass(frozen=True)
class TermCounts:
    """Sparse term frequencies for a chunk of texts, sorted by text and then by term."""

    vocabulary: pa.Array
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    # Number of out-of-vocabulary words (words with no matching term) in each text.
    other_words: np.ndarray


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count the terms in ``vocabulary`` (all terms by default), ignoring case and punctuation."""
    words = TokenizedTexts.of(texts)
    terms, word_indices = _extract_terms(words.distinct)
    if vocabulary is None:
        encoded = terms.dictionary_encode()
        vocabulary = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
    else:
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        term_ids, word_indices = term_ids[term_ids >= 0], word_indices[term_ids >= 0]
    n_terms = np.bincount(word_indices, minlength=len(words.distinct))
    term_ids_by_word = term_ids[np.argsort(word_indices, kind="stable")]
    in_vocabulary = (n_terms > 0)[words.codes]
    word_codes = words.codes[in_vocabulary]
    occurrences = term_ids_by_word[
        concat_ranges(lengths_to_offsets(n_terms)[word_codes], n_terms[word_codes])
    ]
    pair_counts = count_pairs(
        np.repeat(words.rows[in_vocabulary], n_terms[word_codes]), occurrences
    )
    return TermCounts(
        vocabulary,
        *pair_counts,
        np.bincount(words.rows[~in_vocabulary], None, len(texts)),
    )


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms of the given words and the index of each term's source word."""
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    tokens = token_lists.flatten()
    word_indices = pc.list_parent_indices(token_lists).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    terms = [
        pc.binary_join_element_wise(tokens.filter(lengths > 0), WORD_END_MARKER, "")
    ]
    terms += [
        pc.utf8_slice_codeunits(tokens.filter(lengths >= n), 0, n) for n in STEM_LENGTHS
    ]
    source_indices = [word_indices[lengths >= n] for n in (1, *STEM_LENGTHS)]
    return pa.concat_arrays(terms), np.concatenate(source_indices)
