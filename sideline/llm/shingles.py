"""Word shingle sets and fast similarity sketches for a chunk of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from sideline.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from sideline.llm.words import hash_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 44


@dataclass(frozen=True)
class ShingleSets:
    """One sorted set of 64-bit shingle hashes per text, concatenated into a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build each text's set of hashed word n-grams, ignoring ASCII case.

        A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
        """
        word_hashes, n_words = hash_words(texts)
        word_starts = lengths_to_offsets(n_words)[:-1]
        padded_hashes = np.append(word_hashes, np.zeros(shingle_size, np.uint64))
        ngram_hashes = padded_hashes[:-shingle_size]
        for shift in range(1, shingle_size):
            short_text_starts = word_starts[(n_words > 0) & (n_words <= shift)]
            short_text_hashes = ngram_hashes[short_text_starts]
            ngram_hashes = combine_hashes(
                ngram_hashes, padded_hashes[shift : shift - shingle_size]
            )
            ngram_hashes[short_text_starts] = short_text_hashes
        n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
        hashes = ngram_hashes[concat_ranges(word_starts, n_shingles)]
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        unique_indices = find_run_starts(
            hashes, np.repeat(np.arange(len(texts), dtype=np.int32), n_shingles)
        )
        return cls(
            hashes[unique_indices], np.diff(unique_indices.searchsorted(offsets))
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set as two signed integers."""
        bounds = pairwise(lengths_to_offsets(self.sizes).tolist())
        digest_bytes = b"".join(
            xxhash.xxh3_128_digest(self.hashes[a:b]) for a, b in bounds
        )
        return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)

    def sketches(self, n_bins: int) -> np.ndarray:
        """Compute the fast similarity sketch of each set (Dahlgaard, Knudsen and Thorup, 2017).

        Each round hashes every shingle to a bin and a value, and each bin keeps its minimum.
        Later rounds produce larger values, so a set can be skipped once all its bins are filled.
        After ``n_bins`` rounds, each round targets one fixed bin, so even a single shingle fills
        them all. Two sketches match in a bin with probability equal to the sets' Jaccard
        similarity, and the match count obeys Chernoff bounds as if the bins were independent.
        """
        sketches = np.full((len(self.sizes), n_bins), _EMPTY_BIN)
        starts = lengths_to_offsets(self.sizes)
        pending_rows = np.flatnonzero(self.sizes)
        for round_index in range(2 * n_bins):
            if not len(pending_rows):
                break
            sizes = self.sizes[pending_rows]
            round_hashes = combine_hashes(
                self.hashes[concat_ranges(starts[pending_rows], sizes)], round_index
            )
            flat_indices = np.repeat(pending_rows * n_bins, sizes)
            if round_index < n_bins:
                flat_indices += (
                    (round_hashes >> _VALUE_BITS) * n_bins >> 64 - _VALUE_BITS
                ).view(np.int64)
            else:
                flat_indices += round_index - n_bins
            values = round_hashes & (1 << _VALUE_BITS) - 1 | round_index << _VALUE_BITS
            np.minimum.at(sketches.reshape(-1), flat_indices, values)
            pending_rows = pending_rows[
                (sketches[pending_rows] == _EMPTY_BIN).any(axis=1)
            ]
        return sketches

    def band_keys(self, n_bands: int, bins_per_band: int) -> np.ndarray:
        """Return one LSH bucket key per set and band, hashed from the band's index and bins."""
        bands = self.sketches(n_bands * bins_per_band).reshape(
            len(self.sizes), n_bands, bins_per_band
        )
        keys = np.arange(n_bands, dtype=np.uint64)
        for bin_index in range(bins_per_band):
            keys = combine_hashes(keys, bands[:, :, bin_index])
        return keys.view(np.int64)
