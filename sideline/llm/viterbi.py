"""Vectorized subword segmentation with the Viterbi algorithm.

Words of equal length are batched into a matrix and processed one character at a time. At each
step, the hashes of all substrings ending at that position are looked up in the sorted piece keys,
and a single ``argmax`` selects the last piece of every word's best path.

This is sufficient for a unigram model. A BPE encoding is the unique path in which no two adjacent
pieces would be merged differently (Berglund and van der Merwe, 2023), so for BPE models all other
transitions are masked and the same search returns the same ids as applying the merges.
"""

from __future__ import annotations

import math
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sideline.llm.arrays import (
    combine_hashes,
    find_sorted,
    to_list_array,
    lengths_to_offsets,
)
from sideline.llm.piece_model import NORMAL, UNKNOWN, PieceModel

NO_PIECE = -1
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0
TRANSITION_CACHE_SIZE = 2**18
# Longer runs have few others of the same length to batch with, and are usually repetitive.
LONG_RUN = 4096
WINDOW = 512
WINDOW_CACHE_SIZE = 256


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def _encode_bigrams(code_points: np.ndarray) -> np.ndarray:
    return code_points[:-1] << 32 | code_points[1:]


class ViterbiSegmenter:
    """Segments normalized words into piece ids using a unigram or BPE model."""

    def __init__(self, model: PieceModel) -> None:
        ids = np.flatnonzero(model.kinds == NORMAL)
        piece_texts = [model.pieces[id_] for id_ in ids]
        code_points = _to_code_points("".join(piece_texts))
        lengths = np.array([len(piece) for piece in piece_texts])
        offsets = lengths_to_offsets(lengths)
        keys = np.ones(len(ids), np.uint64)
        for position in range(lengths.max()):
            has_char = lengths > position
            keys[has_char] = combine_hashes(
                keys[has_char], code_points[offsets[:-1][has_char] + position]
            )
        order = np.argsort(keys)

        self.is_bpe = model.is_bpe
        self.longest = int(lengths.max())
        self.keys = keys[order]
        # Both arrays end with a sentinel, which a failed lookup (index -1) selects.
        self.ids = np.append(ids[order], NO_PIECE)
        self.scores = np.append(model.scores, -np.inf)
        self.unknown = int(np.flatnonzero(model.kinds == UNKNOWN)[0])
        self.scores[self.unknown] = model.scores[ids].min() - UNKNOWN_PENALTY
        self.lengths = np.ones(len(model.pieces), np.int64)
        self.lengths[ids] = lengths
        self.joined = np.unique(
            np.delete(_encode_bigrams(code_points), offsets[1:-1] - 1)
        )
        self.byte_ids = model.byte_ids()
        self.spelling = dict(zip(ids.tolist(), piece_texts, strict=True))
        self.priority = dict(zip(piece_texts, model.scores[ids].tolist(), strict=True))
        self.merges = cache(self._merges)
        self.may_follow = lru_cache(TRANSITION_CACHE_SIZE)(self._may_follow)
        self.window_path = lru_cache(WINDOW_CACHE_SIZE)(self._window_path)

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return each non-empty word's piece ids. Unknown characters fall back to UTF-8 bytes."""
        code_points = _to_code_points("".join(words.to_pylist()))
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        # A bigram that occurs in no piece is a boundary on every path, so split words there.
        is_run_start = np.ones(len(code_points), bool)
        is_run_start[1:] = find_sorted(self.joined, _encode_bigrams(code_points)) < 0
        is_run_start[word_offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        lengths = np.diff(starts, append=len(code_points))

        ids_by_end = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            positions = starts[lengths == length] + np.arange(length)[:, None]
            if self.is_bpe and length > LONG_RUN:
                ids_by_end[positions] = np.apply_along_axis(
                    self._long_path, 0, code_points[positions]
                )
            else:
                ids_by_end[positions] = self._best_paths(code_points[positions])

        is_unknown = ids_by_end == self.unknown
        fallback_bytes = [
            chr(code_point).encode() for code_point in code_points[is_unknown].tolist()
        ]
        n_ids = (ids_by_end != NO_PIECE).astype(np.int64)
        n_ids[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(ids_by_end, n_ids)
        ids[ids == self.unknown] = self.byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return to_list_array(ids, np.diff(lengths_to_offsets(n_ids)[word_offsets]))

    def _best_paths(self, code_points: np.ndarray) -> np.ndarray:
        return self._trace_back(self._last_pieces(code_points))

    def _window_path(self, window_bytes: bytes) -> np.ndarray:
        return self._best_paths(np.frombuffer(window_bytes, np.uint64)[:, None])[:, 0]

    def _long_path(self, code_points: np.ndarray) -> np.ndarray:
        """Compute the BPE path of a long run from overlapping windows, caching repeated windows.

        Each window starts at a piece boundary of the previous one. If the transition at every such
        boundary is valid, the concatenated path is the unique BPE path. Otherwise, fall back to
        searching the whole run.
        """
        path = np.empty(len(code_points), np.int32)
        start = 0
        while True:
            window = self.window_path(code_points[start : start + WINDOW].tobytes())
            ends = np.flatnonzero(window != NO_PIECE)
            previous_id = int(path[start - 1]) if start else self.unknown
            first_id = int(window[ends[0]])
            if first_id == self.unknown or not self.may_follow(
                previous_id << 32 | first_id
            ):
                return self._best_paths(code_points[:, None])[:, 0]
            path[start : start + WINDOW] = window
            if start + WINDOW >= len(code_points):
                return path
            start += ends[len(ends) * 3 // 4] + 1

    def _last_pieces(self, code_points: np.ndarray) -> np.ndarray:
        """Return backpointers (the last piece of each prefix's best path), one word per column."""
        length, n_words = code_points.shape
        word_indices = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), self.unknown)
        hashes = np.ones((length, n_words), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self.longest), end)
            hashes[starts] = combine_hashes(hashes[starts], code_points[end - 1])
            piece_ids = self._probe(hashes[starts])
            if self.is_bpe:
                self._close_transitions(backpointers[starts], piece_ids)
            path_scores = best_scores[starts] + self.scores[piece_ids]
            # If no piece ends here, treat the character as a single unknown piece.
            is_unmatched = (
                piece_ids.max(axis=0) if self.is_bpe else piece_ids[-1]
            ) == NO_PIECE
            if is_unmatched.any():
                piece_ids[-1, is_unmatched] = self.unknown
                path_scores[-1, is_unmatched] = (
                    best_scores[end - 1, is_unmatched] + self.scores[self.unknown]
                )
            best = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best, word_indices],
                piece_ids[best, word_indices],
            )
        return backpointers

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        """Recover the best paths, storing each piece id at the position of its last character."""
        paths = np.full(backpointers[1:].shape, NO_PIECE, np.int32)
        word_indices = np.arange(backpointers.shape[1])
        ends = np.full(len(word_indices), len(paths))
        while len(word_indices):
            piece_ids = backpointers[ends, word_indices]
            paths[ends - 1, word_indices] = piece_ids
            ends = ends - self.lengths[piece_ids]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return paths

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        codes, unique_hashes = pd.factorize(hashes.ravel())
        return self.ids[find_sorted(self.keys, unique_hashes)][codes].reshape(
            hashes.shape
        )

    def _close_transitions(
        self, previous_ids: np.ndarray, piece_ids: np.ndarray
    ) -> None:
        has_piece = piece_ids != NO_PIECE
        candidates = piece_ids[has_piece]
        codes, pairs = pd.factorize(previous_ids[has_piece] << 32 | candidates)
        is_allowed = np.fromiter(map(self.may_follow, pairs.tolist()), bool, len(pairs))
        piece_ids[has_piece] = np.where(is_allowed[codes], candidates, NO_PIECE)

    def _may_follow(self, packed_pair: int) -> bool:
        """Check whether BPE encodes two concatenated pieces as those same two pieces.

        ``packed_pair`` holds both piece ids in one integer. The merges of each piece are replayed
        in priority order to detect whether a merge across their boundary would be applied first.
        """
        left, right = divmod(packed_pair, 2**32)
        right_merges = self.merges(right)
        if right_merges[-1][1] != self.spelling[right] or left == self.unknown:
            return right_merges[-1][1] == self.spelling[right]
        left_merges, i, j = self.merges(left), 0, 0
        while True:
            (left_priority, _, suffix), (right_priority, prefix, _) = (
                left_merges[i],
                right_merges[j],
            )
            boundary_priority = self.priority.get(suffix + prefix, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            i, j = (i + 1, j) if left_priority >= right_priority else (i, j + 1)

    def _merges(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return a piece's merge steps as (priority, first symbol, last symbol) before each merge."""
        symbols, steps = list(self.spelling[piece_id]), []
        while True:
            priorities = [
                self.priority.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            max_priority = max(priorities, default=-math.inf)
            steps.append((max_priority, symbols[0], symbols[-1]))
            if max_priority == -math.inf:
                return steps
            position = priorities.index(max_priority)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
