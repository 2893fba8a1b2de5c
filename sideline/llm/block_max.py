"""Exact top-k search of sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from sideline.llm.arrays import lengths_to_offsets, concat_ranges

VECTORS_PER_BLOCK = 64
_INITIAL_BLOCKS = 4
_SCORE_TOLERANCE = 1e-12


class BlockMaxIndex:
    """Posting lists partitioned into blocks of vectors, with each term's max weight per block."""

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
    ) -> None:
        """Build the index from postings ``(vector_ids[i], terms[i], weights[i])``, weights > 0."""
        self.n_blocks = int(vector_ids.max(initial=0)) // VECTORS_PER_BLOCK + 1
        cells = terms * self.n_blocks + vector_ids // VECTORS_PER_BLOCK
        order = np.argsort(cells, kind="stable")
        self.slots = (vector_ids % VECTORS_PER_BLOCK).astype(np.uint8)[order]
        self.weights = weights[order]
        self.offsets = lengths_to_offsets(
            np.bincount(cells, minlength=n_terms * self.n_blocks)
        )
        self.maxima = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.maxima.reshape(-1), cells, weights)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive inner product.

        Blocks are scanned in descending order of their upper bounds, until no remaining block can
        reach the k-th best score. Ties are broken by the lower vector id.
        """
        upper_bounds = weights @ self.maxima[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        min_score = np.finfo(float).tiny
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            products = self._products(terms, weights, blocks)
            block_idx, slot = np.nonzero(products >= min_score)
            top_ids = np.append(top_ids, blocks[block_idx] * VECTORS_PER_BLOCK + slot)
            scores = np.append(scores, products[block_idx, slot])
            top_idx = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_idx]
            scores = scores[top_idx]
            if len(top_ids) == k:
                min_score = scores[-1]
                pending = pending[upper_bounds[pending] >= min_score - _SCORE_TOLERANCE]
            batch_size *= 4
        return top_ids, scores

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        cells = (blocks[:, None] + terms * self.n_blocks).ravel()
        lengths = self.offsets[cells + 1] - self.offsets[cells]
        postings = concat_ranges(self.offsets[cells], lengths)
        block_idx, term_idx = np.divmod(
            np.repeat(np.arange(len(cells)), lengths), len(terms)
        )
        return np.bincount(
            block_idx * VECTORS_PER_BLOCK + self.slots[postings],
            self.weights[postings] * weights[term_idx],
            len(blocks) * VECTORS_PER_BLOCK,
        ).reshape(len(blocks), VECTORS_PER_BLOCK)
