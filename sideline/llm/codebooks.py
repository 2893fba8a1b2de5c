"""Codebook training and multi-sequence cell traversal for an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 10
_ASSIGNMENT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Two equal-sized codebooks, one per half of a vector. Each centroid pair defines a cell."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        """Run k-means on each half of the sample vectors, which must be in random order."""
        return cls(
            *(_fit_kmeans(half, n_centroids) for half in _split_subvectors(sample))
        )

    @property
    def n_cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.front) * len(self.back)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector, given by the nearest centroid for each half."""
        front, back = _split_subvectors(vectors)
        return _assign_centroids(front, self.front) * len(
            self.back
        ) + _assign_centroids(back, self.back)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in ascending order of summed distance (negative inner product).

        The heap holds only the frontier of the sorted grid, so stopping early is cheap.
        """
        front, back = _split_subvectors(query)
        distances = -(self.front @ front), -(self.back @ back)
        row_order, col_order = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        row_dists, col_dists = (np.sort(half).tolist() for half in distances)
        n_cols = len(col_order)
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, row, col = heapq.heappop(frontier)
            yield row_order[row] * n_cols + col_order[col]
            if col + 1 < n_cols:
                heapq.heappush(
                    frontier, (row_dists[row] + col_dists[col + 1], row, col + 1)
                )
            if col == 0 and row + 1 < len(row_order):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + col_dists[0], row + 1, 0)
                )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _assign_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ASSIGNMENT_BATCH_SIZE + 1)
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(KMEANS_ITERATIONS):
        labels = _assign_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
