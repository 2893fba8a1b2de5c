"""Cover trees over unit vectors (Beygelzimer, Kakade and Langford, 2006) and dual-tree traversal.

Uses chord distance, ``sqrt(2 - 2 * cosine)``, so that the triangle inequality holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sideline.llm.arrays import concat_ranges, find_run_starts, slice_by_size

# A chord distance computed from a cosine near 1 can be off by the square root of machine epsilon.
CHORD_TOLERANCE = 1e-6
# With at least this many child pairs, one matrix multiplication is faster than gathering each pair.
_MATMUL_MIN_PAIRS = 256
_MAX_GATHER_VALUES = 2**20


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between two unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def assign_level_centres(points: np.ndarray, n_levels: int) -> np.ndarray:
    """Return each point's centre index at radii 1, 1/2, 1/4 and so on, with one row per level.

    A centre is within the level's radius of its points and remains a centre at all deeper levels.
    Centres with the same parent are separated by more than the radius.
    """
    cosines = points @ points.T
    levels = []
    parents = np.zeros(len(points), np.int32)
    for level in range(n_levels):
        within_radius = (cosines >= 1 - 0.25**level / 2) & (parents[:, None] == parents)
        centres = np.arange(len(points), dtype=np.int32)
        unassigned = np.ones(len(points), bool)
        for point in np.flatnonzero(np.count_nonzero(within_radius, axis=1) > 1):
            if unassigned[point]:
                covered = within_radius[point] & unassigned
                centres[covered], unassigned[covered] = point, False
        levels.append(parents := centres)
    return np.array(levels)


@dataclass(frozen=True)
class TreeLevel:
    """The nodes of one tree level. Each covers a contiguous range of points in tree order."""

    starts: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


class CoverTree:
    """A tree with a root, the levels from ``assign_level_centres``, and single-point leaves."""

    def __init__(self, points: np.ndarray, nested: np.ndarray) -> None:
        assignments = np.vstack(
            [np.zeros(len(points), int), nested, np.arange(len(points))]
        )
        self.order = np.lexsort(assignments[::-1])
        self.levels = []
        for centres in assignments[:, self.order]:
            starts = find_run_starts(centres)
            distances = np.linalg.norm(points[self.order] - points[centres], axis=1)
            radii = np.maximum.reduceat(distances, starts)
            sizes = np.diff(starts, append=len(points))
            self.levels.append(TreeLevel(starts, sizes, points[centres[starts]], radii))

    def children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first child index and the child count for each of ``nodes`` at ``depth``."""
        level = self.levels[depth]
        child_level = self.levels[depth + 1]
        first = child_level.starts.searchsorted(level.starts[nodes])
        return (
            first,
            child_level.starts.searchsorted(level.starts[nodes] + level.sizes[nodes])
            - first,
        )


def close_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> list[np.ndarray]:
    """Return the indices of all point pairs across two trees with cosine >= ``threshold``.

    The trees must have equal depth and are traversed together. A node pair is pruned when its
    centres are too far apart for any points to match, and accepted in full when all must match.
    """
    max_distance = chord_distance(threshold)
    max_depth = len(left.levels) - 1
    matches = [np.empty((2, 0), np.int64)]
    frontier = np.zeros((2, 1), np.int64)
    for depth in range(1, max_depth + 1):
        level_a = left.levels[depth]
        level_b = right.levels[depth]
        next_frontier = [np.empty((2, 0), np.int64)]
        for a, b, cosines in _iter_child_pairs(left, right, depth - 1, *frontier):
            if depth == max_depth:
                matches.append(_select_positions(cosines >= threshold, a, b))
                continue
            radius_sum = level_a.radii[a] + (level_b.radii[b] + CHORD_TOLERANCE)
            may_match = cosines >= 1 - (max_distance + radius_sum) ** 2 / 2
            pairs = _select_positions(may_match, a, b)
            all_match = (
                chord_distance(cosines[may_match]) + radius_sum[may_match]
                <= max_distance
            )
            next_frontier.append(pairs[:, ~all_match])
            a, b = pairs[:, all_match]
            matches.append(
                _cross_ranges(
                    level_a.starts[a],
                    level_a.sizes[a],
                    level_b.starts[b],
                    level_b.sizes[b],
                )
            )
        frontier = np.hstack(next_frontier)
    a, b = np.hstack(matches)
    return [left.order[a], right.order[b]]


def _iter_child_pairs(
    left: CoverTree, right: CoverTree, depth: int, a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the child pairs of node pairs ``(a, b)`` and their cosines, as grids or flat arrays."""
    centres_a = left.levels[depth + 1].centres
    centres_b = right.levels[depth + 1].centres
    child_ranges = np.array([*left.children(depth, a), *right.children(depth, b)])
    n_pairs = child_ranges[1] * child_ranges[3]
    use_matmul = n_pairs >= _MATMUL_MIN_PAIRS
    for start_a, n_rows, start_b, n_columns in child_ranges[:, use_matmul].T:
        rows = np.arange(start_a, start_a + n_rows)
        columns = np.arange(start_b, start_b + n_columns)
        yield rows[:, None], columns[None, :], centres_a[rows] @ centres_b[columns].T
    small_ranges = child_ranges[:, ~use_matmul]
    for batch in slice_by_size(
        n_pairs[~use_matmul], _MAX_GATHER_VALUES // centres_a.shape[1] + 1
    ):
        rows, columns = _cross_ranges(*small_ranges[:, batch])
        yield rows, columns, np.einsum("ij,ij->i", centres_a[rows], centres_b[columns])


def _cross_ranges(
    starts: np.ndarray,
    sizes: np.ndarray,
    other_starts: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return the Cartesian product of the indices in each pair of corresponding ranges."""
    widths = np.repeat(other_sizes, sizes)
    rows = np.repeat(concat_ranges(starts, sizes), widths)
    return np.array([rows, concat_ranges(np.repeat(other_starts, sizes), widths)])


def _select_positions(mask: np.ndarray, *positions: np.ndarray) -> np.ndarray:
    return np.array(
        [np.broadcast_to(indices, mask.shape)[mask] for indices in positions]
    )
