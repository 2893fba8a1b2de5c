"""Centred moments of every column pair in one partition, using pairwise-complete rows.

This is the executor-side part of the correlation matrix. A few matrix products per batch replace
one aggregate per pair, which keeps the cost manageable for wide tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

COMOMENTS_SCHEMA = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)

# Square matrices of counts, means, sums of squared deviations and sums of cross-products of
# deviations. Entry (i, j) describes column i over the rows where both i and j are non-null.
Moments = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce batches of double columns to one row per pair of column positions ``a <= b``."""
    batch_moments = (
        _compute_batch_moments(batch) for batch in batches if batch.num_rows
    )
    first = next(batch_moments, None)
    if first is not None:
        n, mean, squares, products = reduce(_merge_moments, batch_moments, first)
        a, b = np.triu_indices(len(n))
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": n[a, b].astype(np.int64),
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "squares_a": squares[a, b],
                "squares_b": squares[b, a],
                "products": products[a, b],
            }
        )


def _compute_batch_moments(batch: pa.RecordBatch) -> Moments:
    values = np.stack([array.to_numpy(zero_copy_only=False) for array in batch.columns])
    is_valid = ~np.isnan(values)
    weights = is_valid.astype(float)
    # Shift each column by its first non-null value so a large offset does not cost precision.
    shift = np.nan_to_num(
        np.take_along_axis(values, is_valid.argmax(axis=1)[:, None], axis=1)
    )
    shifted = np.where(is_valid, values - shift, 0.0)
    n = weights @ weights.T
    sums = shifted @ weights.T
    raw_squares = shifted**2 @ weights.T
    shifted_mean = sums / np.maximum(n, 1)
    mean = shift + shifted_mean
    squares = raw_squares - shifted_mean * sums
    products = shifted @ shifted.T - shifted_mean * sums.T

    # The subtraction above suffers catastrophic cancellation when a column is nearly constant on
    # the pairwise-complete rows, so recompute those pairs directly.
    is_unstable = squares < 1e-6 * raw_squares
    for i, j in zip(*np.nonzero(np.triu(is_unstable | is_unstable.T)), strict=True):
        pair = values[[i, j]][:, is_valid[i] & is_valid[j]]
        offsets = pair - pair[:, :1]
        centred = offsets - offsets.mean(axis=1, keepdims=True)
        mean[i, j], mean[j, i] = pair[:, 0] + offsets.mean(axis=1)
        (squares[i, j], products[i, j]), (products[j, i], squares[j, i]) = (
            centred @ centred.T
        )
    return n, np.where(n > 0, mean, 0.0), squares, products


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
    n_left, mean_left, squares_left, products_left = left
    n_right, mean_right, squares_right, products_right = right
    n = n_left + n_right
    right_weight = n_right / np.maximum(n, 1)
    delta = mean_right - mean_left
    weighted_delta = delta * n_left * right_weight
    return (
        n,
        mean_left + delta * right_weight,
        squares_left + squares_right + weighted_delta * delta,
        products_left + products_right + weighted_delta * delta.T,
    )
