"""Validation, NumPy conversion and normalization of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, not all zeros, and has no null or non-finite elements."""
    # Spark orders NaN above infinity, so one comparison rejects both.
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
