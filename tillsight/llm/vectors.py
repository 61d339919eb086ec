"""Helpers for processing embedding columns as NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null or non-finite component."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < np.asarray(pc.list_value_length(vectors))[:, None]] = (
        np.asarray(pc.list_flatten(vectors))
    )
    return matrix


def l2_normalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (max_abs * norms).ravel()


def random_rotation(dim: int, rng: np.random.Generator) -> np.ndarray:
    """Sample a uniformly random orthogonal matrix."""
    q, r = np.linalg.qr(rng.standard_normal((dim, dim)))
    return q * np.sign(r.diagonal())
