"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.llm import ragged

_VALUES_PER_BATCH = 2**17


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        F.lit(False),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width`` columns."""
    values, offsets = ragged.from_lists(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def paired_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``left[left_idx[i]]`` and ``right[right_idx[i]]`` for each i, in bounded memory."""
    products = np.empty(len(left_idx), left.dtype)
    batch_size = max(_VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_idx[batch]] * right[right_idx[batch]]).sum(axis=1)
    return products
