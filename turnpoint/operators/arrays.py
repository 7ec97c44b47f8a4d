"""Helpers for the few steps that run NumPy on Arrow batches inside tasks."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(points: np.ndarray, reference_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product; imprecise near zero."""
    sq_distances = points @ (-2 * reference_points.T)
    sq_distances += np.square(points).sum(axis=1)[:, None]
    sq_distances += np.square(reference_points).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


register_pickle_by_value(__name__)
