"""Helpers for processing Arrow batches on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def iter_values(values: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid holding two copies of a text batch in memory."""
    return (value.as_py() for value in values)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix with one row per list."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(list_array), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
