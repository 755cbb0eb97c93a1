"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors."""

import numpy as np
import pyarrow as pa


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array. A column of equal-length lists becomes a 2-D array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy().reshape(len(column), -1 if len(column) else 0)


def to_arrow(values: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    """Convert a NumPy array to an Arrow column. A 2-D array becomes a list column."""
    if values.ndim == 1:
        return pa.array(values, mask=None if null_mask is None else to_numpy(null_mask))
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.reshape(-1), mask=null_mask)
