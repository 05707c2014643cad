"""Convert the return series in a task's Arrow batch to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = pa.Table | pa.RecordBatch


def flatten_array_column(rows: Rows, column: str) -> np.ndarray:
    """Flatten an array column into a 1-D NumPy array in row order."""
    return np.asarray(pc.list_flatten(rows[column]))


def build_return_matrix(
    series: Rows, days: np.ndarray, absent: float = 0.0
) -> np.ndarray:
    """Build a series-by-day return matrix. ``days`` must be sorted and cover all series."""
    lengths = np.asarray(pc.list_value_length(series["days"]))
    row_idx = np.repeat(np.arange(series.num_rows), lengths)
    matrix = np.full((series.num_rows, len(days)), absent)
    col_idx = np.searchsorted(days, flatten_array_column(series, "days"))
    matrix[row_idx, col_idx] = flatten_array_column(series, "returns")
    return matrix


def stack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a non-empty column of equal-length arrays into a matrix."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_array_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
