"""Helpers that convert Arrow list columns to NumPy matrices inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Lists = pa.Array | pa.ChunkedArray


def flatten_lists(lists: Lists) -> np.ndarray:
    """Flatten a list column into a single NumPy array, preserving order."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: Lists) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False)


def to_padded_matrix(lists: Lists) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per list, right-padded with zeros, and a mask of the non-padding entries."""
    lengths = list_lengths(lists)
    valid_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(valid_mask.shape)
    matrix[valid_mask] = flatten_lists(lists)
    return matrix, valid_mask


def to_daily_matrix(
    series: pa.Table | pa.RecordBatch, missing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot `return_series` rows into a coin-by-day matrix and return it with the day of each column."""
    days, col_idx = np.unique(flatten_lists(series["days"]), return_inverse=True)
    row_idx = np.repeat(np.arange(series.num_rows), list_lengths(series["days"]))
    matrix = np.full((series.num_rows, len(days)), missing)
    matrix[row_idx, col_idx] = flatten_lists(series["returns"])
    return matrix, days
