"""Conversions between Arrow list arrays and NumPy, avoiding per-row Python overhead."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CELLS_PER_MATRIX = 1 << 15


def series_matrices(
    rates: pa.ListArray, width_step: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (batch row indices, matrix) for the non-empty series whose values are all finite.

    Each series is left-padded with NaN to a multiple of `width_step`. Padding depends only on the
    length of that series, so its result is independent of the other series in the batch.
    """
    lengths = rates.value_lengths().fill_null(0).to_numpy()
    values = rates.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    nonfinite_cumsum = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    is_valid = (lengths > 0) & (
        nonfinite_cumsum[ends] == nonfinite_cumsum[ends - lengths]
    )
    widths = -(-lengths // width_step) * width_step
    for width in np.unique(widths[is_valid]):
        bucket_idx = np.flatnonzero(is_valid & (widths == width))
        chunk_size = max(1, CELLS_PER_MATRIX // width)
        months_back = np.arange(width, 0, -1)
        for row_idx in np.split(
            bucket_idx, range(chunk_size, len(bucket_idx), chunk_size)
        ):
            matrix = values.take(ends[row_idx, None] - months_back, mode="clip")
            yield row_idx, np.where(
                months_back <= lengths[row_idx, None], matrix, np.nan
            )


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run (the exclusive prefix sum of `counts`)."""
    return counts.cumsum() - counts


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    return np.arange(counts.sum()) - run_offsets(counts).repeat(counts)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Group flat values into an Arrow list array in which list i has `counts[i]` elements."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def leading_values(matrix: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Return the first `counts[i]` values of each row i as an Arrow list array."""
    return to_list_array(matrix[np.arange(matrix.shape[1]) < counts[:, None]], counts)


def solve_ridge_batch(
    gram: np.ndarray, moments: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Solve batched normal equations for ridge coefficients, with a positive penalty per term."""
    penalised_gram = gram + penalty[..., None] * np.eye(moments.shape[-1])
    return np.linalg.solve(penalised_gram, moments[..., None])[..., 0]
