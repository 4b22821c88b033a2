"""Row-wise ranking and scaling of blocks of expression levels within a task."""

import numpy as np


def assign_values_by_rank(levels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Map each row's k-th smallest level to ``values[k]``, averaging the values across ties."""
    order = np.argsort(levels, axis=1)
    sorted_levels = np.take_along_axis(levels, order, axis=1)
    is_run_start = np.ones(levels.shape, dtype=bool)
    is_run_start[:, 1:] = sorted_levels[:, 1:] != sorted_levels[:, :-1]
    run_ids = np.cumsum(is_run_start) - 1
    run_means = np.bincount(run_ids, np.tile(values, len(levels))) / np.bincount(
        run_ids
    )
    result = np.empty(levels.shape)
    np.put_along_axis(result, order, run_means[run_ids].reshape(levels.shape), axis=1)
    return result


def unit_rows(levels: np.ndarray) -> np.ndarray:
    """Centre and L2-normalize rows so that their dot products are Pearson correlations.

    Constant rows become NaN.
    """
    row_ranges = np.ptp(levels, axis=1, keepdims=True)
    # Divide by the range first to avoid overflow or underflow when squaring.
    centred = (levels - levels.mean(axis=1, keepdims=True)) / np.where(
        row_ranges > 0, row_ranges, np.nan
    )
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
