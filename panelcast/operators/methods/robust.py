"""Huber weights, which limit the influence of any single month on a least-squares fit.

One mistyped unit count gives a rate in the thousands, and a missing month gives 0. At full weight,
one such outlier would dominate the fit. The input values are never modified.
"""

import numpy as np

# Median absolute deviation of the standard normal distribution.
NORMAL_MAD = 0.6745


def row_medians(values: np.ndarray) -> np.ndarray:
    """Return the row medians as a column vector, ignoring NaN padding."""
    counts = np.isfinite(values).sum(axis=1, keepdims=True)
    middle_values = np.take_along_axis(
        np.sort(values), np.hstack([(counts - 1) // 2, counts // 2]), axis=1
    )
    return middle_values.mean(axis=1, keepdims=True)


def estimate_noise_scale(residuals: np.ndarray, min_scale: float) -> np.ndarray:
    """Estimate each row's standard deviation from its residual MAD, floored at `min_scale`."""
    return np.maximum(row_medians(np.abs(residuals)) / NORMAL_MAD, min_scale)


def huber_weights(residuals: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Return weights of 1 within `threshold`, threshold / |residual| beyond it, and 0 for NaN."""
    return np.nan_to_num(1 / np.maximum(np.abs(residuals) / threshold, 1))
