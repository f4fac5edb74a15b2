"""The optimised Theta method (Fiorucci et al. 2016).

The method smooths theta * y + (1 - theta) * line, where the line is the least-squares trend of the
series y, and combines the smoothed level with that line. Smoothing is linear, so this is equivalent
to smoothing y itself and adding a drift:

    prediction = level + drift * lag,    drift = (1 - 1 / theta) * slope

where `lag` is the number of months by which the level lags a linear trend. The squared one-step
error is therefore quadratic in the drift, and one pass per smoothing constant covers every theta.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.operators.batches import leading_values, series_matrices
from panelcast.operators.forecast.fitting import Forecaster

THETA_GRID = np.array([1, 1.5, 2, 3, 5])
ALPHA_GRID = np.arange(1, 10) / 10
TIE_TOLERANCE = 1e-12

THETA_RANGE = (1.0, 10.0)
ALPHA_RANGE = (0.05, 0.95)
# The continuous search samples most densely at small alphas, where the error changes fastest,
# then refines between the neighbours of the best alpha.
ALPHA_COARSE_GRID = np.union1d(ALPHA_GRID, np.geomspace(*ALPHA_RANGE, 40))
ALPHA_REFINEMENT_FACTORS = 1.08 ** np.linspace(-1, 1, 17)


class SmoothingResult(NamedTuple):
    """Final state and sums of error and lag products, per smoothing constant and series."""

    level: np.ndarray
    lag: np.ndarray
    error_error: np.ndarray
    error_lag: np.ndarray
    lag_lag: np.ndarray

    def squared_error(self, drift: np.ndarray) -> np.ndarray:
        """Return the sum of squared one-step errors (SSE) for the given drift."""
        return np.maximum(
            self.error_error - drift * (2 * self.error_lag - drift * self.lag_lag), 0
        )


def _smooth(series: np.ndarray, alpha: np.ndarray) -> SmoothingResult:
    level = np.tile(series[:, 0], (len(alpha), 1))
    lag = np.zeros_like(alpha)
    error_error, error_lag, lag_lag = np.zeros((3, *level.shape))
    for rate in series.T:
        error = rate - level
        error_error += error * error
        error_lag += error * lag
        lag_lag += lag * lag
        level = level + alpha * error
        lag = 1 + (1 - alpha) * lag
    return SmoothingResult(level, lag, error_error, error_lag, lag_lag)


def _estimate_slope(series: np.ndarray) -> np.ndarray:
    months = np.arange(series.shape[1]) - (series.shape[1] - 1) / 2
    return ((series - series[:, :1]) * months).sum(axis=1) / (months**2).sum()


def _fit(series: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    smoothed = _smooth(series, ALPHA_GRID[:, None])
    drifts = (1 - 1 / THETA_GRID[:, None]) * _estimate_slope(series)
    sse = smoothed.squared_error(drifts[:, None]).reshape(-1, len(series))
    best_idx = (sse <= sse.min(axis=0) + TIE_TOLERANCE).argmax(axis=0)
    theta_idx, alpha_idx = np.divmod(best_idx, len(ALPHA_GRID))
    row_idx = np.arange(len(series))
    lags = smoothed.lag[alpha_idx] + np.arange(steps)
    forecast = (
        smoothed.level[alpha_idx, row_idx, None]
        + drifts[theta_idx, row_idx, None] * lags
    )
    return forecast, THETA_GRID[theta_idx], ALPHA_GRID[alpha_idx]


def _select_best_params(series: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """Return the best (theta, alpha, SSE) per series, solving for theta in closed form."""
    smoothed = _smooth(series, alpha)
    slope = _estimate_slope(series)
    curvature = slope * smoothed.lag_lag
    vertex = smoothed.error_lag / np.where(curvature == 0, np.inf, curvature)
    min_theta, max_theta = THETA_RANGE
    theta = 1 / np.clip(1 - vertex, 1 / max_theta, 1 / min_theta)
    sse = smoothed.squared_error((1 - 1 / theta) * slope)
    candidates = np.stack(np.broadcast_arrays(theta, alpha, sse))
    return candidates[:, sse.argmin(axis=0), np.arange(len(series))]


def _search_params(series: np.ndarray) -> np.ndarray:
    _, alpha, _ = _select_best_params(series, ALPHA_COARSE_GRID[:, None])
    best = _select_best_params(
        series, np.clip(ALPHA_REFINEMENT_FACTORS[:, None] * alpha, *ALPHA_RANGE)
    )
    drifts = (1 - 1 / THETA_GRID[:, None, None]) * _estimate_slope(series)
    grid_sse = _smooth(series, ALPHA_GRID[:, None]).squared_error(drifts)
    return np.vstack([best, grid_sse.min(axis=(0, 1))])


def _fit_batch(rates: pa.Array, steps: pa.Array) -> pa.Array:
    horizons = steps.to_numpy()
    forecast = np.full((len(rates), horizons.max(initial=0)), np.nan)
    theta, alpha = np.full((2, len(rates)), np.nan)
    for indices, series in series_matrices(rates):
        forecast[indices], theta[indices], alpha[indices] = _fit(
            series, forecast.shape[1]
        )
    fields = [leading_values(forecast, horizons), theta, alpha]
    return pa.StructArray.from_arrays(fields, ["forecast", "theta", "alpha"])


def _search_batch(rates: pa.Array) -> pa.Array:
    results = np.full((4, len(rates)), np.nan)
    for indices, series in series_matrices(rates):
        results[:, indices] = _search_params(series)
    return pa.StructArray.from_arrays(
        list(results), ["theta", "alpha", "sse", "grid_sse"]
    )


def fit_theta(rates: Column, steps: Column) -> Column:
    """Forecast with the best grid point. Ties go to the smaller theta, then the smaller alpha."""
    schema = "forecast array<double>, theta double, alpha double"
    return F.arrow_udf(_fit_batch, schema)(rates, steps)


def optimize_theta(rates: Column) -> Column:
    """Minimise the one-step SSE over continuous ranges; `grid_sse` is the minimum on the grid."""
    schema = "theta double, alpha double, sse double, grid_sse double"
    return F.arrow_udf(_search_batch, schema)(rates)


THETA = Forecaster("Theta", fit_theta)
