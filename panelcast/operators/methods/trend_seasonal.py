"""A piecewise-linear trend with yearly seasonality (Taylor and Letham 2018).

The fit is the posterior mode under that paper's priors: a sparsity-inducing Laplace prior on slope
changes, and wide normal priors on the rest. It is found by iteratively reweighted least squares.

There are two differences from the paper. Errors follow Huber's distribution, so an outlier cannot
dominate the fit. Each calendar month also has an offset from the Fourier seasonality, under a
Laplace prior just strong enough to ignore a one-off peak while retaining a recurring one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.operators.batches import (
    leading_values,
    series_matrices,
    solve_ridge_batch,
)
from panelcast.operators.forecast.fitting import Forecaster
from panelcast.operators.methods.robust import (
    huber_weights,
    estimate_noise_scale,
    row_medians,
)

MAX_CHANGEPOINTS = 25
CHANGEPOINT_SPAN = 0.8
CHANGEPOINT_SCALE = 0.05
WIDE_PRIOR_SCALE = 10.0
YEARLY_HARMONICS = 3
MIN_SEASONAL_MONTHS = 24
# A short series has about as many terms as months, so its residuals underestimate the noise.
# Floor the noise at 0.5% of the series' scale to avoid fitting rounding error.
MIN_NOISE = 0.005
# Residuals within this many standard deviations get full weight.
HUBER_LIMIT = 1.345
# The penalty on a month's offset equals the loss from this many outlier years it would explain.
OFFSET_PENALTY = 1.5
IRLS_ITERATIONS = 12


def _build_design_matrix(length: int, steps: int) -> tuple[np.ndarray, slice, slice]:
    """Return the design matrix for history and horizon, with its hinge and month-offset slices."""
    months = np.arange(length + steps)[:, None]
    last_knot = int(length * CHANGEPOINT_SPAN) - 1
    knots = np.linspace(0, last_knot, min(MAX_CHANGEPOINTS, last_knot) + 1)[1:].round()
    span = max(length - 1, 1)
    columns = [
        np.maximum(months - knots, 0) / span,
        months / span,
        np.ones_like(months),
    ]
    offsets = slice(0)
    if length >= MIN_SEASONAL_MONTHS:
        angles = 2 * np.pi * months * np.arange(1, YEARLY_HARMONICS + 1) / 12
        columns += [np.sin(angles), np.cos(angles), months % 12 == np.arange(12)]
        offsets = slice(-12, None)
    return np.hstack(columns), slice(len(knots)), offsets


def _forecast(series: np.ndarray, steps: int) -> np.ndarray:
    length = series.shape[1]
    design, hinges, offsets = _build_design_matrix(length, steps)
    x_train = design[:length]
    x_future = design[length:]
    scale = np.nan_to_num(
        row_medians(np.where(series == 0, np.nan, np.abs(series))), nan=1
    )
    scaled = series / scale

    residuals = scaled - row_medians(scaled)
    noise = estimate_noise_scale(
        np.diff(scaled, prepend=np.nan) / np.sqrt(2), MIN_NOISE
    )
    precision = np.full((len(series), design.shape[1]), WIDE_PRIOR_SCALE**-2)
    abs_coef = np.ones_like(precision)
    for _ in range(IRLS_ITERATIONS):
        precision[:, hinges] = 1 / (CHANGEPOINT_SCALE * abs_coef[:, hinges])
        precision[:, offsets] = (
            OFFSET_PENALTY * HUBER_LIMIT / (noise * abs_coef[:, offsets])
        )
        weighted = x_train.T * huber_weights(residuals, HUBER_LIMIT * noise)[:, None]
        moments = np.einsum("skt,st->sk", weighted, scaled)
        coef = solve_ridge_batch(weighted @ x_train, moments, noise**2 * precision)
        residuals = scaled - np.einsum("sk,tk->st", coef, x_train)
        abs_coef = np.abs(coef) + 1e-9
    return np.einsum("sk,tk->st", coef, x_future) * scale


def _fit_batch(rates: pa.Array, steps: pa.Array) -> pa.Array:
    horizons = steps.to_numpy()
    forecasts = np.full((len(rates), horizons.max(initial=0)), np.nan)
    for indices, series in series_matrices(rates):
        forecasts[indices] = _forecast(series, forecasts.shape[1])
    return pa.StructArray.from_arrays(
        [leading_values(forecasts, horizons)], ["forecast"]
    )


def fit_trend_seasonal(rates: Column, steps: Column) -> Column:
    """Extrapolate the last trend segment, adding yearly seasonality given two years of history."""
    return F.arrow_udf(_fit_batch, "forecast array<double>")(rates, steps)


TREND_SEASONAL = Forecaster("Prophet", fit_trend_seasonal)
