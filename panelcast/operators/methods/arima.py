"""Non-seasonal ARIMA with automatic order selection (Hyndman and Khandakar 2008).

KPSS tests select the differencing order and a stepwise AICc search selects the rest. Coefficients
come from the Hannan-Rissanen regressions and are scored by their conditional sum of squares.
The mean and the regressions downweight months far from a series' median, but residuals and
forecasts are computed from the unweighted series.
Matrices hold one series per row, left-padded with NaN, and the search is vectorised across rows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.rates import rounded_rate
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

MAX_DIFFERENCES = 2
MAX_ORDER = 3
LONG_AR_ORDER = 8
KPSS_CRITICAL_VALUE = 0.463
MIN_ROOT_MODULUS = 1.01
MONTHS_PER_COEFFICIENT = 4
MIN_VARIANCE = 1e-12
# Rates are rounded to three decimals, so smaller deviations are not meaningful.
MIN_NOISE = 1e-3
# Months within this many standard deviations get full weight, so typical series have unbiased fits.
OUTLIER_THRESHOLD = 3
WIDTH_STEP = 32

# Initial candidates and steps for the stepwise search, each as (p, q, constant). A step either
# changes p and q by at most one or toggles the constant.
INITIAL_ORDERS = np.array([(0, 0, 1), (0, 0, 0), (1, 0, 1), (0, 1, 1), (2, 2, 1)])
ORDER_STEPS = np.array([(p, q, p == q == 0) for p in (-1, 0, 1) for q in (-1, 0, 1)])

FIT_SCHEMA = (
    "forecast array<double>, p int, d int, q int, has_constant boolean, constant double, "
    "ar array<double>, ma array<double>, variance double, aicc double"
)


class ArmaModels(NamedTuple):
    """Fitted models, one per row. `shocks` are the latest residuals, newest first."""

    orders: np.ndarray
    mean: np.ndarray
    ar: np.ndarray
    ma: np.ndarray
    shocks: np.ndarray
    variance: np.ndarray
    aicc: np.ndarray


class SearchData(NamedTuple):
    """Differenced series, one per row, with precomputed inputs shared by all candidate models."""

    series: np.ndarray
    level: np.ndarray
    innovations: np.ndarray
    weights: np.ndarray


def _build_lag_matrix(values: np.ndarray, num_lags: int) -> np.ndarray:
    """Return each month's previous `num_lags` values, newest first, padded with zeros."""
    padded = np.hstack([np.zeros((len(values), num_lags)), values[:, :-1]])
    return np.lib.stride_tricks.sliding_window_view(padded, num_lags, axis=1)[..., ::-1]


def _solve_weighted_least_squares(
    design: np.ndarray, target: np.ndarray, term_mask: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve weighted least squares per series. Terms outside `term_mask` get a zero coefficient."""
    design = design * weights[..., None]
    target = target * weights
    design_t = np.ascontiguousarray(design.transpose(0, 2, 1)) * term_mask[..., None]
    gram = design_t @ design_t.transpose(0, 2, 1)
    ridge = 1e-9 * np.trace(gram, axis1=1, axis2=2)[:, None] + MIN_VARIANCE
    return solve_ridge_batch(gram, np.einsum("skt,st->sk", design_t, target), ridge)


def _needs_differencing(series: np.ndarray) -> np.ndarray:
    """Return whether the KPSS test rejects level stationarity at 5% for each series."""
    n = np.isfinite(series).sum(axis=1)
    centred = np.nan_to_num(series - np.nanmean(series, axis=1, keepdims=True))
    bandwidth = (3 * np.sqrt(n) / 13).astype(int)
    long_run_ss = (centred**2).sum(axis=1)
    for lag in range(1, bandwidth.max() + 1):
        weight = np.maximum(1 - lag / (bandwidth + 1), 0)
        long_run_ss += 2 * weight * (centred[:, lag:] * centred[:, :-lag]).sum(axis=1)
    cumsum_ss = (centred.cumsum(axis=1) ** 2).sum(axis=1)
    return (long_run_ss > n * MIN_VARIANCE) & (
        cumsum_ss > KPSS_CRITICAL_VALUE * n * long_run_ss
    )


def _is_stable(coefficients: np.ndarray) -> np.ndarray:
    """Return whether all roots of 1 - c1 z - c2 z^2 - ... have modulus above MIN_ROOT_MODULUS."""
    remaining = coefficients * MIN_ROOT_MODULUS ** np.arange(1, MAX_ORDER + 1)
    stable = np.ones(len(remaining), bool)
    for _ in range(MAX_ORDER):
        stable &= np.abs(remaining[:, -1]) < 1
        reflection = remaining[:, -1:] * stable[:, None]
        lower_order = remaining[:, :-1]
        remaining = (lower_order + reflection * lower_order[:, ::-1]) / (
            1 - reflection**2
        )
    return stable


def _fit_arma(search_data: SearchData, orders: np.ndarray) -> ArmaModels:
    """Fit an ARMA model per row. Unstable or overparameterised models get an infinite AICc."""
    (series, level, innovations, weights), (p, q, constant) = search_data, orders.T
    n = np.isfinite(series).sum(axis=1)
    mean = level * constant
    centred = np.nan_to_num(series - mean[:, None])
    design = np.concatenate(
        [
            _build_lag_matrix(centred, MAX_ORDER),
            _build_lag_matrix(innovations, MAX_ORDER),
        ],
        axis=2,
    )
    term_mask = np.hstack([np.arange(MAX_ORDER) < order[:, None] for order in (p, q)])
    ar, ma = np.hsplit(
        _solve_weighted_least_squares(design, centred, term_mask, weights), 2
    )
    admissible = (
        _is_stable(ar) & _is_stable(-ma) & ((p + q) * MONTHS_PER_COEFFICIENT < n)
    )
    ma = ma * admissible[:, None]

    shocks = (centred - np.einsum("stk,sk->st", design[..., :MAX_ORDER], ar)).T.copy()
    for month in range(1, len(shocks)):
        for lag in range(min(month, q.max())):
            shocks[month] -= ma[:, lag] * shocks[month - lag - 1]
    shocks = shocks.T.copy()

    variance = np.maximum((shocks**2).sum(axis=1) / n, MIN_VARIANCE)
    n_params = p + q + constant + 1
    aicc = n * (np.log(2 * np.pi * variance) + 1) + 2 * n_params * n / np.maximum(
        n - n_params - 1, 0.5
    )
    aicc = np.where(admissible, aicc, np.inf)
    return ArmaModels(
        orders, mean, ar, ma, shocks[:, : -MAX_ORDER - 1 : -1], variance, aicc
    )


def _prepare_search_data(series: np.ndarray) -> SearchData:
    """Compute Huber weights and estimate innovations as the residuals of a long autoregression."""
    deviations = series - row_medians(series)
    weights = huber_weights(
        deviations, OUTLIER_THRESHOLD * estimate_noise_scale(deviations, MIN_NOISE)
    )
    level = np.nansum(weights * series, axis=1) / weights.sum(axis=1)
    outlier_scores = np.where(np.isnan(series), 0, 1 - weights)

    def compute_regression_weights(order: int) -> np.ndarray:
        return 1 - np.maximum(
            outlier_scores, _build_lag_matrix(outlier_scores, order).max(axis=2)
        )

    centred = np.nan_to_num(series - level[:, None])
    lags = _build_lag_matrix(centred, LONG_AR_ORDER)
    long_order = (
        np.isfinite(series).sum(axis=1, keepdims=True) // MONTHS_PER_COEFFICIENT
    )
    term_mask = np.arange(LONG_AR_ORDER) < long_order
    long_ar = _solve_weighted_least_squares(
        lags, centred, term_mask, compute_regression_weights(LONG_AR_ORDER)
    )
    innovations = centred - (lags * long_ar[:, None]).sum(axis=2)
    return SearchData(series, level, innovations, compute_regression_weights(MAX_ORDER))


def _search_orders(series: np.ndarray, d: np.ndarray) -> ArmaModels:
    """Run a stepwise search per series until no neighbouring order improves the AICc.

    The constant is always included for undifferenced rates and never for twice-differenced ones.
    """
    search_data = _prepare_search_data(series)
    best = _fit_arma(search_data, (d == 0)[:, None] * (0, 0, 1))
    unvisited = np.ones((len(series), MAX_ORDER + 1, MAX_ORDER + 1, 2), bool)
    unvisited[d == 0, :, :, 0] = unvisited[d == MAX_DIFFERENCES, :, :, 1] = False
    active_rows = np.arange(len(series))
    unvisited[active_rows, *best.orders.T] = False
    candidates = np.where(
        d[:, None, None] < MAX_DIFFERENCES, INITIAL_ORDERS, INITIAL_ORDERS * (1, 1, 0)
    )
    while True:
        is_candidate = np.zeros_like(unvisited)
        p, q, constant = candidates.transpose(2, 0, 1)
        is_candidate[
            active_rows[:, None],
            p.clip(0, MAX_ORDER),
            q.clip(0, MAX_ORDER),
            constant % 2,
        ] = True
        trials = np.argwhere(is_candidate & unvisited)
        if not len(trials):
            return best
        unvisited &= ~is_candidate
        rows = trials[:, 0]
        fitted = _fit_arma(
            SearchData(*(field[rows] for field in search_data)), trials[:, 1:]
        )
        # A series stays active only if its best trial improves on its current AICc.
        best_trials = np.lexsort((fitted.aicc, rows))[
            np.unique(rows, return_index=True)[1]
        ]
        best_trials = best_trials[
            fitted.aicc[best_trials] < best.aicc[rows[best_trials]] - 1e-6
        ]
        active_rows = rows[best_trials]
        for best_field, fitted_field in zip(best, fitted, strict=True):
            best_field[active_rows] = fitted_field[best_trials]
        candidates = best.orders[active_rows, None] + ORDER_STEPS


def _forecast_arma(series: np.ndarray, model: ArmaModels, steps: int) -> np.ndarray:
    """Forecast `steps` months ahead, with future shocks set to 0."""
    lags = np.nan_to_num(series - model.mean[:, None])[:, : -MAX_ORDER - 1 : -1]
    shocks = model.shocks
    forecast = np.empty((len(series), steps))
    for step in range(steps):
        prediction = (model.ar * lags + model.ma * shocks).sum(axis=1)
        forecast[:, step] = prediction + model.mean
        lags = np.column_stack([prediction, lags[:, :-1]])
        shocks = np.column_stack([np.zeros(len(series)), shocks[:, :-1]])
    return forecast


def _fit(series: np.ndarray, steps: int) -> dict[str, np.ndarray]:
    """Difference each series as needed, fit an ARMA model, and integrate the forecast."""
    d = np.zeros(len(series), np.int32)
    last_values = []
    for diff_order in range(MAX_DIFFERENCES):
        last_values.append(series[:, -1:])
        d += (d == diff_order) & _needs_differencing(series)
        series = np.where(
            d[:, None] > diff_order, np.diff(series, prepend=np.nan), series
        )
    model = _search_orders(series, d)
    forecast = _forecast_arma(series, model, steps)
    for diff_order, last in reversed(list(enumerate(last_values))):
        forecast = np.where(
            d[:, None] > diff_order, last + forecast.cumsum(axis=1), forecast
        )

    p, q, constant = model.orders.T
    return {
        "forecast": forecast,
        "p": p,
        "d": d,
        "q": q,
        "has_constant": constant,
        "constant": model.mean,
        "ar": model.ar,
        "ma": model.ma,
        "variance": model.variance,
        "aicc": model.aicc,
    }


def _fit_batch(rates: pa.Array, steps: pa.Array) -> pa.Array:
    horizons = steps.to_numpy()
    max_horizon = horizons.max(initial=1)
    dtype_fields = [
        ("forecast", "f8", (max_horizon,)),
        ("p", "i4"),
        ("d", "i4"),
        ("q", "i4"),
    ]
    dtype_fields += [("has_constant", "?"), ("constant", "f8")]
    dtype_fields += [("ar", "f8", (MAX_ORDER,)), ("ma", "f8", (MAX_ORDER,))]
    fits = np.zeros(len(rates), [*dtype_fields, ("variance", "f8"), ("aicc", "f8")])
    failed = np.ones(len(rates), bool)
    for indices, series in series_matrices(rates, WIDTH_STEP):
        for name, values in _fit(series, max_horizon).items():
            fits[name][indices] = values
        failed[indices] = False

    lengths = {"forecast": horizons, "ar": fits["p"], "ma": fits["q"]}
    fields = [
        (
            leading_values(fits[name], lengths[name])
            if name in lengths
            else fits[name].copy()
        )
        for name in fits.dtype.names
    ]
    return pa.StructArray.from_arrays(fields, fits.dtype.names, mask=pa.array(failed))


def fit_arima(rates: Column, steps: Column) -> Column:
    """Return the forecast and fitted model parameters, or null if the series contains a null."""
    return F.arrow_udf(_fit_batch, FIT_SCHEMA)(rates, steps)


ARIMA = Forecaster("ARIMA", fit_arima, rounded_rate)
