"""An optional Hampel filter, for sources whose isolated spikes are known to be errors.

It modifies a forecaster's input values, and also removes single-month seasonal peaks. It applies
only to forecasters wrapped in `despiked`.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.operators.batches import series_matrices
from panelcast.operators.forecast.fitting import Forecaster

WINDOW_RADIUS = 2
SPIKE_THRESHOLD = 3


def remove_spikes(series: np.ndarray) -> np.ndarray:
    """Replace values far from the centred five-month rolling median with that median.

    Deviations are scaled by the series' median absolute monthly change. Level shifts lasting at
    least three months are preserved. Rows may be left-padded with NaN.
    """
    months = np.arange(series.shape[1])
    if len(months) <= 2 * WINDOW_RADIUS:
        return series
    first_valid = np.isnan(series).sum(axis=1, keepdims=True)
    centres = months.clip(first_valid + WINDOW_RADIUS, months[-1] - WINDOW_RADIUS)
    windows = np.lib.stride_tricks.sliding_window_view(
        series, 2 * WINDOW_RADIUS + 1, axis=1
    )
    medians = np.take_along_axis(
        np.sort(windows)[..., WINDOW_RADIUS], centres - WINDOW_RADIUS, axis=1
    )
    scale = np.nanmedian(np.abs(np.diff(series)), axis=1, keepdims=True)
    # Widen the tolerance at the ends, where windows are off-centre and trend alone adds deviation.
    tolerance = scale * (SPIKE_THRESHOLD + np.abs(months - centres))
    return np.where(
        (scale > 0) & (np.abs(series - medians) > tolerance), medians, series
    )


def _filter_batch(rates: pa.Array) -> pa.Array:
    filtered = [None] * len(rates)
    for indices, series in series_matrices(rates):
        for index, values in zip(indices, remove_spikes(series), strict=True):
            filtered[index] = values
    return pa.array(filtered, pa.list_(pa.float64()))


def despiked(forecaster: Forecaster) -> Forecaster:
    """Wrap a forecaster to fit on filtered series. Evaluation still uses the unfiltered values."""

    def fit(rates: Column, steps: Column) -> Column:
        return forecaster.fit(F.arrow_udf(_filter_batch, "array<double>")(rates), steps)

    return replace(forecaster, fit=fit)
