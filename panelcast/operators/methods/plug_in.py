"""Adapter to include a custom Python function, such as a third-party model, in model selection."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.operators.forecast.fitting import Forecaster


def python_forecaster(
    name: str, predict: Callable[[np.ndarray, int], Sequence[float]]
) -> Forecaster:
    """Create a forecaster that calls `predict(rates, steps)` once per fit.

    A ValueError or ArithmeticError from `predict` fails only that fit. Other errors fail the job.
    """

    def try_predict(rates: np.ndarray | None, steps: int) -> np.ndarray | None:
        if rates is None:
            return None
        try:
            forecast = np.asarray(predict(rates.copy(), steps), float)
        except (ValueError, ArithmeticError):
            return None
        if forecast.shape != (steps,):
            raise ValueError(
                f"{name} returned {forecast.size} values for {steps} months"
            )
        return forecast

    def fit_batch(rates: pa.Array, steps: pa.Array) -> pa.Array:
        forecasts = map(
            try_predict, rates.to_numpy(zero_copy_only=False), steps.to_pylist()
        )
        return pa.array(list(forecasts), pa.list_(pa.float64()))

    def fit(rates: Column, steps: Column) -> Column:
        return F.struct(
            F.arrow_udf(fit_batch, "array<double>")(rates, steps).alias("forecast")
        )

    return Forecaster(name, fit)
