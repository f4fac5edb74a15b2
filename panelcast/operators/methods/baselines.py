"""Baseline forecasters that a fitted model must outperform to justify its cost."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.arrays import array_mean
from panelcast.operators.forecast.fitting import Forecaster


def _forecast_naive(rates: Column, steps: Column) -> Column:
    return F.struct(F.array_repeat(F.element_at(rates, -1), steps).alias("forecast"))


def _forecast_mean(rates: Column, steps: Column) -> Column:
    return F.struct(F.array_repeat(array_mean(rates), steps).alias("forecast"))


def _forecast_drift(rates: Column, steps: Column) -> Column:
    first, last = rates[0], F.element_at(rates, -1)
    forecast = F.transform(
        F.sequence(F.lit(1), steps),
        lambda step: last + step * (last - first) / (F.size(rates) - 1),
    )
    return F.struct(forecast.alias("forecast"))


BASELINES = (
    Forecaster("last", _forecast_naive),
    Forecaster("mean", _forecast_mean),
    Forecaster("drift", _forecast_drift),
)
