"""Forecasting methods implemented as column expressions over arrays of monthly rates."""

from panelcast.operators.methods.arima import ARIMA
from panelcast.operators.methods.baselines import BASELINES
from panelcast.operators.methods.plug_in import python_forecaster
from panelcast.operators.methods.spikes import despiked
from panelcast.operators.methods.theta import THETA
from panelcast.operators.methods.trend_seasonal import TREND_SEASONAL

CONTESTANTS = (ARIMA, TREND_SEASONAL, THETA)

__all__ = [
    "ARIMA",
    "BASELINES",
    "CONTESTANTS",
    "THETA",
    "TREND_SEASONAL",
    "despiked",
    "python_forecaster",
]
