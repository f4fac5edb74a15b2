"""Business rules for renewal rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.numbers import EPSILON


def renewal_rate(renewals: Column, expirations: Column) -> Column:
    """Return renewals divided by expirations, or 0 if nothing expired. The rate may exceed 1."""
    return F.when(expirations > 0, renewals / expirations).otherwise(0)


def rounded_rate(renewals: Column, expirations: Column) -> Column:
    """Return `renewal_rate` as decimal(7,3), rounded half away from zero; null on overflow.

    Integer counts use decimal division, because floating-point error can round a tie the wrong way.
    """
    decimal_rate = renewal_rate(
        renewals.cast("decimal(19,0)"), expirations.cast("decimal(19,0)")
    )
    is_integer = [
        units == units.try_cast("bigint") for units in (renewals, expirations)
    ]

    def round_to_decimal(rate: Column) -> Column:
        return F.round(rate, 3).try_cast("decimal(7,3)")

    fallback_rate = round_to_decimal(renewal_rate(renewals, expirations))
    return F.when(
        is_integer[0] & is_integer[1], round_to_decimal(decimal_rate)
    ).otherwise(fallback_rate)


def valid_rate(forecast: Column) -> Column:
    """Sanitize a forecast rate for publishing.

    Values within `EPSILON` of 0 or 1 snap to that bound. Anything else outside [0, 1], including
    null and NaN, is treated as a failed forecast and set to 0 rather than clipped: 1.02 becomes 0.
    """
    return (
        F.when(forecast.between(1 - EPSILON, 1 + EPSILON), 1.0)
        .when((forecast > EPSILON) & (forecast < 1), forecast)
        .otherwise(0.0)
    )


def rate_validation_status(forecast: Column) -> Column:
    """Return the reason `valid_rate` replaces a forecast with 0, or 'valid' if it is accepted."""
    return (
        F.when(forecast.isNull() | F.isnan(forecast), "missing")
        .when(forecast < -EPSILON, "below_zero")
        .when(forecast > 1 + EPSILON, "above_one")
        .otherwise("valid")
    )
