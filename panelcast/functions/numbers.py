"""Numeric helpers for NaN, infinity, floating-point error, empty sums and approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-9

# The sketch's relative rank error is at most 1 / QUANTILE_ACCURACY. A single task merges all of a
# group's partial sketches, so this is set well below Spark's default to keep them small.
QUANTILE_ACCURACY = 2000


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    double_value = value.cast("double")
    return F.when(is_finite(double_value), double_value)


def snap_to_zero(value: Column) -> Column:
    """Replace floating-point noise with 0, so results do not depend on summation order."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Min-max scale without clipping; 0 if the bounds are equal, null if any input is null."""
    offset = value - min_value
    return F.when(max_value != min_value, offset / (max_value - min_value)).when(
        offset.isNotNull(), 0.0
    )


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over rows matching `condition`; null if there are no values to sum."""
    return F.sum(F.when(condition, value))


def sum_where_or_zero(condition: Column, value: Column) -> Column:
    """Like `sum_where`, but return 0 if there are no values to sum."""
    return F.coalesce(sum_where(condition, value), F.lit(0))


def approx_quantiles(value: Column | str, probabilities: Sequence[float]) -> Column:
    """Aggregate `value` into an array of approximate quantiles; null if there are no values."""
    return F.percentile_approx(
        value, F.lit(np.asarray(probabilities, float)), QUANTILE_ACCURACY
    )
