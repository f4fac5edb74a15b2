"""Arithmetic on array columns, which store one time series per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `body`.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive expression
    referenced in one would otherwise be recomputed for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty or contains a null."""
    return let(values, lambda arr: F.try_divide(array_sum(arr), F.size(arr)))


def last_elements(values: Column, count: Column | int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return let(
        values,
        lambda arr: F.slice(arr, F.greatest(F.size(arr) - count + 1, F.lit(1)), count),
    )


def first_match(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies `predicate`, or null if there is none."""
    return F.get(F.filter(values, predicate), 0)


def array_rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error between two arrays of equal length."""
    return F.sqrt(
        array_mean(F.zip_with(actual, predicted, lambda a, p: F.pow(a - p, 2)))
    )
