"""Encode months as consecutive integers, so gaps and horizons can be computed by subtraction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)


def month_number(day: Column) -> Column:
    """Convert a date or timezone-naive timestamp to the number of months since January 1970."""
    return (F.year(day) - EPOCH.year) * 12 + F.month(day) - 1


def month_number_of(day: date) -> int:
    """Return the `month_number` of a Python date."""
    return (day.year - EPOCH.year) * 12 + day.month - 1


def month_start(month_num: Column | int) -> Column:
    """Convert a month number to the first day of that month."""
    return F.add_months(F.lit(EPOCH), month_num)
