"""Build the calendar that maps a forecast run's months to period indexes.

Period `t` is 1 in the first month in which any series has history. The origin, the first month to
forecast, follows the last month in which any series has history, so it may precede the cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.months import month_number, month_start
from panelcast.operators.forecast.panel import before_month, in_scope
from panelcast.operators.forecast.requests import ForecastRequest


def period(month: Column) -> Column:
    """Convert a month number to its period index `t`. Requires a `calendar_start` column."""
    return month - F.col("calendar_start") + 1


def get_origin_period(series: DataFrame) -> int | None:
    """Return the origin's `t` for one request's prepared series, or None if there is no history."""
    first_row = series.select(period(F.col("origin"))).first()
    return first_row[0] if first_row else None


def source_calendar(facts: DataFrame, request: ForecastRequest) -> DataFrame:
    """Build a request's calendar in a single scan that does not read the series key columns."""
    history = facts.filter(in_scope() & before_month(request.cutoff_month))
    start, origin = history.agg(
        month_number(F.min("renewal_month")), month_number(F.max("renewal_month")) + 1
    ).first()
    return _build_calendar(facts.sparkSession, start, origin, request.horizon)


def series_calendar(series: DataFrame) -> DataFrame:
    """Build the calendar from one request's prepared series, which all share the same bounds."""
    bounds = series.select("calendar_start", "origin", "horizon").first()
    return _build_calendar(series.sparkSession, *(bounds or (None, None, 0)))


def case_calendars(series: DataFrame) -> DataFrame:
    """Build a calendar for each `budget_case` in the prepared series."""
    start = F.col("calendar_start")
    origin = F.col("origin")
    bounds = series.select("budget_case", start, origin, "horizon").distinct()
    months = F.explode(F.sequence(start, origin + F.col("horizon") - 1))
    columns = _calendar_columns(F.col("month"), start, origin)
    return bounds.withColumn("month", months).select("budget_case", *columns)


def _build_calendar(
    spark: SparkSession, start: int | None, origin: int | None, horizon: int
) -> DataFrame:
    if start is None:
        start = origin = horizon = 0
    months = spark.range(start, origin + horizon, numPartitions=1)
    return months.select(
        _calendar_columns(F.col("id").cast("int"), F.lit(start), F.lit(origin))
    )


def _calendar_columns(month: Column, start: Column, origin: Column) -> list[Column]:
    return [
        month_start(month).alias("renewal_month"),
        (month - start + 1).alias("t"),
        (origin - start).alias("act_max_t"),
        (origin - start + 1).alias("origin_t"),
    ]
