"""Prepared series: one row per budget case and series, holding all its months.

A series is never longer than the calendar, so it fits in one row. Gap filling, model fitting, model
selection and volume calculation then need no further shuffle or join. The columns are:

    series_key, series_id   the series' key and its sequential ID within the budget case
    budget_case, cutoff_month, horizon, valid_months   the request parameters
    history, future   sorted arrays of the months before and from the cutoff, as
                      struct<month, expiration_units, renewal_units>; future renewals are null
    has_full_key      whether all key columns are non-null
    panel_start, calendar_start, origin   the case's first month, first history month, and first
                      month to forecast
    dense_months      months from the series' start to the origin; 0 if it cannot be forecast

Months are integers, as in `functions.months`. The other functions here explode the prepared series
into long-format tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.months import month_number, month_start
from panelcast.functions.rates import renewal_rate, rounded_rate
from panelcast.operators.forecast.calendar import period
from panelcast.operators.forecast.panel import (
    UNIT_COLUMNS,
    before_month,
    validate_source_schema,
    has_full_key,
    in_scope,
    key_hash,
    series_key,
)
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.operators.numbering import add_row_numbers
from panelcast.sources.schemas import SERIES_KEY
from panelcast.sources.scratch import materialize

# Minimum series length for model fitting, including gap-filled months.
MIN_MODEL_MONTHS = 10

RateRule = Callable[[Column, Column], Column]


def prepare_series(
    facts: DataFrame,
    requests: Sequence[ForecastRequest],
    keys: Sequence[str] = SERIES_KEY,
    numbered: bool = True,
) -> DataFrame:
    """Prepare and materialize the series for any number of requests in one scan of the source.

    `series_id` numbers each case's series from 1 in key order. This requires a sort, so pass
    `numbered=False` if the ID is not needed.
    """
    return series_from_units(
        validate_source_schema(facts, keys).filter(in_scope()), requests, keys, numbered
    )


def series_from_units(
    units: DataFrame,
    requests: Sequence[ForecastRequest],
    keys: Sequence[str] = SERIES_KEY,
    numbered: bool = True,
) -> DataFrame:
    """Like `prepare_series`, but for already filtered rows, such as stored monthly totals."""
    requests = sorted(requests, key=lambda request: request.budget_case)
    cases = [request.budget_case for request in requests]
    if not cases or len(set(cases)) < len(cases):
        raise ValueError(f"budget cases must be given, each once: {cases}")

    end_month = max(request.end_month for request in requests)
    aggregated = _aggregate_by_series(units.filter(before_month(end_month)), keys)
    series = _split_at_cutoffs(aggregated, requests)
    bounds = F.array([_case_bounds(case) for case in cases])
    if numbered:
        materialized = add_row_numbers(
            series, ["budget_case", "series_key"], "series_id", extents=bounds
        )
    else:
        materialized = materialize(series, extents=bounds)

    def lookup_by_case(values: Sequence[int | None], data_type: str = "int") -> Column:
        position = F.array_position(F.lit(cases), F.col("budget_case")).cast("int")
        return F.element_at(F.lit(list(values)).cast(f"array<{data_type}>"), position)

    series_counts, panel_starts, calendar_starts, origins = zip(
        *materialized.measures["extents"], strict=True
    )
    columns = {
        "panel_start": lookup_by_case(panel_starts),
        "calendar_start": lookup_by_case(calendar_starts),
        "origin": lookup_by_case(origins),
        "dense_months": _months_until(lookup_by_case(origins)),
    }
    if numbered:
        columns["series_id"] = F.col("series_id") - lookup_by_case(
            accumulate(series_counts, initial=0), "bigint"
        )
    return materialized.rows.withColumns(columns)


def with_origin(series: DataFrame, origin_t: int | None) -> DataFrame:
    """Move the forecast origin. Later history is truncated and missing months are gap-filled."""
    origin = F.col("calendar_start") + origin_t - 1
    history = F.filter("history", lambda entry: entry["month"] < origin)
    return series.withColumns(
        {"origin": origin, "history": history, "dense_months": _months_until(origin)}
    )


def _months_until(origin: Column) -> Column:
    length = F.when(F.col("has_full_key"), origin - _get_month_at("history", 1))
    return F.greatest(length, F.lit(0)).cast("bigint")


def _aggregate_by_series(units: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the units of each series into `months`, a sorted array with one entry per month.

    This is the only step that shuffles source rows, and partial aggregation runs first. A year's
    twelve sums are pivoted into one row, so the wide key is shuffled per year instead of per month.
    """

    def build_month_sql(month: int) -> str:
        month_filter = f"FILTER (WHERE month_of_year = {month})"
        sums = ", ".join(
            f"sum({name}) {month_filter} AS {name}" for name in UNIT_COLUMNS
        )
        return f"if(count(*) {month_filter} > 0, struct(january + {month} AS month, {sums}), NULL)"

    month_of_year = F.month("renewal_month") - 1
    by_year = (
        units.select(series_key(keys), "renewal_month", *UNIT_COLUMNS)
        .withColumn("month_of_year", month_of_year)
        .withColumn("january", month_number(F.col("renewal_month")) - month_of_year)
        .groupBy("series_key", "january")
        .agg(
            F.array([F.expr(build_month_sql(month)) for month in range(12)]).alias(
                "months"
            )
        )
    )
    months = F.sort_array(F.array_compact(F.flatten(F.collect_list("months"))))
    return (
        by_year.groupBy(key_hash(["series_key"]), "series_key")
        .agg(months.alias("months"))
        .withColumn("has_full_key", has_full_key([f"series_key.{key}" for key in keys]))
        .drop("key_hash")
    )


def _split_at_cutoffs(
    series: DataFrame, requests: Sequence[ForecastRequest]
) -> DataFrame:
    request_structs = [
        F.struct(
            F.lit(request.budget_case).cast("bigint").alias("budget_case"),
            F.lit(request.cutoff_month).alias("cutoff_month"),
            F.lit(request.horizon).alias("horizon"),
            F.lit(request.valid_months).alias("valid_months"),
        )
        for request in requests
    ]
    cutoff = F.col("cutoff_month")
    last_month = cutoff + F.col("horizon") - 1
    future = F.filter(
        "months", lambda entry: entry["month"].between(cutoff, last_month)
    )

    def mask_renewals(entry: Column) -> Column:
        typed_null = F.when(F.lit(False), entry["renewal_units"])
        return entry.withField("renewal_units", typed_null)

    return (
        series.select("*", F.inline(F.array(request_structs)))
        .filter(_get_month_at("months", 1) <= last_month)
        .withColumn(
            "history", F.filter("months", lambda entry: entry["month"] < cutoff)
        )
        .withColumn("future", F.transform(future, mask_renewals))
        .drop("months")
    )


def _get_month_at(array_column: str, position: int) -> Column:
    return F.try_element_at(array_column, F.lit(position))["month"]


def _case_bounds(case: int) -> Column:
    """Aggregate a budget case's series count, first month, first history month and origin."""
    in_case = F.col("budget_case") == case
    history_start = _get_month_at("history", 1)
    return F.struct(
        F.count_if(in_case),
        F.min(F.when(in_case, F.coalesce(history_start, _get_month_at("future", 1)))),
        F.min(F.when(in_case, history_start)),
        F.max(F.when(in_case, _get_month_at("history", -1))) + 1,
    )


def is_forecastable() -> Column:
    """Return whether a series has no null keys and at least one month of history."""
    return F.col("dense_months") > 0


def has_min_history() -> Column:
    """Return whether a series has enough history for model fitting."""
    return F.col("dense_months") >= MIN_MODEL_MONTHS


def dense_rates(rule: RateRule = renewal_rate) -> Column:
    """Return a series' monthly rates from its start to the origin, filling missing rates with 0."""

    def fill_gap(entry: Column, index: Column) -> Column:
        next_month = F.coalesce(F.get("history", index + 1)["month"], F.col("origin"))
        rate = rule(
            F.coalesce(entry["renewal_units"], F.lit(0)), entry["expiration_units"]
        )
        gap = F.array_repeat(F.lit(0.0), next_month - entry["month"] - 1)
        return F.concat(F.array(rate.cast("double")), gap)

    return F.flatten(F.transform("history", fill_gap))


def _count_observed_months() -> Column:
    return F.nullif(F.size("history"), F.lit(0)).cast("bigint").alias("hist_cnt")


def _totals() -> list[Column]:
    return [
        month_start(F.col("month")).alias("renewal_month"),
        F.col("expiration_units").alias("tot_expiration_units"),
        F.col("renewal_units").alias("tot_renewal_units"),
    ]


def build_panel(series: DataFrame) -> DataFrame:
    """Build the panel with one row per series and observed month, past or future."""
    exploded = series.select(
        "*", _count_observed_months(), F.inline(F.concat("history", "future"))
    )
    return exploded.select(
        "budget_case",
        "series_key.*",
        *_totals(),
        "hist_cnt",
        month_start(F.col("panel_start")).alias("st_date"),
        (F.col("month") < F.col("cutoff_month")).cast("int").alias("is_history"),
    )


def get_series_id_mapping(series: DataFrame) -> DataFrame:
    """Map each `series_id` to its key and its count of observed history months."""
    return series.select(
        "budget_case", "series_id", "series_key.*", _count_observed_months()
    )


def get_rate_history(series: DataFrame) -> DataFrame:
    """Return the observed renewal rate per history month for each series with no null keys."""
    exploded = series.filter(is_forecastable()).select(
        "*", _count_observed_months(), F.inline("history")
    )
    return exploded.select(
        "budget_case",
        "series_id",
        period(F.col("month")).alias("t"),
        "series_key.*",
        *_totals(),
        renewal_rate(F.col("renewal_units"), F.col("expiration_units")).alias(
            "renewal_rate"
        ),
        "hist_cnt",
    )


def _explode_dense_months(series: DataFrame, **rates: Column) -> DataFrame:
    """Explode to one row per dense month, with its 0-based position, `t`, `ds` and given rates."""
    zipped_rates = F.arrays_zip(*[rate.alias(name) for name, rate in rates.items()])
    month = (F.col("origin") - F.col("dense_months") + F.col("position")).cast("int")
    return (
        series.select("*", _count_observed_months())
        .select("*", F.posexplode(zipped_rates).alias("position", "rates"))
        .select(
            "*",
            "rates.*",
            period(month).alias("t"),
            month_start(month).cast("string").alias("ds"),
        )
    )


def dense_history(series: DataFrame) -> DataFrame:
    """Build the gap-filled rate history from each series' first month up to the common origin."""
    return _explode_dense_months(
        series.filter(is_forecastable()), renewal_rate=dense_rates()
    ).select(
        "budget_case",
        "series_id",
        "t",
        "ds",
        "renewal_rate",
        "hist_cnt",
        "dense_months",
    )


def build_model_input(series: DataFrame) -> DataFrame:
    """Build the dense history of series long enough to fit, with a three-decimal rate for ARIMA."""
    exploded = _explode_dense_months(
        series.filter(has_min_history()),
        renewal_rate=dense_rates(),
        arima_rate=dense_rates(rounded_rate),
    )
    return exploded.select(
        "budget_case",
        "series_id",
        "t",
        (F.col("position") + 1).alias("seq_no"),
        "ds",
        "renewal_rate",
        F.col("arima_rate").cast("decimal(7,3)"),
    )
