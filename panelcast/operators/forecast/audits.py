"""Audit a forecast run's input data, dropped rows and expected size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.labels import is_false_or_null, first_matching_label
from panelcast.functions.numbers import approx_quantiles
from panelcast.functions.rates import renewal_rate
from panelcast.operators.forecast.panel import (
    actual_totals,
    before_month,
    has_full_key,
    has_required_flag,
    in_scope,
    is_evaluated,
)
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.operators.forecast.series import is_forecastable, has_min_history
from panelcast.sources.schemas import SERIES_KEY
from panelcast.sources.scratch import materialize
from panelcast.sources.sizing import use_small_partitions

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14


def audit_source(
    facts: DataFrame, request: ForecastRequest, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Count source rows and data quality issues by product group and first matching drop reason."""
    month, expired, renewed = map(
        F.col, ("renewal_month", "expiration_units", "renewal_units")
    )
    reason = first_matching_label(
        {
            "no_month": month.isNull(),
            "beyond_horizon": ~before_month(request.end_month),
            "not_evaluated": is_false_or_null(is_evaluated()),
            "not_primary": is_false_or_null(has_required_flag("is_primary_product")),
            "free_revenue": is_false_or_null(has_required_flag("is_free_revenue")),
            "free_trial": is_false_or_null(has_required_flag("free_trial_flag")),
            "null_key": ~has_full_key(keys),
        },
        otherwise="kept",
    )
    return facts.groupBy("pnl_group", reason.alias("reason")).agg(
        F.count("*").alias("n_rows"),
        F.sum(expired).alias("expiration_units"),
        F.count_if(F.dayofmonth(month) > 1).alias("n_mid_month"),
        F.count_if(expired.isNull() | renewed.isNull()).alias("n_null_units"),
        F.count_if((expired < 0) | (renewed < 0)).alias("n_negative"),
        F.count_if(renewed > expired).alias("n_over_renewed"),
    )


def route_series(series: DataFrame) -> DataFrame:
    """Return each prepared series' forecast route, month counts and total future expirations."""
    route = first_matching_label(
        {
            "null_key": ~F.col("has_full_key"),
            "future_only": ~is_forecastable(),
            "fallback": ~has_min_history(),
        },
        otherwise="model",
    )
    expiries = F.aggregate(
        "future.expiration_units",
        F.lit(None).cast("bigint"),
        lambda acc, units: F.coalesce(acc + units, acc, units),
    )
    return series.select(
        "series_key.*",
        route.alias("route"),
        F.size("history").cast("bigint").alias("observed_months"),
        "dense_months",
        F.size("future").cast("bigint").alias("future_months"),
        expiries.alias("future_expiries"),
    )


def estimate_active_series(
    facts: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Estimate distinct series and companies per product group and month, per group, and overall.

    HyperLogLog sketches are built once at the finest grain, then merged for the coarser grains.
    """
    # Spark's hash skips nulls, so also hash a null indicator for each key column.
    key_hash = F.xxhash64(*keys, *[F.isnull(key) for key in keys])
    monthly_sketches = (
        facts.filter(in_scope())
        .select(
            "pnl_group",
            F.trunc("renewal_month", "month").alias("renewal_month"),
            key_hash.alias("key_hash"),
            # The sketch ignores empty strings, which are valid company names, so add a prefix.
            F.concat(F.lit("."), "company").alias("company"),
        )
        .groupBy("pnl_group", "renewal_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("key_hash", SKETCH_BITS).alias("series"),
            F.hll_sketch_agg("company", SKETCH_BITS).alias("companies"),
        )
    )
    grain = first_matching_label(
        {
            "all": F.grouping("pnl_group") == 1,
            "group": F.grouping("renewal_month") == 1,
        },
        otherwise="month",
    )
    counts = monthly_sketches.rollup("pnl_group", "renewal_month").agg(
        grain.alias("grain"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("series")).alias("approx_series"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("approx_companies"),
    )
    return counts.select(
        "grain",
        "pnl_group",
        "renewal_month",
        "n_rows",
        "approx_series",
        "approx_companies",
    )


def estimate_rate_quantiles(facts: DataFrame, request: ForecastRequest) -> DataFrame:
    """Estimate the p10, p50 and p90 of the series' observed rates per product group and month.

    Each task holds a partial sum for every series and month it reads, so the report is
    materialized eagerly, using small partitions.
    """
    rate = renewal_rate(F.col("renewal_units"), F.col("expiration_units"))
    rates = actual_totals(facts, request).select(
        "pnl_group", "renewal_month", rate.alias("rate")
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = approx_quantiles("rate", list(probabilities.values()))
    rate_quantiles = (
        rates.dropna(subset="rate")
        .groupBy("pnl_group", "renewal_month")
        .agg(
            F.count("*").alias("n_series"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
    with use_small_partitions(facts):
        return materialize(rate_quantiles).rows
