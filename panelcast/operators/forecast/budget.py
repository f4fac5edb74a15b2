"""Reports on the published forecast table.

Series IDs are only meaningful within a budget case, so these reports match on the series key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.labels import is_false_or_null, first_matching_label
from panelcast.functions.months import month_number
from panelcast.functions.numbers import (
    safe_divide,
    snap_to_zero,
    sum_where,
    sum_where_or_zero,
)
from panelcast.operators.balance import join_sharded
from panelcast.operators.forecast.panel import before_month, in_scope, key_hash
from panelcast.operators.forecast.requests import ForecastRequest, valid_horizons
from panelcast.sources.schemas import PRODUCT_HIERARCHY, SERIES_KEY

# Maximum allowed difference, in units, between a stored volume and rate * expiries.
VOLUME_TOLERANCE = 0.001


def audit_published(published: DataFrame, cases: DataFrame) -> DataFrame:
    """Count the published rows that fail data quality checks, per budget case.

    `n_outside_horizon` is null for a case that has no valid request in `cases`.
    """
    rate, expiries, renewal = map(F.col, ("renewal_rate", "expiries", "renewal"))
    violations = {
        "n_bad_rate": is_false_or_null(rate.between(0, 1)),
        "n_null_volume": expiries.isNull() | renewal.isNull(),
        "n_mismatch": F.abs(renewal - rate * expiries) > VOLUME_TOLERANCE,
    }
    month = month_number(F.col("renewal_month"))
    is_outside_horizon = (month < F.col("cutoff_month")) | (month >= F.col("end_month"))
    row_checks = (
        published.groupBy("budget_case", "renewal_month", "run_date")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
        )
        .join(valid_horizons(cases), "budget_case", "left")
        .groupBy("budget_case")
        .agg(
            F.count_distinct("run_date").alias("n_run_dates"),
            F.sum(is_outside_horizon.cast("int") * F.col("n_rows")).alias(
                "n_outside_horizon"
            ),
            *[F.sum(name).alias(name) for name in ("n_rows", *violations)],
        )
    )
    key_checks = (
        published.groupBy("budget_case", *SERIES_KEY)
        .agg(F.count_distinct("renewal_month").alias("n_months"))
        .groupBy("budget_case")
        .agg(F.count("*").alias("n_series"), F.sum("n_months").alias("n_distinct"))
    )
    return row_checks.join(key_checks, "budget_case").select(
        "budget_case",
        "n_rows",
        "n_series",
        "n_run_dates",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_surplus"),
        *violations,
        "n_outside_horizon",
    )


def _join_actuals(published: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join published rows to actual renewals, sharding skewed keys across tasks."""
    join_keys = [*SERIES_KEY, "renewal_month"]
    non_null_actuals = actuals.select(*join_keys, "renewal_units").filter(
        F.isnotnull("renewal_units")
    )
    joined = join_sharded(
        published.filter(F.isnotnull("renewal")), non_null_actuals, join_keys
    )
    return joined.withColumn("miss", F.col("renewal") - F.col("renewal_units"))


def _error_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_pairs"),
        F.sum("renewal").alias("forecast_units"),
        F.sum("renewal_units").alias("actual_units"),
        F.sum(F.abs("miss")).alias("abs_error_units"),
    ]


def case_accuracy(published: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare published and actual renewal units per budget case, product group and month."""
    return (
        _join_actuals(published, actuals)
        .groupBy("budget_case", "pnl_group", "renewal_month")
        .agg(*_error_aggregates(), F.sqrt(F.avg(F.pow("miss", 2))).alias("units_rmse"))
        .withColumn(
            "wape", safe_divide(F.col("abs_error_units"), F.col("actual_units"))
        )
    )


def worst_series(
    published: DataFrame, actuals: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the series with the largest absolute unit error per budget case and product group.

    Each task emits only its local `top_n` rows, so a large group is never ranked in a single task.
    """
    error_window = Window.partitionBy("budget_case", "pnl_group").orderBy(
        F.round("abs_error_units", 4).desc(), *SERIES_KEY
    )
    errors = (
        _join_actuals(published, actuals)
        .groupBy("budget_case", *SERIES_KEY)
        .agg(*_error_aggregates())
    )
    rank = F.row_number().over(error_window).alias("place")
    return errors.select("budget_case", rank, *errors.columns[1:]).filter(
        F.col("place") <= top_n
    )


def compare_cases(published: DataFrame, old_case: int, new_case: int) -> DataFrame:
    """Compare two budget cases per series and month, over the months that both cover."""
    is_old = F.col("budget_case") == old_case
    is_new = F.col("budget_case") == new_case
    both_cases = published.filter(is_old | is_new)
    # Safe to broadcast: at most one row per calendar day, regardless of table size.
    shared_months = (
        both_cases.groupBy("renewal_month")
        .agg((F.bool_or(is_old) & F.bool_or(is_new)).alias("is_shared"))
        .filter("is_shared")
    )
    presence = first_matching_label(
        {"added": ~F.bool_or(is_old), "dropped": ~F.bool_or(is_new)}, otherwise="both"
    )
    change = F.zeroifnull("new_renewal") - F.zeroifnull("old_renewal")
    return (
        both_cases.join(F.broadcast(shared_months), "renewal_month", "left_semi")
        .groupBy(*SERIES_KEY, "renewal_month")
        .agg(
            presence.alias("presence"),
            sum_where(is_old, F.col("expiries")).alias("old_expiries"),
            sum_where(is_new, F.col("expiries")).alias("new_expiries"),
            sum_where(is_old, F.col("renewal")).alias("old_renewal"),
            sum_where(is_new, F.col("renewal")).alias("new_renewal"),
        )
        .withColumn("renewal_change", snap_to_zero(change))
    )


def bridge_cases(
    published: DataFrame,
    old_case: int,
    new_case: int,
    by: Sequence[str] = ("pnl_group",),
) -> DataFrame:
    """Decompose the change in forecast units between two cases, per `by` and shared month.

    `old_renewal` and the five changes sum to `new_renewal`. For a series in both cases,
    `volume_change` is its change in expiries at the old rate, and `rate_change` is the remainder.
    If a value is null or old expiries are not positive, its whole change is `unexplained_change`.
    """
    presence = F.col("presence")
    change = F.col("renewal_change")
    old_rate = safe_divide(F.col("old_renewal"), F.col("old_expiries"))
    expiries_change = F.col("new_expiries") - F.col("old_expiries")
    volume_change = F.when(F.isnotnull("new_renewal"), expiries_change * old_rate)
    components = {
        "old_renewal": F.col("old_renewal"),
        "added_change": F.when(presence == "added", change),
        "dropped_change": F.when(presence == "dropped", change),
        "volume_change": volume_change,
        "rate_change": change - volume_change,
        "unexplained_change": F.when(
            (presence == "both") & volume_change.isNull(), change
        ),
        "new_renewal": F.col("new_renewal"),
    }
    totals = [
        snap_to_zero(F.zeroifnull(F.sum(expr))).alias(name)
        for name, expr in components.items()
    ]
    comparison = compare_cases(published, old_case, new_case)
    return comparison.groupBy(*by, "renewal_month").agg(
        F.count("*").alias("n_series"), *totals
    )


def roll_up(published: DataFrame) -> DataFrame:
    """Compute totals for every node of the product hierarchy, per budget case and month.

    Rows are pre-aggregated to the leaf level, so the grouping sets expand only those few totals.
    """
    group_cols = ["budget_case", "renewal_month"]
    sums = [F.sum(name).alias(name) for name in ("expiries", "renewal")]
    leaf_totals = (
        published.groupBy(*group_cols, *SERIES_KEY)
        .agg(*sums)
        .groupBy(*group_cols, *PRODUCT_HIERARCHY)
        .agg(F.count("*").alias("n_series"), *sums)
    )
    grouping_sets = [
        [*group_cols, *PRODUCT_HIERARCHY[:depth]]
        for depth in range(len(PRODUCT_HIERARCHY) + 1)
    ]
    level = sum(1 - F.grouping(name) for name in PRODUCT_HIERARCHY)
    node_totals = leaf_totals.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        level.alias("hierarchy_level"), F.sum("n_series").alias("n_series"), *sums
    )
    return node_totals.select(
        *group_cols,
        "hierarchy_level",
        *PRODUCT_HIERARCHY,
        "n_series",
        "expiries",
        "renewal",
        safe_divide(F.col("renewal"), F.col("expiries")).alias("renewal_rate"),
    )


def latest_forecast(published: DataFrame) -> DataFrame:
    """Return the most recently published row per series and month, across all budget cases."""
    precedence = F.struct(
        "run_date", "budget_case", "renewal", "expiries", "renewal_rate"
    )
    group_cols = [*SERIES_KEY, "renewal_month"]
    return (
        published.groupBy(key_hash(SERIES_KEY), *group_cols)
        .agg(
            F.max(precedence).alias("latest"),
            F.size(F.collect_set("budget_case")).cast("bigint").alias("n_cases"),
        )
        .select(
            *group_cols,
            *[
                f"latest.{name}"
                for name in ("budget_case", "renewal_rate", "expiries", "renewal")
            ],
            "n_cases",
        )
    )


def year_outlook(
    facts: DataFrame, published: DataFrame, request: ForecastRequest
) -> DataFrame:
    """Sum year-to-date actuals and the forecast for the cutoff year, per company and product group."""
    month = F.col("renewal_month")
    year = request.cutoff.year
    group_cols = ["company", "pnl_group"]
    actuals = facts.filter(
        in_scope()
        & (month >= date(year - 1, 1, 1))
        & before_month(request.cutoff_month)
    ).select(*group_cols, "renewal_month", "renewal_units")
    forecasts = published.filter(
        (F.col("budget_case") == request.budget_case)
        & month.between(request.cutoff, date(year, 12, 31))
    ).select(*group_cols, "renewal")
    return (
        actuals.unionByName(forecasts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            sum_where_or_zero(F.year(month) < year, F.col("renewal_units")).alias(
                "prior_year_units"
            ),
            sum_where_or_zero(F.year(month) == year, F.col("renewal_units")).alias(
                "actual_units"
            ),
            F.zeroifnull(F.sum("renewal")).alias("forecast_units"),
        )
        .withColumn("outlook_units", F.col("actual_units") + F.col("forecast_units"))
        .withColumn(
            "growth_factor",
            safe_divide(F.col("outlook_units"), F.col("prior_year_units")),
        )
    )
