"""Budget reports on the published forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.forecast import budget
from panelcast.operators.forecast.panel import actual_totals
from panelcast.queries.scenario import (
    CURRENT_CASE,
    JULY_CASE,
    OCTOBER_CASE,
    renewal_facts,
)
from panelcast.sources.datasets import read_table


def _read_published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "budget_forecasts")


def _load_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return actual_totals(renewal_facts(spark, data_dir), CURRENT_CASE)


def budget_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, inconsistent and out-of-horizon rows per budget case."""
    cases = read_table(spark, data_dir, "budget_cases")
    return budget.audit_published(_read_published_forecasts(spark, data_dir), cases)


def budget_case_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each budget case's monthly forecast accuracy against actual renewals."""
    return budget.case_accuracy(
        _read_published_forecasts(spark, data_dir), _load_actuals(spark, data_dir)
    )


def budget_worst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series by absolute error in units per budget case and product group."""
    return budget.worst_series(
        _read_published_forecasts(spark, data_dir), _load_actuals(spark, data_dir)
    )


def budget_case_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the July and October budget cases for each series."""
    published = _read_published_forecasts(spark, data_dir)
    return budget.compare_cases(
        published, JULY_CASE.budget_case, OCTOBER_CASE.budget_case
    )


def budget_case_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change from the July to October case into series, volume and rate effects."""
    published = _read_published_forecasts(spark, data_dir)
    return budget.bridge_cases(
        published, JULY_CASE.budget_case, OCTOBER_CASE.budget_case
    )


def budget_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the published forecasts along the product hierarchy."""
    return budget.roll_up(_read_published_forecasts(spark, data_dir))


def budget_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published forecast for each series and month."""
    return budget.latest_forecast(_read_published_forecasts(spark, data_dir))


def budget_year_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine months of actuals plus the October case forecast with the prior year."""
    facts = renewal_facts(spark, data_dir)
    return budget.year_outlook(
        facts, _read_published_forecasts(spark, data_dir), OCTOBER_CASE
    )
