"""Queries that parse, publish and evaluate the budget case fitted by external scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.forecast import diagnostics
from panelcast.operators.forecast import returns as outside
from panelcast.operators.forecast.calendar import series_calendar, source_calendar
from panelcast.operators.forecast.contest import model_volumes, model_leaderboard
from panelcast.operators.forecast.series import prepare_series
from panelcast.plans.forecasting import publish_external_forecasts
from panelcast.queries.scenario import (
    CURRENT_CASE,
    EXTERNAL_CASE,
    RUN_TIME,
    copy_published_forecasts,
    renewal_facts,
)
from panelcast.sources.datasets import read_table
from panelcast.sources.schemas import SERIES_KEY
from panelcast.sources.scratch import create_scratch_dir
from panelcast.sources.tables import replace_table


def _read_returns_and_register(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "forecaster_returns"),
        read_table(spark, data_dir, "series_register"),
    )


def _prepare_external_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_series(
        renewal_facts(spark, data_dir), [EXTERNAL_CASE], numbered=False
    )


def _build_external_candidates(series: DataFrame, data_dir: str) -> DataFrame:
    results, register = _read_returns_and_register(series.sparkSession, data_dir)
    parsed = outside.parse_result_tags(results, series_calendar(series))
    return outside.rank_external_models(
        series, outside.join_registered_results(parsed, register)
    )


def _read_tagged_returns_and_register(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    results, register = _read_returns_and_register(spark, data_dir)
    calendar = source_calendar(renewal_facts(spark, data_dir), EXTERNAL_CASE)
    return outside.parse_result_tags(results, calendar), register


def forecaster_returns_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected external results with rejection reasons, for the script owners to review."""
    return outside.get_rejected_results(
        *_read_tagged_returns_and_register(spark, data_dir)
    )


def forecaster_returns_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse external results into typed forecasts and error metrics, quarantining invalid rows."""
    parsed, register = _read_tagged_returns_and_register(spark, data_dir)
    rejected = outside.get_rejected_results(parsed, register)
    replace_table(rejected, f"{create_scratch_dir(spark)}/rejected_returns")
    return outside.get_valid_results(parsed, register)


def forecast_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each external model's forecast rates to renewal units and write them to a table."""
    volumes = model_volumes(
        _build_external_candidates(_prepare_external_series(spark, data_dir), data_dir)
    ).select(
        F.col("series_id").alias("series_ref"),
        "model_name",
        *SERIES_KEY,
        "renewal_month",
        "renewal_rate",
        "expiries",
        "renewal",
    )
    return replace_table(volumes, f"{create_scratch_dir(spark)}/model_volumes").rows


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the external models within each series by their latest reported error."""
    return outside.rank_external_results(*_read_returns_and_register(spark, data_dir))


def model_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series in which each external model ranks first."""
    return model_leaderboard(model_ranking(spark, data_dir))


def champion_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the budget case from external champion and fallback forecasts, then read it back."""
    target = copy_published_forecasts(spark, data_dir)
    results, register = _read_returns_and_register(spark, data_dir)
    facts = renewal_facts(spark, data_dir)
    work_dir = create_scratch_dir(spark)
    publish_external_forecasts(
        facts, results, register, target, EXTERNAL_CASE, work_dir, RUN_TIME
    )
    return target.read([EXTERNAL_CASE.budget_case])


def uncovered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that have no champion forecast, with the reason for each."""
    candidates = _build_external_candidates(
        _prepare_external_series(spark, data_dir), data_dir
    )
    return diagnostics.explain_uncovered(outside.deduplicate_series(candidates))


def zeroed_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of setting out-of-range forecast rates to zero."""
    return diagnostics.count_by_validation_status(
        _build_external_candidates(_prepare_external_series(spark, data_dir), data_dir)
    )


def champion_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each champion was still the best model given three more months of actuals."""
    cases = [EXTERNAL_CASE, CURRENT_CASE]
    series = prepare_series(renewal_facts(spark, data_dir), cases, numbered=False)
    is_current = F.col("budget_case") == CURRENT_CASE.budget_case
    candidates = _build_external_candidates(series.filter(~is_current), data_dir)
    return diagnostics.compare_in_hindsight(candidates, series.filter(is_current))
