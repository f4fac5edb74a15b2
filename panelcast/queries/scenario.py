"""Budget cases and input helpers shared by the built-in forecast queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.operators.forecast.series import prepare_series
from panelcast.plans.publishing import PublishedForecasts
from panelcast.sources.datasets import read_table
from panelcast.sources.scratch import create_scratch_dir

# The current budget case, and the earlier one whose models were fitted by external scripts.
CURRENT_CASE = ForecastRequest("2024-04-01")
EXTERNAL_CASE = ForecastRequest("2024-01-01")
# Completed cases in the published table.
JULY_CASE = ForecastRequest("2023-07-01")
OCTOBER_CASE = ForecastRequest("2023-10-01")
BACKTEST_CASES = (ForecastRequest("2023-04-01"), JULY_CASE, OCTOBER_CASE, EXTERNAL_CASE)

RUN_TIME = datetime(2024, 7, 11, 6)


def renewal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table of raw subscription units."""
    return read_table(spark, data_dir, "renewal_facts")


def prepare_current_series(
    spark: SparkSession, data_dir: str, numbered: bool = True
) -> DataFrame:
    """Prepare the time series for the current budget case."""
    return prepare_series(
        renewal_facts(spark, data_dir), [CURRENT_CASE], numbered=numbered
    )


def copy_published_forecasts(spark: SparkSession, data_dir: str) -> PublishedForecasts:
    """Create a scratch copy of the published table to use as a run's target."""
    table = PublishedForecasts(spark, f"{create_scratch_dir(spark)}/budget_forecasts")
    table.take_over(read_table(spark, data_dir, "budget_forecasts"))
    return table
