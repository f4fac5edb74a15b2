"""Queries that run individual forecasting methods and compare their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numbers import snap_to_zero
from panelcast.operators.balance import repartition_small_input
from panelcast.operators.forecast.calendar import get_origin_period
from panelcast.operators.forecast.contest import select_final_volumes, fallback_rows
from panelcast.operators.forecast.diagnostics import (
    backtest_errors,
    backtest_pairs,
    model_skill,
    with_intervals,
)
from panelcast.operators.forecast.fitting import (
    Forecaster,
    fit_and_rank_models,
    fit_forecasters,
    explode_forecasts,
)
from panelcast.operators.forecast.series import (
    dense_rates,
    has_min_history,
    prepare_series,
)
from panelcast.operators.methods import (
    ARIMA,
    BASELINES,
    CONTESTANTS,
    THETA,
    TREND_SEASONAL,
)
from panelcast.operators.methods.theta import optimize_theta
from panelcast.plans.forecasting import forecast_rates, rank_forecasters
from panelcast.queries.scenario import (
    BACKTEST_CASES,
    CURRENT_CASE,
    prepare_current_series,
    renewal_facts,
)
from panelcast.sources.schemas import SERIES_KEY
from panelcast.sources.scratch import create_scratch_dir


def _load_eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_current_series(spark, data_dir).filter(has_min_history())


def _forecast(
    spark: SparkSession, data_dir: str, forecaster: Forecaster, *detail_cols: str
) -> DataFrame:
    series = prepare_current_series(spark, data_dir)
    case = CURRENT_CASE
    origin = get_origin_period(series)
    return forecast_rates(
        series, forecaster, origin, case.horizon, case.valid_months, detail_cols
    )


def forecast_auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ARIMA forecasts and holdout errors, with orders selected per series."""
    return _forecast(spark, data_dir, ARIMA)


def arima_model_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differencing, orders, coefficients and AICc of each series' selected model."""
    fitted = fit_forecasters(_load_eligible_series(spark, data_dir), [ARIMA])
    return fitted.select("series_id", "dense_months", f"fits.{ARIMA.name}.*").drop(
        "forecast"
    )


def forecast_trend_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts and holdout errors for a changepoint trend with yearly seasonality."""
    return _forecast(spark, data_dir, TREND_SEASONAL)


def forecast_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return optimised Theta forecasts, holdout errors and the selected parameters."""
    return _forecast(spark, data_dir, THETA, "theta", "alpha")


def theta_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimise Theta per series over continuous ranges and compare with the best grid search SSE."""
    optimized = repartition_small_input(_load_eligible_series(spark, data_dir)).select(
        "series_id", optimize_theta(dense_rates()).alias("best")
    )
    error_cols = [
        snap_to_zero(F.col("best")[name]).alias(name) for name in ("sse", "grid_sse")
    ]
    return optimized.select("series_id", "best.theta", "best.alpha", *error_cols)


def forecast_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last-value, mean and drift baseline forecasts with their holdout errors."""
    return explode_forecasts(
        fit_forecasters(_load_eligible_series(spark, data_dir), BASELINES)
    )


def forecast_model_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all three models per series by holdout error and store their forecasts."""
    series = _load_eligible_series(spark, data_dir)
    return rank_forecasters(series, CONTESTANTS, create_scratch_dir(spark)).drop(
        "budget_case"
    )


def forecast_model_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models and baselines and measure their skill against the last-value benchmark."""
    series = prepare_current_series(spark, data_dir, numbered=False).filter(
        has_min_history()
    )
    return model_skill(
        fit_and_rank_models(series, (*CONTESTANTS, *BASELINES)), benchmark="last"
    )


def fallback_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast renewal units using each series' trailing six-month mean rate."""
    return fallback_rows(prepare_current_series(spark, data_dir, numbered=False)).drop(
        "budget_case"
    )


def _run_backtest(
    spark: SparkSession, data_dir: str, numbered: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the current series and the Theta and fallback backtest pairs at four earlier cutoffs."""
    cases = [*BACKTEST_CASES, CURRENT_CASE]
    series = prepare_series(renewal_facts(spark, data_dir), cases, numbered=numbered)
    is_current = F.col("budget_case") == CURRENT_CASE.budget_case
    current_series = series.filter(is_current)
    return current_series, backtest_pairs(
        series.filter(~is_current), current_series, [THETA]
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest errors for Theta and the fallback at four earlier cutoffs."""
    _, pairs = _run_backtest(spark, data_dir, numbered=False)
    return backtest_errors(pairs)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Theta forecasts of renewal units with 80% prediction intervals."""
    current_series, pairs = _run_backtest(spark, data_dir, numbered=True)
    value_cols = ("expiries", "renewal_low", "renewal", "renewal_high", "n_pairs")
    intervals = with_intervals(
        select_final_volumes(fit_and_rank_models(current_series, [THETA])), pairs
    )
    return intervals.select(*SERIES_KEY, "renewal_month", "model_name", *value_cols)
