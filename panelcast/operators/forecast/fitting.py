"""Fit forecasters to prepared series and evaluate them on holdout months."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import array_rmse, last_elements, let
from panelcast.functions.months import month_start
from panelcast.functions.numbers import is_finite, snap_to_zero
from panelcast.functions.rates import renewal_rate
from panelcast.operators.balance import repartition_small_input
from panelcast.operators.forecast.calendar import period
from panelcast.operators.forecast.contest import rank_models
from panelcast.operators.forecast.series import RateRule, dense_rates, has_min_history

# RMSEs equal to this many decimal places tie, so floating-point noise does not affect the ranking.
RANKING_DECIMALS = 12


@dataclass(frozen=True)
class Forecaster:
    """A forecasting method implemented as a column expression.

    `fit(rates, steps)` takes an array of a series' rates and returns a struct whose `forecast`
    field holds the next `steps` values, or null if the fit fails. Other fields describe the fit.
    `rate_rule` converts a month's units into the model's input rate.
    """

    name: str
    fit: Callable[[Column, Column], Column]
    rate_rule: RateRule = renewal_rate


def fit_forecasters(series: DataFrame, forecasters: Sequence[Forecaster]) -> DataFrame:
    """Add `fits`, a struct holding each forecaster's fit and `rmse`, keyed by forecaster name.

    Each model is fitted twice: once without the last `valid_months` months to compute the holdout
    error, and once on the full series. A fit is null if the series is too short or a result is
    not finite. All models run in a single pass.
    """
    names = [forecaster.name.lower() for forecaster in forecasters]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"forecasters must be given, each under its own name: {names}")
    holdout = F.col("valid_months")
    rules = list(dict.fromkeys(forecaster.rate_rule for forecaster in forecasters))
    rate_columns = {
        f"_rates_{index}": F.when(has_min_history(), dense_rates(rule))
        for index, rule in enumerate(rules)
    }
    fit_columns, fits = {}, []
    for index, forecaster in enumerate(forecasters):
        rates = F.col(f"_rates_{rules.index(forecaster.rate_rule)}")
        holdout_fit = forecaster.fit(
            F.slice(rates, 1, F.size(rates) - holdout), holdout
        )
        fit_columns[f"_rmse_{index}"] = array_rmse(
            last_elements(rates, holdout), holdout_fit["forecast"]
        )
        fit_columns[f"_fit_{index}"] = forecaster.fit(rates, F.col("horizon"))
        fit = _finite_fit_or_null(F.col(f"_fit_{index}"), F.col(f"_rmse_{index}"))
        fits.append(fit.alias(forecaster.name))
    return (
        repartition_small_input(series)
        .withColumns(rate_columns)
        .withColumns(fit_columns)
        .select(*series.columns, F.struct(fits).alias("fits"))
    )


def _finite_fit_or_null(fit: Column, rmse: Column) -> Column:
    cleaned = fit.withField("forecast", F.transform(fit["forecast"], snap_to_zero))
    succeeded = is_finite(rmse) & F.forall(fit["forecast"], is_finite)
    return F.when(succeeded, cleaned.withField("rmse", snap_to_zero(rmse)))


def fit_and_rank_models(
    series: DataFrame, forecasters: Sequence[Forecaster]
) -> DataFrame:
    """Fit the forecasters to each series with enough history and rank them in `candidates`."""

    def with_month(forecast: Column, step: Column) -> Column:
        return F.struct(
            (F.col("origin") + step).alias("month"), forecast.alias("forecast")
        )

    def build_candidate(name: str, fit: Column) -> Column:
        return F.struct(
            F.lit(name).alias("model_name"),
            fit["rmse"].alias("rmse"),
            F.transform(fit["forecast"], with_month).alias("forecasts"),
        )

    names = [forecaster.name for forecaster in forecasters]
    candidates = let(
        F.col("fits"),
        lambda fits: F.array([build_candidate(n, fits[n]) for n in names]),
    )
    fitted = fit_forecasters(series, forecasters)
    return rank_models(
        fitted, F.when(has_min_history(), candidates), RANKING_DECIMALS
    ).drop("fits")


def explode_forecasts(fitted: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Explode `fits` into one row per model and month. A failed fit yields rows of nulls."""

    def build_model_struct(name: str) -> Column:
        fields = [
            F.col("fits")[name][field].alias(field)
            for field in ("forecast", "rmse", *details)
        ]
        return F.struct(F.lit(name).alias("model_name"), *fields)

    models = F.array(
        [build_model_struct(name) for name in fitted.schema["fits"].dataType.names]
    )
    month = F.col("origin") + F.col("step")
    return (
        fitted.select("*", F.inline_outer(models))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("horizon") - 1)))
        .select(
            "series_id",
            "model_name",
            period(month).alias("t"),
            month_start(month).alias("renewal_month"),
            F.get("forecast", "step").alias("forecast"),
            "rmse",
            *details,
        )
    )
