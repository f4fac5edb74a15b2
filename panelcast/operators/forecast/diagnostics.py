"""Model selection diagnostics: uncovered series, invalid rates and forecast errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import array_rmse, first_match
from panelcast.functions.labels import first_matching_label
from panelcast.functions.months import month_start
from panelcast.functions.numbers import (
    EPSILON,
    approx_quantiles,
    snap_to_zero,
    sum_where_or_zero,
)
from panelcast.functions.rates import rate_validation_status, renewal_rate, valid_rate
from panelcast.operators.balance import join_lookup
from panelcast.operators.forecast.contest import (
    FALLBACK,
    best_candidate,
    fallback_months,
    is_covered,
    model_volumes,
    trailing_mean_rate,
)
from panelcast.operators.forecast.fitting import Forecaster, fit_forecasters
from panelcast.operators.forecast.series import is_forecastable, has_min_history

TIE_TOLERANCE = 1e-12


def explain_uncovered(ranked_series: DataFrame) -> DataFrame:
    """List series with history that no external champion covers, with the first matching reason."""
    reason = first_matching_label(
        {
            "unregistered": F.col("series_id").isNull(),
            "short": ~has_min_history(),
            "not_returned": F.col("candidates").isNull(),
            "unscored": best_candidate().isNull(),
            "no_forecast": best_candidate()["n_forecasts"] == 0,
        },
        otherwise="no_exposure",
    )
    return ranked_series.filter(is_forecastable() & ~is_covered()).select(
        "series_key.*",
        "dense_months",
        reason.alias("reason"),
        F.size(fallback_months()).cast("bigint").alias("fallback_rows"),
    )


def count_by_validation_status(ranked_series: DataFrame) -> DataFrame:
    """Count forecasts and expiring units by product group, model and rate validation status."""
    is_champion = F.col("model_rnk") == 1
    return (
        model_volumes(ranked_series)
        .groupBy(
            "pnl_group",
            "model_name",
            rate_validation_status(F.col("forecast")).alias("verdict"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("series_id").alias("n_series"),
            F.zeroifnull(F.sum("expiries")).alias("expiries"),
            F.count_if(is_champion).alias("champion_rows"),
            sum_where_or_zero(is_champion, F.col("expiries")).alias(
                "champion_expiries"
            ),
        )
    )


def model_skill(ranked_series: DataFrame, benchmark: str) -> DataFrame:
    """Return each model's wins, mean rank and share of series on which it beats the benchmark."""
    baseline = first_match(
        F.col("candidates"), lambda candidate: candidate["model_name"] == benchmark
    )
    scores = ranked_series.select(
        baseline["rmse"].alias("rival_rmse"), F.inline_outer("candidates")
    )
    beats_baseline = F.col("rmse") < F.col("rival_rmse") - EPSILON
    return (
        scores.dropna(subset="model_name")
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_series"),
            F.count_if(F.isnull("rmse")).alias("failed_fits"),
            F.count_if(F.col("model_rnk") == 1).alias("wins"),
            F.avg("model_rnk").alias("mean_rank"),
            (F.count_if(beats_baseline) / F.count("*")).alias("share_ahead"),
        )
    )


def _join_outcomes(series: DataFrame, later_series: DataFrame) -> DataFrame:
    """Add `outcomes`, the series' history as prepared at a later cutoff."""
    actuals = later_series.filter(is_forecastable()).select(
        "series_key", F.col("history").alias("outcomes")
    )
    return series.join(actuals, "series_key")


def compare_in_hindsight(
    ranked_series: DataFrame, later_series: DataFrame, months: int = 3
) -> DataFrame:
    """Compare each champion's error with the best model's over the first `months` from the cutoff.

    `later_series` holds the same series prepared at a later cutoff. A model is evaluated only if
    every one of those months has both a forecast and an observed rate.
    """

    def in_eval_window(entry: Column) -> Column:
        return (entry["month"] - F.col("cutoff_month")).between(0, months - 1)

    def evaluate(candidate: Column) -> Column:
        rates = F.transform(
            F.filter(candidate["volumes"], in_eval_window)["forecast"], valid_rate
        )
        return F.struct(
            candidate["model_name"].alias("model"),
            array_rmse(F.col("observed"), rates).alias("error"),
            (candidate["model_rnk"] == 1).alias("won"),
        )

    observed = F.transform(
        F.filter("outcomes", in_eval_window),
        lambda entry: renewal_rate(entry["renewal_units"], entry["expiration_units"]),
    )
    errors = F.filter(
        F.transform("candidates", evaluate), lambda entry: entry["error"].isNotNull()
    )
    champion = first_match(F.col("errors"), lambda entry: entry["won"])
    tie_threshold = F.array_min("errors.error") + TIE_TOLERANCE
    best = first_match(F.col("errors"), lambda entry: entry["error"] <= tie_threshold)
    return (
        _join_outcomes(ranked_series, later_series)
        .withColumn("observed", observed)
        .filter(F.size("observed") == months)
        .withColumn("errors", F.sort_array(errors))
        .filter(champion.isNotNull())
        .select(
            F.col("series_id").alias("series_ref"),
            champion["model"].alias("champion_model"),
            snap_to_zero(champion["error"]).alias("champion_error"),
            best["model"].alias("best_model"),
            snap_to_zero(best["error"]).alias("best_error"),
            F.size("errors").alias("n_models"),
        )
    )


def backtest_pairs(
    series: DataFrame, later_series: DataFrame, forecasters: Sequence[Forecaster]
) -> DataFrame:
    """Pair each backtest `rate` from the forecasters and the fallback with the actual units.

    `series` is prepared at the cutoffs to test, and `later_series` at one that covers the actuals.
    """
    step = F.col("month") - F.col("origin")
    expired = F.col("expiration_units")
    renewed = F.col("renewal_units")
    fitted = _join_outcomes(
        fit_forecasters(series.filter(has_min_history()), forecasters), later_series
    )
    forecasts = {FALLBACK: F.array_repeat(trailing_mean_rate(), "horizon")}
    forecasts |= {
        model.name: F.col("fits")[model.name]["forecast"] for model in forecasters
    }
    by_model = F.map_from_arrays(F.lit(list(forecasts)), F.array(*forecasts.values()))
    actuals = F.filter(
        "outcomes",
        lambda entry: (entry["month"] - F.col("origin")).between(
            0, F.col("horizon") - 1
        ),
    )
    return (
        fitted.select(
            "cutoff_month", "origin", actuals.alias("ahead"), by_model.alias("by_model")
        )
        # The outer generators stop Spark from refitting the models just to check for empty output.
        .select("*", F.explode_outer("by_model").alias("model_name", "rates"))
        .select("*", F.inline_outer("ahead"))
        .filter((expired > 0) & renewed.isNotNull() & F.col("rates").isNotNull())
        .withColumn("rate", valid_rate(F.get("rates", step)))
    )


def backtest_errors(pairs: DataFrame) -> DataFrame:
    """Aggregate the errors of `backtest_pairs` by cutoff, model and months ahead."""
    rate, expired, renewed = map(F.col, ("rate", "expiration_units", "renewal_units"))
    return pairs.groupBy(
        month_start(F.col("cutoff_month")).alias("cutoff"),
        "model_name",
        (F.col("month") - F.col("origin") + 1).alias("months_ahead"),
    ).agg(
        F.count("*").alias("n_pairs"),
        F.sqrt(F.avg(F.pow(rate - renewed / expired, 2))).alias("rate_rmse"),
        F.sum(rate * expired).alias("forecast_units"),
        F.sum(renewed).alias("actual_units"),
        F.sum(F.abs(rate * expired - renewed)).alias("abs_error_units"),
    )


def with_intervals(
    volumes: DataFrame, pairs: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Add `renewal_low` and `renewal_high`, a prediction interval with nominal `coverage`.

    The interval uses quantiles of the model's residuals in `backtest_pairs` for months with similar
    expiries, as a rate over few units is far less certain. Bounds are clipped to [0, expiries] and
    are null without expiries or matching pairs; `n_pairs` is the number of matching pairs.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")

    def size_bucket(units_col: str) -> Column:
        return F.floor(F.log2(units_col) / 2)

    residual = F.col("renewal_units") / F.col("expiration_units") - F.col("rate")
    join_keys = ["model_name", "size_class"]
    tail = (1 - coverage) / 2
    intervals = (
        pairs.withColumn("size_class", size_bucket("expiration_units"))
        .groupBy(join_keys)
        .agg(
            approx_quantiles(residual, [tail, 1 - tail]).alias("band"),
            F.count("*").alias("n_pairs"),
        )
    )

    def interval_bound(index: int) -> Column:
        rate = F.col("renewal_rate") + F.col("band")[index]
        return F.when(rate < 0, 0).when(rate > 1, 1).otherwise(rate) * F.col("expiries")

    return (
        join_lookup(
            volumes.withColumn("size_class", size_bucket("expiries")),
            intervals,
            join_keys,
            "left",
        )
        .withColumns(
            {"renewal_low": interval_bound(0), "renewal_high": interval_bound(1)}
        )
        .drop("size_class", "band")
    )
