"""Rank each series' candidate models and convert the best forecast to renewal units.

A ranked series is a prepared series with a `candidates` column, an array of one struct per model:

    model_name, rmse   the model and its holdout error, null if unscored
    forecasts          array<struct<month, forecast>>, the raw rates
    model_rnk          its rank by error, null if unscored
    volumes            the forecasts for months present in the panel, each with its `expiries`

The same steps apply to models fitted here and to the output of external forecasters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrays import array_sum, first_match, let
from panelcast.functions.months import month_start
from panelcast.functions.rates import renewal_rate, valid_rate
from panelcast.operators.forecast.calendar import period
from panelcast.operators.forecast.series import is_forecastable

FALLBACK = "Fallback"
FALLBACK_MONTHS = 6


def rank_candidates(
    candidates: Column, decimals: int | None = None, tolerance: float = 0
) -> Column:
    """Assign each candidate a `model_rnk` by ascending error, breaking ties by name.

    With `decimals`, errors are rounded to that many places before comparison. With `tolerance`,
    all errors within that distance of the minimum are treated as tied.
    """

    def with_rank(candidate: Column, models: Column) -> Column:
        def sort_key(entry: Column) -> Column:
            error = (
                entry["rmse"] if decimals is None else F.round(entry["rmse"], decimals)
            )
            if tolerance:
                error = F.greatest(error, F.array_min(models["rmse"]) + tolerance)
            return F.struct(error.alias("error"), entry["model_name"].alias("name"))

        better_models = F.filter(
            models,
            lambda other: other["rmse"].isNotNull()
            & (sort_key(other) < sort_key(candidate)),
        )
        rank = F.when(candidate["rmse"].isNotNull(), F.size(better_models) + 1)
        return candidate.withField("model_rnk", rank)

    return let(
        candidates,
        lambda models: F.transform(models, lambda entry: with_rank(entry, models)),
    )


def rank_models(
    series: DataFrame,
    candidates: Column,
    decimals: int | None = None,
    tolerance: float = 0,
) -> DataFrame:
    """Rank an array of (model_name, rmse, forecasts) and match each forecast to its expiries."""

    def with_volumes(candidate: Column, expiries: Column) -> Column:
        matched = F.filter(
            candidate["forecasts"],
            lambda entry: F.map_contains_key(expiries, entry["month"]),
        )
        volumes = F.transform(
            matched, lambda entry: entry.withField("expiries", expiries[entry["month"]])
        )
        return candidate.withField("volumes", volumes)

    expiries_by_month = let(
        F.concat("future", "history"),
        lambda months: F.map_from_arrays(months["month"], months["expiration_units"]),
    )
    ranked = rank_candidates(candidates, decimals, tolerance)
    return series.withColumn(
        "candidates",
        let(
            expiries_by_month,
            lambda units: F.transform(ranked, lambda entry: with_volumes(entry, units)),
        ),
    )


def best_candidate() -> Column:
    """Return a series' top-ranked candidate (the champion), or null if none is scored."""
    return first_match(
        F.col("candidates"), lambda candidate: candidate["model_rnk"] == 1
    )


def is_covered() -> Column:
    """Return whether a series' champion model has at least one forecast volume."""
    return F.coalesce(F.array_size(best_candidate()["volumes"]), F.lit(0)) > 0


def trailing_mean_rate(months: int = FALLBACK_MONTHS) -> Column:
    """Return the trailing mean of a series' gap-filled rates, or null if it has no history.

    Gap-filled months contribute zero, so only observed months are summed.
    """
    recent = F.filter(
        "history", lambda entry: entry["month"] >= F.col("origin") - months
    )

    def rate_or_zero(entry: Column) -> Column:
        return F.coalesce(
            renewal_rate(entry["renewal_units"], entry["expiration_units"]), F.lit(0)
        )

    window_size = F.least("dense_months", F.lit(months))
    return F.try_divide(array_sum(F.transform(recent, rate_or_zero)), window_size)


def fallback_months() -> Column:
    """Return the panel months a fallback forecast covers: those in the horizon from the origin."""
    end = F.col("origin") + F.col("horizon")
    return F.filter("future", lambda entry: is_forecastable() & (entry["month"] < end))


def fallback_volumes() -> Column:
    """Build a flat forecast at the trailing mean rate, in the schema of a candidate's `volumes`."""

    def build_volume(entry: Column, rate: Column) -> Column:
        return F.struct(
            entry["month"].alias("month"),
            rate.alias("forecast"),
            entry["expiration_units"].alias("expiries"),
        )

    return let(
        trailing_mean_rate(),
        lambda rate: F.transform(
            fallback_months(), lambda entry: build_volume(entry, rate)
        ),
    )


def explode_volumes(
    df: DataFrame, volumes: Column, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Explode an array of volumes into one row per month, with a valid rate and renewal units."""
    rate = valid_rate(F.col("forecast"))
    return (
        df.select(*keep_cols, volumes.alias("volumes"))
        # `inline_outer` stops Spark from recomputing the array just to check its size.
        .select("*", F.inline_outer("volumes"))
        .filter(F.col("month").isNotNull())
        .withColumns(
            {"renewal_month": month_start(F.col("month")), "renewal_rate": rate}
        )
        .withColumn("renewal", F.col("renewal_rate") * F.col("expiries"))
        .drop("volumes", "month")
    )


def fallback_rows(series: DataFrame) -> DataFrame:
    """Return the fallback forecast for every prepared series, regardless of model coverage."""
    return explode_volumes(
        series, fallback_volumes(), ["budget_case", "series_key"]
    ).select(
        "budget_case",
        "series_key.*",
        "renewal_month",
        "renewal_rate",
        "expiries",
        "renewal",
    )


def model_scores(ranked_series: DataFrame) -> DataFrame:
    """Return one row per series and model, with its error, first forecast and rank."""
    return ranked_series.select("*", F.inline("candidates")).select(
        "budget_case",
        "series_id",
        "model_name",
        "dense_months",
        "rmse",
        F.get("forecasts", 0)["forecast"].alias("first_forecast"),
        "model_rnk",
    )


def model_forecasts(ranked_series: DataFrame) -> DataFrame:
    """Return one row per series, model and month, with the raw forecast rate."""
    exploded = ranked_series.select("*", F.inline("candidates")).select(
        "*", F.inline("forecasts")
    )
    return exploded.select(
        "budget_case",
        "series_id",
        "model_name",
        period(F.col("month")).alias("t"),
        month_start(F.col("month")).alias("renewal_month"),
        "forecast",
    )


def model_volumes(ranked_series: DataFrame) -> DataFrame:
    """Return renewal units for each series, model and month with known expirations."""
    return explode_volumes(
        ranked_series.select("*", F.inline_outer("candidates")),
        F.col("volumes"),
        ["budget_case", "series_id", "series_key.*", "model_name", "model_rnk"],
    )


def select_final_volumes(ranked_series: DataFrame) -> DataFrame:
    """Select the rows to publish: the champion's volumes, or the fallback if it has none.

    Months missing from a partial champion forecast are not filled, and lower-ranked models are
    never used.
    """
    covered = F.col("is_covered")
    name = (
        F.when(covered, best_candidate()["model_name"])
        .otherwise(FALLBACK)
        .alias("model_name")
    )
    return explode_volumes(
        ranked_series.withColumn("is_covered", is_covered()),
        F.when(covered, best_candidate()["volumes"]).otherwise(fallback_volumes()),
        ["budget_case", "series_id", "series_key.*", name],
    )


def count_model_wins(scores: DataFrame) -> DataFrame:
    """Count each model's wins (rank 1) and failed fits (null RMSE) across series."""
    return scores.groupBy("model_name").agg(
        F.count_if(F.col("model_rnk") == 1).alias("wins"),
        F.count_if(F.col("rmse").isNull()).alias("failed_fits"),
    )


def model_leaderboard(scores: DataFrame) -> DataFrame:
    """Return the models with at least one win, most wins first, with their win share and rank."""
    rank_window = Window.orderBy(F.desc("wins"), "model_name")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    winners = count_model_wins(scores).filter(F.col("wins") > 0)
    return winners.select(
        "model_name",
        "wins",
        (F.col("wins") / F.sum("wins").over(total_window)).alias("win_share"),
        F.row_number().over(rank_window).alias("place"),
    ).orderBy("place")
