"""Parse and rank the results of external forecasting scripts.

Results are string-tagged rows (return_id, series_ref, model_name, tag, retval). The tag is 'RMSE'
for the holdout error and otherwise identifies a month. A registry maps each `series_ref` to its
series key. Scripts can be rerun, so results are deduplicated by keeping the highest `return_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.labels import is_false_or_null, first_matching_label
from panelcast.functions.months import month_number
from panelcast.functions.numbers import finite_or_null
from panelcast.operators.balance import join_lookup
from panelcast.operators.forecast.contest import (
    best_candidate,
    rank_models,
    rank_candidates,
)
from panelcast.operators.forecast.panel import series_key

# Supported external models, grouped by how they tag a forecast month.
ERROR_TAG = "RMSE"
PERIOD_TAGGED_MODELS = ("ARIMA",)
DATE_TAGGED_MODELS = ("Prophet", "Theta")
EXTERNAL_MODELS = PERIOD_TAGGED_MODELS + DATE_TAGGED_MODELS

PERIOD_TAG_PATTERN = r"\A[0-9]+\z"
DATE_TAG_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_result_tags(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `row_kind`, `renewal_month` and a rejection `reason` for rows that cannot be parsed.

    The calendar is broadcast because it has one row per month regardless of the source size.
    """
    tag, model = F.col("tag"), F.col("model_name")
    tag_period = F.when(
        model.isin(*PERIOD_TAGGED_MODELS) & tag.rlike(PERIOD_TAG_PATTERN),
        tag.try_cast("int"),
    )
    tag_date = F.when(
        model.isin(*DATE_TAGGED_MODELS) & tag.rlike(DATE_TAG_PATTERN),
        tag.substr(1, 10).try_cast("date"),
    )
    reason = first_matching_label(
        {
            "unknown_model": is_false_or_null(model.isin(*EXTERNAL_MODELS)),
            "no_tag": tag.isNull(),
            "unreadable_tag": (tag != ERROR_TAG) & F.col("renewal_month").isNull(),
        }
    )
    return (
        results.withColumn("t", tag_period)
        .join(F.broadcast(calendar.select("t", "renewal_month")), "t", "left")
        .withColumn("renewal_month", F.coalesce("renewal_month", tag_date))
        .withColumn("row_kind", F.when(tag == ERROR_TAG, "rmse").otherwise("forecast"))
        .withColumn("reason", reason)
        .drop("t")
    )


def get_rejected_results(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return rows that failed parsing or reference an unregistered series, with the reason."""
    registered_refs = registry.select("series_ref", F.lit(True).alias("is_registered"))
    reason = F.coalesce(
        "reason", F.when(F.col("is_registered").isNull(), "unknown_series")
    )
    return (
        join_lookup(parsed, registered_refs, ["series_ref"], "left")
        .select(
            "return_id",
            reason.alias("reason"),
            "series_ref",
            "model_name",
            "tag",
            "retval",
        )
        .filter(F.col("reason").isNotNull())
    )


def _get_latest_results(parsed: DataFrame) -> DataFrame:
    return (
        parsed.filter(F.col("reason").isNull())
        .groupBy("series_ref", "model_name", "row_kind", "renewal_month")
        .agg(
            finite_or_null(F.max_by("retval", "return_id")).alias("retval"),
            F.max("return_id").alias("return_id"),
        )
    )


def filter_registered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep only registered series. Apply after aggregating to avoid join skew on `series_ref`."""
    return df.join(registry.select("series_ref"), "series_ref", "left_semi")


def get_valid_results(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the latest valid row per registered series, model, row kind and month."""
    return filter_registered(_get_latest_results(parsed), registry)


def aggregate_reported_errors(results: DataFrame) -> DataFrame:
    """Count the RMSE reports per `series_ref` and rank each model's latest one in `candidates`.

    This is a single aggregation with fixed-size state per series, so it also supports streaming.
    """

    def build_candidate(name: str) -> Column:
        model_return_id = F.when(F.col("model_name") == name, F.col("return_id"))
        return F.struct(
            F.lit(name).alias("model_name"),
            finite_or_null(F.max_by("retval", model_return_id)).alias("rmse"),
            F.count(model_return_id).alias("n_reports"),
        )

    reports = results.filter(
        (F.col("tag") == ERROR_TAG) & F.col("model_name").isin(*EXTERNAL_MODELS)
    )
    latest = reports.groupBy("series_ref").agg(
        F.array([build_candidate(name) for name in EXTERNAL_MODELS]).alias(
            "candidates"
        ),
        F.count("*").alias("n_reports"),
    )
    reported = F.filter("candidates", lambda candidate: candidate["n_reports"] > 0)
    return latest.withColumn("candidates", rank_candidates(reported))


def rank_external_results(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one ranked row per registered series and model that reported an RMSE."""
    return (
        filter_registered(aggregate_reported_errors(results), registry)
        .select("series_ref", F.inline_outer("candidates"))
        .select("series_ref", "model_name", "rmse", "model_rnk")
    )


def join_registered_results(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each series' latest results to the registry as the `returned` array (null if none).

    Each model's entry also records whether it `reported` an RMSE. `n_forecasts` counts forecasts
    for any date, while `forecasts` only includes those dated the first of a month.
    """
    forecast_date = F.col("renewal_month")
    is_rmse = F.col("row_kind") == "rmse"
    forecast = F.struct(
        month_number(forecast_date).alias("month"), F.col("retval").alias("forecast")
    )

    def build_candidate(name: str) -> Column:
        is_model = F.col("model_name") == name
        forecasts = F.collect_list(
            F.when(is_model & (F.dayofmonth(forecast_date) == 1), forecast)
        )
        return F.struct(
            F.lit(name).alias("model_name"),
            F.max(F.when(is_model & is_rmse, F.col("retval"))).alias("rmse"),
            F.sort_array(forecasts).alias("forecasts"),
            F.count(F.when(is_model, forecast_date)).alias("n_forecasts"),
            F.bool_or(is_model & is_rmse).alias("reported"),
        )

    series_results = (
        _get_latest_results(parsed)
        .groupBy("series_ref")
        .agg(
            F.array([build_candidate(name) for name in EXTERNAL_MODELS]).alias(
                "returned"
            )
        )
    )
    return registry.join(series_results, "series_ref", "left")


def rank_registered_results(registered: DataFrame) -> DataFrame:
    """Like `rank_external_results`, but reuse `join_registered_results` output to avoid a rescan."""
    reported = F.filter("returned", lambda candidate: candidate["reported"])
    ranked = registered.select("series_ref", F.inline(rank_candidates(reported)))
    return ranked.select("series_ref", "model_name", "rmse", "model_rnk")


def rank_external_models(series: DataFrame, registered: DataFrame) -> DataFrame:
    """Rank the models from `join_registered_results` for each prepared series with no null keys.

    `series_id` is the series' `series_ref`, or null if it is not registered. `candidates` is null
    if the series has no results.
    """
    keys = series.schema["series_key"].dataType.names
    registered = registered.dropna(subset=keys).select(
        series_key(keys), F.col("series_ref").alias("series_id"), "returned"
    )
    joined = (
        series.filter("has_full_key")
        .drop("series_id")
        .join(registered, "series_key", "left")
    )
    return rank_models(joined, F.col("returned")).drop("returned")


def deduplicate_series(ranked: DataFrame) -> DataFrame:
    """Keep one row per series key, preferring one with a best model, then the lowest `series_id`."""
    window = Window.partitionBy("series_key").orderBy(
        best_candidate().isNull(), "series_id"
    )
    numbered = ranked.withColumn("entry_no", F.row_number().over(window))
    return numbered.filter(F.col("entry_no") == 1).drop("entry_no")
