"""End-to-end runs that write to a scratch copy of the published table or to a new table."""

from __future__ import annotations

import uuid
from contextlib import suppress
from datetime import timedelta
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.forecast.panel import Measures
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.operators.forecast.scripts import Script
from panelcast.operators.methods import THETA
from panelcast.operators.models.predictions import AD_HOC_JOB_ID
from panelcast.plans import modelling
from panelcast.plans.forecasting import run_budget_cases, run_forecast, run_scripts
from panelcast.plans.model_tables import ModelStore, PredictionStore
from panelcast.plans.publishing import PublishedForecasts
from panelcast.queries import cohorts
from panelcast.queries.scenario import (
    CURRENT_CASE,
    RUN_TIME,
    copy_published_forecasts,
    renewal_facts,
)
from panelcast.sources.datasets import read_table, table_path
from panelcast.sources.scratch import materialize, create_scratch_dir

# Return rate: returned value as a fraction of shipped value.
RETURNED_VALUE_MEASURES = Measures(
    month="l_shipdate",
    numerator="CASE WHEN l_returnflag = 'R' THEN l_extendedprice ELSE 0 END",
    denominator="l_extendedprice",
    scope="l_linestatus = 'F' AND l_extendedprice > 0 AND l_extendedprice < double('inf')",
)

SLICE_TOTALS = """
    SELECT 'forecasts' AS target, string(budget_case) AS slice_id, count(*) AS n_rows,
           sum(renewal) AS total
    FROM IDENTIFIER(:forecasts) GROUP BY budget_case
    UNION ALL
    SELECT 'models', model_version, count(*), sum(num_rows)
    FROM IDENTIFIER(:models) GROUP BY model_version
    UNION ALL
    SELECT 'predictions', job_id, count(*), sum(has_diabetes)
    FROM IDENTIFIER(:predictions) GROUP BY job_id
"""


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt in `forecast_run_restart`."""


def _volume_totals() -> list[Column]:
    return [
        F.sum("expiries").alias("total_expiries"),
        F.sum("renewal").alias("total_renewal"),
    ]


def renewal_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the current case, selecting the best of three models per series."""
    target = copy_published_forecasts(spark, data_dir)
    facts = renewal_facts(spark, data_dir)
    run_forecast(facts, target, CURRENT_CASE, create_scratch_dir(spark), RUN_TIME)
    return target.read([CURRENT_CASE.budget_case])


def forecast_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before publishing, restart the run, and aggregate the whole table."""

    def fail_after_last_stage(stage: str, row_count: int) -> None:
        if stage == "model_scores":
            raise _SimulatedFailure

    target = copy_published_forecasts(spark, data_dir)
    run_args = (
        table_path(data_dir, "renewal_facts"),
        target,
        CURRENT_CASE,
        create_scratch_dir(spark),
    )
    with suppress(_SimulatedFailure):
        run_forecast(*run_args, RUN_TIME, [THETA], report=fail_after_last_stage)
    run_forecast(*run_args, RUN_TIME + timedelta(hours=1), [THETA])
    return (
        target.read()
        .groupBy("budget_case", "renewal_month")
        .agg(
            F.count("*").alias("n_rows"),
            *_volume_totals(),
            F.count_distinct("run_date").alias("n_run_dates"),
        )
    )


def budget_cases_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every requested budget case with Theta and summarize the published rows per case."""
    target = copy_published_forecasts(spark, data_dir)
    facts = renewal_facts(spark, data_dir)
    cases = read_table(spark, data_dir, "budget_cases")
    rejections = run_budget_cases(
        facts, target, cases, create_scratch_dir(spark), RUN_TIME, [THETA]
    )
    case_summary = (
        target.read()
        .groupBy("budget_case")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(*target.keys).alias("n_series"),
            *_volume_totals(),
            F.min("renewal_month").alias("first_month"),
            F.max("renewal_month").alias("last_month"),
        )
    )
    outcome = F.when(F.col("budget_case").isin(list(rejections)), "rejected").otherwise(
        "published"
    )
    return (
        cases.select("budget_case", outcome.alias("outcome"))
        .join(case_summary, "budget_case", "left")
        .fillna(0, ["n_rows", "n_series"])
    )


def budget_case_retire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete budget cases that are no longer requested and summarize remaining rows per case."""
    target = copy_published_forecasts(spark, data_dir)
    row_counts = (
        target.read().groupBy("budget_case").agg(F.count("*").alias("rows_before"))
    )
    counts_before = materialize(row_counts).rows
    retired_cases = target.retire(read_table(spark, data_dir, "budget_cases"))
    summary_after = (
        target.read()
        .groupBy("budget_case")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*target.keys)).alias("n_series"),
            *_volume_totals(),
        )
    )
    outcome = F.when(F.col("budget_case").isin(retired_cases), "retired").otherwise(
        "kept"
    )
    return (
        counts_before.select("budget_case", outcome.alias("outcome"), "rows_before")
        .join(summary_after, "budget_case", "left")
        .fillna(0, ["n_rows", "n_series"])
    )


def custom_source_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast returned value per supplier by running the pipeline on `lineitem`."""
    source = read_table(spark, data_dir, "lineitem")
    scratch_dir = create_scratch_dir(spark)
    target = PublishedForecasts.for_source(
        source, f"{scratch_dir}/table", ["l_suppkey"], RETURNED_VALUE_MEASURES
    )
    request = ForecastRequest("2000-07-01")
    work_dir = f"{scratch_dir}/stages"
    run_forecast(
        source,
        target,
        request,
        work_dir,
        RUN_TIME,
        [THETA],
        measures=RETURNED_VALUE_MEASURES,
    )
    return target.read([request.budget_case]).select(
        "l_suppkey",
        F.col("renewal_month").alias("ship_month"),
        "model_name",
        F.col("renewal_rate").alias("return_rate"),
        F.col("expiries").alias("shipped_value"),
        F.col("renewal").alias("returned_value"),
        "budget_case",
    )


def forecaster_scripts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the current case, using the best of three external scripts per series."""
    script_path = files(__package__) / "baseline_script.py"
    scratch_dir = create_scratch_dir(spark)
    scripts = [
        Script.from_python(method, script_path, method)
        for method in ("drift", "last", "mean")
    ]
    target = PublishedForecasts(spark, f"{scratch_dir}/table")
    facts = renewal_facts(spark, data_dir)
    run_scripts(facts, target, CURRENT_CASE, scripts, f"{scratch_dir}/stages", RUN_TIME)
    return target.read([CURRENT_CASE.budget_case]).select(
        *target.keys,
        "renewal_month",
        "model_name",
        "renewal_rate",
        "expiries",
        "renewal",
    )


def named_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write forecast, training and scoring output to catalog tables and aggregate them in SQL."""
    database = f"panelcast_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{folder}}",
        folder=create_scratch_dir(spark),
    )
    table_names = {
        table: f"{database}.{table}" for table in ("forecasts", "models", "predictions")
    }
    spec = cohorts.BY_PARITY
    forecasts = PublishedForecasts(spark, f"table:{table_names['forecasts']}")
    models = ModelStore(spark, f"table:{table_names['models']}")
    predictions = PredictionStore(spark, f"table:{table_names['predictions']}", spec)
    forecasts.take_over(read_table(spark, data_dir, "budget_forecasts"))
    models.append(cohorts.read_stored_models(spark, data_dir))
    predictions.append(read_table(spark, data_dir, "patient_predictions"))

    facts = renewal_facts(spark, data_dir)
    run_forecast(
        facts, forecasts, CURRENT_CASE, create_scratch_dir(spark), RUN_TIME, [THETA]
    )
    training = cohorts.get_labelled_dataset(spark, data_dir, cohorts.TRAINING_FOLDS)
    modelling.train(
        training, models, AD_HOC_JOB_ID, spec, cohorts.configured_settings()
    )
    examinations = cohorts.get_examinations_dataset(spark, data_dir)
    modelling.score(
        examinations, models.load("v2"), "v2", spec, predictions, AD_HOC_JOB_ID
    )
    return spark.sql(SLICE_TOTALS, args=table_names)
