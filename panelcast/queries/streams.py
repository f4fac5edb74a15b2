"""Queries that replay input tables through each streaming job, with a restart halfway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.forecast.panel import UNIT_COLUMNS
from panelcast.operators.models.inspection import filter_by_version
from panelcast.queries.cohorts import BY_CLINIC, BY_PARITY, read_stored_models
from panelcast.queries.scenario import CURRENT_CASE
from panelcast.sources.datasets import read_table
from panelcast.sources.schemas import SERIES_KEY
from panelcast.sources.scratch import create_scratch_dir
from panelcast.streaming.base import StreamJob
from panelcast.streaming.patients import EvaluationStream, ScoringStream
from panelcast.streaming.renewals import (
    ChampionStream,
    FallbackStream,
    LateLoadsStream,
    TotalsStream,
)


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_dir(spark)
    return f"{scratch_dir}/inbox", f"{scratch_dir}/job"


def _replay(job: StreamJob, data_dir: str, *table_names: str) -> DataFrame:
    return job.replay(
        {name: read_table(job.spark, data_dir, name) for name in table_names}
    )


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly totals and rates per series as source rows arrive."""
    totals = _replay(
        TotalsStream(spark, *_create_stream_paths(spark)), data_dir, "renewal_facts"
    )
    return totals.select(
        *SERIES_KEY, "renewal_month", "n_rows", *UNIT_COLUMNS, "renewal_rate"
    )


def stream_late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows per load day to show when a new forecast is needed."""
    return _replay(
        LateLoadsStream(spark, *_create_stream_paths(spark)), data_dir, "renewal_facts"
    )


def stream_fallback_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the trailing-mean forecast as actuals and expirations arrive."""
    job = FallbackStream(spark, *_create_stream_paths(spark), CURRENT_CASE)
    return _replay(job, data_dir, "renewal_facts")


def stream_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' champion model as external forecasters report their RMSE."""
    series_register = read_table(spark, data_dir, "series_register")
    job = ChampionStream(spark, *_create_stream_paths(spark), series_register)
    return _replay(job, data_dir, "forecaster_returns")


def stream_patient_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming examinations with their clinic's model, appending each result exactly once."""
    models = filter_by_version(read_stored_models(spark, data_dir), "clinic_b")
    job = ScoringStream(
        spark, *_create_stream_paths(spark), models, BY_CLINIC, "job-stream"
    )
    return _replay(job, data_dir, "patient_features")


def stream_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly error metrics for version 'v2' on examinations joined to later diagnoses."""
    models = filter_by_version(read_stored_models(spark, data_dir), "v2")
    job = EvaluationStream(spark, *_create_stream_paths(spark), models, BY_PARITY)
    return _replay(job, data_dir, "patient_features", "patient_diagnoses")
