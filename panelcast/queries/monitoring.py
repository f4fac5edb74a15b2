"""Monitoring and maintenance queries for stored models and their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.models import inspection
from panelcast.operators.models.artefacts import filter_usable_models
from panelcast.operators.models.predictions import (
    AD_HOC_JOB_ID,
    join_job_metadata,
    compute_job_accuracy,
)
from panelcast.plans.model_tables import CurrentPredictions
from panelcast.queries.cohorts import (
    BY_CLINIC,
    BY_PARITY,
    copy_model_store,
    read_stored_models,
)
from panelcast.sources.datasets import read_table
from panelcast.sources.scratch import materialize, create_scratch_dir
from panelcast.sources.tables import replace_table


def _read_examinations_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    models = inspection.filter_by_version(
        read_stored_models(spark, data_dir), "clinic_b"
    )
    return read_table(spark, data_dir, "patient_features"), models


def model_metadata_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored model's metadata to a typed table and return its rows."""
    report = inspection.build_metadata_report(read_stored_models(spark, data_dir))
    return replace_table(report, f"{create_scratch_dir(spark)}/model_metadata").rows


def model_version_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote 'clinic_b' to 'clinic_a', clear the ad hoc version and return the model table.

    Both steps run twice to exercise idempotency.
    """
    store = copy_model_store(spark, data_dir)
    promoted = materialize(
        filter_usable_models(store.load("clinic_b")).drop("model")
    ).rows
    for _ in range(2):
        store.save(promoted, "clinic_a")
        store.clear([AD_HOC_JOB_ID])
    digest = F.sha2("model_artefact", 256)
    return store.read().withColumn("artefact_sha256", digest).drop("model_artefact")


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, flagging clinics without a usable model and models without patients."""
    coverage = inspection.check_coverage(
        *_read_examinations_and_models(spark, data_dir), BY_CLINIC
    )
    return coverage.withColumnRenamed("partition_id", "clinic")


def model_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tree splits per model version and feature."""
    return inspection.count_feature_usage(read_stored_models(spark, data_dir))


def scaler_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current feature values outside the training range of each clinic's model."""
    drift = inspection.compute_range_drift(
        *_read_examinations_and_models(spark, data_dir), BY_CLINIC
    )
    return drift.withColumnRenamed("partition_id", "clinic")


def prediction_job_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each past scoring job's predictions against the diagnoses."""
    table_names = ("patient_predictions", "patient_diagnoses", "scoring_jobs")
    return compute_job_accuracy(
        *[read_table(spark, data_dir, name) for name in table_names], BY_PARITY
    )


def prediction_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert predictions in batches and return the latest prediction for each patient.

    The spring batch arrives out of order and is then replayed.
    """
    predictions = read_table(spark, data_dir, "patient_predictions")
    job_predictions = join_job_metadata(
        predictions, read_table(spark, data_dir, "scoring_jobs"), BY_PARITY
    )
    started_at = F.col("started_at")
    batch_filters = {
        "winter": started_at < "2024-04-01",
        "spring": (started_at >= "2024-04-01") & (started_at < "2024-06-01"),
        "summer": started_at >= "2024-06-01",
    }
    target = CurrentPredictions(
        spark, f"{create_scratch_dir(spark)}/current_predictions", BY_PARITY
    )
    for batch_id in ("winter", "summer", "spring", "spring"):
        target.upsert(batch_id, job_predictions.filter(batch_filters[batch_id]))
    return target.read().drop("started_at")
