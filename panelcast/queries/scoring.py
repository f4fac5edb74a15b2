"""Scoring and evaluation queries for the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.models.ablation import compute_feature_ablation
from panelcast.operators.models.inspection import (
    compare_versions,
    filter_by_version,
    score_versions,
)
from panelcast.operators.models.metrics import (
    ERROR_METRICS,
    compute_calibration,
    estimate_auc,
)
from panelcast.operators.models.predictions import AD_HOC_JOB_ID
from panelcast.operators.models.scoring import Scorer, predicted_class, probability
from panelcast.plans import modelling
from panelcast.plans.model_tables import PredictionStore
from panelcast.queries.cohorts import (
    SINGLE_PARTITION,
    BY_CLINIC,
    BY_PARITY,
    HELD_OUT_FOLDS,
    get_examinations_dataset,
    get_labelled_dataset,
    read_stored_models,
)
from panelcast.sources.datasets import read_table
from panelcast.sources.scratch import create_scratch_dir

CLINIC_VERSIONS = ("clinic_a", "clinic_b")


def _copy_prediction_store(spark: SparkSession, data_dir: str) -> PredictionStore:
    store = PredictionStore(
        spark, f"{create_scratch_dir(spark)}/patient_predictions", BY_PARITY
    )
    store.append(read_table(spark, data_dir, "patient_predictions"))
    return store


def micromodel_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new scoring job with version 'v2' and return its rows from the predictions table."""
    dataset = get_examinations_dataset(spark, data_dir)
    models = read_stored_models(spark, data_dir)
    predictions = _copy_prediction_store(spark, data_dir)
    return modelling.score(dataset, models, "v2", BY_PARITY, predictions, "job-2407")


def scratch_job_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the ad hoc scoring job twice and summarize the predictions table by job."""
    dataset = get_examinations_dataset(spark, data_dir)
    models = read_stored_models(spark, data_dir)
    predictions = _copy_prediction_store(spark, data_dir)
    for _ in range(2):
        modelling.score(
            dataset, models, AD_HOC_JOB_ID, BY_PARITY, predictions, AD_HOC_JOB_ID
        )
    return (
        predictions.read()
        .groupBy("job_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("patient_id").alias("n_patients"),
            F.count_if(F.col("has_diabetes") == 1).alias("n_positive"),
            F.count_if(F.isnull("has_diabetes")).alias("n_unscored"),
        )
    )


def shared_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row's true label and the shared model's predicted class."""
    scorer = Scorer(filter_by_version(read_stored_models(spark, data_dir), "shared"))
    labelled_df = SINGLE_PARTITION.partitioned(
        get_labelled_dataset(spark, data_dir).load(spark)
    )
    scored_df = scorer.add_margin(labelled_df, ["patient_id", "has_diabetes"])
    return scored_df.select(
        "patient_id", "has_diabetes", predicted_class().alias("prediction")
    )


def clinic_models_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each examination's probability and class with its clinic's model."""
    scorer = Scorer(filter_by_version(read_stored_models(spark, data_dir), "clinic_b"))
    examinations_df = BY_CLINIC.partitioned(
        get_examinations_dataset(spark, data_dir).load(spark)
    )
    scored_df = scorer.add_margin(examinations_df, ["patient_id", "clinic"])
    return scored_df.select(
        "patient_id",
        "clinic",
        probability().alias("probability"),
        predicted_class().alias("prediction"),
    )


def micromodel_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for version 'v2' on each partition's held-out rows."""
    dataset = get_labelled_dataset(spark, data_dir, HELD_OUT_FOLDS)
    models = read_stored_models(spark, data_dir)
    reports = modelling.evaluate(
        dataset, models, ["v2"], BY_PARITY, create_scratch_dir(spark)
    )
    return reports["partition_metrics"].select(
        "partition_id", "num_rows", *ERROR_METRICS, "partition_metadata"
    )


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for both clinic versions, averaged and pooled across clinics."""
    dataset = get_labelled_dataset(spark, data_dir, HELD_OUT_FOLDS)
    models = read_stored_models(spark, data_dir)
    reports = modelling.evaluate(
        dataset, models, CLINIC_VERSIONS, BY_CLINIC, create_scratch_dir(spark)
    )
    return reports["global_metrics"]


def model_version_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two clinic model versions on each clinic's held-out rows."""
    held_out_df = get_labelled_dataset(spark, data_dir, HELD_OUT_FOLDS).load(spark)
    comparison_df = compare_versions(
        held_out_df, read_stored_models(spark, data_dir), *CLINIC_VERSIONS, BY_CLINIC
    )
    return comparison_df.withColumnRenamed("partition_id", "clinic")


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC of versions 'v1' and 'v2' on each partition's held-out rows."""
    held_out_df = get_labelled_dataset(spark, data_dir, HELD_OUT_FOLDS).load(spark)
    scored_df = score_versions(
        held_out_df, read_stored_models(spark, data_dir), ["v1", "v2"], BY_PARITY
    )
    return estimate_auc(scored_df, ["model_version", "partition_id"], BY_PARITY.label)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the probability calibration of both clinic versions on held-out rows."""
    held_out_df = get_labelled_dataset(spark, data_dir, HELD_OUT_FOLDS).load(spark)
    scored_df = score_versions(
        held_out_df, read_stored_models(spark, data_dir), CLINIC_VERSIONS, BY_CLINIC
    )
    return compute_calibration(scored_df, ["model_version"], BY_CLINIC.label)


def model_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each clinic model's held-out performance changes when a feature is missing."""
    held_out_df = get_labelled_dataset(spark, data_dir, HELD_OUT_FOLDS).load(spark)
    models = filter_by_version(read_stored_models(spark, data_dir), "clinic_b")
    return compute_feature_ablation(held_out_df, models, BY_CLINIC).withColumnRenamed(
        "partition_id", "clinic"
    )
