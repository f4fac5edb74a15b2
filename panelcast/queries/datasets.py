"""Queries that load, partition, scale and profile the patient data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.models import features
from panelcast.operators.models.stability import compute_stability_index
from panelcast.plans.intake import load_patients, store_partitioned
from panelcast.queries.cohorts import (
    ALL_FOLDS,
    BY_PARITY,
    TRAINING_FOLDS,
    get_labelled_dataset,
)
from panelcast.sources.datasets import read_table
from panelcast.sources.schemas import FEATURES
from panelcast.sources.scratch import create_scratch_dir
from panelcast.sources.tables import replace_table

FIRST_RECENT_YEAR = 2024


def patient_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest patient records into the features and diagnoses tables and return the valid ones."""
    return load_patients(
        read_table(spark, data_dir, "patient_lines"), create_scratch_dir(spark)
    )


def training_set_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled rows of the training folds using the dataset's SQL query."""
    return get_labelled_dataset(spark, data_dir, TRAINING_FOLDS).load(
        spark, BY_PARITY.labelled_columns
    )


def partition_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partitioned dataset and read back each examination's partition and row number."""
    df = read_table(spark, data_dir, "patient_features")
    partitioned = store_partitioned(
        df, "patient_id", 2, f"{create_scratch_dir(spark)}/partitioned"
    )
    return partitioned.select("partition_id", "n_row", "patient_id", "num_rows")


def partition_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale training and holdout rows with per-partition ranges from the training folds."""
    df = get_labelled_dataset(spark, data_dir, ALL_FOLDS).load(spark)
    fitted = features.fit_feature_ranges(
        df.filter(F.col("fold_id").isin(*TRAINING_FOLDS)), BY_PARITY
    )
    ranges = replace_table(fitted, f"{create_scratch_dir(spark)}/feature_ranges").rows
    scaled = features.scale_features(df, ranges, BY_PARITY)
    return scaled.select("patient_id", "partition_id", "fold_id", *FEATURES)


def partition_data_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each clinic and feature."""
    df = read_table(spark, data_dir, "patient_features")
    return features.describe_features(df, "clinic", FEATURES)


def clinic_feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each clinic's feature drift since 2024 to identify models that need retraining."""
    df = read_table(spark, data_dir, "patient_features")
    return compute_stability_index(
        df, "clinic", FEATURES, F.year("recorded_at") >= FIRST_RECENT_YEAR
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each feature in both training partitions."""
    df = BY_PARITY.partitioned(training_set_query(spark, data_dir))
    return features.estimate_quantiles(df, "partition_id", FEATURES)
