"""Patient datasets and model settings used by the predefined model queries."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.models.settings import Hyperparameters, ModelSpec
from panelcast.plans.model_tables import ModelStore
from panelcast.sources.datasets import Dataset, read_table, register_tables
from panelcast.sources.schemas import FEATURES
from panelcast.sources.scratch import create_scratch_dir

BY_PARITY = ModelSpec(partition_by=2)
BY_CLINIC = ModelSpec(partition_by="clinic")
SINGLE_PARTITION = ModelSpec(partition_by="'all'")

HELD_OUT_FOLDS = range(0, 1)
TRAINING_FOLDS = range(1, 5)
ALL_FOLDS = range(0, 5)

LABELLED_ROWS = f"""
    SELECT patient_id, {", ".join(FEATURES)}, clinic, fold_id, has_diabetes
    FROM patient_features JOIN patient_diagnoses USING (patient_id)
    WHERE has_diabetes IN (0, 1)
"""


def configured_settings() -> Hyperparameters:
    """Load hyperparameters from this package's `hyperparameters.json`."""
    return Hyperparameters.from_json(
        (files(__package__) / "hyperparameters.json").read_text()
    )


def get_labelled_dataset(
    spark: SparkSession, data_dir: str, folds: range | None = None
) -> Dataset:
    """Return examinations joined to patient diagnoses, optionally filtered to `folds`."""
    register_tables(spark, data_dir, "patient_features", "patient_diagnoses")
    return _filter_by_folds(LABELLED_ROWS, folds)


def get_examinations_dataset(
    spark: SparkSession, data_dir: str, folds: range | None = None
) -> Dataset:
    """Return labelled and unlabelled examinations, optionally filtered to `folds`."""
    register_tables(spark, data_dir, "patient_features")
    return _filter_by_folds("SELECT * FROM patient_features", folds)


def _filter_by_folds(sql: str, folds: range | None) -> Dataset:
    if folds is None:
        return Dataset(sql)
    filtered_sql = (
        f"SELECT * FROM ({sql}) WHERE fold_id BETWEEN :first_fold AND :last_fold"
    )
    return Dataset(filtered_sql, {"first_fold": folds[0], "last_fold": folds[-1]})


def read_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the models saved by previous runs."""
    return read_table(spark, data_dir, "partition_models")


def create_empty_store(spark: SparkSession) -> ModelStore:
    """Create an empty model store in a scratch directory."""
    return ModelStore(spark, f"{create_scratch_dir(spark)}/partition_models")


def copy_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Copy the model table to a scratch store that jobs can modify."""
    store = create_empty_store(spark)
    store.append(read_stored_models(spark, data_dir))
    return store
