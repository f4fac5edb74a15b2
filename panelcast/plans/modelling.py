"""Model lifecycle jobs: train, evaluate and score one classifier per dataset partition.

Datasets are defined by SQL queries. Models are read from any DataFrame with the model table schema
and written to a `ModelStore`. Reports overwrite existing ones under `report_dir`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.balance import join_lookup
from panelcast.operators.custom import GroupLogic
from panelcast.operators.models import metrics
from panelcast.operators.models.artefacts import parse_artefact
from panelcast.operators.models.custom_models import (
    Trainer,
    apply_artefacts,
    train_custom_models,
)
from panelcast.operators.models.inspection import (
    build_metadata_report,
    filter_by_version,
    score_versions,
)
from panelcast.operators.models.predictions import predict
from panelcast.operators.models.scoring import Scorer, predicted_class
from panelcast.operators.models.selection import get_loss_curves, rank_hyperparameters
from panelcast.operators.models.settings import Hyperparameters, ModelSpec
from panelcast.operators.models.training import train_models
from panelcast.plans.model_tables import ModelStore, PredictionStore
from panelcast.sources.datasets import Dataset
from panelcast.sources.scratch import materialize, scratch_scope
from panelcast.sources.stages import overwrite_tables
from panelcast.sources.tables import replace_table


def _load_partitioned(
    dataset: Dataset, store: ModelStore, spec: ModelSpec
) -> DataFrame:
    return spec.partitioned(dataset.load(store.spark, spec.labelled_columns))


def train(
    dataset: Dataset,
    store: ModelStore,
    version: str,
    spec: ModelSpec,
    settings: Hyperparameters,
    report_dir: str | None = None,
) -> DataFrame:
    """Train one model per partition, overwrite `version`, and return the saved models."""
    with scratch_scope(store.spark):
        trained = train_models(
            _load_partitioned(dataset, store, spec), spec, [settings]
        )
        models = store.save(trained, version)
    if report_dir:
        replace_table(build_metadata_report(models), f"{report_dir}/training_metadata")
    return models


def backfill(
    dataset: Dataset,
    store: ModelStore,
    version: str,
    spec: ModelSpec,
    settings: Hyperparameters,
) -> DataFrame:
    """Train and upsert models only for partitions with no usable model in `version`.

    Returns those partitions with their `outcome`: 'inserted', or 'replaced' for a corrupt model.
    """
    store.recover()
    is_usable = parse_artefact(spec.features).isNotNull().alias("is_usable")
    existing = materialize(store.load(version).select("partition_id", is_usable)).rows
    df = _load_partitioned(dataset, store, spec)
    backfill_df = join_lookup(
        df, existing.filter("is_usable"), ["partition_id"], "left_anti"
    )
    trained = train_models(backfill_df, spec, [settings])
    if not trained.isEmpty():
        store.upsert(trained, version)
    outcome = (
        F.when(F.isnull("is_usable"), "inserted").otherwise("replaced").alias("outcome")
    )
    return trained.join(existing, "partition_id", "left").select(
        "partition_id", outcome
    )


def tune(
    train_set: Dataset,
    test_set: Dataset,
    store: ModelStore,
    version: str,
    spec: ModelSpec,
    candidates: Sequence[Hyperparameters],
) -> DataFrame:
    """Save each partition's best model as `version` and return the ranking of all candidates."""
    datasets = [
        dataset.load(store.spark, spec.labelled_columns)
        for dataset in (train_set, test_set)
    ]
    ranked = materialize(rank_hyperparameters(*datasets, spec, candidates)).rows
    store.save(ranked.filter(F.col("place") == 1), version)
    return ranked.withColumnRenamed("num_rows", "train_rows").select(
        "partition_id",
        "eta",
        "max_depth",
        "train_rows",
        "test_rows",
        "log_loss",
        "mae",
        "place",
    )


def train_with_early_stopping(
    dataset: Dataset,
    is_validation: Column,
    store: ModelStore,
    version: str,
    spec: ModelSpec,
    settings: Hyperparameters,
) -> DataFrame:
    """Train until validation loss stops improving, save the best models, and return loss curves."""
    if not settings.patience:
        raise ValueError("stopping early needs a patience")
    models = train_models(
        _load_partitioned(dataset, store, spec),
        spec,
        [settings],
        held_out=is_validation,
    )
    store.save(models, version)
    return get_loss_curves(models)


def evaluate(
    dataset: Dataset,
    models: DataFrame,
    versions: Sequence[str],
    spec: ModelSpec,
    report_dir: str,
) -> dict[str, DataFrame]:
    """Evaluate model versions on labelled rows, excluding rows without a usable model.

    Writes and returns the `partition_metrics`, `partition_metadata` and `global_metrics` reports.
    """
    df = dataset.load(models.sparkSession, spec.labelled_columns)
    group_keys = ["model_version", "partition_id"]
    error_metrics = metrics.compute_error_metrics(
        score_versions(df, models, versions, spec), group_keys, spec.label
    )
    error_metrics = error_metrics.withColumn(
        "partition_metadata", metrics.evaluation_metadata()
    )
    partition_metrics = replace_table(
        error_metrics, f"{report_dir}/partition_metrics"
    ).rows
    summaries = {
        "partition_metadata": partition_metrics.select(
            *group_keys, "num_rows", "partition_metadata"
        ),
        "global_metrics": metrics.aggregate_error_metrics(
            partition_metrics, ["model_version"]
        ),
    }
    reports = {
        name: table.rows
        for name, table in overwrite_tables(report_dir, summaries).items()
    }
    return {"partition_metrics": partition_metrics, **reports}


def score(
    dataset: Dataset,
    models: DataFrame,
    version: str,
    spec: ModelSpec,
    prediction_store: PredictionStore,
    job_id: str,
) -> DataFrame:
    """Predict each row's class, write the predictions under `job_id`, and read them back.

    Rerunning a job id, including the scratch job's, overwrites only that job's rows.
    """
    df = dataset.load(models.sparkSession, spec.input_columns)
    scorer = Scorer(filter_by_version(models, version), spec.features)
    prediction_store.replace(predict(df, scorer, spec, job_id), [job_id])
    return prediction_store.read([job_id])


def train_own(
    dataset: Dataset,
    store: ModelStore,
    version: str,
    partition_by: str,
    trainer: Trainer,
) -> DataFrame:
    """Train and save custom models, as in `train`. `partition_by` is a column or expression."""
    df = dataset.load(store.spark, trainer.reads)
    with scratch_scope(store.spark):
        trained = train_custom_models(ModelSpec(partition_by).partitioned(df), trainer)
        return store.save(materialize(trained).rows, version)


def apply_custom(
    dataset: Dataset,
    store: ModelStore,
    version: str,
    partition_by: str,
    func: GroupLogic,
    schema: str,
    reads: Sequence[str] = (),
    row_by_row: bool = False,
) -> DataFrame:
    """Score or evaluate with a saved version of custom models; see `apply_artefacts`.

    `func` receives `partition_id` and the columns in `reads` (all columns by default).
    """
    df = ModelSpec(partition_by).partitioned(dataset.load(store.spark, reads))
    input_df = df.select(*dict.fromkeys(["partition_id", *reads])) if reads else df
    return apply_artefacts(input_df, store.load(version), func, schema, row_by_row)


def run_experiment(
    dataset: Dataset,
    store: ModelStore,
    version: str,
    spec: ModelSpec,
    settings: Hyperparameters,
    report_dir: str,
) -> DataFrame:
    """Train, score and evaluate on one dataset, saving the partitioned data and its metrics.

    Returns each row's label, prediction and partition MAE. The models are scored on their training
    data, so this is an end-to-end check and does not measure generalisation.
    """
    labelled = _load_partitioned(dataset, store, spec).filter(spec.is_labelled())
    df = replace_table(labelled, f"{report_dir}/partitioned_dataset").rows
    scorer = Scorer(
        store.save(train_models(df, spec, [settings]), version), spec.features
    )
    passthrough_columns = [spec.id_column, "partition_id", spec.label]
    scored = materialize(scorer.add_margin(df, passthrough_columns)).rows
    error_metrics = metrics.compute_error_metrics(scored, ["partition_id"], spec.label)
    partition_metrics = replace_table(
        error_metrics, f"{report_dir}/partition_metrics"
    ).rows
    return join_lookup(scored, partition_metrics, ["partition_id"], "left").select(
        *passthrough_columns, predicted_class().alias("prediction"), "num_rows", "mae"
    )
