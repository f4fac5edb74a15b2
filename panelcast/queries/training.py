"""Training runs that write to a scratch copy of the model table or to a new table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numbers import snap_to_zero
from panelcast.operators.balance import join_lookup
from panelcast.operators.models.artefacts import parse_artefact
from panelcast.operators.models.inspection import with_model_inputs
from panelcast.operators.models.scoring import Scorer, predicted_class, probability
from panelcast.operators.models.selection import cross_validate
from panelcast.operators.models.settings import Hyperparameters
from panelcast.plans import modelling
from panelcast.queries.cohorts import (
    ALL_FOLDS,
    SINGLE_PARTITION,
    BY_CLINIC,
    BY_PARITY,
    HELD_OUT_FOLDS,
    TRAINING_FOLDS,
    configured_settings,
    create_empty_store,
    get_labelled_dataset,
    copy_model_store,
)
from panelcast.sources.scratch import create_scratch_dir

TUNING_CANDIDATES = [
    Hyperparameters(eta, max_depth) for eta in (0.1, 0.2) for max_depth in (3, 6)
]
EARLY_STOPPING_ROUNDS = 10
ENGINEERED_FEATURES = {
    "age": "age + 10",
    "pl_glc_conc": "CASE WHEN pl_glc_conc > 0 THEN ln(pl_glc_conc) END",
    "two_hour_ser_ins": "CASE WHEN pl_glc_conc > 0 THEN two_hour_ser_ins / pl_glc_conc END",
}


def micromodel_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train version 'v3', with separate models for even and odd patient IDs."""
    dataset = get_labelled_dataset(spark, data_dir, TRAINING_FOLDS)
    store = copy_model_store(spark, data_dir)
    settings = configured_settings()
    return modelling.train(
        dataset, store, "v3", BY_PARITY, settings, create_scratch_dir(spark)
    )


def clinic_models_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train version 'clinic_c', with one model for each clinic that has training rows."""
    dataset = get_labelled_dataset(spark, data_dir, TRAINING_FOLDS)
    store = create_empty_store(spark)
    settings = configured_settings()
    return modelling.train(
        dataset, store, "clinic_c", BY_CLINIC, settings, create_scratch_dir(spark)
    )


def clinic_models_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill version 'clinic_b' for clinics with no usable model and return the full version."""
    dataset = get_labelled_dataset(spark, data_dir, TRAINING_FOLDS)
    store = copy_model_store(spark, data_dir)
    outcomes = modelling.backfill(
        dataset, store, "clinic_b", BY_CLINIC, configured_settings()
    )
    models = store.load("clinic_b").join(outcomes, "partition_id", "left")
    return models.select(
        "partition_id",
        F.coalesce("outcome", F.lit("kept")).alias("outcome"),
        "num_rows",
        parse_artefact().isNotNull().alias("is_usable"),
        "model_artefact",
    )


def shared_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a single model across all partitions, then score the held-out rows."""
    training = get_labelled_dataset(spark, data_dir, TRAINING_FOLDS)
    settings = configured_settings()
    model = modelling.train(
        training, create_empty_store(spark), "shared_2", SINGLE_PARTITION, settings
    )
    (training_row_count,) = model.select("num_rows").first() or (0,)
    held_out_df = SINGLE_PARTITION.partitioned(
        get_labelled_dataset(spark, data_dir, HELD_OUT_FOLDS).load(spark)
    )
    scored_df = Scorer(model).add_margin(held_out_df, ["patient_id", "has_diabetes"])
    return scored_df.select(
        "patient_id",
        "has_diabetes",
        probability().alias("probability"),
        predicted_class().alias("prediction"),
        F.lit(training_row_count).cast("bigint").alias("trained_rows"),
    )


def micromodel_stored_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models that store their feature transforms and reapply them to score held-out rows."""
    engineered_spec = replace(BY_PARITY, shifts={}, transform=ENGINEERED_FEATURES)
    training = get_labelled_dataset(spark, data_dir, TRAINING_FOLDS)
    store = create_empty_store(spark)
    models = modelling.train(
        training, store, "engineered", engineered_spec, configured_settings()
    )

    held_out = get_labelled_dataset(spark, data_dir, HELD_OUT_FOLDS)
    reports = modelling.evaluate(
        held_out, models, ["engineered"], BY_PARITY, create_scratch_dir(spark)
    )
    scaled_features = {
        "scaled_glucose": snap_to_zero(F.col("inputs.pl_glc_conc.scaled")),
        "scaled_insulin": snap_to_zero(F.col("inputs.two_hour_ser_ins.scaled")),
    }
    output_columns = ["patient_id", "partition_id", "has_diabetes", *scaled_features]
    features_df = with_model_inputs(
        held_out.load(spark), models, BY_PARITY
    ).withColumns(scaled_features)
    metrics_df = reports["partition_metrics"].select("partition_id", "mae")
    joined_df = join_lookup(features_df, metrics_df, ["partition_id"], "left")
    scored_df = Scorer(models).add_margin(joined_df, [*output_columns, "mae"])
    return scored_df.select(
        *output_columns, predicted_class().alias("prediction"), "mae"
    )


def micromodel_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full experiment on one dataset: partition, train, store, reload, score, evaluate."""
    dataset = get_labelled_dataset(spark, data_dir)
    store = create_empty_store(spark)
    unshifted_spec = replace(BY_PARITY, shifts={})
    settings = configured_settings()
    return modelling.run_experiment(
        dataset, store, "trial", unshifted_spec, settings, create_scratch_dir(spark)
    )


def micromodel_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the error per partition and fold."""
    labelled_df = get_labelled_dataset(spark, data_dir, ALL_FOLDS).load(spark)
    return cross_validate(labelled_df, BY_PARITY, configured_settings(), ALL_FOLDS)


def micromodel_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search learning rate and depth, ranking candidates per partition by held-out loss."""
    training = get_labelled_dataset(spark, data_dir, TRAINING_FOLDS)
    held_out = get_labelled_dataset(spark, data_dir, HELD_OUT_FOLDS)
    return modelling.tune(
        training,
        held_out,
        create_empty_store(spark),
        "tuned",
        BY_PARITY,
        TUNING_CANDIDATES,
    )


def micromodel_boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and held-out loss per round, stopping after ten without improvement."""
    return modelling.train_with_early_stopping(
        get_labelled_dataset(spark, data_dir, ALL_FOLDS),
        F.col("fold_id").isin(*HELD_OUT_FOLDS),
        create_empty_store(spark),
        "stopped_early",
        BY_PARITY,
        replace(configured_settings(), patience=EARLY_STOPPING_ROUNDS),
    )
