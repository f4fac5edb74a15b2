"""Model selection on held-out data: cross-validation, hyperparameter tuning and early stopping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.models.metrics import compute_error_metrics
from panelcast.operators.models.scoring import Scorer
from panelcast.operators.models.settings import Hyperparameters, ModelSpec
from panelcast.operators.models.training import train_models


def _with_error_metrics(
    models_df: DataFrame, scored_df: DataFrame, by: list[str], label: str
) -> DataFrame:
    """Join each model to its error metrics on the rows it scored."""
    metrics_df = compute_error_metrics(scored_df, by, label)
    return models_df.drop("test_rows").join(
        metrics_df.withColumnRenamed("num_rows", "test_rows"), by
    )


def cross_validate(
    df: DataFrame,
    spec: ModelSpec,
    settings: Hyperparameters,
    folds: Sequence[int],
    fold_column: str = "fold_id",
) -> DataFrame:
    """Compute error metrics per partition and fold, training on the partition's other folds."""
    by = ["partition_id", fold_column]
    df = spec.partitioned(
        df.filter(spec.is_labelled() & F.col(fold_column).isin(*folds))
    )
    models_df = train_models(df, spec, [settings], by, folds=folds)
    scored_df = Scorer(models_df, spec.features, by).add_margin(df, [*by, spec.label])
    return _with_error_metrics(models_df, scored_df, by, spec.label).select(
        "partition_id",
        fold_column,
        F.col("num_rows").alias("train_rows"),
        "test_rows",
        F.col("n_positive").alias("test_positives"),
        "n_errors",
        "mae",
        "mse",
        "r2",
    )


def rank_hyperparameters(
    train_df: DataFrame,
    test_df: DataFrame,
    spec: ModelSpec,
    candidates: Sequence[Hyperparameters],
) -> DataFrame:
    """Train every candidate per partition and rank the models by test log loss in `place`.

    Ties are broken by lower maximum depth, then by lower learning rate.
    """
    models_df = train_models(spec.partitioned(train_df), spec, candidates)
    trials_df = models_df.withColumnRenamed("setting_no", "model_version")
    scorer = Scorer(trials_df, spec.features, versions=range(len(candidates)))
    labelled_df = spec.partitioned(test_df.filter(spec.is_labelled()))
    scored_df = scorer.add_margin(labelled_df, ["partition_id", spec.label])
    rank_window = Window.partitionBy("partition_id").orderBy(
        "log_loss", "max_depth", "eta", "setting_no"
    )
    by = ["partition_id", "setting_no"]
    evaluated_df = _with_error_metrics(
        models_df, scored_df.withColumnRenamed("model_version", by[1]), by, spec.label
    )
    return evaluated_df.withColumn("place", F.row_number().over(rank_window))


def get_loss_curves(models_df: DataFrame) -> DataFrame:
    """Return the train and test loss per partition and boosting round.

    Only models trained with held-out rows and `patience` are included.
    """
    round_no = F.col("position") + 1
    losses = F.posexplode(F.arrays_zip("train_loss", "test_loss")).alias(
        "position", "losses"
    )
    return (
        models_df.filter(F.col("test_rows") > 0)
        .select("partition_id", "num_rows", "test_rows", "n_trees", losses)
        .select(
            "partition_id",
            round_no.alias("round_no"),
            F.col("num_rows").alias("train_rows"),
            "test_rows",
            "losses.*",
            (round_no == F.col("n_trees")).alias("is_best"),
        )
    )
