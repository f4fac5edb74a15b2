"""Build rows for the predictions table and evaluate past scoring jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import safe_divide
from panelcast.operators.balance import join_lookup
from panelcast.operators.models.scoring import Scorer, predicted_class
from panelcast.operators.models.settings import ModelSpec

# Used as both the model version and the job id for ad hoc command-line runs.
AD_HOC_JOB_ID = "cli"

# Maps each cell to its (predicted class, actual class).
CONFUSION_MATRIX_CELLS = {
    "true_pos": (1, 1),
    "false_pos": (1, 0),
    "false_neg": (0, 1),
    "true_neg": (0, 0),
}


def predict(df: DataFrame, scorer: Scorer, spec: ModelSpec, job_id: str) -> DataFrame:
    """Return each row's predicted class in the label column; null if there is no usable model."""
    return scorer.add_margin(spec.partitioned(df), [spec.id_column]).select(
        F.lit(job_id).alias("job_id"),
        spec.id_column,
        predicted_class().alias(spec.label),
        F.lit("").alias("json_report"),
    )


def compute_job_accuracy(
    predictions_df: DataFrame, labels_df: DataFrame, jobs_df: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Compute each job's confusion matrix over all prediction-label pairs that share an id.

    Both sides are pre-aggregated by id and class, so pairs are counted by multiplication instead
    of a many-to-many join.
    """

    def count_by_class(prefix: str) -> list[Column]:
        return [
            F.count_if(F.col(spec.label) == value).alias(f"{prefix}_{value}")
            for value in (0, 1)
        ]

    predicted_counts_df = predictions_df.groupBy("job_id", spec.id_column).agg(
        F.count("*").alias("n_rows"), *count_by_class("predicted")
    )
    actual_counts_df = labels_df.groupBy(spec.id_column).agg(*count_by_class("actual"))
    confusion_counts = [
        F.zeroifnull(
            F.sum(F.col(f"predicted_{predicted}") * F.col(f"actual_{actual}"))
        ).alias(name)
        for name, (predicted, actual) in CONFUSION_MATRIX_CELLS.items()
    ]
    n_pairs = sum(map(F.col, CONFUSION_MATRIX_CELLS))
    return (
        predicted_counts_df.join(actual_counts_df, spec.id_column, "left")
        .groupBy("job_id")
        .agg(F.sum("n_rows").alias("n_rows"), *confusion_counts)
        .join(jobs_df, "job_id", "left")
        .select(
            "job_id",
            "model_version",
            "n_rows",
            n_pairs.alias("n_pairs"),
            *CONFUSION_MATRIX_CELLS,
            safe_divide(F.col("false_pos") + F.col("false_neg"), n_pairs).alias("mae"),
        )
    )


def join_job_metadata(
    predictions_df: DataFrame, jobs_df: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Join non-null predictions to their job's model version and start time.

    Ad hoc jobs and jobs without a start time are excluded.
    """
    valid_jobs_df = jobs_df.filter(
        (F.col("job_id") != AD_HOC_JOB_ID) & F.col("started_at").isNotNull()
    )
    return join_lookup(
        predictions_df.dropna(subset=spec.label), valid_jobs_df, ["job_id"]
    ).select(spec.id_column, "job_id", "model_version", spec.label, "started_at")
