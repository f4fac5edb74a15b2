"""Evaluation metrics for scored rows. All are plain aggregations, so no group must fit one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import approx_quantiles, safe_divide, snap_to_zero
from panelcast.operators.models.scoring import predicted_class, probability

ERROR_METRICS = ("mae", "mse", "r2")

# Round losses so that identical models tie regardless of floating-point summation order.
LOSS_DECIMALS = 12
# Quantiles used to approximate each class's margins. This keeps the AUC error within 0.003.
AUC_QUANTILES = 500


def _error_metrics(
    n_rows: Column, n_positive: Column, n_errors: Column
) -> dict[str, Column]:
    """Build MAE, MSE and R2 from counts. For binary labels, MAE and MSE equal the error rate."""
    error_rate = safe_divide(n_errors, n_rows)
    prevalence = safe_divide(n_positive, n_rows)
    raw_r2 = 1 - safe_divide(error_rate, prevalence * (1 - prevalence))
    r2 = F.coalesce(snap_to_zero(raw_r2), (n_errors == 0).cast("double"))
    return {"mae": error_rate, "mse": error_rate, "r2": r2}


def compute_error_metrics(
    scored_df: DataFrame, by: Sequence[str], label: str
) -> DataFrame:
    """Compute counts, MAE, MSE, R2 and log loss per group, ignoring rows with a null `margin`.

    If a group's label is constant, R2 is 1 when every prediction is correct and 0 otherwise.
    """
    neg_signed_margin = F.col("margin") * (1 - 2 * F.col(label))
    loss = F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(neg_signed_margin))
    )
    return (
        scored_df.filter(F.col("margin").isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("num_rows"),
            F.count_if(F.col(label) == 1).alias("n_positive"),
            F.count_if(F.col(label) != predicted_class()).alias("n_errors"),
            F.round(F.avg(loss), LOSS_DECIMALS).alias("log_loss"),
        )
        .withColumns(
            _error_metrics(*map(F.col, ("num_rows", "n_positive", "n_errors")))
        )
    )


def evaluation_metadata() -> Column:
    """Return a JSON column with a partition's row count and its metrics as two-decimal strings."""
    metric_cols = [
        F.format_string("%.2f", name).alias(name.upper()) for name in ERROR_METRICS
    ]
    return F.to_json(F.struct("num_rows", F.struct(metric_cols).alias("metrics")))


def aggregate_error_metrics(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `compute_error_metrics` output into unweighted means and pooled metrics."""
    pooled_metrics = _error_metrics(*map(F.sum, ("num_rows", "n_positive", "n_errors")))
    return metrics_df.groupBy(*by).agg(
        F.count("*").alias("n_partitions"),
        F.sum("num_rows").alias("num_rows"),
        *[snap_to_zero(F.avg(name)).alias(f"mean_{name}") for name in ERROR_METRICS],
        *[pooled_metrics[name].alias(f"pooled_{name}") for name in ERROR_METRICS],
    )


def compute_calibration(
    scored_df: DataFrame, by: Sequence[str], label: str, n_bands: int = 10
) -> DataFrame:
    """Compare the predicted and observed positive rates per group and probability band.

    Bands have equal width and are numbered from 1. Each includes its lower bound, and the last
    also includes 1.
    """
    band = (
        F.least(F.floor(probability() * n_bands) + 1, F.lit(n_bands))
        .cast("int")
        .alias("band")
    )
    return (
        scored_df.filter(F.col("margin").isNotNull())
        .groupBy(*by, band)
        .agg(
            F.count("*").alias("num_rows"),
            F.avg(probability()).alias("mean_probability"),
            F.avg(label).alias("positive_share"),
            F.avg(F.pow(probability() - F.col(label), 2)).alias("brier_score"),
        )
    )


def estimate_auc(scored_df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Estimate the ROC AUC per group, counting ties as half; null if either class is absent.

    Each class's margins are approximated by evenly spaced quantiles. This bounds the error however
    tightly the margins cluster, and leaves a fixed number of points to rank per group.
    """
    quantile_levels = [(i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)]
    is_positive = F.col(label) == 1
    is_negative = F.col(label) == 0
    quantiles_df = (
        scored_df.filter(F.col("margin").isNotNull())
        .groupBy(*by, label)
        .agg(
            F.count("*").alias("size"),
            approx_quantiles("margin", quantile_levels).alias("margins"),
        )
        .select(*by, label, "size", F.explode("margins").alias("margin"))
    )
    neg_at_or_below = F.count_if(is_negative).over(
        Window.partitionBy(*by).orderBy("margin")
    )
    neg_at_or_above = F.count_if(is_negative).over(
        Window.partitionBy(*by).orderBy(F.desc("margin"))
    )
    n_positive, n_negative = (
        F.max(F.when(in_class, F.col("size")))
        for in_class in (is_positive, is_negative)
    )
    return (
        quantiles_df.withColumn(
            "outranked", 0.5 + (neg_at_or_below - neg_at_or_above) / (2 * AUC_QUANTILES)
        )
        .groupBy(*by)
        .agg(
            F.zeroifnull(n_positive).alias("n_positive"),
            F.zeroifnull(n_negative).alias("n_negative"),
            F.when(
                n_negative > 0, F.avg(F.when(is_positive, F.col("outranked")))
            ).alias("auc"),
        )
    )
