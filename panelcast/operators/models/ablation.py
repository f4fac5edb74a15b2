"""Feature ablation: measure each feature's importance to a stored model by scoring without it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.names import unique_column_name
from panelcast.operators.models.metrics import LOSS_DECIMALS, compute_error_metrics
from panelcast.operators.models.scoring import Scorer
from panelcast.operators.models.settings import ModelSpec


def compute_feature_ablation(
    df: DataFrame, models_df: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Compute the increase in error per partition and `feature` when that feature is set to null.

    `models_df` holds a single model version. `added_errors` and `added_log_loss` compare the
    labelled rows with and without the feature; they are negative if the feature hurts performance.
    Rows are not deduplicated, and partitions without a usable model are omitted.

    All row variants are scored in one pass and then aggregated, so no group has to fit in one task.
    """
    ablated_col = unique_column_name(df, "_withheld")
    ablated = F.col(ablated_col)
    variants_df = (
        spec.partitioned(df.filter(spec.is_labelled()))
        .withColumn(ablated_col, F.explode(F.lit([None, *spec.features])))
        .withColumns(
            {col: F.when(~ablated.eqNullSafe(col), F.col(col)) for col in spec.features}
        )
    )
    scored_df = Scorer(models_df, spec.features).add_margin(
        variants_df, ["partition_id", ablated_col, spec.label]
    )

    def subtract_baseline(metric: str) -> Column:
        baseline = F.max(F.when(ablated.isNull(), F.col(metric)))
        return F.col(metric) - baseline.over(Window.partitionBy("partition_id"))

    deltas_df = compute_error_metrics(
        scored_df, ["partition_id", ablated_col], spec.label
    ).select(
        "partition_id",
        ablated.alias("feature"),
        "num_rows",
        subtract_baseline("n_errors").alias("added_errors"),
        F.round(subtract_baseline("log_loss"), LOSS_DECIMALS).alias("added_log_loss"),
    )
    return deltas_df.dropna(subset="feature")
