"""Train a scaler and a boosted-tree classifier for each group, regardless of its size.

Groups are routed by row count. Small groups go to `task_training`. Large groups stay distributed
and go to `cluster_training`. Both paths use every row and produce identical models.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.limits import TASK_GROUP_ROWS
from panelcast.operators.balance import core_count, join_lookup
from panelcast.operators.models.artefacts import serialize_artefact
from panelcast.operators.models.cluster_training import fit_distributed
from panelcast.operators.models.settings import Hyperparameters, ModelSpec
from panelcast.operators.models.task_training import fit_in_tasks
from panelcast.sources.scratch import materialize, create_scratch_dir, scratch_scope
from panelcast.sources.tables import replace_table

ROWS_PER_TASK = 1_000_000


def train_models(
    df: DataFrame,
    spec: ModelSpec,
    candidates: Sequence[Hyperparameters],
    by: Sequence[str] = ("partition_id",),
    held_out: Column | None = None,
    folds: Sequence[int] = (),
) -> DataFrame:
    """Train and persist one model per group of labelled rows and hyperparameter candidate.

    Rows with a null in any `by` column are dropped. Rows matching `held_out` are not used to fit
    the scaler or the trees; they only drive early stopping for candidates with `patience`. The
    result contains `by`, the candidate's `setting_no`, `eta` and `max_depth`, the model table
    columns, `test_rows`, `n_trees` and, if recorded, the per-round `train_loss` and `test_loss`.

    If `folds` is given, the last `by` column is the fold id, and each fold's model is trained on
    the other folds.
    """
    by, spark = list(by), df.sparkSession
    examples_df = spec.transformed(
        df.filter(spec.is_labelled()).dropna(subset=by)
    ).select(
        *by,
        F.struct([spec.shifted(name).alias(name) for name in spec.features]).alias(
            "features"
        ),
        (F.col(spec.label) == 1).alias("label"),
        (F.lit(False) if held_out is None else held_out.eqNullSafe(True)).alias(
            "held_out"
        ),
    )
    output_path = f"{create_scratch_dir(spark)}/models"
    with scratch_scope(spark):
        write_result = materialize(examples_df)
        examples_df, n_rows = write_result.rows, write_result.count
        if folds:
            other_folds = F.array_remove(F.lit(list(folds)), F.col(by[-1]))
            examples_df = examples_df.withColumn(by[-1], F.explode(other_folds))
            n_rows *= len(folds) - 1
        fits = _fit_groups(examples_df, n_rows, by, candidates)
        model_dfs = [
            _to_model_rows(fitted_df, by, spec, setting_no, candidates[setting_no])
            for setting_no, fitted_df in fits
        ]
        return replace_table(reduce(DataFrame.union, model_dfs), output_path).rows


def _fit_groups(
    df: DataFrame, n_rows: int, by: list[str], candidates: Sequence[Hyperparameters]
) -> list[tuple[int, DataFrame]]:
    """Fit each group with the strategy for its size and return (candidate index, fits) pairs."""
    small_groups_df, n_large_rows, fits = df, 0, []
    max_group_rows = TASK_GROUP_ROWS.of(df)
    if n_rows > max_group_rows:
        group_sizes_df = df.groupBy(by).count()
        large_groups = materialize(
            group_sizes_df.filter(F.col("count") > max_group_rows), size=F.sum("count")
        )
        if large_groups.count:
            large_keys_df = large_groups.rows.select(by)
            n_large_rows = large_groups.measures["size"]
            fits += enumerate(
                fit_distributed(df, large_keys_df, candidates, n_large_rows)
            )
            small_groups_df = join_lookup(df, large_keys_df, by, "left_anti")
    n_tasks = max(core_count(df), math.ceil((n_rows - n_large_rows) / ROWS_PER_TASK))
    return [*fits, *enumerate(fit_in_tasks(small_groups_df, by, candidates, n_tasks))]


def _to_model_rows(
    fitted_df: DataFrame,
    by: list[str],
    spec: ModelSpec,
    setting_no: int,
    settings: Hyperparameters,
) -> DataFrame:
    hyperparameter_cols = [
        F.lit(float(settings.eta)).alias("eta"),
        F.lit(settings.max_depth).alias("max_depth"),
    ]
    metadata = F.struct(
        "num_rows", F.struct(hyperparameter_cols).alias("hyper_parameters")
    )
    artefact = serialize_artefact(
        spec, F.col("lowest"), F.col("highest"), F.col("trees")
    )
    return fitted_df.filter(F.col("num_rows") > 0).select(
        *by,
        F.lit(setting_no).alias("setting_no"),
        *hyperparameter_cols,
        "num_rows",
        F.to_json(metadata).alias("partition_metadata"),
        artefact.alias("model_artefact"),
        "test_rows",
        F.size("trees").alias("n_trees"),
        "train_loss",
        "test_loss",
    )
