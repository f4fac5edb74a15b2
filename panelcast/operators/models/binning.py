"""Quantile binning of features for tree training, and conversion of fitted trees to columns.

A group's `quantiles` have shape [feature, NUM_BINS] and hold values at evenly spaced ranks, from
minimum to maximum. The endpoints are the scaler range, and the midpoints are candidate thresholds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.batches import (
    leading_values,
    to_list_array,
    positions_within_runs,
    run_offsets,
)
from panelcast.operators.models.artefacts import TREES_SCHEMA
from panelcast.operators.models.boosting import BoostingResult
from panelcast.operators.models.histograms import (
    NUM_BINS,
    MISSING_BIN,
    NODE_DTYPE,
    binned_row_dtype,
)
from panelcast.sources.scratch import materialize

FITTED_COLUMNS = (
    "num_rows bigint, test_rows bigint, lowest array<double>, highest array<double>, "
    f"trees {TREES_SCHEMA}, train_loss array<double>, test_loss array<double>"
)


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert the `features` struct column to a [feature, row] matrix, with NaN for nulls."""
    return np.array(
        [field.to_numpy(zero_copy_only=False) for field in batch["features"].flatten()]
    )


def compute_exact_quantiles(batch: pa.RecordBatch) -> np.ndarray:
    """Compute nearest-rank quantiles per feature, or 0 for a feature with no values."""
    values = _to_feature_matrix(batch)
    sorted_values = np.sort(np.pad(values, ((0, 0), (0, 1)), constant_values=np.nan))
    ranks = -(
        -np.arange(NUM_BINS)
        * np.isfinite(values).sum(axis=1, keepdims=True)
        // (NUM_BINS - 1)
    )
    return np.nan_to_num(
        np.take_along_axis(sorted_values, np.maximum(ranks - 1, 0), axis=1)
    )


def compute_distributed_quantiles(df: DataFrame, by: str) -> DataFrame:
    """Compute exact quantiles for groups of any size, one row per group and non-empty `feature`.

    This is the distributed equivalent of `compute_exact_quantiles`. Distinct values are counted and
    range-partitioned. A value's rank is its rank within its partition plus the sizes of the
    preceding partitions, so no task sorts a whole group.
    """
    keys = [by, "feature"]
    count = F.col("count")
    size = F.col("size")
    values_df = df.select(
        by, F.posexplode(F.array("features.*")).alias("feature", "value")
    )
    counts_df = (
        values_df.dropna()
        .groupBy(*keys, "value")
        .count()
        .repartitionByRange(*keys, "value")
    )
    partitioned_df = materialize(
        counts_df.withColumn("range", F.spark_partition_id())
    ).rows
    feature_window = Window.partitionBy(keys)
    offsets_df = (
        partitioned_df.groupBy(*keys, "range")
        .agg(F.sum(count).alias("size"))
        .withColumn("before", F.sum(size).over(feature_window.orderBy("range")) - size)
        .withColumn("total", F.sum(size).over(feature_window))
    )
    rank = F.col("before") + F.sum(count).over(
        Window.partitionBy(*keys, "range").orderBy("value")
    )

    def count_quantiles(max_rank: Column) -> Column:
        num_quantiles = (
            F.call_function("div", max_rank * (NUM_BINS - 1), F.col("total")) + 1
        )
        return F.when(max_rank > 0, num_quantiles).otherwise(0).cast("int")

    quantile_values = F.flatten(F.collect_list(F.array_repeat("value", "times")))
    return (
        partitioned_df.join(offsets_df, [*keys, "range"])
        .withColumn("rank", rank)
        .withColumn(
            "times",
            count_quantiles(F.col("rank")) - count_quantiles(F.col("rank") - count),
        )
        .filter(F.col("times") > 0)
        .groupBy(keys)
        .agg(F.sort_array(quantile_values).alias("quantiles"))
    )


def min_max_scale(values: np.ndarray, mins: np.ndarray, maxs: np.ndarray) -> np.ndarray:
    """Apply min-max scaling, returning 0 where min equals max. NaN is preserved."""
    return (values - mins) / np.where(maxs == mins, np.inf, maxs - mins)


def _compute_bin_thresholds(quantiles: np.ndarray) -> np.ndarray:
    scaled = min_max_scale(quantiles, quantiles[..., :1], quantiles[..., -1:])
    return (scaled[..., :-1] + scaled[..., 1:]) / 2


def bin_rows(batch: pa.RecordBatch, group: int, quantiles: np.ndarray) -> np.ndarray:
    """Bin one group's rows (features, label, held_out) into a `binned_row_dtype` array."""
    scaled = min_max_scale(
        _to_feature_matrix(batch), quantiles[:, :1], quantiles[:, -1:]
    )
    binned = np.zeros(len(batch), binned_row_dtype(len(quantiles)))
    binned["group"] = group
    for flag in ("label", "held_out"):
        binned[flag] = batch[flag].to_numpy(zero_copy_only=False)
    for feature, thresholds in enumerate(_compute_bin_thresholds(quantiles)):
        bins = thresholds.searchsorted(scaled[feature], side="right")
        binned["bins"][:, feature] = np.where(
            np.isnan(scaled[feature]), MISSING_BIN, bins
        )
    return binned


def build_fitted_schema(df: DataFrame, by: list[str]) -> StructType:
    """Return the output schema of `build_fitted_batch` for the grouping columns `by`."""
    return StructType([*df.select(by).schema, *StructType.fromDDL(FITTED_COLUMNS)])


def build_fitted_batch(
    keys: pa.RecordBatch,
    row_counts: np.ndarray,
    quantiles: np.ndarray,
    result: BoostingResult,
) -> pa.RecordBatch:
    """Build a record batch with one row per group: its `keys` followed by FITTED_COLUMNS."""
    feature_counts = np.full(len(keys), quantiles.shape[1])
    columns = {
        "num_rows": row_counts[:, 0],
        "test_rows": row_counts[:, 1],
        "lowest": leading_values(quantiles[..., 0], feature_counts),
        "highest": leading_values(quantiles[..., -1], feature_counts),
        "trees": _build_tree_column(result, _compute_bin_thresholds(quantiles)),
        "train_loss": leading_values(result.losses[:, 0], result.measured),
        "test_loss": leading_values(result.losses[:, 1], result.measured),
    }
    return pa.record_batch({name: keys[name] for name in keys.column_names} | columns)


def _build_tree_column(result: BoostingResult, thresholds: np.ndarray) -> pa.ListArray:
    """Convert each group's retained trees to TREES_SCHEMA. Tree sets interleave groups' nodes."""
    set_sizes = np.array([len(nodes) for nodes in result.tree_sets], int)
    nodes = np.concatenate([np.zeros(0, NODE_DTYPE), *result.tree_sets])
    set_idx = np.arange(len(set_sizes)).repeat(set_sizes)
    for branch in ("yes", "missing"):
        nodes[branch] += run_offsets(set_sizes)[set_idx]

    # Sort the nodes by group and tree, and record each node's index within its tree.
    tree_idx = run_offsets(result.kept)[nodes["group"]] + set_idx
    retained_idx = np.flatnonzero(set_idx < result.kept[nodes["group"]])
    order = retained_idx[tree_idx[retained_idx].argsort(kind="stable")]
    tree_sizes = np.bincount(tree_idx[order])
    local_idx = np.zeros(len(nodes), np.int32)
    local_idx[order] = positions_within_runs(tree_sizes)

    nodes = nodes[order]
    is_leaf = nodes["cut"] == MISSING_BIN
    split_fields = {
        "feature": nodes["feature"].astype(np.int32),
        "threshold": thresholds[
            nodes["group"], nodes["feature"], nodes["cut"] * ~is_leaf
        ],
        "yes": local_idx[nodes["yes"]],
        "no": local_idx[nodes["yes"]] + 1,
        "missing": local_idx[nodes["missing"]],
    }
    fields = [pa.array(nodes["leaf"], mask=~is_leaf)]
    fields += [pa.array(values, mask=is_leaf) for values in split_fields.values()]
    all_nodes = pa.StructArray.from_arrays(fields, ["leaf", *split_fields])
    return to_list_array(to_list_array(all_nodes, tree_sizes), result.kept)
