"""Dataset partitioning, with per-partition feature scaling and summary statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import (
    approx_quantiles,
    finite_or_null,
    min_max_scale,
    snap_to_zero,
)
from panelcast.operators.balance import join_lookup
from panelcast.operators.models.settings import ModelSpec
from panelcast.operators.numbering import add_row_numbers


def add_partition_row_numbers(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add `partition_id`, its row count `num_rows`, and the row number `n_row` by ascending id.

    Rows are numbered globally with a distributed sort, then each partition's offset is subtracted.
    """
    partitioned_df = spec.partitioned(df)
    numbered_df = add_row_numbers(
        partitioned_df, ["partition_id", spec.id_column], "n_row"
    ).rows
    numbered_df = numbered_df.withColumn("_partition", F.struct("partition_id"))
    offsets_df = numbered_df.groupBy("_partition").agg(
        (F.min("n_row") - 1).alias("_rows_before"), F.count("*").alias("num_rows")
    )
    return (
        join_lookup(numbered_df, offsets_df, ["_partition"])
        .withColumn("n_row", F.col("n_row") - F.col("_rows_before"))
        .drop("_partition", "_rows_before")
    )


def fit_feature_ranges(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Compute per-partition `lowest` and `highest` structs of shifted, non-missing feature values."""

    def aggregate_features(agg_fn: Callable[[Column], Column]) -> Column:
        return F.struct(
            [agg_fn(spec.shifted(name)).alias(name) for name in spec.features]
        )

    grouped = spec.transformed(spec.partitioned(df)).groupBy("partition_id")
    return grouped.agg(
        aggregate_features(F.min).alias("lowest"),
        aggregate_features(F.max).alias("highest"),
    )


def scale_features(df: DataFrame, ranges_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Min-max scale each feature per partition, without clipping. A zero-width range yields 0.

    The result is null if the value is missing or its partition has no range for the feature.
    """

    def scale_feature(name: str) -> Column:
        return min_max_scale(
            spec.shifted(name), F.col("lowest")[name], F.col("highest")[name]
        )

    partitioned_df = spec.transformed(spec.partitioned(df))
    return (
        join_lookup(partitioned_df, ranges_df, ["partition_id"], "left")
        .withColumns({name: scale_feature(name) for name in spec.features})
        .select(partitioned_df.columns)
    )


def _nullify_non_finite(df: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    return df.select(
        by, *[finite_or_null(F.col(name)).alias(name) for name in features]
    )


def describe_features(df: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    """Compute counts, range, mean and population standard deviation per partition and feature."""

    def describe(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_missing"),
            F.count_if(F.col(name) == 0).alias("n_zero"),
            snap_to_zero(F.min(name)).alias("min_value"),
            snap_to_zero(F.max(name)).alias("max_value"),
            snap_to_zero(F.avg(name)).alias("mean_value"),
            snap_to_zero(F.stddev_pop(name)).alias("stddev_value"),
        )

    return (
        _nullify_non_finite(df, by, features)
        .groupBy(by)
        .agg(F.array([describe(name) for name in features]).alias("described"))
        .select(by, F.inline("described"))
    )


def estimate_quantiles(
    df: DataFrame,
    by: str,
    features: Sequence[str],
    percentiles: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute approximate quantiles of each feature's non-missing values per partition."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarise(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_values"),
            approx_quantiles(name, probabilities).alias("quantiles"),
        )

    return (
        _nullify_non_finite(df, by, features)
        .groupBy(by)
        .agg(F.array([summarise(name) for name in features]).alias("summaries"))
        .select(by, F.inline("summaries"))
        .select("*", F.posexplode("quantiles").alias("position", "quantile_value"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "position"))
        .select(by, "feature", "pct", "n_values", "quantile_value")
    )
