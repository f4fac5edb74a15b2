"""Measure feature drift per partition with the population stability index (PSI).

A model can go stale even when every value is within its training range, so PSI compares the
proportions of values in fixed bands instead. Both passes use map-side partial aggregation, so a
partition of any size shuffles only one row per task and feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import finite_or_null
from panelcast.operators.balance import join_lookup

# Bands are half a standard deviation wide and numbered from the mean. The outer two are unbounded.
LOWEST_BAND, HIGHEST_BAND, MISSING_BAND = -3, 2, 3
BANDS = range(LOWEST_BAND, MISSING_BAND + 1)
# Standard deviation used for constant features, so that any other value falls in an outer band.
MIN_STDDEV = 1e-6
# Additive smoothing for each band's count, so that an empty band has a finite logarithm.
PRIOR_COUNT = 0.5


def _assign_band(value: Column, mean: Column, stddev: Column) -> Column:
    scaled = (
        2 * (value - F.coalesce(mean, value)) / F.greatest(stddev, F.lit(MIN_STDDEV))
    )
    clipped = F.least(F.greatest(scaled, F.lit(LOWEST_BAND)), F.lit(HIGHEST_BAND))
    # The epsilon puts boundary values in the upper band regardless of the mean's summation order.
    return F.when(value.isNull(), MISSING_BAND).otherwise(F.floor(clipped + 1e-6))


def _smoothed_proportions(counts_col: str, total_col: str) -> Column:
    smoothed_total = F.col(total_col) + PRIOR_COUNT * len(BANDS)
    return F.transform(counts_col, lambda count: (count + PRIOR_COUNT) / smoothed_total)


def compute_stability_index(
    df: DataFrame, by: str, features: Sequence[str], recent_condition: Column
) -> DataFrame:
    """Compute the PSI of recent rows against the earlier baseline, per partition and feature.

    Returns `by`, `feature`, `n_earlier`, `n_recent` and `stability_index`. The index is 0 for equal
    proportions and null if either period has no rows. A value of 0.25 or more is commonly treated
    as significant drift, but samples of a few dozen rows can reach that by chance.

    Bands are derived from the baseline, with a separate band for missing values. A null key forms
    its own partition. Rows where `recent_condition` is null are excluded.
    """
    is_recent = F.col("recent")
    values_df = df.filter(recent_condition.isNotNull()).select(
        F.struct(by).alias("partition"),
        recent_condition.alias("recent"),
        F.array([finite_or_null(F.col(name)) for name in features]).alias("values"),
    )
    feature_cols = [F.col("values")[i] for i in range(len(features))]
    means, stddevs = (
        F.array(*map(agg_func, feature_cols)) for agg_func in (F.avg, F.stddev_pop)
    )
    baseline_groups = values_df.filter(~is_recent).groupBy("partition")
    baseline_stats_df = baseline_groups.agg(
        means.alias("mean"), stddevs.alias("deviation")
    )
    banded_df = (
        join_lookup(values_df, baseline_stats_df, ["partition"], "left")
        .select("*", F.posexplode("values").alias("place", "value"))
        .withColumns({name: F.get(name, "place") for name in ("mean", "deviation")})
        .withColumn("band", _assign_band(*map(F.col, ("value", "mean", "deviation"))))
    )

    def count_by_band(period: str, in_period: Column) -> list[Column]:
        band_counts = F.array(
            [F.count_if(in_period & (F.col("band") == band)) for band in BANDS]
        )
        return [
            F.count_if(in_period).alias(f"n_{period}"),
            band_counts.alias(f"{period}_bands"),
        ]

    counts_df = banded_df.groupBy("partition", "place").agg(
        *count_by_band("earlier", ~is_recent), *count_by_band("recent", is_recent)
    )
    baseline_dist = _smoothed_proportions("earlier_bands", "n_earlier")
    recent_dist = _smoothed_proportions("recent_bands", "n_recent")
    psi_terms = F.zip_with(
        baseline_dist,
        recent_dist,
        lambda expected, actual: (actual - expected) * F.log(actual / expected),
    )
    psi = F.when(
        F.least("n_earlier", "n_recent") > 0, F.aggregate(psi_terms, F.lit(0.0), add)
    )
    return counts_df.select(
        "partition.*",
        F.get(F.lit(list(features)), "place").alias("feature"),
        "n_earlier",
        "n_recent",
        psi.alias("stability_index"),
    )
