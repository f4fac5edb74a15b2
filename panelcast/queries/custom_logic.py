"""Queries that apply user-defined functions to each row, series or partition."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numbers import snap_to_zero
from panelcast.operators import custom
from panelcast.operators.custom import (
    DUPLICATE_COUNT_COLUMN,
    GroupOutput,
    PartitionView,
)
from panelcast.operators.forecast.calendar import get_origin_period
from panelcast.operators.forecast.series import dense_history, has_min_history
from panelcast.queries.scenario import CURRENT_CASE, prepare_current_series
from panelcast.sources.datasets import read_table

SMOOTHING_FACTOR = 0.3
GLUCOSE_COLUMN = "pl_glc_conc"


def smooth_exponentially(
    series: pd.DataFrame, origin: int, horizon: int, valid_months: int
) -> GroupOutput:
    """Return a flat forecast at the smoothed level, tagged by period, plus an 'RMSE' row."""
    rates = series["renewal_rate"].to_numpy()
    levels = list(
        accumulate(
            rates,
            lambda level, rate: SMOOTHING_FACTOR * rate
            + (1 - SMOOTHING_FACTOR) * level,
        )
    )
    errors = rates[-valid_months:] - levels[-valid_months - 1]
    return {
        "tag": [*map(str, range(origin, origin + horizon)), "RMSE"],
        "retval": [levels[-1]] * horizon + [np.sqrt(np.mean(errors**2))],
    }


def find_zero_stretches(series: pd.DataFrame, min_months: int) -> GroupOutput:
    """Find runs of at least `min_months` consecutive months with a zero renewal rate."""
    rates = series["renewal_rate"].to_numpy()
    periods = series["t"].to_numpy()
    bounds = np.flatnonzero(np.diff(rates == 0, prepend=False, append=False)).reshape(
        -1, 2
    )
    start, end = bounds[bounds[:, 1] - bounds[:, 0] >= min_months].T
    return {
        "series_id": series["series_id"].to_numpy()[start],
        "first_t": periods[start],
        "last_t": periods[end - 1],
        "first_ds": series["ds"].to_numpy()[start],
        "n_months": end - start,
        "rate_before": [rates[index - 1] if index else None for index in start],
        "is_open": end == len(rates),
    }


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = weights[order].cumsum()
    middle_ranks = [(cumulative_weights[-1] - 1) // 2, cumulative_weights[-1] // 2]
    return values[order][
        np.searchsorted(cumulative_weights, middle_ranks, side="right")
    ].mean()


def describe_glucose(clinic: pd.DataFrame) -> GroupOutput:
    """Return the median and median absolute deviation of positive readings; None if none exist."""
    values = clinic[GLUCOSE_COLUMN].to_numpy(float)
    counts = clinic[DUPLICATE_COUNT_COLUMN].to_numpy()
    readings = values[values > 0]
    counts = counts[values > 0]
    if not len(readings):
        return None
    median = _weighted_median(readings, counts)
    return {
        "n_readings": [counts.sum()],
        "median_glucose": [median],
        "mad_glucose": [_weighted_median(np.abs(readings - median), counts)],
    }


def rank_glucose(clinic: pd.DataFrame) -> GroupOutput:
    """Compute the cumulative distribution (`cume_dist`) of a clinic's positive readings."""
    counts = clinic[DUPLICATE_COUNT_COLUMN].where(clinic[GLUCOSE_COLUMN] > 0)
    return {"glucose_share": counts.cumsum() / counts.sum()}


def series_apply_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom exponential smoothing forecaster to each series with sufficient history."""
    series = prepare_current_series(spark, data_dir)
    history = dense_history(series.where(has_min_history())).select(
        "series_id", "t", "renewal_rate"
    )
    forecasts = custom.apply_ordered(
        history,
        by=["series_id"],
        order_by=["t"],
        logic=smooth_exponentially,
        schema="tag string, retval double",
        origin=get_origin_period(series),
        horizon=CURRENT_CASE.horizon,
        valid_months=CURRENT_CASE.valid_months,
    )
    return forecasts.withColumn("retval", snap_to_zero(F.col("retval")))


def series_apply_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of zero-renewal months by calling a Python UDTF from SQL."""
    custom.register_group_function(
        spark,
        "zero_stretches",
        find_zero_stretches,
        "series_id bigint, first_t int, last_t int, first_ds string, n_months int, "
        "rate_before double, is_open boolean",
    )
    query = """
        SELECT * FROM zero_stretches(
            TABLE(SELECT series_id, t, ds, renewal_rate FROM {dense})
            PARTITION BY (series_id) ORDER BY (t),
            2
        )
    """
    return spark.sql(
        query, dense=dense_history(prepare_current_series(spark, data_dir))
    )


def row_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 100 years to the age in each examination."""

    def shift_age(row: Column) -> Column:
        return row.withField("age", F.try_add(row["age"], F.lit(100)))

    examinations = read_table(spark, data_dir, "patient_features").drop("recorded_at")
    return custom.transform_rows(examinations, shift_age)


def partition_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust glucose statistics per clinic."""
    return custom.reduce_partitions(
        read_table(spark, data_dir, "patient_features"),
        by="clinic",
        reads=[GLUCOSE_COLUMN],
        logic=describe_glucose,
        schema="n_readings bigint, median_glucose double, mad_glucose double",
        view=PartitionView.FOLDED,
        num_rows=F.count("*"),
        n_patients=F.count_distinct("patient_id"),
    ).select(
        "clinic",
        "num_rows",
        "n_patients",
        "n_readings",
        "median_glucose",
        "mad_glucose",
    )


def partition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each glucose reading's cumulative distribution value within its clinic."""
    return custom.map_partitions(
        read_table(spark, data_dir, "patient_features").select(
            "patient_id", "clinic", GLUCOSE_COLUMN
        ),
        by="clinic",
        reads=[GLUCOSE_COLUMN],
        logic=rank_glucose,
        schema="glucose_share double",
        view=PartitionView.FOLDED,
    )
