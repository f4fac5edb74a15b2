"""Tests that in-memory stages scale their task count with input size without changing results."""

from contextlib import contextmanager

import pytest

from panelcast.limits import ROWS_PER_SHARD, TASK_INPUT_BYTES
from panelcast.operators.forecast.audits import estimate_rate_quantiles
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.operators.methods import BASELINES
from panelcast.plans.forecasting import run_forecast
from panelcast.plans.preparation import MonthlyTotals
from panelcast.plans.publishing import PublishedForecasts
from panelcast.session import using_settings
from panelcast.streaming.renewals import TotalsStream
from tests.builders import APRIL_REQUEST, make_fact, make_facts_df, collect_sorted
from tests.usage import usage_of

NUM_SERIES = 3000


@pytest.fixture
def source(spark, tmp_path):
    """Return facts from one Parquet file (12 row groups) with a past and a future month per series."""
    path = str(tmp_path / "renewal_facts")
    facts_df = make_facts_df(
        spark,
        [
            make_fact(f"c{n}", offset, 4, 1)
            for n in range(NUM_SERIES)
            for offset in (-1, 0)
        ],
    )
    facts_df.coalesce(1).write.option(
        "parquet.block.row.count.limit", NUM_SERIES // 6
    ).parquet(path)
    return spark.read.parquet(path)


@contextmanager
def expecting_small_tasks(spark):
    settings = {
        TASK_INPUT_BYTES.setting: 12_000,
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with using_settings(spark, settings), usage_of(spark) as usage:
        yield
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert usage.most_rows_read() < NUM_SERIES and usage.most_shuffle_readers() > 2


def test_streaming_totals_are_aggregated_in_small_tasks(spark, source, tmp_path):
    job = TotalsStream(spark, str(tmp_path), str(tmp_path / "job"))
    with expecting_small_tasks(spark):
        job.catch_up()
    columns = "company", "renewal_month", "renewal_units"
    assert collect_sorted(job.read(), *columns) == collect_sorted(source, *columns)


def test_segment_merge_scales_partitions_with_row_count(spark, source, tmp_path):
    totals = MonthlyTotals(spark, str(tmp_path / "totals"))
    totals.absorb(1, source)
    totals.absorb(2, source.filter("company = 'c0'"))
    with using_settings(spark, {ROWS_PER_SHARD.setting: NUM_SERIES // 10}):
        merged_df = totals.read()
    assert merged_df.rdd.getNumPartitions() > 20
    assert collect_sorted(merged_df.groupBy("n_rows").count()) == [
        (1, 2 * NUM_SERIES - 2),
        (2, 2),
    ]


def test_multiple_budget_cases_are_forecast_and_published_in_small_tasks(
    spark, source, tmp_path
):
    target = PublishedForecasts(spark, str(tmp_path / "published"))
    requests = [APRIL_REQUEST, ForecastRequest("2024-05-01")]
    with expecting_small_tasks(spark):
        run_forecast(
            source, target, requests, str(tmp_path / "work"), forecasters=BASELINES[:1]
        )
    assert (
        collect_sorted(target.read([APRIL_REQUEST.budget_case]), "renewal")
        == [(1.0,)] * NUM_SERIES
    )


def test_rate_quantiles_are_estimated_in_small_tasks(spark, source):
    with expecting_small_tasks(spark):
        quantiles = collect_sorted(
            estimate_rate_quantiles(source, APRIL_REQUEST), "n_series", "p10", "p90"
        )
    assert quantiles == [(NUM_SERIES, 0.25, 0.25)]
