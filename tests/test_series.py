"""Tests for series preparation, rate calculations and the fallback forecast."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.functions.rates import rounded_rate, valid_rate
from panelcast.operators.forecast import series as prepared
from panelcast.operators.forecast.calendar import series_calendar
from panelcast.operators.forecast.contest import fallback_rows
from panelcast.operators.forecast.panel import normalized_key_panel
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.plans.preparation import export_model_input, prepare_panel
from tests.builders import (
    APRIL_REQUEST,
    make_fact,
    make_facts_df,
    make_df,
    month,
    make_series_facts,
    collect_sorted,
)


def prepare(spark, rows, request=APRIL_REQUEST):
    return prepared.prepare_series(make_facts_df(spark, rows), [request])


def test_out_of_range_rates_are_zeroed_and_not_clipped(spark):
    forecasts = [
        -0.1,
        -1e-12,
        1e-12,
        0.5,
        1 - 1e-12,
        1 + 1e-12,
        1.02,
        None,
        float("nan"),
    ]
    df = make_df(spark, "rate double", [(value,) for value in forecasts])
    actual = [rate for (rate,) in df.select(valid_rate(F.col("rate"))).collect()]
    assert actual == [0, 0, 0, 0.5, 1, 1, 0, 0, 0]


def test_rounded_rate_rounds_half_away_from_zero(spark):
    units = [
        (1001, 2000),
        (-1001, 2000),
        (1, 3),
        (19999999, 2000),
        (19999998, 2000),
        (5, 0),
    ]
    df = make_df(spark, "renewed bigint, expired bigint", units)
    rates = df.select(rounded_rate(F.col("renewed"), F.col("expired"))).collect()
    expected = ["0.501", "-0.501", "0.333", None, "9999.999", "0"]
    assert [rate for (rate,) in rates] == [text and Decimal(text) for text in expected]


def test_history_preserves_anomalous_rates_and_dense_history_zero_fills_gaps(spark):
    units = {-5: (10, 12), -4: (0, 5), -3: (None, 5), -1: (10, None)}
    series_df = prepare(
        spark, [make_fact("a", offset, *pair) for offset, pair in units.items()]
    )
    observed = collect_sorted(prepared.get_rate_history(series_df), "t", "renewal_rate")
    assert observed == [(1, 1.2), (2, 0), (3, 0), (5, None)]
    dense = collect_sorted(
        prepared.dense_history(series_df),
        "t",
        "renewal_rate",
        "hist_cnt",
        "dense_months",
    )
    assert dense == [(t, rate, 4, 5) for t, rate in enumerate([1.2, 0, 0, 0, 0], 1)]


def test_null_key_and_future_only_series_get_an_id_but_no_forecast(spark):
    rows = (
        make_series_facts(None, [0.5])
        + make_series_facts("future", [])
        + make_series_facts("whole", [0.5])
    )
    series_df = prepare(spark, rows)
    id_mapping = collect_sorted(
        prepared.get_series_id_mapping(series_df), "series_id", "company", "hist_cnt"
    )
    assert id_mapping == [(1, None, 1), (2, "future", None), (3, "whole", 1)]
    assert set(collect_sorted(fallback_rows(series_df), "company")) == {("whole",)}


def test_gap_filled_months_count_towards_min_history(spark):
    series_df = prepare(
        spark,
        [
            make_fact("ten", -10, 1, 1),
            make_fact("nine", -9, 1, 1),
            make_fact("one", -1, 1, 1),
        ],
    )
    assert collect_sorted(
        series_df.filter(prepared.has_min_history()), "series_key.company"
    ) == [("ten",)]


def test_forecast_origin_follows_latest_history_month_across_series(spark):
    series_df = prepare(spark, [make_fact("a", -3, 10, 5)] + make_series_facts("a", []))
    calendar = collect_sorted(series_calendar(series_df))
    assert calendar == [(month(t - 4), t, 1, 2) for t in range(1, 14)]
    assert collect_sorted(fallback_rows(series_df), "renewal_month") == [
        (month(i),) for i in range(10)
    ]


def test_fallback_averages_filled_zeros_and_skips_months_without_expirations(spark):
    rows = [
        make_fact("a", -3, 10, 6),
        make_fact("a", -1, 10, 9),
        make_fact("a", 0, 200, 7),
        make_fact("a", 2, None, 0),
    ]
    forecast_df = fallback_rows(prepare(spark, rows))
    actual = collect_sorted(
        forecast_df, "renewal_month", "renewal_rate", "expiries", "renewal"
    )
    assert actual == [(month(0), 0.5, 200, 100), (month(2), 0.5, None, None)]


def test_keys_compare_exactly_and_sort_by_code_point(spark):
    companies = [None, "", "A", "NULL", "a", "a ", "é", "é", "～", "\U0001f600"]
    series_df = prepare(
        spark, [make_fact(company, -1, 1, 1) for company in reversed(companies)]
    )
    assert collect_sorted(series_df, "series_id", "series_key.company") == list(
        enumerate(companies, 1)
    )


def test_normalized_keys_ignore_only_case_and_trailing_spaces(spark):
    spellings = ["ÄB", "äb  ", " äb", "äb\t", "ΟΔΟΣ", "", " ", None]
    rows = [make_fact(company, -1, 1, 1) for company in spellings]
    rows.append(make_fact("äb", -1, 1, 1, customer_type="NOT evaluated "))
    actual = collect_sorted(
        normalized_key_panel(make_facts_df(spark, rows), APRIL_REQUEST),
        "company",
        "n_spellings",
    )
    assert actual == [
        (None, 1),
        ("", 2),
        (" äb", 1),
        ("äb", 2),
        ("äb\t", 1),
        ("οδος", 1),
    ]


def test_batched_requests_match_individually_prepared_requests(spark):
    source_df = make_facts_df(
        spark,
        make_series_facts("late", [0.2] * 2) + make_series_facts("old", [0.1, 0.7] * 6),
    )
    requests = [
        APRIL_REQUEST,
        ForecastRequest("2023-10-01", horizon=2),
        ForecastRequest("2010-01-01"),
    ]
    batched_df = prepared.prepare_series(source_df, requests)
    for request in requests:
        request_df = batched_df.filter(F.col("budget_case") == request.budget_case)
        assert collect_sorted(request_df) == collect_sorted(
            prepared.prepare_series(source_df, [request])
        )


def test_prepare_panel_accepts_custom_keys_and_replaces_view(spark):
    rows = [
        make_fact("a", -3, 1, 1),
        make_fact("b", date(2024, 1, 15), 2, 1),
        make_fact("a", 0, 4, 4),
    ]
    prepare_panel(make_facts_df(spark, []), "2024-04-01")
    prepare_panel(make_facts_df(spark, rows), "2024-04-01", keys=["fin_region"])
    assert collect_sorted(spark.table("renewal_panel")) == [
        ("x", month(-3), 3, 2, 1, month(-3), 1),
        ("x", month(0), 4, None, 1, month(-3), 0),
    ]


def test_prepare_panel_rejects_source_with_missing_columns(spark):
    with pytest.raises(ValueError, match="lacks the columns company, renewal_units"):
        prepare_panel(
            make_facts_df(spark, []).drop("renewal_units", "company"), "2024-04-01"
        )


@pytest.mark.parametrize(
    "arguments",
    [
        (None,),
        ("04/01/2024",),
        ("20240401",),
        ("2024-04-01\n",),
        ("2024-13-01",),
        ("2024-04-02",),
        ("2024-04-01", 0),
        ("2024-04-01", 121),
        ("2024-04-01", 12, 7),
        ("2024-04-01", 12, None),
    ],
)
def test_invalid_requests_are_rejected(arguments):
    with pytest.raises(ValueError):
        ForecastRequest(*arguments)


def test_export_keeps_each_series_in_one_file_and_in_order(spark, tmp_path):
    rows = [row for i in range(9) for row in make_series_facts(str(i), [1 / 3] * 11)]
    series_df = prepare(spark, rows).repartition(4)
    export_dir = tmp_path / "export"
    export_model_input(series_df, str(export_dir))
    assert export_model_input(series_df, str(export_dir)).count() == 99
    exported_ids = []
    for file in export_dir.glob("*.csv"):
        lines = [line.split(",")[:2] for line in file.read_text().splitlines()[1:]]
        ids = list(dict.fromkeys(series_id for series_id, _ in lines))
        assert lines == [[series_id, str(t)] for series_id in ids for t in range(1, 12)]
        exported_ids += ids
    assert len(exported_ids) == 9


UNITS = st.none() | st.integers(-2, 9)
SOURCE_ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(-9, 13), UNITS, UNITS),
    min_size=10,
    max_size=40,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(SOURCE_ROWS)
def test_fallback_matches_reference_implementation(spark, rows):
    monthly_units = defaultdict(list)
    for company, offset, *units in rows:
        monthly_units[company, offset].append(units)

    def sum_units(company, offset, column_index):
        values = [
            units[column_index] for units in monthly_units.get((company, offset), [])
        ]
        return sum(filter(None, values)) if set(values) - {None} else None

    def compute_rate(company, offset):
        expired = sum_units(company, offset, 0) or 0
        return (sum_units(company, offset, 1) or 0) / expired if expired > 0 else 0

    origin = max((offset for _, offset in monthly_units if offset < 0), default=0) + 1
    expected = []
    for company in ("a", "b"):
        first_offset = min(
            (offset for row_company, offset in monthly_units if row_company == company),
            default=0,
        )
        if first_offset < 0:
            rates = [
                compute_rate(company, offset) for offset in range(first_offset, origin)
            ][-6:]
            mean = sum(rates) / len(rates)
            expected_rate = pytest.approx(
                mean if -1e-9 < mean < 1 + 1e-9 else 0, abs=1e-9
            )
            offsets = [
                offset
                for offset in range(origin, origin + 12)
                if (company, offset) in monthly_units
            ]
            expected += [
                (company, month(offset), sum_units(company, offset, 0), expected_rate)
                for offset in offsets
            ]

    forecast_df = fallback_rows(prepare(spark, [make_fact(*row) for row in rows]))
    assert (
        collect_sorted(
            forecast_df, "company", "renewal_month", "expiries", "renewal_rate"
        )
        == expected
    )
