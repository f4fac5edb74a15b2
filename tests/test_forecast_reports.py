"""Tests for source data and external forecast audits, using inputs with hand-computed results."""

import math
from datetime import date

import pytest

from panelcast.queries import forecasts, preparation, returns
from panelcast.queries.preparation_sql import KEY_COLUMNS, build_stage_ctes
from tests.builders import make_fact, month, make_series_facts, collect_sorted
from tests.comparison import run_sql

QUARTER = ("2024-01-01", "2024-02-01", "2024-03-01")


def make_external_run(external_results, series=4):
    """Build input tables for registered series (ten units at a 0.5 rate) and their external results."""
    columns = ("return_id", "series_ref", "model_name", "tag", "retval")
    return {
        "renewal_facts": [
            make_fact(str(ref), offset, 10, 5)
            for ref in range(series)
            for offset in range(-13, 1)
        ],
        "series_register": [
            make_fact(str(ref), 0, 0, 0, series_ref=ref) for ref in range(series)
        ],
        "forecaster_returns": [
            dict(zip(columns, (return_id, *row)))
            for return_id, row in enumerate(external_results)
        ],
    }


def test_model_wins_count_each_series_once_by_latest_finite_error(run_on):
    errors = [
        (0, "Theta", 0.1),
        (0, "Theta", 0.1),
        (0, "ARIMA", 0.0),
        (0, "ARIMA", 0.2),
    ]
    errors += [
        (1, "Theta", 0.3),
        (1, "Prophet", 0.3),
        (2, "ARIMA", math.nan),
        (9, "ARIMA", 0.1),
    ]
    tables = make_external_run(
        [(ref, model, "RMSE", error) for ref, model, error in errors]
    )
    assert collect_sorted(run_on(returns.model_wins, **tables)) == [
        ("Prophet", 1, 0.5, 1),
        ("Theta", 1, 0.5, 2),
    ]


def test_uncovered_series_reports_first_reason_and_fallback_row_count(run_on):
    external_results = [(1, "Theta", "RMSE", math.inf), (1, "Theta", QUARTER[0], 0.5)]
    external_results += [(ref, "Theta", "RMSE", 0.1) for ref in (2, 3, 4)] + [
        (2, "Prophet", QUARTER[0], 0.5)
    ]
    external_results += [
        (3, "Theta", "2024-01-15", 0.5),
        (4, "Theta", QUARTER[0], None),
        (0, "Theta", "?", 1.0),
    ]
    tables = make_external_run(external_results, series=5)
    tables["renewal_facts"] += [
        make_fact(name, -12, 1, 1) for name in ("short", "unlisted", None)
    ]
    tables["series_register"].append(make_fact("short", 0, 0, 0, series_ref=7))
    result_df = run_on(returns.uncovered_series, **tables)
    assert collect_sorted(
        result_df, "company", "dense_months", "reason", "fallback_rows"
    ) == [
        ("0", 10, "not_returned", 4),
        ("1", 10, "unscored", 4),
        ("2", 10, "no_forecast", 4),
        ("3", 10, "no_exposure", 4),
        ("short", 9, "short", 0),
        ("unlisted", 9, "unregistered", 0),
    ]


def test_zeroed_forecasts_are_classified_with_floating_point_tolerance(run_on):
    external_results = [(0, "Theta", "RMSE", 0.1)]
    external_results += [
        (0, "Theta", *entry) for entry in zip(QUARTER, (1 + 1e-10, math.inf, 1.02))
    ]
    external_results += [
        (1, "Theta", *entry) for entry in zip(QUARTER, (-1e-10, None, -0.1))
    ]
    assert collect_sorted(
        run_on(returns.zeroed_forecast_report, **make_external_run(external_results))
    ) == [
        ("x", "Theta", "above_one", 1, 1, 10, 1, 10),
        ("x", "Theta", "below_zero", 1, 1, 10, 0, 0),
        ("x", "Theta", "missing", 2, 2, 20, 1, 10),
        ("x", "Theta", "valid", 2, 2, 20, 1, 10),
    ]


def test_hindsight_requires_three_months_and_can_select_unranked_model(run_on):
    external_results = [(ref, "Theta", "RMSE", 0.1) for ref in range(3)]
    rates = {
        (0, "Theta"): 2.0,
        (0, "Prophet"): 0.5,
        (1, "Theta"): 0.6,
        (1, "Prophet"): 0.4 - 1e-13,
    }
    external_results += [
        (*model_key, day, rate) for model_key, rate in rates.items() for day in QUARTER
    ]
    external_results += [(2, "Theta", day, 0.5) for day in QUARTER[:2]] + [
        (0, "ARIMA", "11", 0.5)
    ]
    assert collect_sorted(
        run_on(returns.champion_hindsight, **make_external_run(external_results))
    ) == [
        (0, "Theta", 0.5, "Prophet", 0, 2),
        (1, "Theta", pytest.approx(0.1), "Prophet", pytest.approx(0.1), 2),
    ]


def test_backtest_does_not_leak_renewals_on_or_after_cutoff(run_on):
    facts = [make_fact("long", offset, 10, 5) for offset in range(-13, -3)]
    facts += [
        make_fact("long", -3, 100, 90),
        make_fact("long", -2, 0, 3),
        make_fact("long", -1, 10, None),
    ]
    facts += [make_fact("short", offset, 10, 5) for offset in range(-12, 0)]
    metrics = map(pytest.approx, (0.4, 50, 90, 40))
    expected = (1, 1, *metrics)
    assert collect_sorted(run_on(forecasts.forecast_backtest, renewal_facts=facts)) == [
        (date(2024, 1, 1), model, *expected) for model in ("Fallback", "Theta")
    ]


def test_intervals_use_past_errors_from_months_with_similar_volume(run_on):
    facts = [make_fact("long", offset, 10, 5) for offset in range(-13, -3)]
    facts += [
        make_fact("long", offset, 100, renewed)
        for offset, renewed in [(-3, 25), (-2, 50), (-1, 90)]
    ]
    facts += [
        make_fact("new", -1, 4, 3),
        make_fact("new", 0, 64, None),
        make_fact("new", 1, 63, None),
    ]
    result_df = run_on(forecasts.forecast_intervals, renewal_facts=facts)
    assert collect_sorted(result_df, "renewal_month", *result_df.columns[-4:]) == [
        (month(0), 32, 48, 64, 3),
        (month(1), None, 47.25, None, None),
    ]


def test_out_of_sample_interval_coverage_is_near_80_percent(spark, small_dir):
    (coverage,) = run_sql(
        f"""
        WITH {build_stage_ctes("2024-07-01")}
        SELECT avg((tot_renewal_units BETWEEN renewal_low AND renewal_high)::INT) AS share
        FROM intervals JOIN history USING ({KEY_COLUMNS}, renewal_month)
        """,
        small_dir,
        intervals=forecasts.forecast_intervals(spark, small_dir).toArrow(),
    ).to_pylist()
    assert 0.72 < coverage["share"] < 0.88


def test_scope_audit_reports_only_first_exclusion_reason_per_row(run_on):
    violations = {
        "no_month": {"renewal_month": None},
        "beyond_horizon": {"renewal_month": date(2025, 4, 1)},
        "not_evaluated": {"customer_type": None},
        "not_primary": {"is_primary_product": 2},
        "free_revenue": {"is_free_revenue": None},
        "free_trial": {"free_trial_flag": 1},
        "null_key": {"company": None},
    }
    facts = [make_fact("a", date(2025, 3, 31), -1, 0)] * 2 + [
        make_fact("a", 0, 7, None)
    ]
    row = make_fact("a", 0, None, 1)
    for violation in reversed(violations.values()):
        facts.append(row := row | violation)
    expected = [("x", reason, 1, None, 0, 1, 0, 0) for reason in violations]
    expected.append(("x", "kept", 3, 5, 2, 1, 2, 2))
    assert collect_sorted(
        run_on(preparation.source_scope_audit, renewal_facts=facts)
    ) == sorted(expected)


def test_gap_filled_months_count_towards_model_routing_threshold(run_on):
    facts = [
        make_fact("old", -10, 1, 1),
        make_fact("old", 0, None, 1),
        make_fact("old", 12, 5, 1),
    ]
    facts += [make_fact(None, -20, 1, 1), *[make_fact("unborn", 11, 4, 1)] * 2]
    result_df = run_on(
        preparation.series_routing,
        renewal_facts=facts + make_series_facts("new", [1] * 9, 2),
    )
    assert collect_sorted(result_df, "company", *result_df.columns[-5:]) == [
        (None, "null_key", 1, 0, 0, None),
        ("new", "fallback", 9, 9, 2, 200),
        ("old", "model", 1, 10, 1, None),
        ("unborn", "future_only", 0, 0, 1, 8),
    ]
