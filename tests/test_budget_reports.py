"""Tests for reports on published budget cases, using small inputs with hand-computed results."""

import math
from datetime import date, datetime

import pytest

from panelcast.queries import budget
from tests.builders import make_fact, month, collect_sorted

JULY, OCTOBER = 2023070, 2023100


def make_published_row(company, period, expiries, renewal, case=OCTOBER, **overrides):
    measures = {
        "expiries": expiries,
        "renewal": renewal,
        "renewal_rate": 0.5,
        "series_id": case,
    }
    run_metadata = {"budget_case": case, "run_date": datetime(2023, 1, 1)}
    return make_fact(company, period, None, None) | measures | run_metadata | overrides


def test_audit_counts_each_issue_and_checks_horizon_only_for_valid_requests(run_on):
    rows = [
        *[make_published_row("a", 0, 10, 5.0005, case=1)] * 2,
        make_published_row("A", -1, 10, 5.002, case=1, run_date=datetime(2023, 1, 2)),
        make_published_row("a", 1, None, 5.0, case=1, renewal_rate=math.nan),
        make_published_row("a", 2, 10, None, case=1, renewal_rate=50.0),
        *[make_published_row("a", 9, 10, 5.0, case) for case in range(2, 8)],
    ]
    requests = [("2024-04-01", 2, 3), ("2024-4-1", 2, 3), ("2024-04-02", 2, 3)]
    requests += [("2024-13-01", 2, 3), ("2024-04-01", 0, 3), ("2024-04-01", 2, None)]
    columns = ("budget_case", "cutoff", "horizon", "valid_months")
    cases = [
        dict(zip(columns, (case, *request))) for case, request in enumerate(requests, 1)
    ]
    assert collect_sorted(
        run_on(budget.budget_table_audit, budget_forecasts=rows, budget_cases=cases)
    ) == [
        (1, 5, 2, 2, 1, 2, 2, 1, 2),
        *[(case, 1, 1, 1, 0, 0, 0, 0, None) for case in range(2, 8)],
    ]


def test_accuracy_joins_all_duplicates_and_excludes_nulls_and_future_months(run_on):
    rows = [
        make_published_row(company, -1, 1, 7.0)
        for company in ("a", "a", "b", "no actual", "null")
    ]
    rows += [
        make_published_row("a", -1, 1, None),
        make_published_row("a", 0, 1, 7.0),
        make_published_row("a", -2, 1, 2.0),
    ]
    facts = [
        make_fact("a", -1, 1, 1),
        make_fact("a", date(2024, 3, 9), 1, 3),
        make_fact("b", -1, 1, 13),
    ]
    facts += [
        make_fact("null", -1, 1, None),
        make_fact("a", 0, 1, 1),
        make_fact("a", -2, 1, 0),
    ]
    result = collect_sorted(
        run_on(budget.budget_case_accuracy, budget_forecasts=rows, renewal_facts=facts)
    )
    assert result == [
        (OCTOBER, "x", month(-2), 1, 2, 0, 2, 2, None),
        (OCTOBER, "x", month(-1), 3, 21, 21, 12, pytest.approx(math.sqrt(18)), 12 / 21),
    ]


def test_worst_series_rounds_to_four_decimals_and_breaks_ties_by_code_point(run_on):
    errors = {"a": 5.00004, "B": 5.0, "z": 3.0, **dict.fromkeys("klmnopqrs", 1.0)}
    rows = [
        make_published_row(name, -1, 1, error)
        for name, error in [*errors.items(), ("z", 3.0)]
    ]
    facts = [make_fact(name, -1, 1, 0) for name in errors]
    result_df = run_on(
        budget.budget_worst_series, budget_forecasts=rows, renewal_facts=facts
    )
    assert collect_sorted(result_df, "place", "company") == list(
        enumerate("zBaklmnopq", 1)
    )


def test_cases_are_compared_by_key_over_overlapping_months(run_on):
    old = [
        ("both", -1, 10, 4.0),
        ("both", -1, 10, 4.0),
        ("gone", -1, 3, 2.0),
        ("both", -2, 1, 1.0),
    ]
    old += [("blank", -1, None, None), ("same", -1, 1, 0.3)]
    new = [("both", -1, 5, 9.0), ("new", -1, 1, None), ("blank", -1, 1, 1.0)]
    new += [("same", -1, 1, 0.1 + 0.2)]
    rows = [make_published_row(*row, case=JULY) for row in old] + [
        make_published_row(*row) for row in new
    ]
    result_df = run_on(budget.budget_case_compare, budget_forecasts=rows)
    result = collect_sorted(
        result_df,
        "company",
        "presence",
        "old_expiries",
        "new_expiries",
        "renewal_change",
    )
    assert result == [
        ("blank", "both", None, 1, 1),
        ("both", "both", 20, 5, 1),
        ("gone", "dropped", 3, None, -2),
        ("new", "added", None, 1, 0),
        ("same", "both", 1, 1, 0),
    ]


def test_bridge_reconciles_old_and_new_totals(run_on):
    old = [
        ("both", 0, 10, 5.0),
        ("gone", 0, 3, 2.0),
        ("none", 0, 0, 0.0),
        ("blank", 0, 8, 4.0),
    ]
    new = [*[("both", 0, 10, 8.0)] * 2, ("new", 0, 9, 7.0), ("none", 0, 2, 1.0)]
    new += [("blank", 0, 9, None), ("both", 1, 1, 1.0)]
    rows = [make_published_row(*row, case=JULY) for row in old] + [
        make_published_row(*row) for row in new
    ]
    # Volume effect: 10 extra expiries * old rate 0.5 = 5 units. Rate effect: 20 * (0.8 - 0.5) = 6.
    assert collect_sorted(run_on(budget.budget_case_bridge, budget_forecasts=rows)) == [
        ("x", month(0), 5, 11, 7, -2, 5, 6, -3, 24)
    ]


def test_rollup_weights_by_units_and_keeps_empty_string_distinct_from_null(run_on):
    rows = [make_published_row("a", 0, 10, 2.0, pnl_subline="")] * 2
    rows += [make_published_row("b", 0, 60, 36.0, pnl_subline="")]
    rows += [make_published_row("a", 0, 0, None, pnl_subline="NULL")]
    result_df = run_on(budget.budget_rollup, budget_forecasts=rows)
    assert collect_sorted(
        result_df, "hierarchy_level", "pnl_subline", *result_df.columns[-4:]
    ) == [
        *[(level, None, 3, 80, 40, 0.5) for level in range(4)],
        (4, "", 2, 80, 40, 0.5),
        (4, "NULL", 1, 0, None, None),
    ]


def test_latest_forecast_orders_by_run_date_then_case_then_amounts(run_on):
    rows = [make_published_row("by run", 0, 9, 9.0)]
    rows += [
        make_published_row("by run", 0, None, None, JULY, run_date=datetime(2023, 1, 2))
    ]
    rows += [
        make_published_row("by case", 0, 1, 1.0),
        make_published_row("by case", 0, 9, 9.0, JULY),
    ]
    rows += [
        make_published_row("by amount", 0, *amounts)
        for amounts in [(9, None), (None, 1.0), (2, 1.0)]
    ]
    result_df = run_on(budget.budget_latest_forecast, budget_forecasts=rows * 2)
    assert collect_sorted(
        result_df, "company", "budget_case", "expiries", "renewal", "n_cases"
    ) == [
        ("by amount", OCTOBER, 2, 1, 1),
        ("by case", OCTOBER, 1, 1, 2),
        ("by run", JULY, None, None, 2),
    ]


def test_outlook_sums_nine_actual_and_three_forecast_months(run_on):
    units = {(2021, 12): 99, (2022, 1): 4, (2022, 12): 6, (2023, 9): 9, (2023, 10): 99}
    facts = [
        make_fact("a", date(*year_month, 28), 1, renewed)
        for year_month, renewed in units.items()
    ]
    facts += [
        make_fact(None, date(2023, 1, 1), 1, 5),
        make_fact("null", date(2022, 5, 1), 1, None),
    ]
    rows = [
        make_published_row("a", date(2023, 12, 1), 1, 3.0, case)
        for case in (OCTOBER, OCTOBER, JULY)
    ]
    rows += [make_published_row("late", date(2024, 1, 1), 1, 3.0)]
    result = collect_sorted(
        run_on(budget.budget_year_outlook, budget_forecasts=rows, renewal_facts=facts)
    )
    assert result == [
        (None, "x", 0, 5, 0, 5, None),
        ("a", "x", 10, 9, 6, 15, 1.5),
        ("null", "x", 0, 0, 0, 0, None),
    ]
