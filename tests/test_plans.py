"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from panelcast.operators.forecast.fitting import fit_and_rank_models
from panelcast.operators.methods import CONTESTANTS
from panelcast.queries import budget, forecasts, monitoring, preparation, scoring
from panelcast.queries.scenario import prepare_current_series


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(budget.budget_year_outlook(spark, tiny_dir), "formatted")
    for predicate in (
        "EqualTo(free_trial_flag,0)",
        "LessThan(renewal_month,",
        "EqualTo(budget_case,",
    ):
        assert predicate in plan
    assert "pnl_line" not in plan


def test_model_selection_uses_one_udf_pass_without_join_or_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        fit_and_rank_models(prepare_current_series(spark, tiny_dir), CONTESTANTS)
    )
    assert re.findall(r"\w+Python|\w+Join|hashpartitioning", plan) == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize(
    "query, passes",
    [
        (forecasts.forecast_backtest, 1),
        (forecasts.forecast_model_skill, 1),
        (forecasts.forecast_baselines, 0),
        (scoring.clinic_models_score, 1),
        (scoring.approx_model_auc, 1),
        (scoring.model_version_compare, 1),
    ],
)
def test_model_udfs_are_evaluated_at_most_once(spark, tiny_dir, plan_of, query, passes):
    assert (
        re.findall(r"\w+Python", plan_of(query(spark, tiny_dir)))
        == ["ArrowEvalPython"] * passes
    )


@pytest.mark.usefixtures("beyond_broadcast")
def test_versions_too_large_to_broadcast_are_scored_in_one_pass(
    spark, tiny_dir, plan_of
):
    plan = plan_of(scoring.model_version_compare(spark, tiny_dir))
    assert plan.count("MapInArrow") == 1 and "from_json" not in plan


def test_artefacts_are_parsed_once(spark, tiny_dir, plan_of):
    assert (
        plan_of(monitoring.model_feature_usage(spark, tiny_dir)).count("from_json") == 1
    )


def test_worst_series_applies_window_group_limit_before_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(budget.budget_worst_series(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        preparation.renewal_panel_prepare,
        preparation.series_ids,
        forecasts.fallback_forecast,
    ],
)
def test_queries_on_prepared_series_do_not_shuffle(spark, tiny_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, tiny_dir))
