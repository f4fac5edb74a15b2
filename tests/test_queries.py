"""Tests for all built-in queries on dirty and empty tables, using reference SQL where available."""

import pytest

from panelcast.queries import (
    budget,
    budget_sql,
    custom_logic,
    custom_logic_sql,
    datasets,
    datasets_sql,
    forecasts,
    forecasts_sql,
    monitoring,
    monitoring_sql,
    naive_bayes,
    naive_bayes_sql,
    preparation,
    preparation_sql,
    returns,
    returns_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
)
from tests.comparison import assert_same_rows, run_sql

EQUIVALENT_SQL = {
    runs.forecast_run_restart: runs_sql.RESTARTED_TABLE,
    runs.budget_case_retire: runs_sql.RETIRED_CASES,
    runs.custom_source_forecast: runs_sql.RETURNED_VALUE_FORECAST,
    runs.forecaster_scripts_run: runs_sql.BASELINE_CHAMPIONS,
    runs.named_table_publish: runs_sql.SLICE_TOTALS,
    naive_bayes.custom_model_train_score: naive_bayes_sql.BAYES_PROBABILITIES,
    preparation.renewal_panel_prepare: preparation_sql.PANEL,
    preparation.month_calendar: preparation_sql.MONTH_CALENDAR,
    preparation.series_ids: preparation_sql.SERIES_IDS,
    preparation.series_rate_history: preparation_sql.RATE_HISTORY,
    preparation.series_gap_fill: preparation_sql.DENSE_HISTORY,
    preparation.forecaster_input_export: preparation_sql.MODEL_INPUT,
    preparation.series_routing: preparation_sql.SERIES_ROUTING,
    preparation.forecast_stage_report: preparation_sql.STAGE_REPORT,
    preparation.source_scope_audit: preparation_sql.SOURCE_AUDIT,
    preparation.panel_loose_keys: preparation_sql.LOOSE_KEY_PANEL,
    preparation.monthly_totals_merge: preparation_sql.MERGED_TOTALS,
    forecasts.forecast_theta: forecasts_sql.THETA_FORECAST,
    forecasts.forecast_baselines: forecasts_sql.BASELINE_FORECASTS,
    forecasts.fallback_forecast: forecasts_sql.FALLBACK_FORECAST,
    forecasts.forecast_backtest: forecasts_sql.BACKTEST,
    streams.stream_fallback_forecast: forecasts_sql.FALLBACK_FORECAST,
    returns.champion_publish: returns_sql.PUBLISHED_CHAMPIONS,
    returns.forecaster_returns_decode: returns_sql.DECODED_RETURNS,
    returns.forecaster_returns_rejected: returns_sql.REJECTED_RETURNS,
    returns.forecast_volumes: returns_sql.MODEL_VOLUMES,
    returns.model_ranking: returns_sql.MODEL_RANKING,
    returns.model_wins: returns_sql.MODEL_WINS,
    returns.uncovered_series: returns_sql.UNCOVERED_SERIES,
    returns.zeroed_forecast_report: returns_sql.ZEROED_FORECASTS,
    returns.champion_hindsight: returns_sql.CHAMPION_HINDSIGHT,
    budget.budget_table_audit: budget_sql.TABLE_AUDIT,
    budget.budget_case_accuracy: budget_sql.CASE_ACCURACY,
    budget.budget_worst_series: budget_sql.WORST_SERIES,
    budget.budget_case_compare: budget_sql.CASE_COMPARISON,
    budget.budget_case_bridge: budget_sql.CASE_BRIDGE,
    budget.budget_rollup: budget_sql.HIERARCHY_TOTALS,
    budget.budget_latest_forecast: budget_sql.LATEST_FORECAST,
    budget.budget_year_outlook: budget_sql.YEAR_OUTLOOK,
    custom_logic.series_apply_ordered: custom_logic_sql.SMOOTHED_FORECAST,
    custom_logic.series_apply_sql: custom_logic_sql.ZERO_RATE_RUNS,
    custom_logic.row_transform: custom_logic_sql.AGE_SHIFTED_EXAMINATIONS,
    custom_logic.partition_reduce: custom_logic_sql.GLUCOSE_STATISTICS,
    custom_logic.partition_map: custom_logic_sql.GLUCOSE_SHARES,
    datasets.patient_dataset_load: datasets_sql.ACCEPTED_RECORDS,
    datasets.training_set_query: datasets_sql.TRAINING_SET,
    datasets.partition_minmax_scale: datasets_sql.SCALED_FEATURES,
    datasets.partition_data_stats: datasets_sql.CLINIC_STATISTICS,
    datasets.clinic_feature_stability: datasets_sql.FEATURE_STABILITY,
    datasets.partition_assign: datasets_sql.NUMBERED_ROWS,
    scoring.micromodel_score: scoring_sql.JOB_PREDICTIONS,
    scoring.scratch_job_rescore: scoring_sql.RESCORED_JOBS,
    scoring.shared_model_score: scoring_sql.SHARED_PREDICTIONS,
    scoring.clinic_models_score: scoring_sql.CLINIC_PREDICTIONS,
    scoring.micromodel_evaluate: scoring_sql.PARTITION_ERRORS,
    scoring.global_metrics: scoring_sql.GLOBAL_ERRORS,
    scoring.model_version_compare: scoring_sql.VERSION_COMPARISON,
    scoring.model_calibration: scoring_sql.CALIBRATION,
    monitoring.model_metadata_report: monitoring_sql.METADATA_REPORT,
    monitoring.model_version_replace: monitoring_sql.PROMOTED_MODELS,
    monitoring.model_coverage: monitoring_sql.MODEL_COVERAGE,
    monitoring.model_feature_usage: monitoring_sql.FEATURE_USAGE,
    monitoring.scaler_range_drift: monitoring_sql.RANGE_DRIFT,
    monitoring.prediction_job_accuracy: monitoring_sql.JOB_ACCURACY,
    monitoring.prediction_latest_upsert: monitoring_sql.LATEST_PREDICTIONS,
    streams.stream_monthly_totals: streams_sql.MONTHLY_TOTALS,
    streams.stream_late_loads: streams_sql.LATE_LOADS,
    streams.stream_champions: streams_sql.CURRENT_CHAMPIONS,
    streams.stream_patient_scoring: streams_sql.STREAMED_PREDICTIONS,
    streams.stream_model_evaluation: streams_sql.MONTHLY_ERROR_COUNTS,
}

WITHOUT_SQL = [
    runs.renewal_forecast_run,
    preparation.approx_series_counts,
    preparation.approx_rate_quantiles,
    forecasts.forecast_auto_arima,
    forecasts.forecast_trend_seasonal,
    forecasts.theta_parameter_search,
    forecasts.arima_model_orders,
    forecasts.forecast_model_contest,
    forecasts.forecast_model_skill,
    forecasts.forecast_intervals,
    datasets.approx_feature_quantiles,
    training.micromodel_train,
    training.micromodel_lifecycle,
    training.clinic_models_train,
    training.clinic_models_backfill,
    training.shared_model_train,
    training.micromodel_cross_validate,
    training.micromodel_tune,
    training.micromodel_boosting_curve,
    scoring.approx_model_auc,
    scoring.model_feature_ablation,
]


@pytest.mark.parametrize("query", EQUIVALENT_SQL)
@pytest.mark.parametrize("tables", ["untidy_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(EQUIVALENT_SQL[query], data_dir)
    assert len(expected) or tables == "empty_dir"
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


@pytest.mark.usefixtures("beyond_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        returns.forecaster_returns_rejected,
        custom_logic.partition_map,
        naive_bayes.custom_model_train_score,
        datasets.partition_assign,
        datasets.partition_minmax_scale,
        scoring.micromodel_score,
        scoring.global_metrics,
        scoring.model_version_compare,
        monitoring.scaler_range_drift,
        monitoring.prediction_latest_upsert,
        streams.stream_patient_scoring,
    ],
)
def test_query_matches_reference_sql_without_broadcast(spark, untidy_dir, query):
    assert_same_rows(
        query(spark, untidy_dir).toArrow(), run_sql(EQUIVALENT_SQL[query], untidy_dir)
    )


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
