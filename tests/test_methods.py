"""Tests for the forecasting methods, using synthetic series and held-out months."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.forecast.fitting import fit_forecasters
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.operators.forecast.series import prepare_series
from panelcast.operators.methods import (
    ARIMA,
    CONTESTANTS,
    TREND_SEASONAL,
    despiked,
    python_forecaster,
)
from panelcast.plans.forecasting import forecast_rates
from panelcast.queries import forecasts
from panelcast.queries.preparation_sql import (
    DENSE_HISTORY,
    KEY_COLUMNS,
    MODEL_INPUT,
    build_stage_ctes,
)
from tests.builders import (
    APRIL_REQUEST,
    make_facts_df,
    make_df,
    month,
    make_series_facts,
    collect_sorted,
)
from tests.comparison import run_sql

parametrize_all_methods = pytest.mark.parametrize(
    "method", CONTESTANTS, ids=lambda method: method.name
)
parametrize_least_squares_methods = pytest.mark.parametrize(
    "method", [ARIMA, TREND_SEASONAL], ids=lambda method: method.name
)


def fit(spark, method, *series, steps=12):
    df = make_df(
        spark, "rates array<double>", [(list(rates),) for rates in series]
    ).coalesce(1)
    return [
        fitted
        for (fitted,) in df.select(method.fit(F.col("rates"), F.lit(steps))).collect()
    ]


def generate_ar_series(coefficient, length, seed):
    values = [0.0]
    for noise in np.random.default_rng(seed).normal(0, 0.05, length):
        values.append(coefficient * values[-1] + noise)
    return 0.5 + np.array(values[1:])


@parametrize_all_methods
def test_constant_series_yields_constant_forecast(spark, method):
    levels = [0, 0.4, 1, -3]
    for level, fitted in zip(
        levels, fit(spark, method, *[[level] * 10 for level in levels])
    ):
        assert fitted.forecast == pytest.approx([level] * 12, abs=1e-3)


@parametrize_least_squares_methods
def test_extrapolates_linear_trend_from_rounded_input(spark, method):
    slopes = np.linspace(-0.02, 0.02, 97)
    trends = [
        0.5 + slope * np.arange(length + 12)
        for slope in slopes
        for length in (24, 25, 60)
    ]
    for trend, fitted in zip(
        trends, fit(spark, method, *[trend[:-12].round(3) for trend in trends])
    ):
        assert fitted.forecast == pytest.approx(trend[-12:], abs=0.01)


@pytest.mark.parametrize(
    "method", [despiked(ARIMA), TREND_SEASONAL], ids=["ARIMA", "trend"]
)
def test_ignores_outliers_but_tracks_level_shift(spark, method):
    baseline = 0.5 + (generate_ar_series(0, 20, seed=2) - 0.5) / 5
    with_outliers = baseline.copy()
    with_level_shift = baseline + 0.3 * (np.arange(20) >= 8)
    with_outliers[[5, -1]] = 0, 3000
    outlier_fit, level_shift_fit = fit(
        spark, method, with_outliers, with_level_shift, steps=1
    )
    assert outlier_fit.forecast == pytest.approx([0.5], abs=0.03)
    assert level_shift_fit.forecast[0] > 0.75


def test_outlier_affects_arima_variance_but_not_mean(spark):
    rates = 0.5 + (generate_ar_series(0, 40, seed=2) - 0.5) / 5
    rates[9] = 3000
    (fitted,) = fit(spark, ARIMA, rates)
    assert fitted.forecast == pytest.approx([0.5] * 12, abs=0.03)
    assert fitted.variance > 2999**2 / 40


def test_preserves_seasonal_peak_and_ignores_one_off_peak(spark):
    months = np.arange(48)
    seasonal_fit, one_off_fit = fit(
        spark,
        TREND_SEASONAL,
        0.5 + 0.3 * (months % 12 == 11),
        0.5 + 0.3 * (months == 35),
    )
    assert seasonal_fit.forecast == pytest.approx([0.5] * 11 + [0.8], abs=0.005)
    assert one_off_fit.forecast == pytest.approx([0.5] * 12, abs=0.005)


def test_extrapolates_yearly_seasonality(spark):
    phases = np.arange(0, 12, 0.25)
    series = [
        0.5 + 0.1 * np.sin((np.arange(48) + phase) * np.pi / 6) for phase in phases
    ]
    for rates, fitted in zip(
        series, fit(spark, TREND_SEASONAL, *[rates[:36] for rates in series])
    ):
        assert fitted.forecast == pytest.approx(rates[36:], abs=0.005)


def test_piecewise_trend_extrapolates_last_segment(spark):
    rising_then_falling = 0.8 - 0.01 * np.abs(np.arange(60) - 24)
    (fitted,) = fit(spark, TREND_SEASONAL, rising_then_falling[:48])
    assert fitted.forecast == pytest.approx(rising_then_falling[48:], abs=0.01)


def test_arima_recovers_ar1_and_differences_random_walk(spark):
    fits = fit(
        spark, ARIMA, *[generate_ar_series(0.5, 400, seed) for seed in range(20)]
    )
    ar1_fits = [model for model in fits if (model.p, model.d, model.q) == (1, 0, 0)]
    assert len(ar1_fits) >= 8
    assert np.mean([model.ar[0] for model in ar1_fits]) == pytest.approx(0.5, abs=0.05)
    random_walk_fits = fit(
        spark, ARIMA, *[generate_ar_series(1, 400, seed) for seed in range(20)]
    )
    assert sum(model.d == 1 for model in random_walk_fits) >= 17


@parametrize_all_methods
def test_fit_is_independent_of_other_series_in_batch(spark, method):
    series = [
        generate_ar_series(0.7, length, length) for length in (10, 11, 30, 30, 64, 200)
    ]
    batch_fits = fit(spark, method, *series, series[2] * 1000)
    for index in (0, 2):
        (single_fit,) = fit(spark, method, series[index])
        assert single_fit.forecast == pytest.approx(
            batch_fits[index].forecast, abs=1e-12
        )


def test_holdout_rmse_is_computed_out_of_sample(spark):
    rates = generate_ar_series(0.5, 30, seed=1).round(3)
    rows = make_series_facts("fine", rates) + make_series_facts("huge", [20000.0] * 10)
    request = ForecastRequest("2024-04-01", horizon=5, valid_months=6)
    fitted_df = fit_forecasters(
        prepare_series(make_facts_df(spark, rows), [request]), CONTESTANTS
    )
    fits = dict(fitted_df.select("series_key.company", "fits").collect())
    for method in CONTESTANTS:
        (holdout_fit,) = fit(spark, method, rates[:-6], steps=6)
        expected_rmse = np.sqrt(np.mean((rates[-6:] - holdout_fit.forecast) ** 2))
        assert fits["fine"][method.name].rmse == pytest.approx(expected_rmse)
        assert len(fits["fine"][method.name].forecast) == 5
    # The rate overflows ARIMA's input type, so only the ARIMA fit fails.
    assert [fits["huge"][method.name] is None for method in CONTESTANTS] == [
        True,
        False,
        False,
    ]


def test_custom_forecaster_runs_from_given_origin_and_logs_failure_count(spark, caplog):
    def forecast_reciprocal(rates, steps):
        return [1 / float(rates[-1])] * steps

    rows = make_series_facts("a", [0.5] * 10 + [0.9]) + make_series_facts("b", [0] * 11)
    series = prepare_series(
        make_facts_df(spark, rows + make_series_facts("c", [1] * 10)), [APRIL_REQUEST]
    )
    method = python_forecaster("inverse", forecast_reciprocal)
    with caplog.at_level("INFO", "panelcast"):
        rates_df = forecast_rates(series, method, origin=11, horizon=1, valid_months=2)
    assert collect_sorted(rates_df) == [
        (1, 11, month(-1), 2, 1.5),
        (2, 11, month(-1), None, None),
    ]
    assert "inverse failed on 1 of 2" in caplog.text


@pytest.mark.parametrize(
    "query", [forecasts.forecast_auto_arima, forecasts.forecast_trend_seasonal]
)
def test_forecasts_outperform_naive_baseline(spark, small_dir, query):
    predicted = query(spark, small_dir).toArrow()
    assert predicted["forecast"].null_count < 0.02 * len(predicted)
    (errors,) = run_sql(
        f"""
        WITH {build_stage_ctes()},
        last_rates AS (SELECT series_id, arg_max(renewal_rate, t) AS rate FROM dense GROUP BY ALL)
        SELECT median(abs(forecast - renewal_rate)) AS model,
               median(abs(rate - renewal_rate)) AS repeating
        FROM predicted JOIN last_rates USING (series_id) JOIN series USING (series_id)
        JOIN later USING ({KEY_COLUMNS}, renewal_month)
        """,
        small_dir,
        predicted=predicted,
        later=run_sql(
            f"WITH {build_stage_ctes('2024-07-01')} SELECT * FROM history", small_dir
        ),
    ).to_pylist()
    assert errors["model"] < errors["repeating"]


def test_skill_metrics_are_consistent_with_per_model_rmse(spark, untidy_dir):
    columns = ["series_id", "model_name", "rmse"]
    models_df = forecasts.forecast_model_contest(spark, untidy_dir).select(columns)
    baselines_df = (
        forecasts.forecast_baselines(spark, untidy_dir).select(columns).distinct()
    )
    errors = (
        models_df.union(baselines_df)
        .toPandas()
        .set_index(columns[:2])["rmse"]
        .unstack()
    )
    ranks = errors.round(12).rank(axis=1, method="first")
    beats_naive = errors.lt(errors["last"] - 1e-9, axis=0)
    assert collect_sorted(forecasts.forecast_model_skill(spark, untidy_dir)) == [
        (name, len(errors), errors[name].isna().sum(), (ranks[name] == 1).sum())
        + (pytest.approx(ranks[name].mean()), pytest.approx(beats_naive[name].mean()))
        for name in errors
    ]


def one_step_errors(rates, theta, alpha):
    months = np.arange(len(rates))
    trend_line = np.polyval(np.polyfit(months, rates, 1), months)
    level = theta * rates[0] + (1 - theta) * trend_line[0]
    sse = 0
    for rate, trend in zip(rates[1:], trend_line[1:]):
        sse = sse + (rate - (1 - 1 / theta) * trend - level / theta) ** 2
        level = alpha * (theta * rate + (1 - theta) * trend) + (1 - alpha) * level
    return sse


def test_theta_search_is_as_accurate_as_fine_grid_search(spark, small_dir):
    history = run_sql(
        f"{DENSE_HISTORY} WHERE dense_months >= 10 ORDER BY t", small_dir
    ).to_pandas()
    series = {
        key: group.to_numpy()
        for key, group in history.groupby("series_id")["renewal_rate"]
    }
    fine_grid = np.meshgrid(1 / np.linspace(0.1, 1, 40), np.linspace(0.05, 0.95, 181))
    coarse_grid = np.meshgrid([1, 1.5, 2, 3, 5], np.arange(1, 10) / 10)
    results = forecasts.theta_parameter_search(spark, small_dir).collect()
    assert sorted(best.series_id for best in results) == sorted(series)
    for best in results:
        rates = series[best.series_id]
        assert 1 <= best.theta <= 10 and 0.05 <= best.alpha <= 0.95
        assert best.sse == pytest.approx(
            one_step_errors(rates, best.theta, best.alpha), 1e-8, 1e-9
        )
        assert best.grid_sse == pytest.approx(
            one_step_errors(rates, *coarse_grid).min(), 1e-8, 1e-9
        )
        assert best.sse <= best.grid_sse * (1 + 1e-9) + 1e-9
        assert best.sse <= one_step_errors(rates, *fine_grid).min() * 1.001 + 1e-9


def test_arima_coefficients_reproduce_reported_variance(spark, untidy_dir):
    inputs = (
        run_sql(f"{MODEL_INPUT} ORDER BY t", untidy_dir)
        .to_pandas()
        .groupby("series_id")
    )
    models = forecasts.arima_model_orders(spark, untidy_dir).collect()
    assert sorted(model.series_id for model in models) == sorted(inputs.groups)
    for model in models:
        rates = inputs.get_group(model.series_id)["arima_rate"].astype(float).to_numpy()
        assert (model.p is None) == np.isnan(rates).any()
        if model.p is None:
            continue
        assert (len(model.ar), len(model.ma)) == (model.p, model.q)
        values, residuals = [], []
        for value in np.diff(rates, model.d) - model.constant:
            terms = [
                *zip(model.ar, reversed(values)),
                *zip(model.ma, reversed(residuals)),
            ]
            residuals.append(
                value - sum(coefficient * lagged for coefficient, lagged in terms)
            )
            values.append(value)
        assert model.variance == pytest.approx(
            np.mean(np.square(residuals)), rel=1e-6, abs=1e-11
        )
