"""End-to-end tests for champion selection, publishing, restarts and external forecast processing."""

from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelcast.operators.forecast.fitting import Forecaster
from panelcast.operators.forecast.panel import Measures
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.operators.methods import ARIMA, BASELINES
from panelcast.plans.forecasting import (
    publish_external_forecasts,
    run_budget_cases,
    run_forecast,
)
from panelcast.plans.publishing import PublishedForecasts
from panelcast.queries import forecasts, runs
from panelcast.queries.forecasts_sql import FALLBACK_FORECAST
from panelcast.queries.preparation_sql import KEY_COLUMNS, SERIES_IDS
from panelcast.queries.runs_sql import theta_run_sql
from panelcast.sources.datasets import read_table
from panelcast.sources.schemas import FORECASTER_RETURNS, SERIES_KEY, SERIES_KEY_COLUMNS
from tests.builders import (
    APRIL_REQUEST,
    make_fact,
    make_facts_df,
    make_df,
    month,
    make_series_facts,
    collect_sorted,
)
from tests.comparison import assert_same_rows, run_sql

NOON = datetime(2024, 7, 1, 12)
LAST_VALUE_BASELINE = BASELINES[0]


def make_constant_forecaster(name, rate):
    def fit(rates, steps):
        return F.struct(
            F.array_repeat(F.lit(rate).cast("double"), steps).alias("forecast")
        )

    return Forecaster(name, fit)


@pytest.fixture
def target(spark, tmp_path):
    return PublishedForecasts(spark, str(tmp_path / "published"))


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


def test_champion_selection_breaks_ties_by_name_and_excludes_failed_fits(
    spark, target, work_dir
):
    source_df = make_facts_df(
        spark,
        make_series_facts("long", [0.5] * 10, 1)
        + make_series_facts("short", [0.2] * 9, 1),
    )
    candidates = [
        make_constant_forecaster("C", 0.4),
        make_constant_forecaster("B", 0.6 + 1e-14),
        make_constant_forecaster("A", float("nan")),
    ]
    report = run_forecast(
        source_df, target, APRIL_REQUEST, work_dir, forecasters=candidates
    )

    assert collect_sorted(target.read(), "company", "model_name", "renewal") == [
        ("long", "B", pytest.approx(60)),
        ("short", "Fallback", pytest.approx(20)),
    ]
    ((run_date,),) = set(collect_sorted(target.read(), "run_date"))
    assert abs(run_date.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=10)
    assert report.wins == {"A": 0, "B": 1, "C": 0}
    assert report.failed_fits == {"A": 1, "B": 0, "C": 0}
    for stage in set(report.row_counts) - {"published"}:
        assert (
            spark.read.parquet(f"{work_dir}/{stage}").count()
            == report.row_counts[stage]
        )
    assert report.row_counts["dense_history"] == 19
    assert (report.row_counts["panel"], report.row_counts["calendar"]) == (21, 22)


def test_series_uses_fallback_when_all_fits_fail(spark, target, work_dir):
    source_df = make_facts_df(spark, make_series_facts("long", [0.5] * 10, 1))
    run_forecast(
        source_df,
        target,
        APRIL_REQUEST,
        work_dir,
        forecasters=[make_constant_forecaster("A", None)],
    )
    assert collect_sorted(target.read(), "model_name", "renewal") == [("Fallback", 50)]


def test_duplicate_forecaster_names_are_rejected(spark, target, work_dir):
    with pytest.raises(ValueError, match="each under its own name"):
        run_forecast(
            make_facts_df(spark, []),
            target,
            APRIL_REQUEST,
            work_dir,
            NOON,
            [LAST_VALUE_BASELINE, make_constant_forecaster("Last", 1)],
        )


def test_restart_reuses_only_completed_stages_of_same_run(
    spark, tmp_path, target, work_dir
):
    class FailingWriteTarget(PublishedForecasts):
        def replace(self, rows, slices):
            failing_expr = F.when(
                F.col("company") == "b", F.raise_error("disk full")
            ).otherwise(1)
            return super().replace(rows.withColumn("expiries", failing_expr), slices)

    def list_stage_files(stage):
        return {file.name for file in (tmp_path / "work" / stage).glob("part-*")}

    source_path = str(tmp_path / "source")
    make_facts_df(
        spark, make_series_facts("a", [0.5] * 10) + make_series_facts("b", [0.25])
    ).write.parquet(source_path)
    run_forecast(
        source_path,
        target,
        ForecastRequest(APRIL_REQUEST.cutoff, horizon=2),
        work_dir,
        NOON,
        [LAST_VALUE_BASELINE],
    )
    original_rows = collect_sorted(target.read())

    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        run_forecast(
            source_path,
            FailingWriteTarget(spark, target.path),
            APRIL_REQUEST,
            work_dir,
            NOON,
            [LAST_VALUE_BASELINE],
        )
    assert collect_sorted(target.read()) == original_rows

    contest_files = list_stage_files("contest")
    score_files = list_stage_files("model_scores")
    for marker in (tmp_path / "work" / "model_scores").glob("_FINISHED*"):
        marker.unlink()
    run_forecast(
        source_path,
        target,
        APRIL_REQUEST,
        work_dir,
        NOON + timedelta(hours=1),
        [LAST_VALUE_BASELINE],
    )
    assert (
        list_stage_files("contest") == contest_files
        and list_stage_files("model_scores") != score_files
    )
    assert (
        collect_sorted(target.read(), "run_date") == [(NOON + timedelta(hours=1),)] * 24
    )

    make_facts_df(spark, make_series_facts("c", [0.1])).write.mode("append").parquet(
        source_path
    )
    run_forecast(
        source_path, target, APRIL_REQUEST, work_dir, NOON, [LAST_VALUE_BASELINE]
    )
    assert target.read().count() == 36


def test_batch_applies_per_case_settings_and_leaves_rejected_cases_unchanged(
    spark, target, work_dir
):
    stale_df = make_facts_df(spark, [make_fact("stale", 0, 1, 1)]).withColumns(
        dict.fromkeys(
            ["series_id", "model_name", "renewal_rate", "expiries", "renewal"], F.lit(1)
        )
    )
    target.publish(
        stale_df.withColumn("budget_case", F.explode(F.lit([1, 3, 4, 5]))), [1, 3, 4, 5]
    )
    cases_df = make_df(
        spark,
        "budget_case bigint, cutoff string, horizon int, valid_months int",
        [
            (1, "2024-04-01", 18, 3),
            (2, "2024-03-01", 2, 1),
            (3, "2001-01-01", 1, 1),
            (4, "next April", 1, 1),
        ],
    )
    rows = make_series_facts("long", [0.5] * 10 + [0.75], 20) + make_series_facts(
        "short", [0.25], 20
    )
    rejections = run_budget_cases(
        make_facts_df(spark, rows),
        target,
        cases_df,
        work_dir,
        NOON,
        [LAST_VALUE_BASELINE],
    )

    assert list(rejections) == [4] and "no date" in rejections[4]
    assert Counter(
        collect_sorted(target.read(), "budget_case", "company", "renewal_rate")
    ) == {
        (1, "long", 0.75): 18,
        (1, "short", 0.25): 18,
        (2, "long", 0.5): 2,
        (4, "stale", 1): 1,
        (5, "stale", 1): 1,
    }


def test_external_champion_forecasts_are_not_gap_filled_or_replaced_by_runner_up(
    spark, target, work_dir
):
    company_by_ref = {1: "partial", 2: "silent", 3: "twice", 4: "twice", 5: "silent"}
    register_df = make_df(
        spark,
        f"series_ref bigint, {SERIES_KEY_COLUMNS}",
        [
            make_fact(company, 0, 0, 0, series_ref=ref)
            for ref, company in company_by_ref.items()
        ],
    )
    external_results = [
        (1, "ARIMA", "RMSE", 0.1),
        (1, "ARIMA", "12", 0.9),
        (1, "ARIMA", "012", 0.8),
        (2, "Prophet", "RMSE", 0.1),
        (2, "Theta", "RMSE", 0.2),
        (2, "Theta", "2024-04-01", 0.9),
        (4, "Theta", "RMSE", 0.2),
        (4, "Theta", "2024-04-01", 1.02),
        (1, "ARIMA", "23", 0.9),
        (1, "arima", "RMSE", 0.0),
        (1, "ARIMA", None, 0.0),
        (9, "ARIMA", "RMSE", 0.0),
        (5, "Theta", "RMSE", 0.0),
        (5, "Theta", "2024-04-01", 0.9),
    ]
    external_df = make_df(
        spark,
        FORECASTER_RETURNS,
        [(return_id, *row) for return_id, row in enumerate(external_results)],
    )
    companies = ("partial", "silent", "twice", "unregistered")
    source_df = make_facts_df(
        spark,
        [row for name in companies for row in make_series_facts(name, [0.5] * 10, 2)],
    )
    for _ in range(2):
        publish_external_forecasts(
            source_df, external_df, register_df, target, APRIL_REQUEST, work_dir, NOON
        )

    assert collect_sorted(
        target.read(), "series_id", "renewal_month", "model_name", "renewal"
    ) == [
        (None, month(0), "Fallback", 50),
        (None, month(1), "Fallback", 50),
        (1, month(1), "ARIMA", 80),
        (2, month(0), "Fallback", 50),
        (2, month(1), "Fallback", 50),
        (4, month(0), "Theta", 0),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{work_dir}/rejected_returns"), "return_id", "reason"
    ) == [
        (8, "unreadable_tag"),
        (9, "unknown_model"),
        (10, "no_tag"),
        (11, "unknown_series"),
    ]


CLAIM_MEASURES = Measures(
    "booked", "paid - refunded", "insured", scope="state <> 'void'"
)
CLAIM_SCHEMA = (
    "branch int, booked date, paid double, refunded int, insured double, state string"
)


def test_custom_measures_support_arbitrary_source_schema(spark, tmp_path, work_dir):
    rows = [
        (7, month(-months_ago).replace(day=9), 1.125, 1, 0.25, "open")
        for months_ago in range(12)
    ]
    rows += [(7, month(-1), 9.0, 0, 9.0, state) for state in ("void", None)]
    source_df = make_df(spark, CLAIM_SCHEMA, rows)
    target = PublishedForecasts.for_source(
        source_df, str(tmp_path / "out"), ["branch"], CLAIM_MEASURES
    )
    run_forecast(
        source_df,
        target,
        APRIL_REQUEST,
        work_dir,
        NOON,
        [ARIMA],
        measures=CLAIM_MEASURES,
    )
    result = collect_sorted(
        target.read(), "branch", "renewal_month", "model_name", "expiries", "renewal"
    )
    assert result == [(7, month(0), "ARIMA", 0.25, pytest.approx(0.125))]


@pytest.mark.parametrize("part", ["month", "numerator", "denominator", "scope"])
def test_missing_measure_column_raises_and_writes_nothing(
    spark, tmp_path, work_dir, part
):
    source_df = make_df(spark, CLAIM_SCHEMA, [])
    target = PublishedForecasts.for_source(
        source_df, str(tmp_path / "out"), ["branch"], CLAIM_MEASURES
    )
    with pytest.raises(ValueError, match="absent"):
        run_forecast(
            source_df,
            target,
            APRIL_REQUEST,
            work_dir,
            measures=replace(CLAIM_MEASURES, **{part: "absent"}),
        )
    assert not any(tmp_path.iterdir())


def test_retire_deletes_only_unrequested_cases(spark, target, tmp_path):
    forecasts_df = make_facts_df(spark, [make_fact("a", 0, 1, 1)]).withColumns(
        dict.fromkeys(
            ["series_id", "model_name", "renewal_rate", "expiries", "renewal"], F.lit(1)
        )
    )
    target.publish(
        forecasts_df.withColumn("budget_case", F.explode(F.lit([1, 2, 2, 3]))),
        [1, 2, 3],
    )
    retained_files = sorted(tmp_path.glob("published/budget_case=2/part-*"))
    requested_df = make_df(spark, "budget_case bigint", [(2,), (9,)])
    assert [target.retire(requested_df) for _ in range(2)] == [[1, 3], []]
    assert collect_sorted(target.read(), "budget_case") == [(2,), (2,)]
    assert sorted(tmp_path.glob("published/budget_case=2/part-*")) == retained_files
    assert target.retire(requested_df.limit(0)) == [2] and target.read().collect() == []


def test_run_publishes_best_model_per_series(spark, untidy_dir):
    published_df = runs.renewal_forecast_run(spark, untidy_dir)
    assert_same_rows(
        published_df.select(
            *SERIES_KEY, "renewal_month", "series_id", "expiries"
        ).toArrow(),
        run_sql(
            f"""SELECT {KEY_COLUMNS}, renewal_month, series_id, expiries
                FROM ({FALLBACK_FORECAST}) JOIN ({SERIES_IDS}) USING ({KEY_COLUMNS})""",
            untidy_dir,
        ),
    )
    scores = forecasts.forecast_model_contest(spark, untidy_dir).collect()
    assert set(Counter(score.series_id for score in scores).values()) == {3}
    for score in scores:
        candidates = [
            s for s in scores if s.series_id == score.series_id and s.rmse is not None
        ]
        candidates.sort(
            key=lambda candidate: (round(candidate.rmse, 12), candidate.model_name)
        )
        assert score.model_rnk == (
            candidates.index(score) + 1 if score in candidates else None
        )

    champions = {score.series_id: score for score in scores if score.model_rnk == 1}
    assert {champion.model_name for champion in champions.values()} == {
        "ARIMA",
        "Prophet",
        "Theta",
    }
    for row in published_df.collect():
        champion = champions.get(row.series_id)
        assert row.model_name == (champion.model_name if champion else "Fallback")
        assert row.renewal == (
            None if row.expiries is None else row.renewal_rate * row.expiries
        )
        if champion and row.renewal_month == month(0):
            raw_rate = champion.first_forecast
            assert row.renewal_rate == pytest.approx(
                raw_rate if 0 <= raw_rate <= 1 + 1e-9 else 0
            )


def test_run_is_independent_of_row_order_and_future_renewals(
    spark, untidy_dir, target, work_dir
):
    source_df = read_table(spark, untidy_dir, "renewal_facts")
    run_forecast(source_df, target, APRIL_REQUEST, work_dir, NOON)
    expected = target.read().toArrow()
    renewals = F.when(
        F.col("renewal_month") < APRIL_REQUEST.cutoff, F.col("renewal_units")
    ).otherwise(999)
    modified_df = source_df.withColumn("renewal_units", renewals).repartition(7)
    run_forecast(modified_df, target, APRIL_REQUEST, work_dir, NOON)
    assert_same_rows(target.read().toArrow(), expected)


def test_batch_reports_every_requested_case(spark, untidy_dir):
    cases = {
        row.budget_case: row
        for row in runs.budget_cases_batch(spark, untidy_dir).collect()
    }
    requests_sql = """
        SELECT budget_case, cutoff, horizon,
               try_cast(cutoff AS DATE)::VARCHAR = cutoff AND horizon > 0 AND valid_months > 0
        FROM budget_cases
    """
    requested_cases = [
        tuple(row.values()) for row in run_sql(requests_sql, untidy_dir).to_pylist()
    ]
    assert len(cases) == len(requested_cases)
    for case, cutoff, horizon, is_valid in requested_cases:
        outcome = "rejected"
        rows_sql = f"SELECT * FROM budget_forecasts WHERE budget_case = {case}"
        if is_valid:
            outcome = "published"
            rows_sql = theta_run_sql(cutoff, horizon)
        summary_sql = f"""
            SELECT count(*) AS n_rows, count(DISTINCT ({KEY_COLUMNS})) AS n_series,
                   sum(expiries)::BIGINT AS total_expiries, sum(renewal) AS total_renewal,
                   min(renewal_month) AS first_month, max(renewal_month) AS last_month
            FROM ({rows_sql})
        """
        (expected,) = run_sql(summary_sql, untidy_dir).to_pylist()
        expected["total_renewal"] = pytest.approx(expected["total_renewal"])
        assert cases[case].asDict() == {
            "budget_case": case,
            "outcome": outcome,
            **expected,
        }
