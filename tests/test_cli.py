"""End-to-end tests for CLI commands, from argument parsing to output tables."""

import shlex
import sys

import pytest

from panelcast.cli import main
from panelcast.queries import baseline_script
from tests.builders import make_facts_df, make_series_facts, collect_sorted

pytestmark = pytest.mark.usefixtures("spark")

CATALOG_SOURCE_ARGS = "--source table:units --cutoff 2024-04-01"


def run_cli(command):
    main(shlex.split(command))


def test_forecast_from_catalog_table_with_custom_keys(spark, tmp_path):
    make_facts_df(spark, make_series_facts("a", [0.5] * 12)).createOrReplaceTempView(
        "units"
    )
    request_args = f"{CATALOG_SOURCE_ARGS} --keys company number_of_periods --horizon 2"
    run_cli(f"prepare-panel {request_args} --output {tmp_path}/panel")
    run_cli(
        f"forecast {request_args} --target {tmp_path}/out --work-dir {tmp_path}/work --forecasters mean"
    )
    assert spark.read.parquet(f"{tmp_path}/panel").count() == 14
    published_df = spark.read.parquet(f"{tmp_path}/out")
    assert "pnl_group" not in published_df.columns
    assert (
        collect_sorted(published_df, "budget_case", "model_name", "renewal")
        == [(2024040, "mean", 50)] * 2
    )


def test_catalog_panel_groups_by_key_without_shuffle(spark, capsys):
    make_facts_df(
        spark, make_series_facts("a", [0.5]) + make_series_facts("b", [])
    ).createOrReplaceTempView("units")
    for _ in range(2):
        run_cli(
            f"prepare-panel {CATALOG_SOURCE_ARGS} --keys company --output table:panel"
        )
    month_counts_df = spark.table("panel").groupBy("company").count()
    month_counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted(month_counts_df) == [("a", 13), ("b", 12)]


def test_external_results_and_requested_cases_publish_to_same_table(
    spark, tiny_dir, tmp_path
):
    request_sql = "SELECT 7 AS budget_case, '2024-04-01' AS cutoff, 1 AS horizon, 1 AS valid_months"
    spark.sql(request_sql).createOrReplaceTempView("cases")
    path_args = (
        f"--source {tiny_dir}/renewal_facts.parquet "
        f"--target {tmp_path}/out --work-dir {tmp_path}/work"
    )
    run_cli(
        f"publish-returns {path_args} --cutoff 2024-01-01 "
        f"--returns {tiny_dir}/forecaster_returns.parquet "
        f"--register {tiny_dir}/series_register.parquet"
    )
    run_cli(f"forecast-cases {path_args} --cases table:cases --forecasters last")
    assert set(
        collect_sorted(spark.read.parquet(f"{tmp_path}/out"), "budget_case")
    ) == {(7,), (2024010,)}


def test_load_train_evaluate_and_score(spark, tiny_dir, tmp_path, capsys):
    (tmp_path / "config.json").write_text(
        '{"hyperParameters": {"eta": 0.5, "max_depth": 2}}'
    )
    run_cli(
        f"load-patients --lines {tiny_dir}/patient_lines.parquet --output {tmp_path}/data"
    )
    job_args = (
        f"--view f {tmp_path}/data/features --view d {tmp_path}/data/diagnoses "
        f"--sql 'SELECT * FROM f JOIN d USING (patient_id)' --models {tmp_path}/models "
        "--partition-by 3"
    )
    run_cli(
        f"train {job_args} --config {tmp_path}/config.json --shift bmi 2 --reports {tmp_path}/reports"
    )
    run_cli(f"evaluate {job_args} --reports {tmp_path}/reports")
    run_cli(f"score {job_args} --predictions {tmp_path}/predictions")

    metadata_df = spark.read.parquet(f"{tmp_path}/reports/training_metadata")
    assert collect_sorted(metadata_df, "partition_id", "eta") == [
        ("0", 0.5),
        ("1", 0.5),
        ("2", 0.5),
    ]
    artefact = spark.read.parquet(f"{tmp_path}/models").first().model_artefact
    assert (
        '"name":"bmi","shift":2.0' in artefact
        and '"name":"age","shift":10.0' in artefact
    )
    assert "pooled_mae" in capsys.readouterr().out
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions")
    assert set(collect_sorted(predictions_df, "job_id", "has_diabetes")) == {
        ("cli", 0),
        ("cli", 1),
    }


def test_follow_totals_resumes_from_previous_run(spark, tmp_path):
    batch_df = make_facts_df(spark, make_series_facts("a", [], future_months=1))
    for _ in range(2):
        batch_df.write.parquet(f"{tmp_path}/inbox/renewal_facts", "append")
        run_cli(f"follow-totals --inbox {tmp_path}/inbox --output {tmp_path}/out")
    totals_df = spark.read.parquet(f"{tmp_path}/out/monthly_totals")
    assert collect_sorted(totals_df, "expiration_units", "n_rows") == [(200, 2)]


def test_script_forecasts_custom_rate_into_catalog_table(spark, tmp_path):
    make_facts_df(
        spark, make_series_facts("a", [0.25] * 12, 1)
    ).createOrReplaceTempView("units")
    run_cli(
        f"forecast-scripts {CATALOG_SOURCE_ARGS} --target table:lapses --work-dir {tmp_path}/work "
        f"--numerator 'expiration_units - renewal_units' "
        f"--script last '{sys.executable} {baseline_script.__file__} last'"
    )
    assert collect_sorted(spark.table("lapses"), "model_name", "renewal") == [
        ("last", 75)
    ]
    spark.sql("SELECT 1 AS budget_case").createOrReplaceTempView("cases")
    run_cli("retire-cases --target table:lapses --cases table:cases")
    assert spark.table("lapses").count() == 0


def test_invalid_run_reports_error_and_writes_nothing(spark, tmp_path, capsys):
    make_facts_df(spark, []).drop("renewal_units").createOrReplaceTempView("units")
    with pytest.raises(SystemExit, match="2"):
        run_cli(
            f"forecast {CATALOG_SOURCE_ARGS} --target {tmp_path}/out --work-dir {tmp_path}/work"
        )
    assert "lacks the columns renewal_units" in capsys.readouterr().err
    assert not any(tmp_path.iterdir())
