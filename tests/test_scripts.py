"""Tests for running external scripts as forecast models."""

import pytest
from pyspark.errors import PythonException

from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.operators.forecast.scripts import PYTHON_PLACEHOLDER, Script
from panelcast.plans.forecasting import run_scripts
from panelcast.plans.publishing import PublishedForecasts
from tests.builders import make_facts_df, make_series_facts, collect_sorted

REQUEST = ForecastRequest("2024-04-01", horizon=2, valid_months=4)
RISING_RATES = [step / 16 for step in range(10)]


def script(name, source, dates=False):
    return Script(name, (PYTHON_PLACEHOLDER, "-c", f"import sys\n{source}"), dates)


def constant(name, rmse, rate):
    return script(name, f"print('1,RMSE,9\\n1,RMSE,{rmse}\\n1,11,{rate}')")


@pytest.fixture
def run(spark, tmp_path):
    def run_with_scripts(*scripts):
        source_df = make_facts_df(
            spark,
            make_series_facts("long", RISING_RATES, 1)
            + make_series_facts("short", [0.5], 1),
        )
        return run_scripts(
            source_df, run_with_scripts.target, REQUEST, scripts, str(tmp_path / "work")
        )

    run_with_scripts.target = PublishedForecasts(spark, str(tmp_path / "published"))
    return run_with_scripts


def test_scripts_receive_arguments_and_stdin_with_periods_or_dates(
    spark, run, tmp_path
):
    def make_input_check(first_line, last_line, output):
        return (
            "lines = sys.stdin.read().split()\n"
            "assert sys.argv[1:] == ['11', '2', '4'] and len(lines) == 10\n"
            f"assert (lines[0], lines[-1]) == {first_line, last_line}, lines\n"
            f"print({output!r})"
        )

    period_script = script(
        "n", make_input_check("1,1,0.0", "1,10,0.5625", "1,RMSE,0.2\n1,11,0.5")
    )
    output = "1,RMSE,0.1\n1,2024-04-01 00:00:00,0.75"
    date_script = script(
        "d",
        make_input_check("1,2023-06-01,0.0", "1,2024-03-01,0.5625", output),
        dates=True,
    )
    for _ in range(2):
        report = run(period_script, date_script, script("silent", ""))
    assert collect_sorted(run.target.read(), "model_name", "renewal") == [
        ("Fallback", 50),
        ("d", 75),
    ]
    assert (
        report.wins == {"d": 1, "n": 0, "silent": 0}
        and report.failed_fits["silent"] == 1
    )
    stored_df = spark.read.parquet(f"{tmp_path}/work/returns_n")
    assert collect_sorted(stored_df, "tag", "retval") == [("11", 0.5), ("RMSE", 0.2)]


def test_rmse_within_tolerance_of_minimum_counts_as_tie(run):
    run(
        constant("a", 0.1 + 15e-13, 0.1),
        constant("b", 0.1 + 8e-13, 0.25),
        constant("c", 0.1, 0.3),
    )
    assert collect_sorted(run.target.read(), "model_name", "renewal") == [
        ("Fallback", 50),
        ("b", 25),
    ]


@pytest.mark.parametrize(
    "source",
    [
        "sys.exit('out of ideas')",
        "print('1,RMSE')",
        "print('1,RMSE,high')",
        "print('1,soon,0.5')",
        "print('1,RMSE,0.5\\n')",
    ],
)
def test_script_failure_or_malformed_output_aborts_run_before_publishing(run, source):
    with pytest.raises(
        PythonException, match="bad ended with status 1: out of|bad printed a line"
    ):
        run(script("bad", source))
    assert not run.target.exists()
