"""Run the forecast and model jobs. A table is a Parquet path, or `table:NAME` in the catalog."""

from __future__ import annotations

import logging
import shlex
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.forecast.panel import RENEWAL_MEASURES, Measures
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.operators.forecast.scripts import Script
from panelcast.operators.methods import BASELINES, CONTESTANTS
from panelcast.operators.models.predictions import AD_HOC_JOB_ID
from panelcast.operators.models.settings import Hyperparameters, ModelSpec
from panelcast.plans import forecasting, intake, modelling, preparation
from panelcast.plans.model_tables import ModelStore, PredictionStore
from panelcast.plans.publishing import PublishedForecasts
from panelcast.session import build_session
from panelcast.sources.datasets import CATALOG_PREFIX, Dataset, is_path, read_source
from panelcast.sources.schemas import SERIES_KEY
from panelcast.sources.tables import overwrite_catalog_table, replace_table
from panelcast.streaming.renewals import TotalsStream

FORECASTERS = {forecaster.name: forecaster for forecaster in (*CONTESTANTS, *BASELINES)}


def prepare_panel(spark: SparkSession, args: Namespace) -> None:
    """Roll raw units up to the monthly panel, in a folder or a catalog table bucketed by key."""
    facts = read_source(spark, args.source)
    panel = preparation.prepare_panel(
        facts, args.cutoff, args.horizon, args.keys, measures=_measures_from_args(args)
    )
    if is_path(args.output):
        replace_table(panel, args.output)
    else:
        overwrite_catalog_table(
            panel, args.output.removeprefix(CATALOG_PREFIX), args.keys
        )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast and publish one budget case."""
    methods = [FORECASTERS[name] for name in args.forecasters]
    run = (
        args.source,
        _published_forecasts_from_args(spark, args),
        _request(args),
        args.work_dir,
        args.run_time,
    )
    forecasting.run_forecast(*run, methods, measures=_measures_from_args(args))


def forecast_cases(spark: SparkSession, args: Namespace) -> None:
    """Forecast and publish every valid row of a table of budget cases."""
    methods = [FORECASTERS[name] for name in args.forecasters]
    cases = read_source(spark, args.cases)
    target = _published_forecasts_from_args(spark, args)
    run = args.source, target, cases, args.work_dir, args.run_time
    forecasting.run_budget_cases(*run, methods, _measures_from_args(args))


def forecast_scripts(spark: SparkSession, args: Namespace) -> None:
    """Forecast and publish one budget case with stand-alone programs as the models."""
    scripts = [
        Script(name, shlex.split(line), name in args.dated)
        for name, line in args.script
    ]
    run = (
        args.source,
        _published_forecasts_from_args(spark, args),
        _request(args),
        scripts,
        args.work_dir,
    )
    forecasting.run_scripts(*run, args.run_time, _measures_from_args(args))


def retire_cases(spark: SparkSession, args: Namespace) -> None:
    """Clear the published cases that a table of budget cases no longer requests."""
    retired = PublishedForecasts(spark, args.target).retire(
        read_source(spark, args.cases)
    )
    print("retired:", *retired)


def publish_returns(spark: SparkSession, args: Namespace) -> None:
    """Publish a budget case from the rows that outside forecasters sent back."""
    inputs = [
        read_source(spark, name) for name in (args.source, args.returns, args.register)
    ]
    request = _request(args)
    target = _published_forecasts_from_args(spark, args)
    forecasting.publish_external_forecasts(
        *inputs, target, request, args.work_dir, args.run_time
    )


def load_patients(spark: SparkSession, args: Namespace) -> None:
    """Split raw intake lines into features, diagnoses and rejected lines."""
    intake.load_patients(read_source(spark, args.lines), args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train one model per partition and store them as a version."""
    job = (
        _dataset_from_args(spark, args),
        ModelStore(spark, args.models),
        args.version,
        _spec(args),
    )
    settings = Hyperparameters()
    if args.config:
        settings = Hyperparameters.from_json(args.config.read_text())
    if args.only_lacking:
        modelling.backfill(*job, settings)
    else:
        modelling.train(*job, settings, args.reports)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Measure a model version on labelled rows."""
    dataset = _dataset_from_args(spark, args)
    models = _models(spark, args)
    reports = modelling.evaluate(
        dataset, models, [args.version], _spec(args), args.reports
    )
    reports["global_metrics"].show()


def score(spark: SparkSession, args: Namespace) -> None:
    """Predict every row's class and store the predictions under a job id."""
    dataset = _dataset_from_args(spark, args)
    spec = _spec(args)
    ((_, id_type),) = (
        dataset.load(spark, spec.input_columns).select(spec.id_column).dtypes
    )
    predictions = PredictionStore(spark, args.predictions, spec, id_type)
    modelling.score(
        dataset, _models(spark, args), args.version, spec, predictions, args.job_id
    )


def follow_totals(spark: SparkSession, args: Namespace) -> None:
    """Keep monthly totals current while files arrive under INBOX/renewal_facts."""
    TotalsStream(spark, args.inbox, args.output).start(args.every).awaitTermination()


def _request(args: Namespace) -> ForecastRequest:
    return ForecastRequest(
        args.cutoff, args.horizon, args.valid_months, args.budget_case
    )


def _measures_from_args(args: Namespace) -> Measures:
    return Measures(
        **{
            name: getattr(args, name, usual)
            for name, usual in vars(RENEWAL_MEASURES).items()
        }
    )


def _published_forecasts_from_args(
    spark: SparkSession, args: Namespace
) -> PublishedForecasts:
    source = read_source(spark, args.source)
    return PublishedForecasts.for_source(
        source, args.target, args.keys, _measures_from_args(args)
    )


def _dataset_from_args(spark: SparkSession, args: Namespace) -> Dataset:
    for name, source in args.view:
        read_source(spark, source).createOrReplaceTempView(name)
    return Dataset(args.sql)


def _spec(args: Namespace) -> ModelSpec:
    partition_by = (
        int(args.partition_by) if args.partition_by.isdigit() else args.partition_by
    )
    shifts = ModelSpec().shifts | {name: float(amount) for name, amount in args.shift}
    columns = args.id_column, args.features, args.label
    return ModelSpec(partition_by, *columns, shifts, dict(args.transform))


def _models(spark: SparkSession, args: Namespace) -> DataFrame:
    return ModelStore(spark, args.models).load(args.version)


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each command's function ends up in the argument `job`."""
    source, rate, request, run, methods, model = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("--source", required=True, help="raw subscription units")
    source.add_argument(
        "--keys", nargs="+", default=list(SERIES_KEY), help="columns of a series"
    )
    for name, usual in vars(RENEWAL_MEASURES).items():
        rate.add_argument(
            f"--{name}", default=usual, help=f"SQL expression; default: {usual}"
        )
    request.add_argument(
        "--cutoff", required=True, help="first day to forecast, yyyy-MM-dd"
    )
    request.add_argument("--horizon", type=int, default=ForecastRequest.horizon)
    request.add_argument(
        "--valid-months", type=int, default=ForecastRequest.valid_months
    )
    request.add_argument(
        "--budget-case", type=int, help="default: yyyyMM0 of the cutoff"
    )
    run.add_argument("--target", required=True, help="the published table")
    run.add_argument("--work-dir", required=True, help="folder for the run's stages")
    run.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")
    default_methods = [forecaster.name for forecaster in CONTESTANTS]
    methods.add_argument(
        "--forecasters", nargs="+", choices=FORECASTERS, default=default_methods
    )
    model.add_argument("--sql", required=True, help="the dataset")
    model.add_argument(
        "--view", nargs=2, action="append", default=[], metavar=("NAME", "INPUT")
    )
    model.add_argument("--models", required=True, help="the model table")
    model.add_argument("--version", default=AD_HOC_JOB_ID)
    model.add_argument(
        "--partition-by", default="2", help="a column, or a number of partitions"
    )
    model.add_argument("--id-column", default=ModelSpec.id_column)
    model.add_argument("--features", nargs="+", default=ModelSpec.features)
    model.add_argument("--label", default=ModelSpec.label)
    model.add_argument(
        "--shift", nargs=2, action="append", default=[], metavar=("FEATURE", "BY")
    )
    model.add_argument(
        "--transform",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEATURE", "EXPRESSION"),
    )

    parser = ArgumentParser(prog="panelcast", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        job: Callable, parents: list[ArgumentParser], *required: str
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, parents=parents, help=job.__doc__)
        command.set_defaults(job=job)
        for option in required:
            command.add_argument(option, required=True)
        return command

    add(prepare_panel, [source, rate, request], "--output")
    add(forecast, [source, rate, request, run, methods])
    add(forecast_cases, [source, rate, run, methods], "--cases")
    scripts = add(forecast_scripts, [source, rate, request, run])
    scripts.add_argument(
        "--script", nargs=2, action="append", required=True, metavar=("NAME", "COMMAND")
    )
    scripts.add_argument(
        "--dated", nargs="+", default=[], help="scripts that use dates"
    )
    add(retire_cases, [], "--target", "--cases")
    add(publish_returns, [source, request, run], "--returns", "--register")
    add(load_patients, [], "--lines", "--output")
    training = add(train, [model])
    training.add_argument("--config", type=Path, help="JSON file with hyperParameters")
    training.add_argument("--reports", help="folder for the models' metadata")
    training.add_argument(
        "--only-lacking", action="store_true", help="keep usable models"
    )
    add(evaluate, [model], "--reports")
    add(score, [model], "--predictions").add_argument("--job-id", default=AD_HOC_JOB_ID)
    following = add(follow_totals, [], "--inbox", "--output")
    following.add_argument(
        "--every", help="such as '5 minutes'; default: catch up and stop"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one."""
    parser = build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileExistsError) as refusal:
        parser.exit(2, f"{parser.prog}: {refusal}\n")
