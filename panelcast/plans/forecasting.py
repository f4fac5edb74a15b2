"""Forecasting pipelines, from raw units to a published budget case."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import __version__
from panelcast.operators.forecast import contest as contests
from panelcast.operators.forecast import returns as outside
from panelcast.operators.forecast.calendar import (
    case_calendars,
    get_origin_period,
    series_calendar,
)
from panelcast.operators.forecast.fitting import (
    Forecaster,
    fit_and_rank_models,
    fit_forecasters,
    explode_forecasts,
)
from panelcast.operators.forecast.panel import RENEWAL_MEASURES, Measures
from panelcast.operators.forecast.requests import (
    ForecastRequest,
    validate_month_counts,
    read_requests,
)
from panelcast.operators.forecast.scripts import Script, run_script, rank_script_models
from panelcast.operators.forecast.series import (
    dense_history,
    has_min_history,
    build_panel,
    prepare_series,
    get_rate_history,
    series_from_units,
    get_series_id_mapping,
    with_origin,
)
from panelcast.operators.methods import CONTESTANTS
from panelcast.plans.publishing import PublishedForecasts
from panelcast.sources.datasets import is_path, read_source
from panelcast.sources.files import fingerprint_files
from panelcast.sources.scratch import materialize, scratch_scope
from panelcast.sources.sizing import use_small_partitions
from panelcast.sources.stages import Reporter, StageStore, log_stage

log = logging.getLogger(__name__)

# Maximum number of budget cases processed in one pass over the source.
CASES_PER_PASS = 16
SCRIPT_NAME_PATTERN = re.compile("[a-z0-9_-]+")


@dataclass(frozen=True)
class RunReport:
    """Run summary: row counts per stage, and series wins and failed fits per model."""

    row_counts: Mapping[str, int]
    wins: Mapping[str, int]
    failed_fits: Mapping[str, int]


def forecast_rates(
    series_df: DataFrame,
    forecaster: Forecaster,
    origin: int | None,
    horizon: int,
    valid_months: int,
    detail_fields: Sequence[str] = (),
) -> DataFrame:
    """Return one forecaster's raw forecasts from period `origin` for series with enough history.

    Each row includes the holdout error and the requested `detail_fields` of the fit. Failed fits
    produce null forecasts, and the failure count is logged.
    """
    validate_month_counts(horizon, valid_months)
    month_count_cols = {"horizon": F.lit(horizon), "valid_months": F.lit(valid_months)}
    eligible_df = (
        with_origin(series_df, origin)
        .withColumns(month_count_cols)
        .filter(has_min_history())
    )
    write_result = materialize(
        fit_forecasters(eligible_df, [forecaster]).drop(
            "series_key", "history", "future"
        ),
        failed=F.count_if(F.col("fits")[forecaster.name].isNull()),
    )
    log.info(
        "%s failed on %d of %d",
        forecaster.name,
        write_result.measures["failed"],
        write_result.count,
    )
    return explode_forecasts(write_result.rows, detail_fields).drop("model_name")


def rank_forecasters(
    series_df: DataFrame, forecasters: Sequence[Forecaster], work_dir: str
) -> DataFrame:
    """Rank the forecasters without publishing. Persist forecasts and scores; return the scores."""
    stages = StageStore(series_df.sparkSession, work_dir)
    ranked_df = stages.keep(
        "contest", lambda: fit_and_rank_models(series_df, forecasters)
    )
    stage_outputs = stages.keep_all(
        model_forecasts=contests.model_forecasts(ranked_df),
        model_scores=contests.model_scores(ranked_df),
    )
    _summarise_run(stages, stage_outputs["model_scores"])
    return stage_outputs["model_scores"]


def run_forecast(
    source: DataFrame | str,
    target: PublishedForecasts,
    requests: ForecastRequest | Sequence[ForecastRequest],
    work_dir: str,
    run_time: datetime | None = None,
    forecasters: Sequence[Forecaster] = CONTESTANTS,
    report: Reporter = log_stage,
    measures: Measures = RENEWAL_MEASURES,
) -> RunReport:
    """Fit the forecasters, select the best for each series, and publish the requested cases.

    The target's keys and `measures` describe the source; see `PublishedForecasts.for_source`.
    Every stage is checkpointed under `work_dir`. To resume an interrupted run, call again with the
    same arguments: completed stages are reused if `source` is the path of an unchanged Parquet
    table. Checkpoints identify forecasters by name, so rename a forecaster when its logic changes.
    """
    spark = target.spark
    requests = [requests] if isinstance(requests, ForecastRequest) else list(requests)
    units_df = _load_source_units(source, target, measures)
    run_fingerprint = None
    if is_path(source):
        settings = (
            target.keys,
            measures,
            requests,
            [forecaster.name for forecaster in forecasters],
        )
        run_fingerprint = repr(
            (__version__, fingerprint_files(spark, source), settings)
        )

    def fit_models() -> DataFrame:
        return fit_and_rank_models(
            series_from_units(units_df, requests, target.keys), forecasters
        )

    stages = StageStore(spark, work_dir, run_fingerprint, report)
    # For each request, every series is sorted once for numbering and again for publishing.
    with use_small_partitions(units_df, len(requests)):
        with scratch_scope(spark):
            ranked_df = stages.keep("contest", fit_models)
        return _publish_best_forecasts(ranked_df, stages, target, requests, run_time)


def run_scripts(
    source: DataFrame | str,
    target: PublishedForecasts,
    request: ForecastRequest,
    scripts: Sequence[Script],
    work_dir: str,
    run_time: datetime | None = None,
    measures: Measures = RENEWAL_MEASURES,
) -> RunReport:
    """Like `run_forecast`, but use standalone scripts as the models. Ties are broken by name.

    Each script's output is persisted as `returns_<name>` under `work_dir`. If a script fails or
    prints invalid output, the run aborts before anything is published.
    """
    names = [script.name.lower() for script in scripts]
    if (
        not names
        or len(set(names)) < len(names)
        or not all(map(SCRIPT_NAME_PATTERN.fullmatch, names))
    ):
        raise ValueError(
            f"scripts must be given, each under its own plain name: {names}"
        )
    units_df = _load_source_units(source, target, measures)
    stages = StageStore(target.spark, work_dir)
    with scratch_scope(target.spark):
        series_df = series_from_units(units_df, [request], target.keys)
        script_args = (
            get_origin_period(series_df),
            request.horizon,
            request.valid_months,
        )
        script_outputs = stages.keep_all(
            **{
                f"returns_{script.name}": run_script(series_df, script, script_args)
                for script in scripts
            }
        )
        script_models_df = rank_script_models(
            series_df, scripts, list(script_outputs.values())
        )
        ranked_df = stages.keep_all(contest=script_models_df)["contest"]
    return _publish_best_forecasts(ranked_df, stages, target, [request], run_time)


def _load_source_units(
    source: DataFrame | str, target: PublishedForecasts, measures: Measures
) -> DataFrame:
    units_df = measures.units(read_source(target.spark, source), target.keys)
    unit_type = units_df.schema["expiration_units"].dataType
    if unit_type != target.schema["expiries"].dataType:
        raise ValueError(f"the target's unit type must be {unit_type.simpleString()}")
    return units_df


def _publish_best_forecasts(
    ranked_df: DataFrame,
    stages: StageStore,
    target: PublishedForecasts,
    requests: Sequence[ForecastRequest],
    run_time: datetime | None,
) -> RunReport:
    """Persist every stage derived from the ranked models, then publish the best forecasts."""
    stage_outputs = stages.keep_all(
        panel=build_panel(ranked_df),
        calendar=case_calendars(ranked_df),
        series=get_series_id_mapping(ranked_df),
        rate_history=get_rate_history(ranked_df),
        dense_history=dense_history(ranked_df),
        model_forecasts=contests.model_forecasts(ranked_df),
        model_volumes=contests.model_volumes(ranked_df),
        model_scores=contests.model_scores(ranked_df),
    )
    budget_cases = [request.budget_case for request in requests]
    stages.record(
        "published",
        target.publish(
            contests.select_final_volumes(ranked_df), budget_cases, run_time
        ),
    )
    return _summarise_run(stages, stage_outputs["model_scores"])


def run_budget_cases(
    source: DataFrame | str,
    target: PublishedForecasts,
    cases_df: DataFrame,
    work_dir: str,
    run_time: datetime | None = None,
    forecasters: Sequence[Forecaster] = CONTESTANTS,
    measures: Measures = RENEWAL_MEASURES,
) -> dict[int, str]:
    """Run every valid budget case in `cases_df` and return the rejection reasons for the rest."""
    requests, rejections = read_requests(cases_df)
    for case, reason in rejections.items():
        log.warning("budget case %s is rejected: %s", case, reason)
    for batch in batched(requests, CASES_PER_PASS):
        batch_dir = f"{work_dir}/cases-{batch[0].budget_case}-{batch[-1].budget_case}"
        run_forecast(
            source, target, batch, batch_dir, run_time, forecasters, measures=measures
        )
    return rejections


def publish_external_forecasts(
    facts_df: DataFrame,
    results_df: DataFrame,
    registry_df: DataFrame,
    target: PublishedForecasts,
    request: ForecastRequest,
    work_dir: str,
    run_time: datetime | None = None,
) -> RunReport:
    """Rank and publish forecasts from the results of models fitted by external scripts.

    Rows that cannot be decoded are quarantined under `work_dir`, where the ranked scores are also
    persisted.
    """
    stages = StageStore(target.spark, work_dir)
    with scratch_scope(target.spark):
        series_df = prepare_series(facts_df, [request], target.keys, numbered=False)
        parsed_df = outside.parse_result_tags(results_df, series_calendar(series_df))
        registered_df = materialize(
            outside.join_registered_results(parsed_df, registry_df)
        ).rows
        stage_outputs = stages.keep_all(
            rejected_returns=outside.get_rejected_results(parsed_df, registry_df),
            model_scores=outside.rank_registered_results(registered_df),
            contest=outside.deduplicate_series(
                outside.rank_external_models(series_df, registered_df)
            ),
        )
    volumes_df = contests.select_final_volumes(stage_outputs["contest"])
    stages.record(
        "published", target.publish(volumes_df, [request.budget_case], run_time)
    )
    return _summarise_run(stages, stage_outputs["model_scores"])


def _summarise_run(stages: StageStore, scores_df: DataFrame) -> RunReport:
    """Log each model's wins and failed fits, and return them with the row counts per stage."""
    model_stats = sorted(
        contests.count_model_wins(scores_df).collect(), key=lambda model: -model.wins
    )
    for model in model_stats:
        log.info("%s won %d series and failed on %d", *model)
    return RunReport(
        stages.row_counts,
        {model.model_name: model.wins for model in model_stats},
        {model.model_name: model.failed_fits for model in model_stats},
    )
