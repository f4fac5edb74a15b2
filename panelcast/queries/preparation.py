"""From raw subscription units to the series that forecasters take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.forecast import audits
from panelcast.operators.forecast.calendar import source_calendar
from panelcast.operators.forecast.panel import normalized_key_panel
from panelcast.operators.forecast.series import (
    dense_history,
    get_rate_history,
    get_series_id_mapping,
)
from panelcast.plans import preparation
from panelcast.queries.scenario import (
    CURRENT_CASE,
    prepare_current_series,
    renewal_facts,
)
from panelcast.sources.scratch import create_scratch_dir
from panelcast.sources.tables import replace_table


def renewal_panel_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per series and month, with the renewals from the cutoff on hidden."""
    facts = renewal_facts(spark, data_dir)
    return preparation.prepare_panel(facts, CURRENT_CASE.cutoff, CURRENT_CASE.horizon)


def panel_loose_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel when text keys ignore case and trailing spaces."""
    return normalized_key_panel(renewal_facts(spark, data_dir), CURRENT_CASE)


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered months from the first history month through the horizon."""
    return source_calendar(renewal_facts(spark, data_dir), CURRENT_CASE)


def series_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-free number for every series, in key order."""
    return get_series_id_mapping(prepare_current_series(spark, data_dir)).drop(
        "budget_case"
    )


def series_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed monthly renewal rates, stored as a table."""
    history = get_rate_history(prepare_current_series(spark, data_dir)).drop(
        "budget_case"
    )
    return replace_table(history, f"{create_scratch_dir(spark)}/rate_history").rows


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate history with zeros in the missing months, stored as a table."""
    dense = dense_history(prepare_current_series(spark, data_dir)).drop("budget_case")
    return replace_table(dense, f"{create_scratch_dir(spark)}/dense_history").rows


def forecaster_input_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comma-separated rows handed to outside forecasters, as read back."""
    folder = f"{create_scratch_dir(spark)}/model_input"
    return preparation.export_model_input(
        prepare_current_series(spark, data_dir), folder
    )


def series_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each series goes to the models, to the fallback or nowhere."""
    return audits.route_series(prepare_current_series(spark, data_dir, numbered=False))


def forecast_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows and series survive each preparation stage."""
    stages = preparation.prepare_stages(renewal_facts(spark, data_dir), CURRENT_CASE)
    return preparation.compute_stage_counts(stages)


def source_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why source rows are dropped, and how many hold doubtful values."""
    return audits.audit_source(renewal_facts(spark, data_dir), CURRENT_CASE)


def monthly_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals after three deliveries by load time, the last of which is sent twice."""
    facts = renewal_facts(spark, data_dir)
    loaded_at = F.col("loaded_at")
    deliveries = {
        1: loaded_at < "2024-04-01",
        2: (loaded_at >= "2024-04-01") & (loaded_at < "2024-06-01"),
        3: loaded_at >= "2024-06-01",
    }
    totals = preparation.MonthlyTotals(
        spark, f"{create_scratch_dir(spark)}/monthly_totals"
    )
    for number in (1, 2, 3, 3):
        totals.absorb(number, facts.filter(deliveries[number]))
    return totals.read()


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated numbers of active series and companies, to size a run."""
    return audits.estimate_active_series(renewal_facts(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated spread of renewal rates per product group and month."""
    return audits.estimate_rate_quantiles(renewal_facts(spark, data_dir), CURRENT_CASE)
