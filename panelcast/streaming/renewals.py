"""Streaming jobs over the renewal source and the results returned by external forecasters.

Late data may restate any closed month, however old, so none of these jobs sets a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.months import month_number
from panelcast.functions.numbers import sum_where_or_zero
from panelcast.functions.rates import renewal_rate
from panelcast.operators.forecast.contest import (
    FALLBACK_MONTHS,
    best_candidate,
    fallback_rows,
)
from panelcast.operators.forecast.panel import UNIT_COLUMNS, before_month, in_scope
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.operators.forecast.returns import (
    filter_registered,
    aggregate_reported_errors,
)
from panelcast.operators.forecast.series import series_from_units
from panelcast.plans.preparation import MonthlyTotals
from panelcast.sources.merging import UpsertTable, MergeTable
from panelcast.sources.schemas import SERIES_KEY, SERIES_KEY_COLUMNS
from panelcast.sources.scratch import materialize
from panelcast.sources.sizing import use_small_partitions
from panelcast.sources.tables import PartitionedTable
from panelcast.streaming.base import StreamJob

# A row loaded at least this many calendar months after its renewal month restates a closed month.
LATE_MONTHS = 2


class TotalsStream(StreamJob):
    """Maintain monthly totals per series. The table is the only state, so it can be any size."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self._totals = MonthlyTotals(spark, f"{folder}/monthly_totals")

    def read(self) -> DataFrame:
        totals_df = self._totals.read().drop("first_delivery", "last_delivery")
        rate = renewal_rate(F.col("renewal_units"), F.col("expiration_units"))
        return totals_df.withColumn("renewal_rate", rate)

    def _stream(self) -> DataFrame:
        return self._arrivals("renewal_facts").filter(in_scope())

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        # Input splits can be any size. Materialize the batch to aggregate it in small partitions.
        with use_small_partitions(batch_df):
            staged_df = materialize(batch_df.drop("loaded_at")).rows
        self._totals.absorb(batch_no, staged_df)


class FallbackStream(StreamJob):
    """Refresh the trailing-mean forecast for one request after each micro-batch.

    The state table holds only months that can still affect the forecast, so it does not grow with
    history. One late row can shift the forecast origin of every series, so the forecast is fully
    overwritten.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, request: ForecastRequest
    ):
        super().__init__(spark, inbox, folder)
        self._request = request
        self._case = [request.budget_case]
        key_schema = f"budget_case bigint, {SERIES_KEY_COLUMNS}, renewal_month date"
        totals_schema = f"{key_schema}, expiration_units bigint, renewal_units bigint"
        forecast_schema = (
            f"{key_schema}, renewal_rate double, expiries bigint, renewal double"
        )
        self._recent = MergeTable(
            spark, f"{folder}/recent_totals", totals_schema, "budget_case"
        )
        self._forecast = PartitionedTable(
            spark, f"{folder}/forecast", forecast_schema, "budget_case"
        )

    def read(self) -> DataFrame:
        return self._forecast.read(self._case).drop("budget_case")

    def _stream(self) -> DataFrame:
        return (
            self._arrivals("renewal_facts")
            .filter(in_scope() & before_month(self._request.end_month))
            .withColumn("budget_case", F.lit(self._request.budget_case))
            .select(self._recent.schema.names)
        )

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._recent.merge(batch_no, batch_df, self._add_recent, self._case)
        series = series_from_units(
            self._recent.read(self._case), [self._request], numbered=False
        )
        self._forecast.replace(fallback_rows(series), self._case)

    def _add_recent(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge a micro-batch into the stored monthly totals.

        The forecast origin never moves back, so months before the trailing-mean window are
        collapsed into one.
        """
        combined_df = stored_df.union(
            batch_df.withColumn("renewal_month", F.trunc("renewal_month", "month"))
        )
        history_df = combined_df.filter(before_month(self._request.cutoff_month))
        (min_month,) = history_df.agg(
            F.add_months(F.max("renewal_month"), -FALLBACK_MONTHS)
        ).first()
        month = F.greatest("renewal_month", F.lit(min_month)).alias("renewal_month")
        sums = [F.sum(name).alias(name) for name in UNIT_COLUMNS]
        return combined_df.groupBy("budget_case", *SERIES_KEY, month).agg(*sums)


class LateLoadsStream(StreamJob):
    """Track late-arriving rows that restate closed months, per load day and product group."""

    output_mode = "update"
    keeps_state = True

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        schema = (
            "load_day date, pnl_group string, n_rows bigint, n_late bigint, "
            "late_renewal_units bigint, max_lag int, oldest_late_month date"
        )
        keys = ["load_day", "pnl_group"]
        self._days = UpsertTable(spark, f"{folder}/load_days", schema, keys, ["n_rows"])

    def read(self) -> DataFrame:
        return self._days.read()

    def _stream(self) -> DataFrame:
        lag_months = month_number(F.col("loaded_at")) - month_number(
            F.col("renewal_month")
        )
        is_late = lag_months >= LATE_MONTHS
        late_month = F.when(is_late, F.trunc("renewal_month", "month"))
        return (
            self._arrivals("renewal_facts")
            .filter(in_scope())
            .groupBy(F.to_date("loaded_at").alias("load_day"), "pnl_group")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(is_late).alias("n_late"),
                sum_where_or_zero(is_late, F.col("renewal_units")).alias(
                    "late_renewal_units"
                ),
                F.max(lag_months).alias("max_lag"),
                F.min(late_month).alias("oldest_late_month"),
            )
        )

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._days.upsert(batch_no, batch_df)


class ChampionStream(StreamJob):
    """Select the best external model per registered series, using each model's latest RMSE."""

    output_mode = "update"
    keeps_state = True

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, register: DataFrame
    ):
        super().__init__(spark, inbox, folder)
        self._register = register
        schema = "series_ref bigint, champion_model string, rmse double, n_models int, n_reports bigint"
        path = f"{folder}/champions"
        self._champions = UpsertTable(
            spark, path, schema, ["series_ref"], ["n_reports"]
        )

    def read(self) -> DataFrame:
        return self._champions.read()

    def _stream(self) -> DataFrame:
        return aggregate_reported_errors(self._arrivals("forecaster_returns")).select(
            "series_ref",
            best_candidate()["model_name"].alias("champion_model"),
            best_candidate()["rmse"].alias("rmse"),
            F.size(F.array_compact("candidates.rmse")).alias("n_models"),
            "n_reports",
        )

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._champions.upsert(batch_no, filter_registered(batch_df, self._register))
