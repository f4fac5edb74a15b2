"""Jobs that prepare renewal data for forecasting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.forecast import series as prepared
from panelcast.operators.forecast.calendar import series_calendar
from panelcast.operators.forecast.contest import fallback_rows
from panelcast.operators.forecast.panel import (
    RENEWAL_MEASURES,
    UNIT_COLUMNS,
    Measures,
    series_key,
)
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.sources.files import literal
from panelcast.sources.merging import BatchLog
from panelcast.sources.schemas import MONTHLY_TOTALS, SERIES_KEY
from panelcast.sources.tables import validate_overwrite_target


def prepare_panel(
    facts: DataFrame,
    cutoff: date | str,
    horizon: int = 12,
    keys: Sequence[str] = SERIES_KEY,
    view_name: str = "renewal_panel",
    measures: Measures = RENEWAL_MEASURES,
) -> DataFrame:
    """Aggregate raw units into the monthly panel and register it as a temporary view."""
    request = ForecastRequest(cutoff, horizon)
    series = prepared.series_from_units(
        measures.units(facts, keys), [request], keys, numbered=False
    )
    panel = prepared.build_panel(series).drop("budget_case")
    panel.createOrReplaceTempView(view_name)
    return panel


def prepare_stages(
    facts: DataFrame,
    request: ForecastRequest,
    keys: Sequence[str] = SERIES_KEY,
    view_prefix: str = "renewal_",
) -> dict[str, DataFrame]:
    """Build every stage from source to publishable output and register each as a temporary view."""
    series = prepared.prepare_series(facts, [request], keys)
    stages = {
        "source": facts,
        "panel": prepared.build_panel(series),
        "calendar": series_calendar(series),
        "series": prepared.get_series_id_mapping(series),
        "history": prepared.get_rate_history(series),
        "dense": prepared.dense_history(series),
        "model_input": prepared.build_model_input(series),
        "output": fallback_rows(series),
    }
    stages = {name: df.drop("budget_case") for name, df in stages.items()}
    for name, df in stages.items():
        df.createOrReplaceTempView(view_prefix + name)
    return stages


def compute_stage_counts(
    stages: Mapping[str, DataFrame], keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return exact row, series and column counts per stage. `n_series` is null if not applicable."""

    def count_stage(stage_no: int, name: str, rows: DataFrame) -> DataFrame:
        if "series_id" in rows.columns or set(keys) <= set(rows.columns):
            group_key = "series_id" if "series_id" in rows.columns else series_key(keys)
            counts = (
                rows.groupBy(group_key)
                .count()
                .agg(F.zeroifnull(F.sum("count")), F.count("*"))
            )
        else:
            counts = rows.agg(F.count("*"), F.lit(None).cast("bigint"))
        return counts.select(
            F.lit(stage_no), F.lit(name), "*", F.lit(len(rows.columns))
        )

    stage_counts = [
        count_stage(stage_no, *stage)
        for stage_no, stage in enumerate(stages.items(), 1)
    ]
    return reduce(DataFrame.union, stage_counts).toDF(
        "stage_no", "stage_name", "n_rows", "n_series", "n_columns"
    )


def export_model_input(series: DataFrame, output_dir: str) -> DataFrame:
    """Write series with sufficient history to CSV and read them back.

    Each prepared series is a single row until the write, so it goes to one file in time order.
    """
    df = prepared.build_model_input(series).drop("budget_case")
    validate_overwrite_target(series.sparkSession, output_dir)
    df.write.option("maxRecordsPerFile", 0).csv(
        output_dir, mode="overwrite", header=True
    )
    return series.sparkSession.read.csv(
        literal(output_dir), df.schema, header=True, mode="FAILFAST"
    )


class MonthlyTotals(BatchLog):
    """Table of totals per series and month, each with its first and last contributing batch id."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            MONTHLY_TOTALS,
            _aggregate_totals,
            [*SERIES_KEY, "renewal_month"],
        )

    def absorb(self, batch_id: int, facts: DataFrame) -> bool:
        """Merge a batch of source rows into the totals. Returns False if it was already applied."""
        changes = RENEWAL_MEASURES.units(facts).withColumns(
            {
                "renewal_month": F.trunc("renewal_month", "month"),
                "n_rows": F.lit(1),
                "first_delivery": F.lit(batch_id),
                "last_delivery": F.lit(batch_id),
            }
        )
        return self.add(batch_id, changes)


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SERIES_KEY, "renewal_month").agg(
        *[F.sum(name).alias(name) for name in (*UNIT_COLUMNS, "n_rows")],
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
