"""Builders for small test inputs."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.sources.schemas import RENEWAL_FACTS, SERIES_KEY

APRIL_REQUEST = ForecastRequest("2024-04-01")


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def month(offset: int) -> date:
    """Return the first day of the month `offset` months from April 2024."""
    years, month_index = divmod(3 + offset, 12)
    return date(2024 + years, month_index + 1, 1)


def make_fact(
    company: str | None,
    period: int | date,
    expired: int | None,
    renewed: int | None,
    **overrides
):
    """Build an in-scope renewal fact for the series identified by `company`."""
    return {
        **dict.fromkeys(SERIES_KEY, "x"),
        "number_of_periods": 1,
        "company": company,
        "renewal_month": month(period) if isinstance(period, int) else period,
        "expiration_units": expired,
        "renewal_units": renewed,
        "is_primary_product": 1,
        "is_free_revenue": 0,
        "free_trial_flag": 0,
        "loaded_at": datetime(2024, 7, 1),
        **overrides,
    }


def make_facts_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, RENEWAL_FACTS, rows)


def make_series_facts(
    company: str, rates: Sequence[float], future_months: int = 12
) -> list[dict]:
    """Build facts with `rates` through March 2024, then 100 expirations per future month."""
    units = 10**9
    history = [
        make_fact(company, i - len(rates), units, round(r * units))
        for i, r in enumerate(rates)
    ]
    return history + [
        make_fact(company, offset, 100, None) for offset in range(future_months)
    ]
