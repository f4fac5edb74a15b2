"""Filter the source to in-scope rows and aggregate them by series and month."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from panelcast.functions.months import month_start
from panelcast.operators.forecast.requests import ForecastRequest
from panelcast.sources.datasets import require_columns
from panelcast.sources.schemas import SERIES_KEY

# Only paid primary products of evaluated customers are forecast.
EXCLUDED_CUSTOMER_TYPE = "Not Evaluated"
REQUIRED_FLAGS = {"is_primary_product": 1, "is_free_revenue": 0, "free_trial_flag": 0}

UNIT_COLUMNS = ("expiration_units", "renewal_units")


def validate_source_schema(
    facts: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the source, or raise if a required column is missing."""
    if not keys:
        raise ValueError("a series needs at least one key column")
    required_columns = [
        *keys,
        "renewal_month",
        *UNIT_COLUMNS,
        "customer_type",
        *REQUIRED_FLAGS,
    ]
    return require_columns(facts, required_columns, "the renewal source")


def is_evaluated() -> Column:
    """Return whether a source row's customer type is included in the forecast."""
    return F.col("customer_type") != EXCLUDED_CUSTOMER_TYPE


def has_required_flag(flag: str) -> Column:
    """Return whether the given flag column has its required value."""
    return F.col(flag) == REQUIRED_FLAGS[flag]


def in_scope() -> Column:
    """Return whether a source row is in scope. A null in any filter column excludes it."""
    flag_conditions = map(has_required_flag, REQUIRED_FLAGS)
    return reduce(
        operator.and_,
        flag_conditions,
        is_evaluated() & F.col("renewal_month").isNotNull(),
    )


@dataclass(frozen=True)
class Measures:
    """A rate definition, given as SQL expressions over the source columns.

    The monthly rate is sum(`numerator`) / sum(`denominator`) over the rows that match `scope` and
    whose `month` date falls in that month. Denominators are known in advance, and forecast rates
    are applied to them.
    """

    month: str
    numerator: str
    denominator: str
    scope: str = "true"

    def units(self, source: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
        """Select the keys, `renewal_month` and `UNIT_COLUMNS` (bigint or double) of in-scope rows.

        Raises a ValueError if the source does not match this definition.
        """
        if self == RENEWAL_MEASURES:
            validate_source_schema(source, keys)
        if not keys or {key.lower() for key in keys} & {"renewal_month", *UNIT_COLUMNS}:
            raise ValueError(
                f"need key columns, none named renewal_month or any of {UNIT_COLUMNS}"
            )
        try:
            filtered = require_columns(source, keys, "the source").filter(self.scope)
            projected = filtered.select(
                *keys,
                F.expr(self.month).cast("date").alias("renewal_month"),
                F.expr(self.denominator).alias("expiration_units"),
                F.expr(self.numerator).alias("renewal_units"),
            )
        except AnalysisException as error:
            reason = error.getMessage().splitlines()[0]
            raise ValueError(
                f"the source does not fit its description: {reason}"
            ) from None
        unit_types = {name: projected.schema[name].dataType for name in UNIT_COLUMNS}
        if not all(
            isinstance(data_type, NumericType) for data_type in unit_types.values()
        ):
            raise ValueError("the numerator and the denominator must be numbers")
        widened_columns = {
            name: F.col(name).cast(
                "bigint" if isinstance(data_type, IntegralType) else "double"
            )
            for name, data_type in unit_types.items()
        }
        return projected.filter(F.isnotnull("renewal_month")).withColumns(
            widened_columns
        )


RENEWAL_MEASURES = Measures(
    month="renewal_month",
    numerator="renewal_units",
    denominator="expiration_units",
    scope=f"customer_type <> '{EXCLUDED_CUSTOMER_TYPE}'"
    + "".join(f" AND {flag} = {value}" for flag, value in REQUIRED_FLAGS.items()),
)


def before_month(month: int) -> Column:
    """Return whether `renewal_month` is before a month number. Supports predicate pushdown."""
    return F.col("renewal_month") < month_start(month)


def series_key(keys: Sequence[str] = SERIES_KEY) -> Column:
    """Combine the key columns into a struct. Struct comparison is field by field and null-safe."""
    return F.struct(*keys).alias("series_key")


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys. Put first in a sort-based grouping, this avoids most string comparisons."""
    return F.xxhash64(*keys).alias("key_hash")


def has_full_key(keys: Sequence[str] = SERIES_KEY) -> Column:
    """Return whether all key columns are non-null. Only such series are forecast."""
    return reduce(operator.and_, map(F.isnotnull, keys))


def monthly_totals(facts: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Sum the in-scope units per series and month, and count the rows in `n_rows`.

    Partial aggregation runs before the shuffle, so hot series keys do not cause skew.
    """
    month = F.trunc("renewal_month", "month").alias("renewal_month")
    return (
        facts.filter(in_scope())
        .groupBy(series_key(keys), month)
        .agg(
            *[F.sum(name).alias(name) for name in UNIT_COLUMNS],
            F.count("*").alias("n_rows"),
        )
        .select("series_key.*", "renewal_month", *UNIT_COLUMNS, "n_rows")
    )


def actual_totals(facts: DataFrame, request: ForecastRequest) -> DataFrame:
    """Return the monthly totals before the request's cutoff for series with no null keys."""
    return monthly_totals(
        facts.filter(before_month(request.cutoff_month) & has_full_key())
    )


def normalized_key_panel(
    facts: DataFrame, request: ForecastRequest, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build the monthly panel, ignoring case and trailing spaces in string keys.

    Output keys are normalized, and `n_spellings` counts the raw key variants merged into each row.
    """

    def normalize(text: Column) -> Column:
        return F.lower(F.rtrim(text))

    filtered = validate_source_schema(facts, keys).filter(
        before_month(request.end_month)
        & (normalize(F.col("customer_type")) != EXCLUDED_CUSTOMER_TYPE.lower())
    )
    raw_key_totals = monthly_totals(filtered, keys)
    normalized_keys = [
        normalize(F.col(name)).alias(name) if data_type == "string" else name
        for name, data_type in raw_key_totals.select(*keys).dtypes
    ]
    is_history = before_month(request.cutoff_month)
    series_window = Window.partitionBy(key_hash(keys), *keys)
    return (
        # Repartition by series so the monthly aggregation and the window share one shuffle.
        raw_key_totals.select(*normalized_keys, "renewal_month", *UNIT_COLUMNS)
        .repartition(*keys)
        .groupBy(*keys, "renewal_month")
        .agg(
            F.sum("expiration_units").alias("tot_expiration_units"),
            F.when(is_history, F.sum("renewal_units")).alias("tot_renewal_units"),
            F.sum(F.when(is_history, 1)).over(series_window).alias("hist_cnt"),
            F.count("*").alias("n_spellings"),
        )
    )
