"""Forecast request parameters and their validation."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.months import month_number, month_number_of

MAX_HORIZON = 120
MAX_VALID_MONTHS = 6
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_cutoff(cutoff: date | str | None) -> date:
    """Parse a cutoff given as a date or yyyy-MM-dd string. It must be the first of a month."""
    if isinstance(cutoff, str) and re.fullmatch(DATE_PATTERN, cutoff):
        try:
            cutoff = date.fromisoformat(cutoff)
        except ValueError as error:
            raise ValueError(f"cutoff {cutoff!r} is no date: {error}") from None
    if not isinstance(cutoff, date):
        raise ValueError(f"cutoff {cutoff!r} is no date written yyyy-MM-dd")
    if cutoff.day != 1:
        raise ValueError(f"cutoff {cutoff} is not the first day of a month")
    return cutoff


def validate_month_counts(horizon: int | None, valid_months: int | None) -> None:
    """Raise a ValueError unless both values are integers within their allowed ranges."""
    limits = (
        ("horizon", horizon, MAX_HORIZON),
        ("valid_months", valid_months, MAX_VALID_MONTHS),
    )
    for name, value, max_value in limits:
        if not isinstance(value, int) or not 1 <= value <= max_value:
            raise ValueError(f"{name} {value!r} is not 1 to {max_value}")


@dataclass(frozen=True)
class ForecastRequest:
    """Forecast parameters for one budget case. Invalid values raise a descriptive ValueError.

    Renewals on or after `cutoff` are masked. The run forecasts `horizon` months and evaluates
    each model on the last `valid_months` months of history. `budget_case` defaults to the cutoff's
    year and month followed by the scenario digit 0.
    """

    cutoff: date | str
    horizon: int = 12
    valid_months: int = 3
    budget_case: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "cutoff", parse_cutoff(self.cutoff))
        if self.budget_case is None:
            object.__setattr__(self, "budget_case", int(f"{self.cutoff:%Y%m}0"))
        if not isinstance(self.budget_case, int):
            raise ValueError(f"budget case {self.budget_case!r} is no integer")
        validate_month_counts(self.horizon, self.valid_months)

    @property
    def cutoff_month(self) -> int:
        """Number of the first month whose renewals are masked."""
        return month_number_of(self.cutoff)

    @property
    def end_month(self) -> int:
        """Number of the first month beyond the horizon."""
        return self.cutoff_month + self.horizon


def valid_horizons(cases: DataFrame) -> DataFrame:
    """Return `budget_case`, `cutoff_month` and `end_month` for each valid `ForecastRequest` row."""
    cutoff_str = F.col("cutoff").cast("string")
    cutoff = F.when(
        cutoff_str.rlike(rf"\A(?!0000){DATE_PATTERN}\z"), cutoff_str.try_cast("date")
    )
    return cases.filter(
        (F.dayofmonth(cutoff) == 1)
        & F.col("horizon").between(1, MAX_HORIZON)
        & F.col("valid_months").between(1, MAX_VALID_MONTHS)
    ).select(
        "budget_case",
        month_number(cutoff).alias("cutoff_month"),
        (month_number(cutoff) + F.col("horizon")).alias("end_month"),
    )


def read_requests(cases: DataFrame) -> tuple[list[ForecastRequest], dict[int, str]]:
    """Parse a table of budget cases into valid requests and rejection reasons for the rest.

    The table is collected because it is configuration: each row is a run the driver has to start.
    """
    case_rows = cases.select(
        "cutoff", "horizon", "valid_months", "budget_case"
    ).collect()
    requests, rejections = [], {}
    for case in sorted(case_rows, key=lambda case: case.budget_case):
        try:
            requests.append(ForecastRequest(*case))
        except ValueError as error:
            rejections[case.budget_case] = str(error)
    return requests, rejections
