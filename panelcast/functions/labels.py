"""Expressions for labelling rows by the first matching rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition in `rules`, falling back to `otherwise`."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def is_false_or_null(condition: Column) -> Column:
    """Return true where `condition` is false or null, i.e. for rows a filter on it would drop."""
    return ~condition.eqNullSafe(True)
