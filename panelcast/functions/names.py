"""Helpers for naming temporary columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
