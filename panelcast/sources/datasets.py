"""Readers for input tables and user-defined SQL datasets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CATALOG_PREFIX = "table:"


def is_path(source: DataFrame | str) -> bool:
    """Return whether `source` is a Parquet path."""
    return isinstance(source, str) and not source.startswith(CATALOG_PREFIX)


def read_source(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read a Parquet path or a `table:NAME` catalog table. A DataFrame is returned unchanged."""
    if is_path(source):
        return spark.read.parquet(source)
    return (
        spark.table(source.removeprefix(CATALOG_PREFIX))
        if isinstance(source, str)
        else source
    )


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, `<name>.parquet`, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register each input table as a temporary view of the same name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> DataFrame:
    """Return `df` unchanged, or raise a ValueError listing all missing required columns."""
    existing_cols = {name.lower() for name in df.columns}
    missing = [
        name
        for name in dict.fromkeys(required_cols)
        if name.lower() not in existing_cols
    ]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}")
    return df


@dataclass(frozen=True)
class Dataset:
    """A dataset defined by a SQL query over the session's tables and views.

    `parameters` are bound to the query's `:name` markers, for example to select folds.
    """

    sql: str
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def load(self, spark: SparkSession, required_cols: Iterable[str] = ()) -> DataFrame:
        """Return the query result, raising ValueError if a required column is missing."""
        df = spark.sql(self.sql, args=dict(self.parameters))
        return require_columns(df, required_cols, "the dataset")
