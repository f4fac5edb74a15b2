"""Parquet tables that support full and per-partition overwrites."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelcast.sources import files
from panelcast.sources.catalog import CatalogEntry
from panelcast.sources.datasets import CATALOG_PREFIX, is_path

UNSAFE_DIR_CHARS_PATTERN = "[^A-Za-z0-9_-]"
READABLE_PREFIX_LENGTH = 40
DIGEST_LENGTH = 24

# Spark reads up to 4096 rows of a row group at once, which would take gigabytes for these large
# columns. Tables containing one of them are limited to this many rows per row group.
ROW_GROUP_ROW_LIMITS = {"model_artefact": 64, "_model": 64, "row_block": 16}


@dataclass(frozen=True)
class WriteResult:
    """A DataFrame read back from storage, with the metrics observed during the write."""

    rows: DataFrame
    count: int
    measures: Mapping[str, Any]


def validate_overwrite_target(
    spark: SparkSession, path: str, allowed_glob: str = "part-*"
) -> None:
    """Raise if `path` holds anything but Spark output, to prevent data loss from a mistyped path."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    num_visible = files.count_glob_matches(spark, path, "[^_.]*")
    if fs.isFile(hadoop_path) or num_visible > files.count_glob_matches(
        spark, path, allowed_glob
    ):
        raise FileExistsError(f"{path} is not a table folder of {allowed_glob} entries")


def _observe_metrics(
    rows: DataFrame, measures: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_cols = [expr.alias(name) for name, expr in measures.items()]
    return (
        rows.observe(observation, F.count("*").alias("count"), *metric_cols),
        observation,
    )


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    limits = [
        limit for name, limit in ROW_GROUP_ROW_LIMITS.items() if name in rows.columns
    ]
    return (
        rows.write.option("parquet.block.row.count.limit", min(limits))
        if limits
        else rows.write
    )


def read_written_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a previously written table. Pass `schema` to skip schema inference."""
    return spark.read.load(files.literal(path), "parquet", schema)


def replace_table(rows: DataFrame, path: str, **measures: Column) -> WriteResult:
    """Create or overwrite the table at `path`, aggregating `measures` in the same pass."""
    spark = rows.sparkSession
    validate_overwrite_target(spark, path)
    observed_df, observation = _observe_metrics(rows, measures)
    _parquet_writer(observed_df).mode("overwrite").parquet(path)
    metrics = observation.get
    return WriteResult(
        read_written_table(spark, path, rows.schema), metrics.pop("count"), metrics
    )


def overwrite_catalog_table(
    rows: DataFrame,
    name: str,
    bucket_by: Sequence[str] = (),
    num_buckets: int | None = None,
) -> DataFrame:
    """Create or overwrite a catalog table.

    Bucketing lets later joins and aggregations on `bucket_by` avoid a shuffle. `num_buckets`
    defaults to the session's number of shuffle partitions.
    """
    spark, writer = rows.sparkSession, rows.write
    if bucket_by:
        num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = rows.repartition(num_buckets, *bucket_by).write.bucketBy(
            num_buckets, *bucket_by
        )
    writer.saveAsTable(name, mode="overwrite")
    return spark.table(name)


class PartitionedTable:
    """A table partitioned by one column, such as a budget case or a model version.

    Overwriting a partition neither reads nor rewrites the others. New files are committed only
    once all are written, so a failed job leaves the old partition intact. Concurrent writers are
    not supported.

    String partition values are stored in the data files and hashed for the directory name. This
    keeps 'v2' and 'V2' distinct on case-insensitive file systems and lets empty or very long
    values round-trip.

    `target` is a directory, or `table:NAME` for a catalog table. A catalog table is created on the
    first write and refreshed after each write, so that SQL queries see the new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        schema: StructType | str,
        partition_col: str,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.slice_by = partition_col
        self._sliced_by_text = isinstance(
            self.schema[partition_col].dataType, StringType
        )
        self._folder_column = (
            f"{partition_col}_folder" if self._sliced_by_text else partition_col
        )
        fields = [field for field in self.schema if field.name != self._folder_column]
        partition_type = (
            StringType()
            if self._sliced_by_text
            else self.schema[partition_col].dataType
        )
        self._stored_schema = StructType(
            [*fields, StructField(self._folder_column, partition_type)]
        )
        self._target, self._entry = target, None
        if not is_path(target):
            table_name = target.removeprefix(CATALOG_PREFIX)
            self._entry = CatalogEntry(spark, table_name, self._stored_schema)

    @cached_property
    def path(self) -> str:
        """The table location. For a catalog target, accessing it creates the table if missing."""
        return self._entry.location() if self._entry else self._target

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return (not self._entry or self._entry.exists()) and files.exists(
            self.spark, self.path
        )

    def read(self, slices: Collection[Any] | None = None) -> DataFrame:
        """Read all partitions, or those in `slices`. A missing table or partition reads as empty."""
        if slices is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = self._existing_folders(slices)
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*map(files.literal, paths)).select(self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions, creating the table if it does not exist."""
        self._writer(rows, self._folder_of_row()).mode("append").parquet(self.path)
        self._announce()

    def replace(self, rows: DataFrame, slices: Collection[Any]) -> int:
        """Overwrite the partitions in `slices` with `rows` and return the number of rows written.

        Listed partitions with no new rows are truncated. A row in any other partition is an error.
        """
        slices = list(slices)
        partition_col = F.col(self.slice_by)
        error_message = f"a row's {self.slice_by} is not among those being replaced"
        metric_exprs = {
            "slices": F.collect_set(partition_col),
            "check": F.count(F.assert_true(partition_col.isin(slices), error_message)),
        }
        observed_df, observation = _observe_metrics(rows, metric_exprs)
        # A literal lets Spark skip sorting the rows by the partition column.
        partition_expr = (
            F.lit(self._folder_name(*slices))
            if len(slices) == 1
            else self._folder_of_row()
        )
        writer = self._writer(observed_df, partition_expr).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)
        metrics = observation.get
        self._empty(set(slices) - set(metrics["slices"]))
        return metrics["count"]

    def clear(self, slices: Collection[Any]) -> None:
        """Truncate the given partitions. A missing partition or table is ignored."""
        self._empty(slices)

    def _empty(self, slices: Collection[Any]) -> None:
        for partition_path in self._existing_folders(slices):
            replace_table(self._no_rows().drop(self._folder_column), partition_path)
        self._announce()

    def _announce(self) -> None:
        if self._entry and self.exists():
            self._entry.refresh()

    def _no_rows(self) -> DataFrame:
        null_cols = dict.fromkeys(self.schema.names, F.lit(None))
        return self._typed(self.spark.range(0).withColumns(null_cols))

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _writer(self, rows: DataFrame, partition_expr: Column) -> DataFrameWriter:
        validate_overwrite_target(self.spark, self.path, f"{self._folder_column}=*")
        output_df = self._typed(rows).withColumn(self._folder_column, partition_expr)
        return _parquet_writer(output_df).partitionBy(self._folder_column)

    def _folder_name(self, value: Any) -> str:
        if not self._sliced_by_text:
            return str(value)
        prefix = re.sub(UNSAFE_DIR_CHARS_PATTERN, "", value)[:READABLE_PREFIX_LENGTH]
        return f"{prefix}-{hashlib.sha256(value.encode()).hexdigest()[:DIGEST_LENGTH]}"

    def _folder_of_row(self) -> Column:
        """Return the column expression equivalent of `_folder_name`."""
        value = F.col(self.slice_by)
        if not self._sliced_by_text:
            return value
        prefix = F.regexp_replace(value, UNSAFE_DIR_CHARS_PATTERN, "").substr(
            1, READABLE_PREFIX_LENGTH
        )
        return F.concat(prefix, F.lit("-"), F.sha2(value, 256).substr(1, DIGEST_LENGTH))

    def _existing_folders(self, slices: Collection[Any]) -> list[str]:
        if not self.exists():
            return []
        dir_names = [
            f"{self._folder_column}={self._folder_name(value)}" for value in set(slices)
        ]
        partition_paths = [f"{self.path}/{name}" for name in sorted(dir_names)]
        return [path for path in partition_paths if files.exists(self.spark, path)]
