"""Merge batches into a stored table with exactly-once semantics."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.limits import ROWS_PER_SHARD
from panelcast.sources import files
from panelcast.sources.sizing import use_small_partitions
from panelcast.sources.tables import (
    PartitionedTable,
    read_written_table,
    validate_overwrite_target,
    replace_table,
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

BATCH_ID_PATTERN = re.compile(r"[A-Za-z0-9_.-]{1,128}")
READY_MARKER_PREFIX = "_READY-"


def _validate_batch_id(batch_id: str | int) -> None:
    if not BATCH_ID_PATTERN.fullmatch(str(batch_id)):
        raise ValueError(
            f"delivery name {batch_id!r} must match {BATCH_ID_PATTERN.pattern}"
        )


def _commit_marker_path(table_path: str, batch_id: str | int) -> str:
    return f"{table_path}/_merged/delivery-{batch_id}"


class MergeTable(PartitionedTable):
    """A partitioned table that is updated by merging changes with its existing rows.

    Merged partitions are written to a staging directory and then committed. A failure before
    staging completes leaves the table unchanged; after that, the next write completes the
    commit. In both cases no batch is lost or applied twice.
    """

    def merge(
        self,
        batch_id: str | int,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        slices: Collection[Any] | None = None,
    ) -> bool:
        """Overwrite the affected partitions with `merge_fn(existing rows, changes_df)`.

        Pass the affected partition values as `slices` to avoid an extra scan of `changes_df`.
        Returns False without applying the changes if `batch_id` was already merged.
        """
        _validate_batch_id(batch_id)
        self.recover()
        if self.has_merged(batch_id):
            return False
        slices = slices or self._slices_of(changes_df)
        merged_df = self._typed(merge_fn(self.read(slices), changes_df))
        staged_df = replace_table(merged_df, self._pending_path).rows
        files.touch(self.spark, f"{self._pending_path}/{READY_MARKER_PREFIX}{batch_id}")
        self._swap_in(batch_id, staged_df, slices)
        return True

    def has_merged(self, batch_id: str | int) -> bool:
        """Return whether `batch_id` has been committed to the table."""
        return files.exists(self.spark, _commit_marker_path(self.path, batch_id))

    def recover(self) -> None:
        """Commit an interrupted merge whose result was fully staged."""
        for batch_id in files.list_name_suffixes(
            self.spark, self._pending_path, READY_MARKER_PREFIX
        ):
            if not self.has_merged(batch_id):
                staged_df = read_written_table(
                    self.spark, self._pending_path, self.schema
                )
                self._swap_in(batch_id, staged_df, self._slices_of(staged_df))

    def append(self, rows: DataFrame) -> None:
        self.recover()
        super().append(rows)

    def replace(self, rows: DataFrame, slices: Collection[Any]) -> int:
        self.recover()
        return super().replace(rows, slices)

    def clear(self, slices: Collection[Any]) -> None:
        self.recover()
        super().clear(slices)

    @property
    def _pending_path(self) -> str:
        return f"{self.path}/_pending/rows"

    def _slices_of(self, rows: DataFrame) -> list[Any]:
        return [value for (value,) in rows.select(self.slice_by).distinct().collect()]

    def _swap_in(
        self, batch_id: str | int, staged_df: DataFrame, slices: Collection[Any]
    ) -> None:
        super().replace(staged_df, slices)
        files.touch(self.spark, _commit_marker_path(self.path, batch_id))


class Segment(NamedTuple):
    """The batches with sequence numbers `first` through `last`, reduced into one directory."""

    first: int
    last: int
    rows: int
    folder: int
    last_delivery: str


class BatchLog:
    """A log-structured table whose write cost depends on batch size rather than table size.

    `reduce_fn` aggregates to one row per `keys`, and must give the same result on partially
    reduced input. Each batch is reduced and written once as a segment, and segments are merged on
    read. When the newest segments together reach the size of the preceding one, they are
    compacted with it, so the segment count and write amplification grow only logarithmically
    with table size.

    A segment is committed once its marker file exists, so a failure never loses or duplicates data.
    Concurrent writers are not supported. Use `read`, or call `compact` first for external readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reduce_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._reduce, self._keys = reduce_fn, list(keys)
        self._folders = PartitionedTable(
            spark, path, f"{schema}, segment int", "segment"
        )

    def read(self) -> DataFrame:
        """Return the current rows, merged across all active segments."""
        return self._rows_of(self._segments())

    def add(self, batch_id: str | int, rows: DataFrame) -> bool:
        """Add a batch. Returns False without changing the data if `batch_id` was already added."""
        _validate_batch_id(batch_id)
        segments = self._segments()
        if segments:
            files.touch(
                self.spark, _commit_marker_path(self.path, segments[-1].last_delivery)
            )
        if files.exists(self.spark, _commit_marker_path(self.path, batch_id)):
            return False
        seq_num = segments[-1].last + 1 if segments else 0
        with use_small_partitions(rows):
            to_compact = [
                self._write(self._reduced(rows), seq_num, seq_num, str(batch_id))
            ]
        while segments and segments[-1].rows <= sum(
            segment.rows for segment in to_compact
        ):
            to_compact.insert(0, segments.pop())
        self._merge(to_compact)
        return True

    def compact(self) -> None:
        """Merge all segments into one so the directory can be read as a plain Parquet table."""
        self._merge(self._segments())
        segment_ids = set(
            map(int, files.list_name_suffixes(self.spark, self.path, "segment="))
        )
        self._folders.clear(
            segment_ids - {segment.folder for segment in self._segments()}
        )

    def _segments(self) -> list[Segment]:
        """Return the active segments (those not superseded by compaction), oldest first."""
        committed = []
        for marker in files.list_name_suffixes(
            self.spark, self.path, READY_MARKER_PREFIX, within="segment=*"
        ):
            *numeric_fields, batch_id = marker.split("-", len(Segment._fields) - 1)
            committed.append(Segment(*map(int, numeric_fields), batch_id))
        active: list[Segment] = []
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.last)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return self._reduce(rows).select(
            [F.col(f.name).cast(f.dataType) for f in self.schema]
        )

    def _rows_of(self, segments: list[Segment]) -> DataFrame:
        df = self._folders.read([segment.folder for segment in segments]).drop(
            "segment"
        )
        if len(segments) < 2:
            return df
        if self._keys:
            # Keys are unique within a segment, so map-side aggregation would only waste memory.
            num_shards = math.ceil(
                sum(segment.rows for segment in segments) / ROWS_PER_SHARD.of(df)
            )
            num_partitions = max(num_shards, self.spark.sparkContext.defaultParallelism)
            df = df.repartition(num_partitions, *self._keys)
        return self._reduced(df)

    def _write(
        self, rows: DataFrame, first_seq: int, last_seq: int, batch_id: str
    ) -> Segment:
        validate_overwrite_target(self.spark, self.path, "segment=*")
        active_ids = {segment.folder for segment in self._segments()}
        segment_id = next(
            candidate for candidate in count() if candidate not in active_ids
        )
        path = f"{self.path}/segment={segment_id}"
        segment = Segment(
            first_seq, last_seq, replace_table(rows, path).count, segment_id, batch_id
        )
        files.touch(
            self.spark, f"{path}/{READY_MARKER_PREFIX}{'-'.join(map(str, segment))}"
        )
        return segment

    def _merge(self, segments: list[Segment]) -> None:
        if len(segments) > 1:
            latest = segments[-1]
            self._write(
                self._rows_of(segments),
                segments[0].first,
                latest.last,
                latest.last_delivery,
            )
            self._folders.clear([segment.folder for segment in segments])


class UpsertTable(BatchLog):
    """A table deduplicated by key, keeping the row with the highest `precedence` values.

    The result is therefore independent of batch order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str],
    ):
        def deduplicate(rows: DataFrame) -> DataFrame:
            value_cols = [
                name for name in self.schema.names if name not in (*keys, *precedence)
            ]
            latest_record = F.max(F.struct(*precedence, *value_cols)).alias("latest")
            return rows.groupBy(*keys).agg(latest_record).select(*keys, "latest.*")

        super().__init__(spark, path, schema, deduplicate, keys)

    def upsert(self, batch_id: str | int, rows: DataFrame) -> bool:
        """Update existing keys and insert new ones. Returns False for an already merged batch."""
        return self.add(batch_id, rows)
