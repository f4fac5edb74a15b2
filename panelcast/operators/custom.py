"""Apply user-defined functions per row, per ordered series or per partition.

A group function takes a pandas DataFrame and returns a pandas DataFrame, a dict of columns, or
None for no rows. Its output is validated against the declared schema by column name. For
partitions that may not fit in task memory, `PartitionView` offers two alternative input formats.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from enum import Enum, auto
from functools import partial
from itertools import chain, pairwise
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.operators.balance import cluster_by, join_lookup
from panelcast.operators.grouped import map_group_batches, map_group_streams

GroupOutput = pd.DataFrame | Mapping[str, Sequence[Any]] | None
GroupLogic = Callable[..., GroupOutput]
RowFunction = Callable[[Column], Column]

DUPLICATE_COUNT_COLUMN = "copies"


class PartitionView(Enum):
    """How a partition is passed to `logic`. Rows are always sorted ascending by `reads`."""

    # A single pandas DataFrame of all rows, including duplicates.
    WHOLE = auto()
    # The same rows as an iterator of DataFrames, for partitions of any size. `logic` may yield.
    CHUNKS = auto()
    # A single DataFrame of distinct rows, with their counts in `copies`. Counting is distributed
    # across tasks, so this is the most efficient option for functions that support weights.
    FOLDED = auto()


class ChunkProcessor(Protocol):
    """Processes one group chunk by chunk, retaining only the state it needs."""

    def add(self, chunk: pd.DataFrame) -> GroupOutput:
        """Process the group's next chunk and return any output rows that are ready."""

    def finish(self) -> GroupOutput:
        """Return the remaining output rows."""


def transform_rows(rows: DataFrame, logic: RowFunction) -> DataFrame:
    """Replace each row with `logic(row)`, which maps a struct to a struct of the same type.

    A function built from column expressions, such as `withField`, compiles to a plain projection.
    Wrap anything else in `python_row_function`.
    """
    result = rows.select(logic(F.struct(*rows.columns)).alias("row"))
    actual = result.schema["row"].dataType.simpleString()
    expected = rows.schema.simpleString()
    if actual != expected:
        raise ValueError(f"the transformation returns {actual} instead of {expected}")
    return result.select("row.*")


def python_row_function(
    function: Callable[[dict], Mapping], schema: StructType
) -> RowFunction:
    """Wrap a dict-to-dict function as an Arrow UDF, preserving nulls, NaN and large integers."""

    def convert(batch: pa.Array) -> pa.Array:
        results = [function(row) for row in batch.to_pylist()]
        for names in set(map(frozenset, results)):
            _validate_column_names(names, schema.names)
        columns = {name: [row[name] for row in results] for name in schema.names}
        return _conform_to_schema(columns, pa.schema(batch.type)).to_struct_array()

    return F.arrow_udf(convert, schema)


def apply_ordered(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    logic: GroupLogic,
    schema: str,
    **kwargs: Any,
) -> DataFrame:
    """Call `logic(group, **kwargs)` on each complete group, sorted by `order_by`.

    The result has the `by` columns followed by `schema`. Each group must fit in task memory, as a
    monthly series does; for groups of source rows see `reduce_partitions` and `map_partitions`.
    """
    declared_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared_schema)
    by = list(by)

    def apply(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        results = _call_per_group(
            partial(logic, **kwargs), batch, offsets, arrow_schema
        )
        keys = batch.select(by).take(np.repeat(offsets[:-1], list(map(len, results))))
        columns = keys.columns + pa.concat_batches(results).columns
        return pa.record_batch(columns, by + declared_schema.names)

    output_schema = StructType(rows.select(by).schema.fields + declared_schema.fields)
    return map_group_batches(cluster_by(rows, by), by, apply, output_schema, order_by)


def register_group_function(
    spark: SparkSession, name: str, logic: GroupLogic, schema: str
) -> None:
    """Register `logic(group, *args)` as a SQL UDTF, for groups as in `apply_ordered`:

    SELECT * FROM name(TABLE(input) PARTITION BY (key) ORDER BY (time), argument, ...)
    """
    declared_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared_schema)

    class GroupFunction:
        def __init__(self) -> None:
            self.pieces: list[pa.RecordBatch] = []
            self.arguments: list[Any] = []

        def eval(self, batch: pa.RecordBatch, *args: pa.Array) -> None:
            self.pieces.append(batch)
            self.arguments = [arg[0].as_py() for arg in args]

        def terminate(self) -> Iterator[pa.RecordBatch]:
            if self.pieces:
                group = pa.concat_batches(self.pieces).to_pandas(use_threads=False)
                if result := _conform_to_schema(
                    logic(group, *self.arguments), arrow_schema
                ):
                    yield result

    spark.udtf.register(name, F.arrow_udtf(GroupFunction, returnType=declared_schema))


def register_chunk_function(
    spark: SparkSession,
    name: str,
    processor_factory: Callable[..., ChunkProcessor],
    schema: str,
) -> None:
    """Like `register_group_function`, for groups of any size: a task holds one chunk at a time.

    `processor_factory(*args)` creates a new processor for each group.
    """
    declared_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared_schema)

    class ChunkFunction:
        def __init__(self) -> None:
            self.logic: ChunkProcessor | None = None

        def eval(
            self, batch: pa.RecordBatch, *args: pa.Array
        ) -> Iterator[pa.RecordBatch]:
            if self.logic is None:
                self.logic = processor_factory(*[arg[0].as_py() for arg in args])
            yield from conform_batches(
                self.logic.add(batch.to_pandas(use_threads=False)), arrow_schema
            )

        def terminate(self) -> Iterator[pa.RecordBatch]:
            if self.logic is not None:
                yield from conform_batches(self.logic.finish(), arrow_schema)

    spark.udtf.register(name, F.arrow_udtf(ChunkFunction, returnType=declared_schema))


def reduce_partitions(
    rows: DataFrame,
    by: str,
    reads: Sequence[str],
    logic: GroupLogic,
    schema: str,
    view: PartitionView = PartitionView.WHOLE,
    **aggregates: Column,
) -> DataFrame:
    """Reduce each partition to at most one row. Null keys form their own partition.

    `logic` receives the `by` and `reads` columns. Native Spark aggregations can be added to the
    result through `aggregates`.
    """
    declared_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch, row_count = next(batches), 0
        for result in _call_on_view(
            logic, chain([first_batch], batches), view, arrow_schema
        ):
            if (row_count := row_count + len(result)) > 1:
                raise ValueError("the logic must return at most one row per partition")
            yield result.add_column(0, by, first_batch[by].take([0]))

    output_schema = StructType(rows.select(by).schema.fields + declared_schema.fields)
    input_df = (
        _count_duplicates(rows, by, reads)
        if view is PartitionView.FOLDED
        else rows.select(by, *reads)
    )
    reduced_df = map_group_streams(
        cluster_by(input_df, [by]), [by], apply, output_schema, reads
    )
    if not aggregates:
        return reduced_df
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    agg_df = rows.groupBy(F.col(by).alias("_partition")).agg(*agg_exprs)
    return reduced_df.join(agg_df, F.col(by).eqNullSafe(F.col("_partition"))).drop(
        "_partition"
    )


def map_partitions(
    rows: DataFrame,
    by: str,
    reads: Sequence[str],
    logic: GroupLogic,
    schema: str,
    view: PartitionView = PartitionView.WHOLE,
) -> DataFrame:
    """Add the columns in `schema` to every row, computed from its whole partition.

    `logic` receives a partition as in `reduce_partitions` and returns one row per input row, in
    the same order. A task buffers only the input rows still awaiting output. With
    `PartitionView.FOLDED`, each distinct row's result is joined back to all of its duplicates.
    """
    declared_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared_schema)
    input_df = (
        _count_duplicates(rows, by, reads) if view is PartitionView.FOLDED else rows
    )
    input_cols = input_df.columns if view is PartitionView.FOLDED else [by, *reads]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_count_error = ValueError(
            "the logic must return one row for each row that it sees"
        )
        pending: deque[pa.RecordBatch] = deque()

        def buffer_and_project(batch: pa.RecordBatch) -> pa.RecordBatch:
            pending.append(batch)
            return batch.select(input_cols)

        for result in _call_on_view(
            logic, map(buffer_and_project, batches), view, arrow_schema
        ):
            while len(result):
                if not pending:
                    raise row_count_error
                batch = pending.popleft()
                row_count = min(len(batch), len(result))
                columns = batch[:row_count].columns + result[:row_count].columns
                yield pa.record_batch(columns, batch.column_names + result.column_names)
                if row_count < len(batch):
                    pending.appendleft(batch[row_count:])
                result = result[row_count:]
        if pending or next(batches, None) is not None:
            raise row_count_error

    output_schema = StructType(input_df.schema.fields + declared_schema.fields)
    mapped_df = map_group_streams(
        cluster_by(input_df, [by]), [by], apply, output_schema, reads
    )
    if view is not PartitionView.FOLDED:
        return mapped_df
    join_key = F.struct(by, *reads).alias("_value")
    lookup_df = mapped_df.select(join_key, *declared_schema.names)
    return join_lookup(rows.select("*", join_key), lookup_df, ["_value"]).drop("_value")


def iter_pandas_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Lazily convert each record batch to a pandas DataFrame."""
    return (batch.to_pandas(use_threads=False) for batch in batches)


def conform_batches(
    output: GroupOutput | Iterator[GroupOutput], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert returned or yielded output to non-empty batches validated against `schema`."""
    chunks = output if isinstance(output, Iterator) else [output]
    return filter(len, (_conform_to_schema(chunk, schema) for chunk in chunks))


def _call_on_view(
    logic: GroupLogic,
    batches: Iterable[pa.RecordBatch],
    view: PartitionView,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    if view is PartitionView.CHUNKS:
        return conform_batches(logic(iter_pandas_frames(batches)), schema)
    return conform_batches(
        logic(pa.Table.from_batches(batches).to_pandas(use_threads=False)), schema
    )


def _call_per_group(
    logic: GroupLogic, batch: pa.RecordBatch, offsets: np.ndarray, schema: pa.Schema
) -> list[pa.RecordBatch]:
    # Convert groups separately so a null in one does not upcast the others' integers to floats.
    groups = (
        batch[start:end].to_pandas(use_threads=False)
        for start, end in pairwise(offsets)
    )
    return [_conform_to_schema(logic(group), schema) for group in groups]


def _count_duplicates(rows: DataFrame, by: str, reads: Sequence[str]) -> DataFrame:
    return rows.groupBy(by, *reads).agg(F.count("*").alias(DUPLICATE_COUNT_COLUMN))


def _row_count(output: GroupOutput) -> int:
    return (
        0 if output is None else max((len(output[name]) for name in output), default=0)
    )


def _validate_column_names(actual: frozenset[str], expected: Sequence[str]) -> None:
    if actual != set(expected):
        raise ValueError(
            f"the logic returned the columns {sorted(actual)} instead of {expected}"
        )


def _conform_to_schema(output: GroupOutput, schema: pa.Schema) -> pa.RecordBatch:
    """Convert the output to `schema`, raising ValueError on a column mismatch or unsafe cast."""
    if not _row_count(output):
        return pa.RecordBatch.from_pylist([], schema)
    _validate_column_names(frozenset(output), schema.names)
    columns = []
    for field in schema:
        values = output[field.name]
        try:
            columns.append(pa.array(values, field.type))
            if pa.types.is_integer(field.type):
                # Arrow silently truncates Python floats on conversion, but raises on a cast.
                pa.array(values).cast(field.type)
        except (pa.ArrowException, OverflowError) as error:
            raise ValueError(
                f"column {field.name} does not fit {field.type}: {error}"
            ) from None
    return pa.record_batch(columns, schema=schema)
