"""Apply Python functions to groups with Arrow, either batching small groups or streaming each one."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

GroupBatchFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]
GroupStreamFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

OUTPUT_BATCH_BYTES = 1 << 20
RESULTS_PER_BATCH = 1000


def map_group_batches(
    df: DataFrame,
    by: Sequence[str],
    func: GroupBatchFunction,
    schema: StructType,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call `func(batch, bounds)` on batches of consecutive, complete groups.

    `df` must already be partitioned by `by`. Group i of a batch spans rows `bounds[i]` to
    `bounds[i + 1]`. A batch is never larger than one group plus one input Arrow batch.
    """
    by = list(by)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, by):
            yield func(batch, _find_group_bounds(batch.select(by)))

    return df.sortWithinPartitions(*by, *order_by).mapInArrow(process_partition, schema)


def map_group_streams(
    df: DataFrame,
    by: Sequence[str],
    func: GroupStreamFunction,
    schema: StructType,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Call `func(chunks)` on each group and emit the batches it yields.

    `df` must already be partitioned by `by`. Chunks are read lazily and are no larger than an
    Arrow batch, so groups can be arbitrarily large.
    """
    by = list(by)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for _, group in groupby(_split_batches_by_group(batches, by), itemgetter(0)):
            for result in filter(len, func(map(itemgetter(1), group))):
                buffer.append(result)
                buffer_bytes += result.nbytes
                if (
                    buffer_bytes >= OUTPUT_BATCH_BYTES
                    or len(buffer) >= RESULTS_PER_BATCH
                ):
                    yield pa.concat_batches(buffer)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.sortWithinPartitions(*by, *order_by).mapInArrow(process_partition, schema)


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch], by: list[str]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches at group boundaries and yield (group ID, chunk) pairs."""
    group_id, last_key = 0, None
    for batch in filter(len, batches):
        keys = batch.select(by)
        if last_key is not None:
            group_id += (
                len(_find_group_bounds(pa.concat_batches([last_key, keys[:1]]))) - 2
            )
        spans = list(pairwise(_find_group_bounds(keys)))
        yield from enumerate((batch[start:end] for start, end in spans), group_id)
        group_id = group_id + len(spans) - 1
        last_key = keys[-1:]


def _find_group_bounds(keys: pa.RecordBatch) -> np.ndarray:
    run_ends = [
        pc.run_end_encode(column).run_ends.to_numpy() for column in keys.columns
    ]
    return np.unique(np.concatenate([[0], *run_ends]))


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], by: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group is split. The last group seen is always buffered."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        previous_row = buffer[-1][-1:] if buffer else batch[:1]
        last_start = _find_group_bounds(
            pa.concat_batches([previous_row, batch]).select(by)
        )[-2]
        if last_start:
            yield pa.concat_batches([*buffer, batch[: last_start - 1]])
            buffer, batch = [], batch[last_start - 1 :]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
