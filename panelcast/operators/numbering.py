"""Assign consecutive row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.sources.scratch import materialize
from panelcast.sources.tables import WriteResult

# `monotonically_increasing_id` stores a row counter in this many low bits, below the partition id.
COUNTER_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, **measures: Column
) -> WriteResult:
    """Number all rows from 1 in ascending order, nulls first, in the bigint column `output_col`.

    Each range partition is numbered independently, and only the partition sizes are collected to
    compute offsets. The source partition id breaks ties, which spreads skewed values across
    several partitions. The partitioned data is materialized because Spark would choose different
    range boundaries on recomputation. `measures` are computed during that write.
    """
    partitioned_df = (
        df.withColumn(output_col, F.spark_partition_id())
        .repartitionByRange(*order_by, output_col)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    write_result = materialize(partitioned_df, **measures)
    partition_id = F.shiftright(output_col, COUNTER_BITS).cast("int")
    partition_sizes = dict(write_result.rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    # Pass the offsets as one JSON string, since building a literal per partition is slow at scale.
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
    local_index = F.col(output_col).bitwiseAND((1 << COUNTER_BITS) - 1)
    return replace(
        write_result,
        rows=write_result.rows.withColumn(output_col, offset + local_index),
    )
