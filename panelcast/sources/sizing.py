"""Partition sizing for memory-intensive steps, so that the task count scales with input size.

Spark sizes tasks by compressed bytes and shuffles into a fixed number of partitions. Per-task
memory for a high-cardinality aggregation or a sort therefore grows with the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from panelcast.limits import TASK_INPUT_BYTES
from panelcast.session import using_settings

# Shuffle files have a lower compression ratio than Parquet.
SHUFFLE_EXPANSION_FACTOR = 2
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
RANGE_SAMPLE_SIZE_KEY = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
# Sorts sample keys per partition. The sample shrinks as partitions are added, down to this minimum.
MIN_RANGE_SAMPLE_SIZE = 10


def use_small_partitions(
    df: DataFrame, scale_factor: int = 1
) -> AbstractContextManager[None]:
    """Temporarily use small input splits and size shuffles for `scale_factor` copies of `df`.

    Session size limits that are already smaller are preserved. A task reads at least one whole
    Parquet row group, so tables written inside the block also use small row groups.
    """
    spark = df.sparkSession
    max_bytes = TASK_INPUT_BYTES.of(df)
    sql_conf = spark._jsparkSession.sessionState().conf()
    advisory_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)
    )
    default_partitions = sql_conf.numShufflePartitions()
    num_partitions = max(default_partitions, scale_factor * sum(_split_counts(df)))
    sample_size = (
        int(spark.conf.get(RANGE_SAMPLE_SIZE_KEY))
        * default_partitions
        // num_partitions
    )
    settings = {
        "parquet.block.size": max_bytes,
        "spark.sql.files.maxPartitionBytes": min(
            sql_conf.filesMaxPartitionBytes(), max_bytes
        ),
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        ADVISORY_PARTITION_SIZE_KEY: min(
            advisory_bytes, SHUFFLE_EXPANSION_FACTOR * max_bytes
        ),
        RANGE_SAMPLE_SIZE_KEY: max(sample_size, MIN_RANGE_SAMPLE_SIZE),
    }
    return using_settings(spark, settings)


def _split_counts(df: DataFrame) -> Iterator[int]:
    """Yield the estimated split count for each leaf of the query plan whose size is known."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRDD":
            # A streaming micro-batch is already partitioned.
            yield leaf.rdd().getNumPartitions()
        elif (size_bytes := leaf.stats().sizeInBytes()) < default_size:
            yield math.ceil(size_bytes / TASK_INPUT_BYTES.of(df))
