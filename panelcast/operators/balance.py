"""Partitioning and join utilities that balance task load when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import unique_column_name
from panelcast.limits import BROADCAST_BYTES, ROWS_PER_SHARD
from panelcast.sources.scratch import materialize

SHARD = "_shard"
SHARDS = "_shards"
KEY_HASH = "_key_hash"
SMALL_BYTES_PER_CORE = 16 << 20
# Overhead in bytes per broadcast value in an executor's hash table, excluding the payload.
OVERHEAD_PER_VALUE = 32

# Beyond this many shards, the shard size increases instead, which bounds the hot key table.
MAX_SHARDS = 1_000_000

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def core_count(rows: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return rows.sparkSession.sparkContext.defaultParallelism


def _is_small(rows: DataFrame) -> bool:
    """Return whether the input is so small that Spark's partition sizing would leave cores idle."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return input_bytes < core_count(rows) * SMALL_BYTES_PER_CORE


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores before an expensive stage.

    Other input is returned without a shuffle.
    """
    cores = core_count(rows)
    return (
        rows.repartition(cores)
        if _is_small(rows) and len(rows.inputFiles()) < cores
        else rows
    )


def cluster_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` before an expensive stage, using all cores even for small input."""
    return (
        rows.repartition(core_count(rows), *keys)
        if _is_small(rows)
        else rows.repartition(*keys)
    )


def key_digest(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in `rows` so both sides hash identically."""
    # Materialized structs have nullable fields, which Spark cannot cast to non-nullable ones.
    key_schema = rows.select(*keys).schema.toNullable()
    return F.xxhash64(
        *[F.col(key).cast(field.dataType) for key, field in zip(keys, key_schema)]
    )


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt keys with too many rows for one task, and replicate their lookup rows for each salt.

    Returns both sides and the new join keys. The salt depends only on a row's values and its
    input partition, so a retried task assigns every row to the same shard.
    `counts` holds the keys and their row `count`. Passing it avoids computing `rows` twice.
    """
    rows_per_shard = ROWS_PER_SHARD.of(rows)
    count = F.col("count")
    key_hash = key_digest(rows, keys)
    if counts is None:
        hash_counts = rows.groupBy(key_hash.alias(KEY_HASH)).count()
    else:
        hot_groups = counts.filter(count > rows_per_shard).groupBy(
            key_hash.alias(KEY_HASH)
        )
        hash_counts = hot_groups.agg(F.sum(count).alias("count"))
    hot_keys = materialize(
        hash_counts.filter(count > rows_per_shard), total=F.sum(count)
    )
    if not hot_keys.count:
        return rows, lookup, list(keys)

    shard_size = max(rows_per_shard, hot_keys.measures["total"] / MAX_SHARDS)
    salt_col, num_shards_col, hash_col = (
        unique_column_name(rows, name) for name in (SHARD, SHARDS, KEY_HASH)
    )
    shard_counts = hot_keys.rows.filter(count > shard_size).select(
        F.col(KEY_HASH).alias(hash_col),
        F.ceil(count / shard_size).cast("int").alias(num_shards_col),
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            F.broadcast(shard_counts), key_hash == F.col(hash_col), "left"
        )
        return joined.withColumn(salt_col, salt).drop(hash_col, num_shards_col)

    num_shards = F.coalesce(num_shards_col, F.lit(1))
    hashable_cols = [
        f"`{name}`" for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    return (
        add_salt(
            rows, F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_shards)
        ),
        add_salt(lookup, F.explode(F.sequence(F.lit(0), num_shards - 1))),
        [*keys, salt_col],
    )


def join_sharded(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join skewed rows to a large lookup table with unique keys using a salted sort-merge join.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. See `salt_hot_keys` for `counts`.
    """
    salted_rows, salted_lookup, join_keys = salt_hot_keys(rows, lookup, keys, counts)
    # Force a sort-merge join: compression can make a large table look small enough to broadcast.
    return salted_rows.join(salted_lookup.hint("merge"), join_keys, how).drop(
        *join_keys[len(keys) :]
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    if_large: Join = join_sharded,
) -> DataFrame:
    """Join skewed rows to a lookup table of unknown size with unique keys.

    The lookup table is materialized once to estimate its size. It is broadcast if it fits within
    the broadcast limit, and joined using `if_large` otherwise.
    """
    payload_bytes = F.octet_length(F.struct(*lookup.columns).cast("string"))
    materialized = materialize(
        lookup, size=F.sum(payload_bytes + OVERHEAD_PER_VALUE * len(lookup.columns))
    )
    if (materialized.measures["size"] or 0) <= BROADCAST_BYTES.of(rows):
        return rows.join(F.broadcast(materialized.rows), list(keys), how)
    return if_large(rows, materialized.rows, keys, how)
