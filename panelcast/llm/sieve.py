"""Bloom filter join: exclude unmatched rows from the shuffle using a blocked Bloom filter.

Corpus annotations quickly become too large to broadcast, but a filter of their keys still fits at
a few hundred times that row count. The filter is a table of bitmaps. Each key sets a few bits in
one bitmap, so a single broadcast join tests membership. See Putze et al. 2007, "Cache-, Hash- and
Space-Efficient Bloom Filters". No Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import unique_column_name
from panelcast.limits import BROADCAST_BYTES
from panelcast.operators.balance import OVERHEAD_PER_VALUE, join_sharded, key_digest
from panelcast.sources.scratch import materialize

# Spark's bitmaps have 2 ** 15 bits.
POSITION_BITS = 15
BITMAP_BITS = 1 << POSITION_BITS
BYTES_PER_BITMAP = BITMAP_BITS // 8 + 2 * OVERHEAD_PER_VALUE
NUM_HASHES = 3
# Target and minimum bits per key, giving false positive rates of 1 in 200 and 1 in 4.
AMPLE_BITS, LEAST_BITS = 16, 3


def choose_bitmap_count(key_count: int, max_bytes: int) -> int:
    """Return the bitmap count to use within `max_bytes`, or 0 if no effective filter fits."""
    count = min(
        math.ceil(key_count * AMPLE_BITS / BITMAP_BITS), max_bytes // BYTES_PER_BITMAP
    )
    return count if count * BITMAP_BITS >= key_count * LEAST_BITS else 0


def _is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(position, 3) + 1, 1)), 16, 10)
    return F.getbit(byte.cast("int"), position % 8).eqNullSafe(1)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], num_bitmaps: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the keys in `lookup`."""
    digest = key_digest(rows, keys)
    block = F.pmod(F.hash(digest), F.lit(num_bitmaps))
    positions = [
        F.shiftright(digest, probe * POSITION_BITS)
        .bitwiseAND(BITMAP_BITS - 1)
        .cast("int")
        for probe in range(NUM_HASHES)
    ]
    block_col = unique_column_name(rows, "_block")
    bitmap_col = unique_column_name(rows, "_bitmap")
    # Repartition first: with partial aggregation, every task would shuffle a full-size filter.
    bloom_filter = materialize(
        lookup.select(
            block.alias(block_col), F.explode(F.array(*positions)).alias("position")
        )
        .repartition(block_col)
        .groupBy(block_col)
        .agg(F.bitmap_construct_agg("position").alias(bitmap_col))
    ).rows
    joined = rows.join(F.broadcast(bloom_filter), block == F.col(block_col), "left")
    may_match = reduce(
        and_, [_is_set(F.col(bitmap_col), position) for position in positions]
    )
    return joined.filter(may_match).drop(block_col, bitmap_col), joined.filter(
        ~may_match
    ).drop(block_col, bitmap_col)


def join_sifted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `join_sharded` against a materialized table, shuffling only Bloom filter matches.

    Join types that preserve unmatched rows read them in an additional scan. If no effective filter
    fits within the broadcast limit, all rows are shuffled. The result is the same either way.
    """
    num_bitmaps = choose_bitmap_count(lookup.count(), BROADCAST_BYTES.of(rows))
    if not num_bitmaps:
        return join_sharded(rows, lookup, keys, how)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, keys, num_bitmaps)
    joined = join_sharded(candidates, lookup, keys, how)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined
