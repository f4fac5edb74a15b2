"""Check that skew handling spreads hot keys across tasks without changing results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.limits import BROADCAST_BYTES
from panelcast.operators.balance import join_lookup, join_sharded, salt_hot_keys
from panelcast.operators.grouped import map_group_batches
from panelcast.operators.numbering import add_row_numbers
from panelcast.session import using_settings
from tests.builders import make_df, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 100)
    return spark.range(3000, numPartitions=6).select("id", key.alias("key"))


@pytest.fixture
def lookup(spark):
    return make_df(
        spark, "key int, text string", [(key, f"<{key}>") for key in range(0, 120, 2)]
    )


@pytest.mark.usefixtures("beyond_broadcast")
def test_salting_splits_hot_keys_into_shards(skewed, lookup):
    salted_df, _, join_keys = salt_hot_keys(skewed, lookup, ["key"])
    shard_sizes = [
        size
        for (size,) in collect_sorted(salted_df.groupBy(join_keys).count(), "count")
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 600


@pytest.mark.usefixtures("beyond_broadcast")
def test_salting_splits_thousands_of_hot_keys(spark):
    df = spark.range(250_000).withColumn("key", F.col("id") % 2500)
    salted_df, replicated_df, join_keys = salt_hot_keys(
        df, spark.range(2500).toDF("key"), ["key"]
    )
    assert (
        salted_df.select(join_keys).distinct().count()
        == replicated_df.count()
        == 4 * 2500
    )


@pytest.mark.usefixtures("beyond_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sharded_join_matches_plain_join(skewed, lookup, how):
    joined_df = join_sharded(skewed, lookup, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(skewed.join(lookup, "key", how))


@pytest.mark.parametrize("limit, is_hinted", [(1 << 20, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed, lookup, capsys, limit, is_hinted
):
    with using_settings(spark, {BROADCAST_BYTES.setting: limit}):
        joined_df = join_lookup(skewed, lookup, ["key"])
    joined_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_hinted
    assert collect_sorted(joined_df) == collect_sorted(skewed.join(lookup, "key"))


def test_rows_are_numbered_in_order_across_partitions(spark, skewed):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(skewed, ["key"], "n").rows
    keys = [key for (key,) in collect_sorted(skewed, "key")]
    assert collect_sorted(numbered_df, "n", "key") == list(enumerate(keys, 1))
    assert collect_sorted(numbered_df, "id", "key") == collect_sorted(skewed)
    assert (
        numbered_df.filter("key = 0").select(F.input_file_name()).distinct().count() > 1
    )


@pytest.mark.usefixtures("small_batches")
def test_batches_contain_whole_groups_and_have_bounded_size(spark):
    group_sizes = {None: 7, "": 7, "a": 7, "b": 1, "c": 30, "d": 2, "e": 2, "f": 14}
    df = make_df(
        spark,
        "key string",
        [(key,) for key, size in group_sizes.items() for _ in range(size)],
    )

    def measure_batch(batch, offsets):
        lengths = np.diff(offsets)
        extra_rows = np.full(len(lengths), len(batch) - lengths.max())
        return pa.record_batch(
            [batch["key"].take(offsets[:-1]), lengths, extra_rows], schema.names
        )

    schema = StructType.fromDDL("key string, size bigint, surplus bigint")
    actual = collect_sorted(
        map_group_batches(df.repartition(1), ["key"], measure_batch, schema)
    )
    assert [(key, size) for key, size, _ in actual] == list(group_sizes.items())
    assert max(extra_rows for _, _, extra_rows in actual) <= 7


@pytest.mark.usefixtures("beyond_broadcast")
@pytest.mark.parametrize("copies", [1, 100])
def test_preserves_columns_that_conflict_with_salt_column_names(spark, copies):
    df = make_df(
        spark,
        "key int, _shard int, _Shards int, _key_hash int",
        [(1, 2, 3, 4)] * copies,
    )
    joined_df = join_lookup(df, make_df(spark, "key int, found int", [(1, 5)]), ["key"])
    assert collect_sorted(joined_df) == [(1, 2, 3, 4, 5)] * copies


@pytest.mark.usefixtures("beyond_broadcast")
def test_supports_struct_hot_key_with_non_nullable_fields(spark):
    df = spark.range(100).select("id", F.struct(F.lit(1).alias("part")).alias("key"))
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert collect_sorted(joined_df, "id", "count") == [
        (row_id, 100) for row_id in range(100)
    ]


def test_sharded_join_does_not_broadcast_small_inputs(skewed, lookup, capsys):
    join_sharded(skewed, lookup, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out
