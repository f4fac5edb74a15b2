"""Tests for table overwrites, merges and scratch storage, including interrupted runs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelcast.sources import files
from panelcast.sources.merging import BatchLog, UpsertTable, MergeTable
from panelcast.sources.scratch import create_scratch_dir, scratch_scope, get_shared_dir
from panelcast.sources.tables import PartitionedTable, replace_table
from tests.builders import make_df, collect_sorted

SCHEMA = "name string, amount bigint"


def add_up(stored, changes):
    return stored.union(changes).groupBy("name").agg(F.sum("amount").alias("amount"))


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    names = ["v2", "V2", "", " ", "a/b=c*", "007", "é" * 400]
    table = PartitionedTable(spark, str(tmp_path / "with [odd] name"), SCHEMA, "name")
    assert table.read().collect() == []
    table.clear(["v2"])
    table.append(make_df(spark, SCHEMA, [(name, 1) for name in names]))
    for _ in range(2):
        assert (
            table.replace(make_df(spark, SCHEMA, [("v2", 2), ("v2", 2)]), ["v2", ""])
            == 2
        )
    unchanged_rows = [(name, 1) for name in names if name not in ("v2", "")]
    assert collect_sorted(table.read()) == sorted(
        [*unchanged_rows, ("v2", 2), ("v2", 2)]
    )
    for row in unchanged_rows:
        assert collect_sorted(table.read([row[0], "absent"])) == [row]


def test_row_outside_target_partitions_fails_write_and_leaves_table_unchanged(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "amount")
    table.append(make_df(spark, SCHEMA, [("old", 1), ("old", 2)]))
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="not among those being replaced"
    ):
        table.replace(
            make_df(spark, SCHEMA, [("new", 1), ("new", 2)]).repartition(2), [1]
        )
    assert collect_sorted(table.read()) == [("old", 1), ("old", 2)]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    df = make_df(spark, SCHEMA, [("a", 1)])
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            replace_table(df, str(path))
        with pytest.raises(FileExistsError):
            PartitionedTable(spark, str(path), SCHEMA, "name").replace(df, ["a"])
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("stop_before", ["_READY", "_merged"])
@pytest.mark.parametrize("offered_next", [[2, 3], [3, 2]])
def test_interrupted_merge_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, stop_before, offered_next
):
    batches = {1: [("a", 1), ("b", 1)], 2: [("a", 10), ("c", 10)], 3: [("a", 100)]}
    original_touch = files.touch

    def merge_batch(batch_id):
        table = MergeTable(spark, str(tmp_path), SCHEMA, "name")
        table.merge(batch_id, make_df(spark, SCHEMA, batches[batch_id]), add_up)
        return table

    def touch_or_fail(spark, path):
        if stop_before in path.removeprefix(str(tmp_path)):
            raise InterruptedError
        original_touch(spark, path)

    merge_batch(1)
    unchanged_files = sorted(tmp_path.glob("name_folder=b-*/part-*"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", touch_or_fail)
        merge_batch(2)
    for batch_id in [*offered_next, 1, 2, 3]:
        table = merge_batch(batch_id)
    assert collect_sorted(table.read()) == [("a", 111), ("b", 1), ("c", 10)]
    assert (
        unchanged_files
        and sorted(tmp_path.glob("name_folder=b-*/part-*")) == unchanged_files
    )


def make_totals_log(spark, path):
    def sum_by_name(df):
        return df.groupBy("name").agg(F.sum("amount").alias("amount"))

    return BatchLog(spark, str(path), SCHEMA, sum_by_name)


def test_small_batch_does_not_rewrite_larger_segments(spark, tmp_path):
    table = make_totals_log(spark, tmp_path)
    table.add("bulk", make_df(spark, SCHEMA, [(str(i), 1) for i in range(500)]))
    bulk_mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.glob("*/part-*")}
    for i in range(9):
        table.add(f"late-{i}", make_df(spark, SCHEMA, [(str(i), 10)]))
        assert spark.read.parquet(str(tmp_path)).count() == 501 + i
    assert bulk_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in bulk_mtimes.items()
    )
    assert len(list(tmp_path.glob("*/_READY*"))) == 3
    expected = sorted((str(i), 11 if i < 9 else 1) for i in range(500))
    assert collect_sorted(table.read()) == expected
    table.compact()
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path)), "name", "amount") == expected
    )


@pytest.mark.parametrize("stop_at", ["_READY-1-1", "_READY-0-1", "clear"])
@pytest.mark.parametrize("offered_next", [[2, 3], [3, 2]])
def test_interrupted_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, stop_at, offered_next
):
    batches = {1: [("a", 1), ("b", 1)], 2: [("a", 10), ("c", 10)], 3: [("a", 100)]}
    original_touch = files.touch

    def add_batch(batch_id):
        make_totals_log(spark, tmp_path).add(
            batch_id, make_df(spark, SCHEMA, batches[batch_id])
        )

    def fail(*_):
        raise InterruptedError

    def touch_or_fail(spark, path):
        (fail if stop_at in path.removeprefix(str(tmp_path)) else original_touch)(
            spark, path
        )

    add_batch(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", touch_or_fail)
        patch.setattr(PartitionedTable, "clear", fail)
        add_batch(2)
    for batch_id in [*offered_next, 1, 2, 3]:
        add_batch(batch_id)
    assert collect_sorted(make_totals_log(spark, tmp_path).read()) == [
        ("a", 111),
        ("b", 1),
        ("c", 10),
    ]


@pytest.mark.parametrize("name", ["sliced", "default.`other_sliced`"])
def test_catalog_table_is_created_and_writes_are_visible_to_sql(spark, name):
    table = PartitionedTable(spark, f"table:{name}", SCHEMA, "name")
    table.clear(["v2"])
    assert table.read().collect() == [] and not spark.catalog.tableExists(name)
    writes = [
        ([("v2", 1), ("V2", 1), ("", 1)], ["v2", "V2", ""]),
        ([("v2", 2)], ["v2"]),
        ([], [""]),
    ]
    expected = {}
    for rows, partitions in writes:
        table.replace(make_df(spark, SCHEMA, rows), partitions)
        expected = {
            key: value for key, value in expected.items() if key not in partitions
        } | dict(rows)
        assert collect_sorted(spark.sql(f"SELECT name, amount FROM {name}")) == sorted(
            expected.items()
        )


def test_catalog_table_with_different_layout_is_not_overwritten(spark):
    df = make_df(spark, SCHEMA, [("a", 1)])
    df.write.saveAsTable("flat")
    with pytest.raises(FileExistsError, match="flat exists"):
        PartitionedTable(spark, "table:flat", SCHEMA, "amount").replace(
            df.limit(0), [1]
        )
    assert collect_sorted(spark.table("flat")) == [("a", 1)]


def test_upsert_never_overwrites_newer_row_with_older_row(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"], ["amount"])
    assert table.upsert("new", make_df(spark, SCHEMA, [("a", 5), (None, 5)]))
    assert table.upsert("old", make_df(spark, SCHEMA, [("a", 1), (None, 6), ("b", 1)]))
    assert not table.upsert("old", make_df(spark, SCHEMA, [("a", 9)]))
    assert collect_sorted(table.read()) == [(None, 6), ("a", 5), ("b", 1)]


def test_scratch_uses_shared_dir_and_scope_cleans_up_only_its_own_dirs(spark):
    unscoped_dir = Path(create_scratch_dir(spark))
    with scratch_scope(spark):
        scoped_dir = Path(create_scratch_dir(spark))
        assert scoped_dir.exists()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(create_scratch_dir(spark)).parent == unscoped_dir.parent
    assert unscoped_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
