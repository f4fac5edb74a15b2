"""Tests for user-defined functions (UDFs) applied per row, series and partition."""

import math
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelcast.operators import custom
from panelcast.operators.custom import PartitionView
from panelcast.queries import custom_logic
from panelcast.session import using_settings
from panelcast.sources.datasets import read_table
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("small_batches")


@pytest.fixture
def readings(spark):
    group_sizes = {"a": 20, "b": 1, None: 9}
    rows = [
        (key, t, t % 3)
        for key, size in group_sizes.items()
        for t in reversed(range(size))
    ]
    return make_df(spark, "key string, t int, value int", rows).repartition(3)


def test_python_row_udf_preserves_nulls_nan_and_large_integers(spark):
    df = make_df(spark, "id bigint, x double", [(2**62 + 1, math.nan), (None, None)])
    row_udf = custom.python_row_function(
        lambda row: row | {"id": row["id"] and -row["id"]}, df.schema
    )
    null_row, (large_id, nan_value) = collect_sorted(custom.transform_rows(df, row_udf))
    assert (
        null_row == (None, None) and large_id == -(2**62) - 1 and math.isnan(nan_value)
    )


def test_row_transform_must_preserve_schema(readings):
    with pytest.raises(ValueError, match="instead of"):
        custom.transform_rows(readings, lambda row: row.withField("t", F.lit("text")))
    row_udf = custom.python_row_function(
        lambda row: row | {"extra": 1}, readings.schema
    )
    with pytest.raises(PythonException, match="instead of"):
        custom.transform_rows(readings, row_udf).collect()


def test_ordered_udf_receives_full_sorted_group_and_kwargs(readings):
    def collect_times(group, skip):
        return (
            None
            if len(group) == skip
            else pd.DataFrame({"seen": [group["t"].tolist()]})
        )

    result_df = custom.apply_ordered(
        readings, ["key"], ["t"], collect_times, "seen array<int>", skip=1
    )
    assert collect_sorted(result_df) == [(None, list(range(9))), ("a", list(range(20)))]


def test_nulls_in_one_group_do_not_cause_precision_loss_in_another(spark):
    def get_first_as_string(group):
        return {"text": [str(group["n"][0])]}

    rows = [(key, None if key % 2 else 2**62 + 1) for key in range(60)]
    numbers_df = make_df(spark, "key int, n bigint", rows)
    result_df = custom.apply_ordered(
        numbers_df, ["key"], [], get_first_as_string, "text string"
    )
    assert set(collect_sorted(result_df, "text")) == {("nan",), (str(2**62 + 1),)}


@pytest.mark.parametrize(
    "output",
    [{"m": [1]}, {"n": [1], "m": [1]}, {"n": ["1"]}, {"n": [1.5]}, {"n": [2**40]}],
)
def test_output_schema_mismatch_raises(readings, output):
    with pytest.raises(PythonException, match="instead of|does not fit"):
        custom.apply_ordered(
            readings, ["key"], ["t"], lambda group: output, "n int"
        ).collect()


def test_whole_partition_udf_receives_all_duplicate_rows(readings):
    def summarize(partition):
        values = partition["value"]
        return {
            "size": [len(values)],
            "kinds": [values.nunique()],
            "median": [values.median()],
        }

    zeros_df = readings.where("key = 'a'").withColumn("value", F.lit(0))
    schema = "size int, kinds int, median double"
    result_df = custom.reduce_partitions(
        readings.union(zeros_df), "key", ["value"], summarize, schema
    )
    assert collect_sorted(result_df) == [
        (None, 9, 3, 1),
        ("a", 40, 3, 0),
        ("b", 1, 1, 0),
    ]


def test_chunked_udf_emits_output_before_consuming_all_input(readings):
    def number_rows(chunks):
        offset = 0
        for chunk in chunks:
            assert len(chunk) <= 7
            yield {"place": range(offset, offset := offset + len(chunk))}

    def take_first_row(chunks):
        return next(chunks)[["t"]].head(1)

    numbered_df = custom.map_partitions(
        readings, "key", ["t"], number_rows, "place int", PartitionView.CHUNKS
    )
    assert collect_sorted(numbered_df) == [
        (*row, row[1]) for row in collect_sorted(readings)
    ]
    first_rows_df = custom.reduce_partitions(
        readings, "key", ["t"], take_first_row, "t int", PartitionView.CHUNKS
    )
    assert collect_sorted(first_rows_df) == [(None, 0), ("a", 0), ("b", 0)]


def test_multi_batch_partition_is_never_fully_loaded_into_memory(spark):
    def measure_peak_memory(chunks):
        baseline_bytes = pa.total_allocated_bytes()
        row_count = 0
        peak_bytes = 0
        tracemalloc.start()
        for chunk in chunks:
            row_count += len(chunk)
            peak_bytes = max(
                peak_bytes,
                pa.total_allocated_bytes()
                - baseline_bytes
                + tracemalloc.get_traced_memory()[0],
            )
        tracemalloc.stop()
        return {"size": [row_count], "held": [peak_bytes]}

    df = spark.range(3_000_000).withColumn("key", F.lit(1))
    with using_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000}
    ):
        result_df = custom.reduce_partitions(
            df,
            "key",
            ["id"],
            measure_peak_memory,
            "size int, held int",
            PartitionView.CHUNKS,
        )
        ((_, total_rows, peak_bytes),) = collect_sorted(result_df)
    assert total_rows == 3_000_000 and peak_bytes < total_rows


def test_deduplicated_and_whole_partition_results_match(spark, untidy_dir):
    def summarize(clinic_pdf):
        readings = clinic_pdf["pl_glc_conc"][clinic_pdf["pl_glc_conc"] > 0]
        stats = [
            len(clinic_pdf),
            clinic_pdf["patient_id"].nunique(),
            len(readings),
            readings.median(),
        ]
        stats.append((readings - readings.median()).abs().median())
        return pd.DataFrame([stats], columns=output_columns).head(len(readings))

    def rank_glucose(clinic_pdf):
        readings = clinic_pdf["pl_glc_conc"].where(clinic_pdf["pl_glc_conc"] > 0)
        return {"glucose_share": readings.rank(method="max", pct=True)}

    df = read_table(spark, untidy_dir, "patient_features")
    df = df.select("patient_id", "clinic", "pl_glc_conc")
    input_columns = ["pl_glc_conc", "patient_id"]
    dedup_result_df = custom_logic.partition_reduce(spark, untidy_dir)
    output_columns = dedup_result_df.columns[1:]
    schema = dedup_result_df.drop("clinic").schema.toDDL()
    whole_result_df = custom.reduce_partitions(
        df, "clinic", input_columns, summarize, schema
    )
    assert_same_rows(whole_result_df.toArrow(), dedup_result_df.toArrow())
    whole_result_df = custom.map_partitions(
        df, "clinic", input_columns, rank_glucose, "glucose_share double"
    )
    assert_same_rows(
        whole_result_df.toArrow(),
        custom_logic.partition_map(spark, untidy_dir).toArrow(),
    )


def test_group_udtf_takes_input_partitioning_order_and_arguments_from_sql(
    spark, readings
):
    def take_leading_rows(group, count):
        return group[["t", "key"]].head(count if len(group) > 1 else 0)

    custom.register_group_function(
        spark, "leading_rows", take_leading_rows, "key string, t int"
    )
    query = "SELECT * FROM leading_rows(TABLE({rows}) PARTITION BY (key) ORDER BY (t DESC), 2)"
    result_df = spark.sql(query, rows=readings)
    assert collect_sorted(result_df) == [(None, 7), (None, 8), ("a", 18), ("a", 19)]


def test_chunked_udtf_processes_each_group_incrementally(spark, readings):
    class RowIndexer:
        def __init__(self, start):
            self.next = start

        def add(self, chunk):
            assert len(chunk) <= 7
            start, self.next, self.key = (
                self.next,
                self.next + len(chunk),
                chunk["key"][:1],
            )
            return chunk[["key", "t"]].assign(place=range(start, self.next))

        def finish(self):
            return {"key": self.key, "t": [None], "place": [self.next]}

    custom.register_chunk_function(
        spark, "numbered", RowIndexer, "key string, t int, place int"
    )
    query = "SELECT * FROM numbered(TABLE({rows}) PARTITION BY (key) ORDER BY (t), 100)"
    result_df = spark.sql(query, rows=readings)
    expected = [(key, t, 100 + t) for key, t, _ in collect_sorted(readings)]
    assert collect_sorted(result_df.where("t IS NOT NULL")) == expected
    assert collect_sorted(result_df.where("t IS NULL"), "key", "place") == [
        (None, 109),
        ("a", 120),
        ("b", 101),
    ]
    assert spark.sql(query, rows=readings.where("t < 0")).collect() == []


def test_reduce_udf_receives_deduplicated_rows_and_may_return_none(readings):
    def summarize(partition):
        if len(partition) > 1:
            return {
                "seen": [len(partition)],
                "size": [partition[custom.DUPLICATE_COUNT_COLUMN].sum()],
            }

    result_df = custom.reduce_partitions(
        readings,
        "key",
        ["value"],
        summarize,
        "seen int, size int",
        PartitionView.FOLDED,
        last_t=F.max("t"),
    )
    assert collect_sorted(result_df) == [(None, 3, 9, 8), ("a", 3, 20, 19)]


@pytest.mark.parametrize("view", [PartitionView.WHOLE, PartitionView.FOLDED])
def test_map_udf_produces_output_for_every_duplicate_row(readings, view):
    def compute_gap_to_max(partition):
        return {"gap": partition["value"].max() - partition["value"]}

    result_df = custom.map_partitions(
        readings, "key", ["value"], compute_gap_to_max, "gap int", view
    )
    assert collect_sorted(result_df) == [
        (key, t, value, 0 if key == "b" else 2 - value)
        for key, t, value in collect_sorted(readings)
    ]


@pytest.mark.parametrize("operator", [custom.reduce_partitions, custom.map_partitions])
def test_output_row_count_mismatch_raises(readings, operator):
    with pytest.raises(PythonException, match="must return"):
        operator(
            readings, "key", ["value"], lambda partition: {"n": [1, 2]}, "n int"
        ).collect()
