"""Distributed training for groups that are too large for a single task.

Rows are repartitioned evenly, binned once, and stored as compact blocks. Each pass is then a single
aggregation: tasks compute partial histograms from their blocks, which are reduced by node to select
each node's split. All hyperparameter candidates share the same blocks and passes.

The bins, tree schedule and sums match `task_training` exactly, so both produce identical models.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.limits import COLLECT_BYTES
from panelcast.operators.balance import core_count, join_lookup
from panelcast.operators.models.binning import (
    bin_rows,
    build_fitted_batch,
    build_fitted_schema,
    compute_distributed_quantiles,
)
from panelcast.operators.models.blocks import BINS_WITH_MISSING, RowBlock, TreeLookup
from panelcast.operators.models.boosting import TreeSet, boost
from panelcast.operators.models.histograms import NUM_BINS, SPLIT_DTYPE, best_splits
from panelcast.operators.models.settings import Hyperparameters
from panelcast.operators.numbering import add_row_numbers
from panelcast.session import using_settings
from panelcast.sources.scratch import materialize, create_scratch_dir, scratch_scope
from panelcast.sources.tables import read_written_table, replace_table

log = logging.getLogger(__name__)

# Groups are trained in batches (waves) of at most this many tree nodes, which bounds the data
# that this module collects to the driver or sends to tasks.
NODES_PER_WAVE = 2_000_000
BATCHES_PER_BLOCK = 5
# A task loads one block at a time, so it can process more rows than one that loads whole groups.
ROWS_PER_TASK = 4_000_000
AGGREGATE_BYTES_PER_TASK = 16 << 20
# Checkpoint margins after this many trees. They are only recomputed if cached blocks are lost.
TREES_PER_CHECKPOINT = 15
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Blocks are written by evenly loaded tasks, so read their files without splitting or coalescing.
TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16g",
    "spark.sql.files.openCostInBytes": "16g",
}

BLOCK_SCHEMA = "row_block binary"

Batches = Iterable[pa.RecordBatch]
SlotSums = Iterable[tuple[int, np.ndarray]]
AggregateFunction = Callable[[Iterable[RowBlock]], SlotSums]
FinalizeFunction = Callable[[np.ndarray], np.ndarray]


def fit_distributed(
    rows: DataFrame,
    groups_df: DataFrame,
    candidates: Sequence[Hyperparameters],
    row_count: int,
) -> list[DataFrame]:
    """Return one DataFrame per candidate, with a fitted model row for each group in `groups_df`.

    `rows` provides (features, label, held_out). `row_count` is the number of rows in these groups.
    """
    spark = rows.sparkSession
    by = groups_df.columns
    num_cores = core_count(rows)
    # Each pass waits for its slowest task, so give every core the same number of tasks.
    num_tasks = num_cores * math.ceil(row_count / (num_cores * ROWS_PER_TASK))
    schema = build_fitted_schema(
        rows.withColumn("setting_no", F.lit(0)), [*by, "setting_no"]
    )
    output_path = f"{create_scratch_dir(spark)}/fitted"
    nodes_per_group = sum(
        params.n_trees * 2 ** (params.max_depth + 1) for params in candidates
    )
    wave_size = max(NODES_PER_WAVE // nodes_per_group, 1)
    with scratch_scope(spark):
        numbered_groups = add_row_numbers(groups_df, by, "group_no")
        samples_df = join_lookup(rows, numbered_groups.rows, by)
        profiles_df = materialize(_profile_groups(samples_df, by)).rows
        samples_df = (
            samples_df.withColumn("salt", F.hash("features", F.spark_partition_id()))
            .repartitionByRange(num_tasks, "group_no", "salt")
            .sortWithinPartitions("group_no")
            .drop(*by, "salt")
        )
        if numbered_groups.count > wave_size:
            # Materialize sorted by group so that each wave reads only its own part of the files.
            samples_df = materialize(samples_df).rows
        wave_starts = range(1, numbered_groups.count + 1, wave_size)
        collect_limit = COLLECT_BYTES.of(rows) // (
            len(wave_starts) * _count_max_passes(candidates)
        )
        for first_group in wave_starts:
            in_wave = F.col("group_no").between(
                first_group, first_group + wave_size - 1
            )
            wave_dfs = samples_df.filter(in_wave), profiles_df.filter(in_wave)
            fitted = _fit_group_batch(*wave_dfs, by, candidates, collect_limit)
            spark.createDataFrame(pa.table(fitted), schema).write.mode(
                "append"
            ).parquet(output_path)
    fitted = read_written_table(spark, output_path, schema)
    return [
        fitted.filter(F.col("setting_no") == index) for index in range(len(candidates))
    ]


def _count_max_passes(candidates: Sequence[Hyperparameters]) -> int:
    """Return the maximum pass count: each round takes one per tree level, plus one for losses."""
    max_rounds = max(params.n_trees for params in candidates)
    return max_rounds * (max(params.max_depth for params in candidates) + 1)


def _profile_groups(samples_df: DataFrame, by: list[str]) -> DataFrame:
    """Compute each group's training and held-out row counts and its training feature quantiles."""
    is_training = ~F.col("held_out")
    quantile_map = F.map_from_entries(
        F.collect_list(F.struct("feature", "quantiles"))
    ).alias("found")
    quantiles_df = (
        compute_distributed_quantiles(samples_df.filter(is_training), "group_no")
        .groupBy("group_no")
        .agg(quantile_map)
    )
    quantiles = [
        F.coalesce(
            F.try_element_at("found", F.lit(feature)),
            F.array_repeat(F.lit(0.0), NUM_BINS),
        )
        for feature in range(len(samples_df.schema["features"].dataType))
    ]
    return (
        samples_df.groupBy("group_no", *by)
        .agg(F.array(F.count_if(is_training), F.count_if(~is_training)).alias("sizes"))
        .join(quantiles_df, "group_no", "left")
        .select("group_no", *by, "sizes", F.array(quantiles).alias("quantiles"))
    )


def _fit_group_batch(
    samples_df: DataFrame,
    profiles_df: DataFrame,
    by: list[str],
    candidates: Sequence[Hyperparameters],
    collect_limit: int,
) -> pa.RecordBatch:
    """Train one model per (group, candidate) pair in a shared boosting loop."""
    (profiles,) = (
        profiles_df.toArrow().sort_by("group_no").combine_chunks().to_batches()
    )
    sizes, quantiles = (
        np.array(profiles[name].to_pylist()) for name in ("sizes", "quantiles")
    )
    first_group = profiles["group_no"][0].as_py()
    num_candidates = len(candidates)

    def to_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows in map(pa.concat_batches, batched(batches, BATCHES_PER_BLOCK)):
            groups = rows["group_no"].to_numpy() - first_group
            for group in np.unique(groups):
                binned = bin_rows(rows.filter(groups == group), group, quantiles[group])
                model_ids = group * num_candidates + np.arange(num_candidates)
                for held_out in np.unique(binned["held_out"]):
                    block = RowBlock.of(
                        binned[binned["held_out"] == held_out], model_ids
                    )
                    yield pa.record_batch({"row_block": [block.to_bytes()]})

    group_ids, candidate_ids = np.divmod(
        np.arange(len(profiles) * num_candidates, dtype=np.int32), num_candidates
    )
    blocks = samples_df.mapInArrow(to_blocks, BLOCK_SCHEMA)
    with (
        scratch_scope(samples_df.sparkSession),
        closing(DistributedRows(blocks, quantiles.shape[1], collect_limit)) as rows,
    ):
        result = boost(
            rows, sizes[group_ids], [candidates[index] for index in candidate_ids]
        )
    keys = (
        profiles.select(by)
        .take(group_ids)
        .append_column("setting_no", pa.array(candidate_ids))
    )
    return build_fitted_batch(keys, sizes[group_ids], quantiles[group_ids], result)


class DistributedRows:
    """Distributed implementation of `boosting.TrainingRows`, backed by single-group blocks.

    Blocks are cached with their current margins and checkpointed to shared storage in case an
    executor is lost. Passes run on an RDD to avoid repeated query planning and row conversion.
    """

    def __init__(self, blocks: DataFrame, feature_count: int, collect_limit: int):
        self._spark = blocks.sparkSession
        checkpoint_dir = create_scratch_dir(self._spark)
        self._paths = [f"{checkpoint_dir}/even", f"{checkpoint_dir}/odd"]
        self._feature_count = feature_count
        self._collect_limit = collect_limit
        self._outdated: list[RDD] = []
        self._blocks = self._save(blocks)
        self._unsaved = 0
        log.info("boosting across %d tasks", self._blocks.getNumPartitions())

    def best_splits(self, trees: TreeSet) -> np.ndarray:
        def compute_partial_histograms(blocks: Iterable[RowBlock]) -> SlotSums:
            get_lookup = cache(partial(TreeLookup.of, trees))
            slots = trees.slots(trees.frontier)
            frontier_models = trees.nodes["group"][trees.frontier]
            totals = defaultdict(float)
            for block in (block for block in blocks if not block.held_out):
                for model, margin in zip(block.models, block.margins):
                    model_slots = np.flatnonzero(frontier_models == model)
                    if len(model_slots):
                        # Rows outside the frontier accumulate in slot 0, which is discarded.
                        lookup = get_lookup(model)
                        offsets = (
                            model_slots.searchsorted(slots[lookup.nodes], "right")
                            * BINS_WITH_MISSING
                        )
                        row_offsets = lookup.follow(block.bins, offsets)
                        totals[model] += block.histograms(
                            margin, row_offsets, len(model_slots) + 1
                        )[1:]
            for model, sums in totals.items():
                yield from zip(np.flatnonzero(frontier_models == model).tolist(), sums)

        num_cells = len(trees.frontier) * 2 * self._feature_count * BINS_WITH_MISSING
        return np.frombuffer(
            self._aggregate(compute_partial_histograms, best_splits, num_cells),
            SPLIT_DTYPE,
        )

    def losses(self, group_count: int) -> np.ndarray:
        def compute_partial_losses(blocks: Iterable[RowBlock]) -> SlotSums:
            return _merge_partial_sums(
                (model, block.losses(margin))
                for block in blocks
                for model, margin in zip(block.models.tolist(), block.margins)
            ).items()

        total_losses = self._aggregate(
            compute_partial_losses, np.asarray, 2 * group_count
        )
        return np.frombuffer(total_losses).reshape(group_count, 2)

    def add_trees(self, trees: TreeSet) -> None:
        def update_margins(blocks: Iterable[RowBlock]) -> Iterator[RowBlock]:
            get_lookup = cache(partial(TreeLookup.of, trees))
            for block in blocks:
                leaf_values = [
                    lookup.follow(block.bins, trees.nodes["leaf"][lookup.nodes])
                    for lookup in map(get_lookup, block.models)
                ]
                yield block._replace(margins=block.margins + leaf_values)

        self._outdated.append(self._blocks)
        updated_rdd = self._blocks.mapPartitions(update_margins)
        self._unsaved = (self._unsaved + 1) % TREES_PER_CHECKPOINT
        if self._unsaved:
            self._blocks = updated_rdd.persist(STORAGE_LEVEL)
        else:
            serialized_rdd = updated_rdd.map(lambda block: (block.to_bytes(),))
            self._blocks = self._save(
                self._spark.createDataFrame(serialized_rdd, BLOCK_SCHEMA)
            )

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._free_outdated()
        self._blocks.unpersist()

    def _free_outdated(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()

    def _save(self, blocks: DataFrame) -> RDD:
        """Checkpoint the blocks and read them back as a cached RDD."""
        self._paths.reverse()
        checkpoint_df = replace_table(blocks, self._paths[0]).rows
        with using_settings(self._spark, TASK_PER_FILE_CONF):
            return checkpoint_df.rdd.map(
                lambda row: RowBlock.from_bytes(row.row_block)
            ).persist(STORAGE_LEVEL)

    def _aggregate(
        self,
        aggregate_fn: AggregateFunction,
        finalize_fn: FinalizeFunction,
        num_cells: int,
    ) -> bytes:
        """Merge partial sums by slot, apply `finalize_fn`, and collect the results in slot order.

        Each task emits at most `num_cells` sums. If their total size is within the per-pass
        `collect_limit`, they are merged on the driver to save a stage. Otherwise they are shuffled.
        """

        def merge_and_finalize(slot_sums: SlotSums) -> Iterator[tuple[int, bytes]]:
            if totals := _merge_partial_sums(slot_sums):
                results = finalize_fn(np.array(list(totals.values())))
                yield from zip(totals, (row.tobytes() for row in results))

        partial_sums = self._blocks.mapPartitions(aggregate_fn)
        num_tasks = self._blocks.getNumPartitions()
        total_bytes = num_tasks * num_cells * np.float64().nbytes
        if total_bytes <= self._collect_limit:
            results = merge_and_finalize(partial_sums.collect())
        else:
            num_reducers = min(
                math.ceil(total_bytes / AGGREGATE_BYTES_PER_TASK), num_tasks
            )
            results = (
                partial_sums.partitionBy(num_reducers, int)
                .mapPartitions(merge_and_finalize)
                .collect()
            )
        self._free_outdated()
        return b"".join(result for _, result in sorted(results))


def _merge_partial_sums(partial_sums: SlotSums) -> dict[int, np.ndarray]:
    totals = defaultdict(float)
    for slot, sums in partial_sums:
        totals[slot] += sums
    return totals
