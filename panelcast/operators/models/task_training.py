"""In-memory training for groups that fit in a single task, with the load balanced across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.operators.grouped import map_group_batches
from panelcast.operators.models.binning import (
    bin_rows,
    compute_exact_quantiles,
    build_fitted_batch,
    build_fitted_schema,
)
from panelcast.operators.models.boosting import TreeSet, boost
from panelcast.operators.models.histograms import BinnedRows, best_splits
from panelcast.operators.models.settings import Hyperparameters


def fit_in_tasks(
    rows: DataFrame, by: list[str], candidates: Sequence[Hyperparameters], n_tasks: int
) -> list[DataFrame]:
    """Fit one model per group, returning a DataFrame of fits for each candidate.

    `rows` must contain the `by` columns, `features`, `label` and `held_out`.
    """
    # Range partitioning balances row counts and never splits a group. Candidates share the shuffle.
    partitioned_df = rows.repartitionByRange(n_tasks, by)
    schema = build_fitted_schema(rows, by)
    return [
        map_group_batches(
            partitioned_df,
            by,
            partial(_fit_group_batch, by=by, settings=settings),
            schema,
        )
        for settings in candidates
    ]


def _fit_group_batch(
    pack: pa.RecordBatch, bounds: np.ndarray, by: list[str], settings: Hyperparameters
) -> pa.RecordBatch:
    group_sizes, quantiles, binned_rows = [], [], []
    for group_index, (start, end) in enumerate(pairwise(bounds)):
        rows = pack[start:end]
        held_out = rows["held_out"].to_numpy(zero_copy_only=False)
        group_sizes.append(np.bincount(held_out, minlength=2))
        quantiles.append(compute_exact_quantiles(rows.filter(~held_out)))
        binned_rows.append(bin_rows(rows, group_index, quantiles[-1]))
    boost_result = boost(
        InMemoryRows(np.concatenate(binned_rows)),
        np.array(group_sizes),
        [settings] * len(group_sizes),
    )
    group_keys = pack.select(by).take(bounds[:-1])
    return build_fitted_batch(
        group_keys, np.array(group_sizes), np.array(quantiles), boost_result
    )


class InMemoryRows(BinnedRows):
    """In-memory `boosting.TrainingRows` that caches each row's node in the tree being grown."""

    def __init__(self, rows: np.ndarray):
        super().__init__(rows)
        self._return_to_roots()

    def best_splits(self, trees: TreeSet) -> np.ndarray:
        if trees.depth == 0:
            histograms = self._histograms_of(trees, trees.frontier)
        else:
            # Histogram subtraction: sum only the lower-weight child; sibling = parent - child.
            child_histograms = self._histograms_of(trees, trees.frontier[self._lighter])
            histograms = np.empty((len(trees.frontier), *child_histograms.shape[1:]))
            histograms[self._lighter] = child_histograms
            histograms[self._lighter ^ 1] = self._parents - child_histograms
        splits = best_splits(histograms)
        accepted_splits, self._parents = (
            splits[splits["gains"]],
            histograms[splits["gains"]],
        )
        self._lighter = (
            2 * np.arange(len(accepted_splits))
            + (2 * accepted_splits["yes_sums"] > accepted_splits["sums"])[:, 1]
        )
        return splits

    def add_trees(self, trees: TreeSet) -> None:
        self.margin += trees.nodes["leaf"].take(self._reach(trees))
        self._return_to_roots()

    def _return_to_roots(self) -> None:
        self._at, self._depth, self._gradients = self.group, 0, self.gradients()
        self._parents = self._lighter = None

    def _reach(self, trees: TreeSet) -> np.ndarray:
        self._at = self.descend(trees.nodes, self._at, trees.depth - self._depth)
        self._depth = trees.depth
        return self._at

    def _histograms_of(self, trees: TreeSet, node_ids: np.ndarray) -> np.ndarray:
        slots = trees.slots(node_ids).take(self._reach(trees))
        return self.histograms(self._gradients, slots, len(node_ids))
