"""Vectorized tree traversal for scoring rows against many stored models at once."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.operators.batches import positions_within_runs, run_offsets
from panelcast.operators.models.binning import min_max_scale

# Number of (row, tree) pairs traversed per batch; small enough to fit in the CPU cache.
TRAVERSALS_PER_STEP = 1 << 15


class Forest(NamedTuple):
    """Parsed models concatenated into flat arrays.

    `keys`, `base` and `tree_counts` have one entry per model, the scaler arrays one per (model,
    feature), and `roots` one per tree. `branches` has three per node and the rest one per node.
    """

    keys: pa.Array
    base: np.ndarray
    source: np.ndarray
    shift: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    tree_counts: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    branches: np.ndarray
    leaf: np.ndarray

    @classmethod
    def of(
        cls, keys: pa.Array, models: pa.StructArray, sources: Sequence[str]
    ) -> Forest:
        """Build a forest from the models returned by `artefacts.filter_usable_models`.

        `keys` identifies each model. `sources` names the input columns in the order used for scoring.
        """

        def field_to_numpy(
            structs: pa.Array, name: str, default: int = 0
        ) -> np.ndarray:
            return structs.field(name).fill_null(default).to_numpy()

        # Feature order varies by model, so map each feature to the index of its source column.
        scalers = models.field("features").flatten()
        source_indices = pc.index_in(
            scalers.field("source"), pa.array(sources)
        ).to_numpy()
        scaler_arrays = [
            source_indices,
            *(field_to_numpy(scalers, name) for name in ("shift", "min", "max")),
        ]
        shape = len(models), len(scalers) // max(len(models), 1)

        tree_counts = models.field("trees").value_lengths().to_numpy()
        trees = models.field("trees").flatten()
        tree_sizes = trees.value_lengths().to_numpy()
        nodes = trees.flatten()
        roots = run_offsets(tree_sizes)
        is_split = nodes.field("leaf").is_null().to_numpy(zero_copy_only=False)
        # A leaf has feature index -1, and all of its branches point to itself.
        feature = np.where(is_split, field_to_numpy(nodes, "feature"), -1)
        children = [field_to_numpy(nodes, name) for name in ("yes", "no", "missing")]
        branches = np.where(
            is_split, children + roots.repeat(tree_sizes), np.arange(len(nodes))
        )
        return cls(
            keys,
            field_to_numpy(models, "base"),
            *(values.reshape(shape) for values in scaler_arrays),
            tree_counts,
            roots,
            feature.astype(np.intp),
            field_to_numpy(nodes, "threshold"),
            branches.T.ravel().astype(np.intp),
            field_to_numpy(nodes, "leaf"),
        )

    def margins(self, keys: pa.Array, sources: Sequence[pa.Array]) -> pa.Array:
        """Return each row's margin from the model matching its key, or null if none matches."""
        model_ids = (
            pc.index_in(keys, self.keys, skip_nulls=True).fill_null(-1).to_numpy()
        )
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in sources]
        )
        values[np.isinf(values)] = np.nan
        tree_offsets = run_offsets(self.tree_counts)
        matched_rows = np.flatnonzero(model_ids >= 0)
        batch_ids = (
            self.tree_counts[model_ids[matched_rows]].cumsum() // TRAVERSALS_PER_STEP
        )
        margins = np.zeros(len(keys))
        for rows in np.split(matched_rows, np.flatnonzero(np.diff(batch_ids)) + 1):
            margins[rows] = self._walk(
                model_ids[rows], tree_offsets[model_ids[rows]], values[rows]
            )
        return pa.array(margins, mask=model_ids < 0)

    def _walk(
        self, model_ids: np.ndarray, tree_offsets: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Compute margins by traversing all (row, tree) pairs level by level to their leaves."""
        values = np.take_along_axis(values, self.source[model_ids], axis=1)
        scaled = min_max_scale(
            values + self.shift[model_ids],
            self.lowest[model_ids],
            self.highest[model_ids],
        )
        tree_counts = self.tree_counts[model_ids]
        row_ids = np.arange(len(model_ids)).repeat(tree_counts)
        node_ids = self.roots[
            tree_offsets[row_ids] + positions_within_runs(tree_counts)
        ]
        row_offsets = row_ids * values.shape[1]
        while (feature := self.feature.take(node_ids)).max(initial=-1) >= 0:
            value = scaled.take(row_offsets + feature)
            branch = np.isnan(value) * np.int8(2) + (
                value >= self.threshold.take(node_ids)
            )
            node_ids = self.branches.take(3 * node_ids + branch)
        return self.base[model_ids] + np.bincount(
            row_ids, self.leaf.take(node_ids), len(model_ids)
        )
