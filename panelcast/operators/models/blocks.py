"""Blocks of one group's binned rows, laid out for re-reading on every training pass."""

from __future__ import annotations

from io import BytesIO
from typing import NamedTuple

import numpy as np

from panelcast.operators.models.boosting import TreeSet
from panelcast.operators.models.histograms import (
    NUM_BINS,
    MISSING_BIN,
    compute_loss_derivatives,
    compute_log_losses,
)

BINS_WITH_MISSING = NUM_BINS + 1


class TreeLookup(NamedTuple):
    """One model's tree as flat lookup tables, with one entry per (node, bin) pair.

    `nodes` holds the node indices in the tree set. `onward` holds the next node's table offset.
    """

    nodes: np.ndarray
    feature: np.ndarray
    onward: np.ndarray
    depth: int

    @classmethod
    def of(cls, trees: TreeSet, model: int) -> TreeLookup:
        """Build the lookup tables for one model's tree in a tree set."""
        node_idx = np.flatnonzero(trees.nodes["group"] == model)
        nodes = trees.nodes[node_idx]
        children = nodes["yes"][:, None] + (
            np.arange(BINS_WITH_MISSING) > nodes["cut"][:, None]
        )
        children[:, MISSING_BIN] = nodes["missing"]
        child_offsets = node_idx.searchsorted(children).ravel() * BINS_WITH_MISSING
        return cls(
            node_idx,
            nodes["feature"].repeat(BINS_WITH_MISSING),
            child_offsets,
            trees.depth,
        )

    def follow(self, bins: np.ndarray, node_values: np.ndarray) -> np.ndarray:
        """Traverse the tree and return each row's terminal node value. `bins` is [feature, row]."""
        num_rows = bins.shape[1]
        if not self.depth:
            return np.full(num_rows, node_values[0])
        row_idx = np.arange(num_rows)
        feature_offsets = self.feature * num_rows
        lookup_idx = self.onward.take(bins[self.feature[0]])
        for _ in range(self.depth - 1):
            flat_idx = feature_offsets.take(lookup_idx)
            flat_idx += row_idx
            lookup_idx += bins.take(flat_idx)
            lookup_idx = self.onward.take(lookup_idx)
        return node_values.repeat(BINS_WITH_MISSING).take(lookup_idx)


class RowBlock(NamedTuple):
    """A block of either all training or all `held_out` rows, shared by their group's `models`.

    `bins` has shape [feature, row] and `margins` has shape [model, row].
    """

    models: np.ndarray
    held_out: np.ndarray
    label: np.ndarray
    bins: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, models: np.ndarray) -> RowBlock:
        """Build a block from `binned_row_dtype` rows, with margins initialised to zero."""
        margins = np.zeros((len(models), len(rows)))
        return cls(
            models, rows["held_out"][0], rows["label"], rows["bins"].T.copy(), margins
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> RowBlock:
        """Deserialise a block written by `to_bytes`."""
        stream = BytesIO(data)
        return cls(*[np.load(stream) for _ in cls._fields])

    def to_bytes(self) -> bytes:
        """Serialise the block to bytes."""
        stream = BytesIO()
        for field in self:
            np.save(stream, field)
        return stream.getvalue()

    def histograms(
        self, margin: np.ndarray, offsets: np.ndarray, num_slots: int
    ) -> np.ndarray:
        """Build [slot, gradient or hessian, feature, bin] histograms from per-row slot offsets."""
        # Pack the gradient and hessian into a complex number to sum both in one pass.
        grad_hess = np.empty(len(margin), complex)
        grad_hess.real, grad_hess.imag = compute_loss_derivatives(margin, self.label)
        sums = np.zeros((len(self.bins), num_slots, BINS_WITH_MISSING), complex)
        flat_idx = np.empty_like(offsets)
        for feature_sums, bins in zip(sums, self.bins):
            np.add.at(
                feature_sums.ravel(), np.add(offsets, bins, out=flat_idx), grad_hess
            )
        return np.array([sums.real, sums.imag]).transpose(2, 0, 1, 3)

    def losses(self, margin: np.ndarray) -> np.ndarray:
        """Return the total log loss as a [training, held-out] pair."""
        return compute_log_losses(margin, self.label).sum() * (
            np.arange(2) == self.held_out
        )
