"""Gradient boosting loop shared by single-task and distributed training.

Multiple groups are trained together, each with its own model and hyperparameters. Each round adds
one tree to every active model, and each pass over the data grows that tree by one level.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np

from panelcast.operators.models.histograms import (
    MISSING_BIN,
    NODE_DTYPE,
    compute_leaf_weights,
)
from panelcast.operators.models.settings import Hyperparameters


class TreeSet(NamedTuple):
    """One tree per group. `frontier` lists the leaves that may still be split."""

    nodes: np.ndarray
    depth: int
    frontier: np.ndarray

    def slots(self, node_ids: np.ndarray) -> np.ndarray:
        """Return each node's position in `node_ids`, or -1 if it is not listed."""
        positions = np.full(len(self.nodes), -1)
        positions[node_ids] = np.arange(len(node_ids))
        return positions


class TrainingRows(Protocol):
    """Interface to local or distributed training data, indexed by group number."""

    def best_splits(self, trees: TreeSet) -> np.ndarray:
        """Return the best split for each frontier node."""

    def add_trees(self, trees: TreeSet) -> None:
        """Add each row's leaf value from the completed trees to its margin."""

    def losses(self, group_count: int) -> np.ndarray:
        """Return the total logistic loss, indexed by [group, training or held-out]."""


class BoostingResult(NamedTuple):
    """The nodes of every tree set, with per-group counts of evaluated and retained trees.

    `losses` holds the mean losses, indexed by [group, training or held-out, tree]. It is only
    populated when early stopping is enabled.
    """

    tree_sets: list[np.ndarray]
    measured: np.ndarray
    kept: np.ndarray
    losses: np.ndarray


def boost(
    rows: TrainingRows, sizes: np.ndarray, settings: Sequence[Hyperparameters]
) -> BoostingResult:
    """Train one model per group. `sizes` holds row counts by [group, training or held-out]."""
    eta, max_depth, n_trees, patience = map(
        np.array,
        zip(*[(s.eta, s.max_depth, s.n_trees, s.patience or 0) for s in settings]),
    )
    groups, tree_sets = np.arange(len(sizes)), []
    n_evaluated, n_retained = np.zeros((2, len(sizes)), int)
    losses = np.zeros((*sizes.shape, n_trees.max() if patience.any() else 0))
    active = sizes[:, 0] > 0
    while active.any():
        trees = TreeSet(_create_leaves(groups, groups, 0), 0, groups[active])
        while len(trees.frontier):
            trees = _apply_splits(trees, rows.best_splits(trees), eta, max_depth)
        rows.add_trees(trees)
        tree_sets.append(trees.nodes)
        n_retained[active] = n_rounds = len(tree_sets)
        early_stopping = active & (patience > 0)
        if early_stopping.any():
            losses[..., n_rounds - 1] = rows.losses(len(sizes)) / np.maximum(sizes, 1)
            n_evaluated[early_stopping], monitored = n_rounds, early_stopping & (
                sizes[:, 1] > 0
            )
            n_retained[monitored] = losses[monitored, 1, :n_rounds].argmin(axis=1) + 1
        active &= (n_rounds < n_trees) & ~(
            early_stopping & (n_rounds - n_retained >= patience)
        )
    return BoostingResult(tree_sets, n_evaluated, n_retained, losses)


def _create_leaves(
    node_ids: np.ndarray, groups: np.ndarray, values: np.ndarray | float
) -> np.ndarray:
    leaves = np.zeros(len(node_ids), NODE_DTYPE)
    leaves["group"], leaves["cut"], leaves["leaf"] = groups, MISSING_BIN, values
    leaves["yes"] = leaves["missing"] = node_ids
    return leaves


def _apply_splits(
    trees: TreeSet, splits: np.ndarray, eta: np.ndarray, max_depth: np.ndarray
) -> TreeSet:
    """Apply the splits with sufficient gain. The remaining frontier nodes become final leaves."""
    nodes = trees.nodes.copy()
    frontier = trees.frontier
    nodes["leaf"][frontier] = eta[nodes["group"][frontier]] * compute_leaf_weights(
        splits["sums"]
    )
    parents = frontier[splits["gains"]]
    splits = splits[splits["gains"]]
    children = len(nodes) + np.arange(2 * len(parents))
    groups = nodes["group"][parents].repeat(2)
    nodes["feature"][parents], nodes["cut"][parents] = splits["feature"], splits["cut"]
    nodes["yes"][parents] = children[::2]
    nodes["missing"][parents] = children[::2] + splits["missing_goes_no"]
    child_sums = np.hstack(
        [splits["yes_sums"], splits["sums"] - splits["yes_sums"]]
    ).reshape(-1, 2)
    leaves = _create_leaves(
        children, groups, eta[groups] * compute_leaf_weights(child_sums)
    )
    depth = trees.depth + (len(parents) > 0)
    all_nodes = np.concatenate([nodes, leaves], dtype=NODE_DTYPE)
    return TreeSet(all_nodes, depth, children[depth < max_depth[groups]])
