"""Gradient histogram construction and split finding for binned training rows.

A histogram holds the gradient and hessian of the logistic loss, summed per feature and bin over
the rows that reach a node (Chen and Guestrin 2016). Partial histograms can be merged by addition.
"""

from __future__ import annotations

import numpy as np

NUM_BINS = 64
MISSING_BIN = NUM_BINS
L2_PENALTY = 1.0
MIN_CHILD_HESSIAN = 1.0
MIN_GAIN = 1e-6
# Gradients and losses are quantized to this step so sums are exact and independent of row order.
GRADIENT_STEP = 2.0**-20

# Rows with bin <= `cut` go to node `yes`, and the others to `yes + 1`. A leaf's `yes` and `missing`
# point to itself and no bin exceeds its cut, so rows that reach it stay there.
NODE_DTYPE = np.dtype(
    [(name, np.intp) for name in ("group", "feature", "cut", "yes", "missing")]
    + [("leaf", float)]
)
# A node's best split. `gains` flags a gain above MIN_GAIN. `sums` and `yes_sums` hold the gradient
# and hessian totals for the node and its `yes` child.
SPLIT_DTYPE = np.dtype(
    [("feature", int), ("cut", int), ("missing_goes_no", bool), ("gains", bool)]
    + [("sums", float, 2), ("yes_sums", float, 2)]
)


def binned_row_dtype(feature_count: int) -> np.dtype:
    """Return the structured dtype for a training row with binned features."""
    flags = [("label", bool), ("held_out", bool)]
    return np.dtype(
        [("group", "i4"), *flags, ("margin", "f8"), ("bins", "u1", (feature_count,))]
    )


def compute_loss_derivatives(
    margin: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and hessian of the logistic loss for each row."""
    probability = (1 + np.tanh(margin * 0.5)) * 0.5
    gradient = np.rint((probability - label) * (1 / GRADIENT_STEP))
    hessian = np.maximum(
        np.rint(probability * (1 - probability) * (1 / GRADIENT_STEP)), 1
    )
    return gradient * GRADIENT_STEP, hessian * GRADIENT_STEP


def compute_log_losses(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Return the logistic loss for each row."""
    loss = np.logaddexp(0, np.where(label, -margin, margin))
    return np.rint(loss / GRADIENT_STEP) * GRADIENT_STEP


class BinnedRows:
    """Columnar storage for `binned_row_dtype` rows. Node g of a tree set is the root for group g."""

    def __init__(self, rows: np.ndarray):
        self.group = rows["group"].astype(np.intp)
        self.label, self.held_out, self.margin, self.bins = (
            rows[name].copy() for name in ("label", "held_out", "margin", "bins")
        )
        self._row_starts = np.arange(len(rows)) * self.bins.shape[1]

    def descend(
        self, nodes: np.ndarray, node_ids: np.ndarray, levels: int
    ) -> np.ndarray:
        """Return the node each row reaches after descending `levels` levels from `node_ids`."""
        for _ in range(levels):
            bins = self.bins.take(self._row_starts + nodes["feature"].take(node_ids))
            missing_rows = np.flatnonzero(bins == MISSING_BIN)
            default_children = nodes["missing"].take(node_ids[missing_rows])
            node_ids = nodes["yes"].take(node_ids) + (
                bins > nodes["cut"].astype(np.uint8).take(node_ids)
            )
            node_ids[missing_rows] = default_children
        return node_ids

    def gradients(self) -> np.ndarray:
        """Return the current loss derivatives as [gradient or hessian, row]; 0 for held-out rows."""
        return (
            np.array(compute_loss_derivatives(self.margin, self.label)) * ~self.held_out
        )

    def histograms(
        self, gradients: np.ndarray, slots: np.ndarray, slot_count: int
    ) -> np.ndarray:
        """Build histograms as [slot, gradient or hessian, feature, bin], skipping rows with slot -1."""
        active_rows = np.flatnonzero(slots >= 0)
        offsets = slots.take(active_rows) * (NUM_BINS + 1)
        gradients = gradients.take(active_rows, axis=1)
        sums = np.empty((slot_count, 2, self.bins.shape[1], NUM_BINS + 1))
        for feature, bins in enumerate(self.bins.take(active_rows, axis=0).T):
            flat_indices = offsets + bins
            for derivative, values in enumerate(gradients):
                bin_sums = np.bincount(
                    flat_indices, values, slot_count * (NUM_BINS + 1)
                )
                sums[:, derivative, feature] = bin_sums.reshape(
                    slot_count, NUM_BINS + 1
                )
        return sums

    def losses(self, group_count: int) -> np.ndarray:
        """Return the total logistic loss, indexed by [group, training or held-out]."""
        loss = compute_log_losses(self.margin, self.label)
        return np.bincount(
            2 * self.group + self.held_out, loss, 2 * group_count
        ).reshape(-1, 2)


def compute_leaf_weights(sums: np.ndarray) -> np.ndarray:
    """Return the Newton step for each (gradient sum, hessian sum) pair."""
    return -sums[:, 0] / (sums[:, 1] + L2_PENALTY)


def _score_nodes(sums: np.ndarray) -> np.ndarray:
    return sums[:, 0] ** 2 / (sums[:, 1] + L2_PENALTY)


def _score_splits(yes_sums: np.ndarray, parent_sums: np.ndarray) -> np.ndarray:
    no_sums = parent_sums - yes_sums
    return (_score_nodes(yes_sums) + _score_nodes(no_sums)) * (
        np.minimum(yes_sums[:, 1], no_sums[:, 1]) >= MIN_CHILD_HESSIAN
    )


def _score_cuts(
    prefix_sums: np.ndarray, missing_sums: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score of each [node, feature, cut] and whether missing values take the `yes` branch."""
    scores = _score_splits(prefix_sums, sums[..., None, None])
    default_yes = np.zeros(scores.shape, bool)
    node, feature = np.nonzero(missing_sums[:, 1])
    sums_with_missing = (
        prefix_sums[node, :, feature] + missing_sums[node, :, feature, None]
    )
    scores_with_missing = _score_splits(sums_with_missing, sums[node, :, None])
    default_yes[node, feature] = scores_with_missing > scores[node, feature]
    scores[node, feature] = np.maximum(scores[node, feature], scores_with_missing)
    return scores, default_yes


def best_splits(histograms: np.ndarray) -> np.ndarray:
    """Return each node's best split as `SPLIT_DTYPE`. Missing values take the higher-gain branch."""
    splits = np.zeros(len(histograms), SPLIT_DTYPE)
    splits["sums"] = histograms[:, :, 0].sum(axis=-1)
    splittable_nodes = np.flatnonzero(splits["sums"][:, 1] >= 2 * MIN_CHILD_HESSIAN)
    sums = splits["sums"][splittable_nodes]
    missing_sums = histograms[..., MISSING_BIN][splittable_nodes]
    prefix_sums = histograms[splittable_nodes, ..., : NUM_BINS - 1].cumsum(axis=-1)
    scores, default_yes = _score_cuts(prefix_sums, missing_sums, sums)

    feature, cut = np.divmod(
        scores.reshape(-1, np.prod(scores.shape[1:])).argmax(axis=1), NUM_BINS - 1
    )
    node = np.arange(len(splittable_nodes))
    default_yes = default_yes[node, feature, cut]
    missing_sums = missing_sums[node, :, feature]
    yes_sums = prefix_sums[node, :, feature, cut] + missing_sums * default_yes[:, None]
    # If no missing values were seen in training, default to the child with the larger hessian sum.
    default_no = np.where(
        missing_sums[:, 1] > 0, ~default_yes, 2 * yes_sums[:, 1] < sums[:, 1]
    )
    has_gain = scores[node, feature, cut] > _score_nodes(sums) + MIN_GAIN
    for name, values in zip(
        SPLIT_DTYPE.names,
        (feature, cut, default_no, has_gain, sums, yes_sums),
        strict=True,
    ):
        splits[name][splittable_nodes] = values
    return splits
