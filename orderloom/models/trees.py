"""Random forest and gradient boosting regression for a single series, both with squared error loss.

MLlib trains one model at a time and runs a Spark job for every level of every boosted tree, which rules out a model per
series. Here, prediction rows traverse the trees alongside the training rows with zero weight, so trees are never
stored and the forest only expands the branches that prediction rows reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

TREES = 100
ROUNDS = 100
BOOSTING_DEPTH = 6
LEARNING_RATE = 0.3
SEED = 42
# L2 regularization for boosted leaves. Acts like this many extra zero-residual rows, reducing the impact of outliers.
LEAF_SHRINKAGE = 1.0

# Trees are grown in batches of roughly this many row and histogram values to bound memory use per task.
VALUES_AT_ONCE = 200_000


class _Bins(NamedTuple):
    """Histogram bins, one per distinct value of each feature, ordered by feature and then by value."""

    feature: np.ndarray
    value: np.ndarray


class _ActiveRows(NamedTuple):
    """Rows still traversing the trees, with their bin index per feature and their current node."""

    bins: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    node: np.ndarray
    wanted: np.ndarray


def predict_random_forest(
    features: np.ndarray, y: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Predict non-training rows by averaging fully grown trees, each fit on a bootstrap sample of the training rows."""
    num_train = is_train.sum()
    bootstrap_weights = np.zeros((TREES, len(y)))
    bootstrap_weights[:, is_train] = np.random.default_rng(SEED).multinomial(
        num_train, np.full(num_train, 1 / num_train), TREES
    )
    (bins, binned), y, total = _bin_features(features), np.where(is_train, y, 0), 0.0
    values_per_tree = features.size + (~is_train).sum() * len(bins.value)
    for batch in np.array_split(
        bootstrap_weights, min(TREES * values_per_tree // VALUES_AT_ONCE + 1, TREES)
    ):
        tree_idx, row_idx = np.nonzero((batch > 0) | ~is_train)
        rows = _ActiveRows(
            binned[row_idx],
            y[row_idx],
            batch[tree_idx, row_idx],
            node=tree_idx,
            wanted=~is_train[row_idx],
        )
        total = total + _predict_leaf_values(bins, rows)[rows.wanted].reshape(
            len(batch), -1
        ).sum(axis=0)
    return total / TREES


def iter_boosting_predictions(
    features: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield predictions for all rows after 0, 1, ... ``ROUNDS`` trees.

    ``weights`` holds the sample weights. Rows with zero weight do not affect training.
    """
    (bins, binned), y = _bin_features(features), np.where(weights > 0, y, 0)
    y_pred = np.full(len(y), np.average(y, weights=weights))
    yield y_pred
    for _ in range(ROUNDS):
        residuals = _ActiveRows(
            binned,
            y - y_pred,
            weights,
            node=np.zeros(len(y), int),
            wanted=np.ones(len(y), bool),
        )
        y_pred = y_pred + LEARNING_RATE * _predict_leaf_values(
            bins, residuals, BOOSTING_DEPTH, LEAF_SHRINKAGE
        )
        yield y_pred


def _bin_features(features: np.ndarray) -> tuple[_Bins, np.ndarray]:
    """Return the bins and each row's bin index per feature."""
    values, ranks = zip(
        *(np.unique(column, return_inverse=True) for column in features.T)
    )
    sizes = np.array([len(unique_values) for unique_values in values])
    bins = _Bins(np.repeat(np.arange(len(sizes)), sizes), np.concatenate(values))
    return bins, np.column_stack(ranks) + np.cumsum(sizes) - sizes


def _predict_leaf_values(
    bins: _Bins, rows: _ActiveRows, max_depth: int | None = None, l2_reg: float = 0.0
) -> np.ndarray:
    """Grow a tree from each root node, level by level, and return leaf values for the rows flagged as ``wanted``."""
    values = np.zeros(len(rows.y))
    row_idx = np.arange(len(rows.y))
    for depth in count():
        sums = np.bincount(rows.node, rows.weight * rows.y)
        weights = np.bincount(rows.node, rows.weight)
        values[row_idx] = (sums / (weights + l2_reg))[rows.node]
        if depth == max_depth or not len(row_idx):
            return values
        # Without regularization, split gain is shift-invariant, and centering on the node mean loses least precision.
        centered = rows if l2_reg else rows._replace(y=rows.y - values[row_idx])
        feature, threshold = (
            array[rows.node] for array in _find_best_splits(bins, centered, l2_reg)
        )
        child = 2 * rows.node + (
            bins.value[rows.bins[np.arange(len(row_idx)), feature]] > threshold
        )
        should_expand = np.bincount(child, rows.wanted & np.isfinite(threshold)) > 0
        rows, is_active = (
            rows._replace(node=(np.cumsum(should_expand) - 1)[child]),
            should_expand[child],
        )
        if not is_active.all():
            rows, row_idx = (
                _ActiveRows(*(array[is_active] for array in rows)),
                row_idx[is_active],
            )


def _find_best_splits(
    bins: _Bins, rows: _ActiveRows, l2_reg: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold that minimize squared error per node. The threshold is NaN if there is no split.

    Intermediate arrays have one row per node and one column per bin, representing the candidate split after that bin.
    """
    weights, sums = _build_histograms(bins, rows)
    node_weight, left_weight = _compute_split_totals(bins, weights)
    node_sum, left_sum = _compute_split_totals(bins, sums)

    def score(total: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return total**2 / np.maximum(weight + l2_reg, 1)

    gain = score(left_sum, left_weight) + score(
        node_sum - left_sum, node_weight - left_weight
    )
    gain = np.where(
        (weights > 0) & (left_weight < node_weight),
        gain - score(node_sum, node_weight),
        -np.inf,
    )

    # Break ties within rounding error by taking the first split. The threshold is midway to the node's next value.
    best_gain = gain.max(axis=1)
    last_left = np.argmax(gain >= best_gain[:, None] * (1 - 1e-9), axis=1)
    first_right = np.argmax(
        (weights > 0) & (np.arange(len(bins.value)) > last_left[:, None]), axis=1
    )
    threshold = (bins.value[last_left] + bins.value[first_right]) / 2
    return bins.feature[last_left], np.where(best_gain >= 0, threshold, np.nan)


def _build_histograms(bins: _Bins, rows: _ActiveRows) -> list[np.ndarray]:
    """Return the total sample weight and weighted target sum for each node and bin."""
    num_nodes = rows.node.max() + 1
    num_bins = len(bins.value)
    num_features = rows.bins.shape[1]
    flat_idx = (rows.node[:, None] * num_bins + rows.bins).ravel()
    stats = (rows.weight, rows.weight * rows.y)
    return [
        np.bincount(
            flat_idx, np.repeat(stat, num_features), num_nodes * num_bins
        ).reshape(num_nodes, num_bins)
        for stat in stats
    ]


def _compute_split_totals(
    bins: _Bins, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's total and the left-child total of each candidate split.

    The cumulative sum includes the node total once per preceding feature, so that offset is subtracted.
    """
    cumulative = histogram.cumsum(axis=1)
    total = cumulative[:, -1:] / (bins.feature[-1] + 1)
    return total, cumulative - bins.feature * total
