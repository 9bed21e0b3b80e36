"""Learned vector space partitioning (Dong et al., "Learning Space Partitions for Nearest Neighbor Search").

The k-NN graph of a bounded sample is split into balanced partitions with few edges between them. A small neural network
is then trained to predict which partitions hold a vector's neighbours. Partitions can be subdivided in the same way.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np

from orderloom.llm.batches import lengths_to_offsets

GRAPH_NEIGHBOURS = 15
MAX_IMBALANCE = 1.05
REFINEMENT_ROUNDS = 12
HIDDEN_UNITS = 128
TRAINING_STEPS = 400
BATCH_SIZE = 512
LEARNING_RATE = 0.01
MIN_SAMPLES_PER_PARTITION = 32
# Lower bound on the standard deviation used for scaling. Dividing by less would only amplify rounding errors.
MIN_SPREAD = 1e-3


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that maps normalized vectors to partitions."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.output_bias)

    def log_chances(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log probability of every partition for each input. Inputs must come from ``normalize_vectors``."""
        _, logits = self.layers(inputs)
        shifted_logits = logits - logits.max(axis=1, keepdims=True)
        return shifted_logits - np.log(
            np.exp(shifted_logits).sum(axis=1, keepdims=True)
        )

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias


@dataclass(frozen=True)
class RouterTree:
    """A root router over coarse partitions, plus a branch router for each one that is subdivided.

    A coarse partition without a branch is a single leaf partition.
    """

    root: Router
    branches: Mapping[int, Router] = field(default_factory=dict)

    @property
    def widths(self) -> list[int]:
        """The number of leaf partitions in each coarse partition. Leaves are numbered in this order."""
        return [
            self.branches[coarse_id].partitions if coarse_id in self.branches else 1
            for coarse_id in range(self.root.partitions)
        ]

    @property
    def partitions(self) -> int:
        return sum(self.widths)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable leaf of its most probable coarse partition."""
        inputs = normalize_vectors(vectors)
        coarse_ids = self.root.log_chances(inputs).argmax(axis=1)
        leaf_ids = lengths_to_offsets(self.widths)[coarse_ids]
        for coarse_id, branch in self.branches.items():
            leaf_ids[coarse_ids == coarse_id] += branch.log_chances(
                inputs[coarse_ids == coarse_id]
            ).argmax(axis=1)
        return leaf_ids.astype(np.int32)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all leaf partitions for each vector by the product of root and branch probabilities, highest first."""
        inputs = normalize_vectors(vectors)
        offsets = lengths_to_offsets(self.widths)
        log_probs = np.repeat(self.root.log_chances(inputs), self.widths, axis=1)
        for coarse_id, branch in self.branches.items():
            log_probs[
                :, offsets[coarse_id] : offsets[coarse_id + 1]
            ] += branch.log_chances(inputs)
        return np.argsort(-log_probs, axis=1, kind="stable").astype(np.int32)


def train_router(sample: np.ndarray, n_partitions: int, seed: int = 0) -> Router:
    """Partition the sample's k-NN graph and train a router on the fraction of each vector's neighbours per partition.

    Small samples get fewer partitions. Vectors within a partition have similar directions, so the network is trained on
    standardized inputs, and the shift and scale are then folded into its first layer.
    """
    rng = np.random.RandomState(seed)
    n_partitions = max(1, min(n_partitions, len(sample) // MIN_SAMPLES_PER_PARTITION))
    points = normalize_vectors(sample).astype(np.float32)
    neighbours = build_knn_graph(points, min(GRAPH_NEIGHBOURS + 1, len(points)))
    mean = points.mean(axis=0)
    std = max(float((points - mean).std()), MIN_SPREAD)
    standardized = (points - mean) / std
    labels = partition_graph(standardized, neighbours, n_partitions, rng)
    targets = (
        _count_votes(
            np.arange(len(points))[:, None],
            labels[neighbours],
            len(points),
            n_partitions,
        )
        / neighbours.shape[1]
    )
    router = _train_classifier(standardized, targets.astype(np.float32), rng)
    hidden = router.hidden / std
    return replace(
        router, hidden=hidden, hidden_bias=router.hidden_bias - mean @ hidden
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to a root mean square of 1. Vectors must be nonzero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.mean(scaled * scaled, axis=1, keepdims=True))


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest neighbours, including the point itself."""
    chunks = np.array_split(points, -(-len(points) // 256))
    return np.vstack(
        [
            np.argpartition(chunk @ points.T, -k, axis=1)[:, -k:].copy()
            for chunk in chunks
        ]
    )


def partition_graph(
    points: np.ndarray,
    neighbours: np.ndarray,
    n_partitions: int,
    rng: np.random.RandomState,
) -> np.ndarray:
    """Partition the graph by size-constrained label propagation, starting from clusters around random seed points."""
    capacity = int(np.ceil(MAX_IMBALANCE * len(points) / n_partitions))
    centroids = points[rng.choice(len(points), n_partitions, replace=False)]
    for _ in range(3):
        labels = _assign_with_capacity(points @ centroids.T, capacity)
        one_hot = np.eye(n_partitions, dtype=np.float32)[labels]
        centroids = one_hot.T @ points / np.maximum(one_hot.sum(axis=0), 1)[:, None]
    point_ids = np.arange(len(points))[:, None]
    for _ in range(REFINEMENT_ROUNDS):
        votes = _count_votes(
            point_ids, labels[neighbours], len(points), n_partitions
        ) + _count_votes(neighbours, labels[point_ids], len(points), n_partitions)
        labels = _assign_with_capacity(votes + rng.random_sample(votes.shape), capacity)
    return labels


def _count_votes(
    point_ids: np.ndarray, labels: np.ndarray, n_points: int, n_partitions: int
) -> np.ndarray:
    return np.bincount(
        (point_ids * n_partitions + labels).ravel(), minlength=n_points * n_partitions
    ).reshape(n_points, n_partitions)


def _assign_with_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each point to its highest-scoring partition with spare capacity. Higher-scoring points take priority."""
    labels = np.full(len(scores), -1)
    free_slots = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(free_slots > 0, scores[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        within_capacity = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < free_slots[preferred]
        )
        labels[unassigned[within_capacity]] = preferred[within_capacity]
        free_slots -= np.bincount(preferred[within_capacity], minlength=len(free_slots))
    return labels


def _train_classifier(
    points: np.ndarray, targets: np.ndarray, rng: np.random.RandomState
) -> Router:
    """Minimize the cross-entropy loss with Adam, decaying the learning rate linearly to zero."""
    n_features = points.shape[1]
    n_classes = targets.shape[1]
    params = [
        (rng.standard_normal((n_features, HIDDEN_UNITS)) / np.sqrt(n_features)).astype(
            np.float32
        ),
        np.zeros(HIDDEN_UNITS, np.float32),
        np.zeros((HIDDEN_UNITS, n_classes), np.float32),
        np.zeros(n_classes, np.float32),
    ]
    router = Router(*params)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.randint(len(points), size=min(BATCH_SIZE, len(points)))
        activations, logits = router.layers(points[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        hidden_error = (error @ router.output.T) * (activations > 0)
        gradients = (
            points[batch].T @ hidden_error,
            hidden_error.sum(axis=0),
            activations.T @ error,
            error.sum(axis=0),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return router
