"""Router training on a bounded sample of unit vectors: kNN graph, balanced partitioning and classifier."""

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa

from dimhist.llm.vectors import l2_normalize, to_matrix

_GRAPH_DEGREE = 10
_BATCH_ROWS = 512
_SMOOTHING_STEPS = 40
_REFINEMENT_PASSES = 3
_MAX_IMBALANCE = 1.05
_TRAINING_STEPS = 60
_BALANCING_STEPS = 30


@dataclass(frozen=True)
class PartitionRouter:
    """Softmax classifier that predicts from a vector's direction which partitions contain its neighbours."""

    weights: np.ndarray  # Shape: (dimensions, partitions).
    biases: np.ndarray

    def logits(self, vectors: pa.Array) -> np.ndarray:
        """Return one row of partition logits per vector; higher means more probable."""
        return (
            l2_normalize(to_matrix(vectors, len(self.weights))) @ self.weights
            + self.biases
        )

    def preferences(self, vectors: pa.Array) -> np.ndarray:
        """Return all partition ids for each vector, ordered by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, num_partitions: int, seed: int) -> PartitionRouter:
    """Partition the sample's kNN graph and train a router to predict the partitions of each point's neighbours."""
    points = np.unique(l2_normalize(sample).astype(np.float32), axis=0)
    num_partitions = min(num_partitions, len(points))
    if num_partitions < 2:
        return PartitionRouter(np.zeros((sample.shape[1], 1)), np.zeros(1))
    neighbours = build_knn_graph(points)
    labels = partition_graph(neighbours, num_partitions, seed)
    soft_labels = np.zeros((len(points), num_partitions), np.float32)
    np.add.at(
        soft_labels,
        (np.arange(len(points))[:, None], labels[neighbours]),
        1 / neighbours.shape[1],
    )
    return _balance_router(_fit_softmax_regression(points, soft_labels), points)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each point's nearest neighbours, including the point itself."""
    degree = min(_GRAPH_DEGREE + 1, len(points))
    blocks = np.array_split(points, ceil(len(points) / _BATCH_ROWS))
    return np.concatenate(
        [
            np.argpartition(block @ points.T, -degree)[:, -degree:].copy()
            for block in blocks
        ]
    )


def partition_graph(
    neighbours: np.ndarray, num_partitions: int, seed: int
) -> np.ndarray:
    """Assign each node to one of ``num_partitions`` roughly equal partitions with a small edge cut.

    The graph is recursively bisected on a random signal smoothed over its edges, which approximates
    the spectral cut. Nodes then move to their neighbours' most common partition if it has capacity.
    """
    num_nodes, degree = neighbours.shape
    src = np.repeat(np.arange(num_nodes), degree)
    dst = neighbours.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    rng = np.random.default_rng(seed)
    labels, spans = np.zeros(num_nodes, np.int64), {0: num_partitions}
    while len(spans) < num_partitions:
        is_internal = labels[src] == labels[dst]
        src, dst = src[is_internal], dst[is_internal]
        signal = rng.standard_normal(num_nodes)
        degrees = 1 + np.bincount(src, minlength=num_nodes)
        for _ in range(_SMOOTHING_STEPS):
            signal = (signal + np.bincount(src, signal[dst], num_nodes)) / degrees
        for label, span in [item for item in spans.items() if item[1] > 1]:
            members = np.flatnonzero(labels == label)
            lower_span = span // 2
            labels[
                members[
                    np.argsort(signal[members])[len(members) * lower_span // span :]
                ]
            ] += lower_span
            spans |= {label: lower_span, label + lower_span: span - lower_span}

    sizes = np.bincount(labels, minlength=num_partitions)
    capacity = ceil(_MAX_IMBALANCE * num_nodes / num_partitions)
    for node in np.tile(rng.permutation(num_nodes), _REFINEMENT_PASSES):
        votes = np.bincount(labels[neighbours[node]], minlength=num_partitions)
        current = labels[node]
        best = np.argmax(votes * (sizes < capacity))
        if (
            votes[best] > votes[current]
            and sizes[best] < capacity
            and (sizes[current] - 1) * _MAX_IMBALANCE >= num_nodes / num_partitions
        ):
            sizes[current], sizes[best], labels[node] = (
                sizes[current] - 1,
                sizes[best] + 1,
                best,
            )
    return labels


def _balance_router(router: PartitionRouter, points: np.ndarray) -> PartitionRouter:
    """Return the router with its biases adjusted to reduce partition skew.

    The classifier assigns the rows, and its errors can skew the originally balanced partitions. Each step
    lowers the biases of oversized partitions; if that does not help, the step size is halved instead.
    """
    scores = points @ router.weights
    num_partitions = len(router.biases)

    def compute_partition_sizes(biases: np.ndarray) -> np.ndarray:
        return np.bincount((scores + biases).argmax(axis=1), minlength=num_partitions)

    biases, sizes = router.biases, compute_partition_sizes(router.biases)
    step_size = np.median(np.diff(np.sort(scores + biases, axis=1)[:, -2:]))
    for _ in range(_BALANCING_STEPS):
        candidate_biases = biases - step_size * np.log((sizes + 1) / (sizes.mean() + 1))
        if (
            candidate_sizes := compute_partition_sizes(candidate_biases)
        ).var() < sizes.var():
            biases, sizes = candidate_biases, candidate_sizes
        else:
            step_size /= 2
    return replace(router, biases=biases)


def _fit_softmax_regression(
    points: np.ndarray, soft_labels: np.ndarray
) -> PartitionRouter:
    """Minimise cross-entropy on standardised inputs using gradient descent with momentum."""
    mean = points.mean(axis=0)
    scale = np.linalg.norm(points - mean, 2) / np.sqrt(len(points))
    inputs = np.column_stack([(points - mean) / scale, np.ones(len(points))]).astype(
        np.float32
    )
    weights, velocity = np.zeros((2, inputs.shape[1], soft_labels.shape[1]), np.float32)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels)
            / len(points)
        )
        velocity = 0.9 * velocity - 0.1 * soft_labels.shape[1] * gradient
        weights += velocity
    coefficients = weights[:-1].astype(np.float64) / scale
    return PartitionRouter(coefficients, weights[-1] - mean @ coefficients)
