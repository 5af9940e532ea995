"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from dataclasses import dataclass
from math import ceil, log2

import numpy as np

_ROWS_PER_BATCH = 1_000


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as arrays with one row per tree and one column per node. Node i has children 2i + 1 and 2i + 2.

    All trees are padded to full depth: below an unsplit node, every sample goes left. `lengths` holds the path length
    for each leaf, normalized by the average path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    lengths: np.ndarray
    depth: int

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score about 0.5 or less."""
        batches = np.array_split(samples, len(samples) // _ROWS_PER_BATCH + 1)
        return 2 ** -np.concatenate([self._mean_lengths(batch) for batch in batches])

    def _mean_lengths(self, samples: np.ndarray) -> np.ndarray:
        tree_idx = np.arange(len(self.cuts))[:, None]
        sample_idx = np.arange(len(samples))
        nodes = np.zeros((len(self.cuts), len(samples)), np.int64)
        for _ in range(self.depth):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[sample_idx, self.features[tree_idx, nodes]]
                    > self.cuts[tree_idx, nodes]
                )
            )
        return self.lengths[tree_idx, nodes].mean(axis=0)


def fit_isolation_forest(
    samples: np.ndarray, num_trees: int, max_samples: int, seed: int = 0
) -> IsolationForest:
    """Fit each tree on its own random subsample. With fewer than two samples, all scores are 0.5."""
    rng = np.random.default_rng(seed)
    sample_size = min(max_samples, len(samples))
    max_depth = ceil(log2(max(sample_size, 1)))
    shape = (num_trees, 2 ** (max_depth + 1) - 1)
    forest = IsolationForest(
        np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape), max_depth
    )

    def build_subtree(
        tree: int, node: int, depth: int, node_samples: np.ndarray
    ) -> None:
        low = node_samples.min(axis=0)
        high = node_samples.max(axis=0)
        if depth == max_depth or (low == high).all():
            leftmost_leaf = (node + 1) * 2 ** (max_depth - depth) - 1
            forest.lengths[tree, leftmost_leaf] = (
                depth + _average_path_length(len(node_samples))
            ) / _average_path_length(sample_size)
            return
        feature = forest.features[tree, node] = rng.choice(np.flatnonzero(low < high))
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        forest.cuts[tree, node] = threshold
        right_mask = node_samples[:, feature] > threshold
        build_subtree(tree, 2 * node + 1, depth + 1, node_samples[~right_mask])
        build_subtree(tree, 2 * node + 2, depth + 1, node_samples[right_mask])

    for tree in range(num_trees if max_depth else 0):
        build_subtree(
            tree, 0, 0, samples[rng.choice(len(samples), sample_size, replace=False)]
        )
    return forest


def _average_path_length(num_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_samples` samples."""
    if num_samples <= 2:
        return num_samples - 1
    return (
        2 * (np.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )
