"""Isolation forest: anomalies are rows isolated by few random splits (Liu et al., 2008)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _mean_path_length(n_rows: int) -> float:
    """Return the average number of splits needed to isolate one of `n_rows` rows."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored as arrays, one row per tree. Node n has children 2n and 2n + 1.

    Rows that reach a leaf early follow left children to the last level, which stores path lengths.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, rows: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random subsample of the matrix rows."""
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(rows))
        max_depth = math.ceil(math.log2(max(sample_size, 2)))
        shape = (trees, 2**max_depth)
        features = np.zeros(shape, np.int64)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        for tree in range(trees):
            stack = [(1, 0, rng.choice(rows, sample_size, replace=False))]
            while stack:
                node, depth, node_rows = stack.pop()
                splittable_features = np.flatnonzero(
                    (node_rows != node_rows[:1]).any(axis=0)
                )
                if depth == max_depth or not len(splittable_features):
                    leaf_index = (node << (max_depth - depth)) - 2**max_depth
                    path_lengths[tree, leaf_index] = depth + _mean_path_length(
                        len(node_rows)
                    )
                    continue
                features[tree, node] = rng.choice(splittable_features)
                values = node_rows[:, features[tree, node]]
                thresholds[tree, node] = rng.uniform(values.min(), values.max())
                right_mask = values > thresholds[tree, node]
                stack.append((2 * node, depth + 1, node_rows[~right_mask]))
                stack.append((2 * node + 1, depth + 1, node_rows[right_mask]))
        return cls(
            features, thresholds, path_lengths, _mean_path_length(max(sample_size, 2))
        )

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return an anomaly score of at most 1 per matrix row; inliers score 0.5 or less."""
        n_leaves = self.cuts.shape[1]
        row_indices = np.arange(len(rows))
        total_path_length = np.zeros(len(rows))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            node = np.ones(len(rows), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
            total_path_length += path_lengths[node - n_leaves]
        return 2 ** (-total_path_length / len(self.cuts) / self.usual_length)
