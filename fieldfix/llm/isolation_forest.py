"""Isolation forest for anomaly detection: outliers take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(sample_size: int) -> float:
    """Return the expected path length in a fully grown tree of ``sample_size`` points."""
    if sample_size <= 2:
        return float(sample_size == 2)
    return (
        2 * (math.log(sample_size - 1) + np.euler_gamma)
        - 2 * (sample_size - 1) / sample_size
    )


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row; node n has children 2n and 2n + 1.

    A point goes right if its value for the node's feature (``features``) is at least the threshold
    (``cuts``). Branches that terminate early continue left to a leaf. ``paths`` holds each leaf's
    path length, normalized by the average path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, tree_size: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent sample of ``tree_size`` points, or on all if fewer."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_size, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        shape = (trees, 2**max_depth)
        forest = cls(np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape))

        def split_node(tree: int, node: int, depth: int, samples: np.ndarray) -> None:
            varying_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == max_depth or not len(varying_features):
                leaf = (node << max_depth - depth) - 2**max_depth
                forest.paths[tree, leaf] = (
                    depth + average_path_length(len(samples))
                ) / average_path_length(sample_size)
                return
            values = samples[
                :, (feature := varying_features[rng.integers(len(varying_features))])
            ]
            threshold = rng.uniform(values.min(), values.max())
            forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
            split_node(tree, 2 * node, depth + 1, samples[values < threshold])
            split_node(tree, 2 * node + 1, depth + 1, samples[values >= threshold])

        for tree in range(trees if sample_size > 1 else 0):
            split_node(
                tree, 1, 0, points[rng.choice(len(points), sample_size, replace=False)]
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score: near 1 if quickly isolated, 0.5 at average depth."""
        num_trees, num_leaves = self.paths.shape
        tree_indices = np.arange(num_trees)
        row_indices = np.arange(len(points))[:, None]
        nodes = np.ones((len(points), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                points[row_indices, self.features[tree_indices, nodes]]
                >= self.cuts[tree_indices, nodes]
            )
        return 2 ** -self.paths[tree_indices, nodes - num_leaves].mean(axis=1)
