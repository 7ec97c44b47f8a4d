"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): outliers are isolated in fewer splits.

As in a random cut forest (Guha et al., ICML 2016), each split is sampled uniformly over the summed
side lengths of the node's bounding box. A scored point outside a bounding box has a known
probability of being isolated at that node, and its path length is the expected value under those
probabilities. A point far outside the training data therefore scores higher than one on its
boundary, a distinction that standard isolation trees cannot make.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class _IsolationTree:
    """An array-backed binary tree in which node ``n`` has children ``2n`` and ``2n + 1``.

    Leaves have an infinite split threshold in ``cuts``, and ``below`` holds the expected number of
    additional splits needed to isolate their points.
    """

    lows: np.ndarray
    highs: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    below: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> _IsolationTree:
        n_nodes = 2 << math.ceil(math.log2(len(points)))
        bounds = np.zeros((2, n_nodes, points.shape[1]))
        tree = cls(
            *bounds,
            np.zeros(n_nodes, np.intp),
            np.full(n_nodes, np.inf),
            np.zeros(n_nodes),
        )
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            low, high = tree.lows[node], tree.highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            cumulative_ranges = np.cumsum(high - low)
            if 2 * node >= n_nodes or not cumulative_ranges[-1]:
                tree.below[node] = average_path_length(len(node_points))
                continue
            feature = np.searchsorted(
                cumulative_ranges, rng.uniform(0, cumulative_ranges[-1]), "right"
            )
            threshold = rng.uniform(
                low[feature], np.nextafter(high[feature], low[feature])
            )
            tree.features[node], tree.cuts[node] = feature, threshold
            right_mask = node_points[:, feature] > threshold
            stack += [
                (2 * node, node_points[~right_mask]),
                (2 * node + 1, node_points[right_mask]),
            ]
        return tree

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        range_sums = (self.highs - self.lows).sum(axis=1)
        nodes = np.ones(len(points), np.intp)
        lengths = np.zeros(len(points))
        reach_prob = np.ones(len(points))
        for _ in range(len(self.cuts).bit_length() - 1):
            clipped = np.clip(points, self.lows[nodes], self.highs[nodes])
            box_distance = np.abs(points - clipped).sum(axis=1)
            isolation_prob = box_distance / np.maximum(
                box_distance + range_sums[nodes], np.finfo(float).tiny
            )
            thresholds = self.cuts[nodes]
            is_leaf = np.isinf(thresholds)
            lengths += reach_prob * np.where(
                is_leaf, isolation_prob + (1 - isolation_prob) * self.below[nodes], 1
            )
            reach_prob *= np.where(is_leaf, 0, 1 - isolation_prob)
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.features[nodes]] > thresholds
            )
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees over features scaled by ``units``."""

    trees: list[_IsolationTree]
    units: np.ndarray
    tree_rows: int

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, tree_rows: int, min_scale: float, seed: int
    ) -> IsolationForest:
        """Fit each tree on a random sample of ``tree_rows`` points, or on all if there are fewer.

        Each feature is divided by its range or by ``min_scale``, whichever is larger.
        """
        if len(points) < 2:
            return cls([], np.ones(1), len(points))
        rng, tree_rows = np.random.default_rng(seed), min(tree_rows, len(points))
        scales = np.maximum(np.ptp(points, axis=0), min_scale)
        samples = (
            rng.choice(points, tree_rows, replace=False) / scales for _ in range(trees)
        )
        return cls(
            [_IsolationTree.grow(sample, rng) for sample in samples], scales, tree_rows
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1 (higher is more anomalous), or 0.5 if there are no trees."""
        if not self.trees:
            return np.full(len(points), 0.5)
        scaled = points / self.units
        mean_path_length = sum(tree.path_lengths(scaled) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_path_length / average_path_length(self.tree_rows))


def average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / n for n in range(2, n_points + 1))
