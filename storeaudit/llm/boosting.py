"""Gradient-boosted decision trees for two classes, small enough to train on the driver from a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth: split features and values by level, and values of the leaves."""

    features: np.ndarray   # tree, inner node
    values: np.ndarray     # tree, inner node: go right where the feature is greater
    leaves: np.ndarray     # tree, leaf

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        depth = self.leaves.shape[1].bit_length() - 1
        for feature, value, leaf in zip(self.features, self.values, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > value[node])
            total += leaf[node - len(feature)]
        return total


def train(rows: np.ndarray, positive: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Fit by Newton boosting of the logistic loss over binned features."""
    count, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1], method="lower")) for f in range(width)]
    bins = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    inner, score = 2 ** depth - 1, np.zeros(count)
    features, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = positive - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, size = 2 ** level - 1, 2 ** level
            best = np.full(size, 1e-6)
            for f in range(width):
                at = (node - first) * BINS + bins[:, f]
                g, h = (np.bincount(at, x, size * BINS).reshape(size, BINS).cumsum(axis=1) for x in (slope, bend))
                gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, :len(cuts[f])]
                top = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(size), top] > best)
                best[better] = gain[better, top[better]]
                features[tree, first + better], values[tree, first + better] = f, cuts[f][top[better]]
            node = 2 * node + 1 + (rows[np.arange(count), features[tree, node]] > values[tree, node])
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        score += leaves[tree, leaf]
    return BoostedTrees(features, values, leaves)
