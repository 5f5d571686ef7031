"""Gradient-boosted regression trees for a yes/no question, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """Complete binary trees of equal depth; node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    """(trees, inner nodes)"""
    threshold: np.ndarray
    """(trees, inner nodes); larger values go right."""
    value: np.ndarray
    """(trees, leaves)"""
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2) -> Trees:
    """Minimise logistic loss with second-order steps over binned features."""
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, steps)) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    odds = np.full(len(y), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, bins in enumerate(binned):
                key = (node - first) * BINS + bins
                left = [np.bincount(key, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, curve)]
                whole = [c[:, -1:] for c in left]
                gain = sum(g**2 / (h + 1) for g, h in (left, (whole[0] - left[0], whole[1] - left[1])))
                gain = (gain - whole[0] ** 2 / (whole[1] + 1))[:, : len(edges[f])]
                if gain.shape[1]:
                    cut = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(width), cut] > best)
                    best[better] = gain[better, cut[better]]
                    feature[t, first + better], threshold[t, first + better] = f, edges[f][cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        sums = [np.bincount(leaf, w, inner + 1) for w in (slope, curve)]
        value[t] = rate * sums[0] / (sums[1] + 1)
        odds += value[t][leaf]
    return Trees(feature, threshold, value, start)
