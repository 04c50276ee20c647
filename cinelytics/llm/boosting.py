"""Gradient-boosted trees for two classes, on features that fit in one task's memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass
class Trees:
    """Complete trees of equal depth.

    ``feature`` and ``cut`` have a row per tree and a column per inner node, in
    breadth-first order; a row goes right where its feature is above the cut.
    """

    start: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for every row."""
        out = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > cut[node])
            out += leaf[node - inner]
        return out


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              penalty: float = 2.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss, with splits at quantiles of each feature."""
    n, width = rows.shape
    cuts = np.quantile(rows, np.arange(1, _BINS) / _BINS, axis=0).T
    cells = np.stack([np.searchsorted(cuts[k], rows[:, k], side="left") for k in range(width)], axis=1)
    flat = cells + np.arange(width) * _BINS
    rate_of_one = np.clip(labels.mean(), 0.01, 0.99)
    model = Trees(float(np.log(rate_of_one / (1 - rate_of_one))), np.zeros((trees, 2 ** depth - 1), dtype=np.int64),
                  np.full((trees, 2 ** depth - 1), np.inf), np.zeros((trees, 2 ** depth)))
    score = np.full(n, model.start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * width * _BINS + flat).ravel()
            left, weight = (np.bincount(at, np.repeat(v, width), nodes * width * _BINS)
                            .reshape(nodes, width, _BINS).cumsum(axis=2) for v in (slope, bend))
            total, mass = left[:, :1, -1:], weight[:, :1, -1:]
            gain = (left ** 2 / (weight + penalty) + (total - left) ** 2 / (mass - weight + penalty)
                    - total ** 2 / (mass + penalty))[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            use = gain[np.arange(nodes), best] > 1e-6
            feature, cell = best // (_BINS - 1), best % (_BINS - 1)
            model.feature[t, first:first + nodes] = feature
            model.cut[t, first:first + nodes] = np.where(use, cuts[feature, cell], np.inf)
            mine = node - first
            node = 2 * node + 1 + (rows[np.arange(n), feature[mine]] > model.cut[t, node])
        leaf = node - (2 ** depth - 1)
        model.leaf[t] = rate * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, bend, 2 ** depth) + penalty)
        score += model.leaf[t][leaf]
    return model
