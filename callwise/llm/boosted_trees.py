"""Gradient-boosted trees over feature histograms, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees: node ``i`` has children ``2i+1`` (value at or
    below the threshold) and ``2i+2``; all trees share one shape."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all trees walked level by level."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        for _ in range(self.depth):
            value = np.take_along_axis(x, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        z = self.bias + self.leaf[trees, node - (2 ** self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, bins: int = 64,
                      rate: float = 0.15, l2: float = 1.0, min_weight: float = 1.0) -> BoostedTrees:
    """Fit by second-order boosting; split candidates are the features' quantiles.

    Without rows, or with one class only, the trees stay empty and the base
    rate is returned for every row.
    """
    nodes = 2 ** depth - 1
    base = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(base / (1 - base)))
    feature = np.zeros((rounds, nodes), dtype=np.int64)
    threshold = np.full((rounds, nodes), np.inf)
    leaf = np.zeros((rounds, nodes + 1))
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(feature, threshold, leaf, bias, depth)

    edges = [np.unique(np.quantile(c, np.arange(1, bins) / bins, method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    limits = np.full((x.shape[1], bins), np.inf)
    for f, e in enumerate(edges):
        limits[f, :len(e)] = e
    z, rows = np.full(len(y), bias), np.arange(len(y))
    for t in range(rounds):
        p = 1 / (1 + np.exp(-z))
        g, h = p - y, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            width = 2 ** level
            at = node[:, None] * bins + binned
            left_g, left_h = (np.stack([np.bincount(at[:, f], v, width * bins) for f in range(x.shape[1])], axis=1)
                              .reshape(width, bins, -1).cumsum(axis=1) for v in (g, h))
            all_g, all_h = left_g[:, -1:], left_h[:, -1:]
            right_g, right_h = all_g - left_g, all_h - left_h
            gain = left_g ** 2 / (left_h + l2) + right_g ** 2 / (right_h + l2) - all_g ** 2 / (all_h + l2)
            gain[(left_h < min_weight) | (right_h < min_weight)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            bin_at, f_at = np.divmod(best, x.shape[1])
            useful = gain.reshape(width, -1)[np.arange(width), best] > 1e-9
            first = width - 1
            feature[t, first:first + width] = f_at
            threshold[t, first:first + width] = np.where(useful, limits[f_at, bin_at], np.inf)
            right = useful[node] & (binned[rows, f_at[node]] > bin_at[node])
            node = 2 * node + right
        leaf[t] = -rate * np.bincount(node, g, nodes + 1) / (np.bincount(node, h, nodes + 1) + l2)
        z = z + leaf[t, node]
    return BoostedTrees(feature, threshold, leaf, bias, depth)
