"""A k-d tree that divides the space of feature vectors into leaves.

A node divides its vectors at the middle of the feature in which they vary most.
Rows find their own leaf, and all leaves within a distance, as whole arrays.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class SpaceTree:
    """Node 0 is the root; ``left`` is the first of two neighbouring children, 0 in a
    leaf, and the second child gets values above ``cut``.  ``leaf`` numbers the leaves.
    ``lo`` and ``hi`` bound the rows below each node."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    leaf: np.ndarray
    lo: np.ndarray | None = None
    hi: np.ndarray | None = None

    @property
    def leaves(self) -> int:
        return int((self.left == 0).sum())

    def place(self, x: np.ndarray) -> np.ndarray:
        """The number of the leaf that holds each row."""
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(rows := rows[self.left[node[rows]] > 0]):
            at = node[rows]
            node[rows] = self.left[at] + (x[rows, self.feature[at]] > self.cut[at])
        return self.leaf[node]

    def with_boxes(self, leaves: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> SpaceTree:
        """The tree with the bounds of the rows in its leaves; a leaf left out has no rows."""
        low, high = np.full((len(self.left), lo.shape[1]), np.inf), np.full((len(self.left), lo.shape[1]), -np.inf)
        node = np.flatnonzero(self.left == 0)[np.argsort(self.leaf[self.left == 0])][leaves]
        low[node], high[node] = lo, hi
        for parent in np.flatnonzero(self.left)[::-1]:
            pair = slice(self.left[parent], self.left[parent] + 2)
            low[parent], high[parent] = low[pair].min(axis=0), high[pair].max(axis=0)
        return replace(self, lo=low, hi=high)

    def within(self, x: np.ndarray, r2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a leaf whose box is no farther than the root of ``r2``."""
        row, node, found = np.arange(len(x)), np.zeros(len(x), np.int64), []
        while len(row):
            end = self.left[node] == 0
            found.append((row[end], self.leaf[node[end]]))
            row, node = np.repeat(row[~end], 2), (self.left[node[~end]][:, None] + np.arange(2)).ravel()
            full = self.lo[node, 0] <= self.hi[node, 0]
            row, node = row[full], node[full]
            at = x[row]
            gap = np.maximum(np.maximum(self.lo[node] - at, at - self.hi[node]), 0)
            near = np.einsum("ij,ij->i", gap, gap) <= r2[row]
            row, node = row[near], node[near]
        return tuple(np.concatenate(part) for part in zip(*found))


def grown(sample: np.ndarray, leaves: int) -> SpaceTree:
    """A tree with up to ``leaves`` leaves that hold about the same share of the sample."""
    feature, cut, left = [0], [0.0], [0]
    waiting = [(0, sample, leaves)]
    for node, x, wanted in waiting:
        if wanted < 2 or len(x) < 2:
            continue
        widest = int(x.var(axis=0).argmax())
        values = np.sort(x[:, widest])
        if values[0] == values[-1]:
            continue
        middle = values[(len(values) - 1) * (wanted // 2) // wanted]
        # Rows at the cut go left, so the greatest value cannot be the cut.
        feature[node], cut[node] = widest, middle if middle < values[-1] else values[values < values[-1]][-1]
        left[node] = len(left)
        low = x[:, widest] <= cut[node]
        for part, share in ((x[low], wanted // 2), (x[~low], wanted - wanted // 2)):
            waiting.append((len(left), part, share))
            feature.append(0)
            cut.append(0.0)
            left.append(0)
    ends = np.array(left) == 0
    return SpaceTree(np.array(feature), np.array(cut), np.array(left), np.where(ends, ends.cumsum() - 1, -1))
