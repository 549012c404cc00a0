"""Exact nearest rows inside one task, with NumPy.

The rows of a block lie in the leaves of a k-d tree, so that a row is compared with
the leaves within its reach only.  Equal distances go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np

from callwise.operators.space_tree import SpaceTree, grown

LEAF_ROWS = 256
#: Rows whose distances to a leaf are held at once, and that go down a tree at once.
QUERY_CHUNK = 256
ROWS_AT_ONCE = 4096

#: Row number, neighbour id and squared distance of some candidates.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


def _joined(parts: list[Candidates]) -> Candidates:
    return tuple(np.concatenate(part) for part in zip((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), *parts))


def within(tree: SpaceTree, x: np.ndarray, r2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``tree.within`` in bounded steps."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(x), ROWS_AT_ONCE):
        row, leaf = tree.within(x[start:start + ROWS_AT_ONCE], r2[start:start + ROWS_AT_ONCE])
        found.append((row + start, leaf))
    return tuple(np.concatenate(part) for part in zip(*found))


def _place_in_run(values: np.ndarray) -> np.ndarray:
    """0, 1, 2... within each run of equal values."""
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return np.arange(len(values)) - np.repeat(first, np.diff(first, append=len(values)))


def best(found: Candidates, k: int) -> Candidates:
    """The k nearest candidates of each row, row by row and nearest first."""
    row, nb_id, d2 = found
    order = np.lexsort((nb_id, d2, row))
    order = order[_place_in_run(row[order]) < k]
    return row[order], nb_id[order], d2[order]


def nearest(x: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int, own: np.ndarray | None = None) -> Candidates:
    """At least the k nearest of ``points``, which are in the order of their ``ids``, for
    each row of ``x``.  A row is no neighbour of itself: its id is in ``own``."""
    k, found, squares = min(k, len(ids) - (own is not None)), [], (points ** 2).sum(axis=1)
    if k < 1:
        return _joined([])
    for start in range(0, len(x), QUERY_CHUNK):
        q = x[start:start + QUERY_CHUNK]
        # Exact for whole numbers as long as the squares stay below 2^53.
        d2 = (q ** 2).sum(axis=1)[:, None] + squares - 2 * (q @ points.T)
        if own is not None:
            d2[own[start:start + QUERY_CHUNK, None] == ids] = np.inf
        if k == 1:
            # The first of equal distances has the smallest id.
            row, column = np.arange(len(q)), d2.argmin(axis=1)
        else:
            row, column = np.nonzero(d2 <= np.partition(d2, k - 1, axis=1)[:, k - 1:k])
        found.append((row + start, ids[column], d2[row, column]))
    return _joined(found)


class Block:
    """Rows to search for up to ``k`` neighbours."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.ids, self.x, self.k = ids, x, k
        tree = grown(x, math.ceil(len(x) / LEAF_ROWS))
        self.leaf = tree.place(x)
        order = np.lexsort((ids, self.leaf))
        self.rows = np.split(order, np.bincount(self.leaf, minlength=tree.leaves).cumsum()[:-1])
        self.points = [self._near(rows) if len(rows) > 2 * LEAF_ROWS else rows for rows in self.rows]
        full = np.array([leaf for leaf, rows in enumerate(self.rows) if len(rows)])
        self.tree = tree.with_boxes(full, *(np.array([end(x[self.rows[leaf]], axis=0) for leaf in full]) for end in (np.min, np.max)))

    def _near(self, rows: np.ndarray) -> np.ndarray:
        """The rows of a crowded leaf without those that so many equal ones precede that
        they are nobody's neighbours."""
        _, vector = np.unique(self.x[rows], axis=0, return_inverse=True)
        order = np.argsort(vector.ravel(), kind="stable")
        return rows[np.sort(order[_place_in_run(vector.ravel()[order]) <= self.k])]

    def inside(self) -> Candidates:
        """The k nearest other rows of each row."""
        found = []
        for rows, points in zip(self.rows, self.points):
            row, nb_id, d2 = nearest(self.x[rows], self.ids[points], self.x[points], self.k, self.ids[rows])
            found.append((rows[row], nb_id, d2))
        first = best(_joined(found), self.k)
        return best(_joined([first, self.visited(self.x, farthest(first, len(self.x), self.k), self.leaf)]), self.k)

    def visited(self, x: np.ndarray, r2: np.ndarray, known: np.ndarray | None = None) -> Candidates:
        """Candidates for the rows of ``x``, no farther than the root of ``r2``, from all
        leaves but the one in ``known``."""
        row, leaf = within(self.tree, x, r2)
        if known is not None:
            row, leaf = row[leaf != known[row]], leaf[leaf != known[row]]
        order, found = np.argsort(leaf, kind="stable"), []
        row, leaf = row[order], leaf[order]
        for rows in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(leaf)) + 1) if len(leaf) else []:
            some, points = row[rows], self.points[leaf[rows[0]]]
            at, nb_id, d2 = nearest(x[some], self.ids[points], self.x[points], self.k)
            near = d2 <= r2[some[at]]
            found.append((some[at[near]], nb_id[near], d2[near]))
        return _joined(found)


def farthest(found: Candidates, n: int, k: int) -> np.ndarray:
    """Squared distance of the last of k neighbours of each of n rows; infinite if there are fewer."""
    r2, count = np.full(n, np.inf), np.bincount(found[0], minlength=n)
    r2[count == k] = found[2][count.cumsum()[count == k] - 1]
    return r2
