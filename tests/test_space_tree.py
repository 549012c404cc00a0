"""Leaves of the tree that divides feature vectors, against all distances."""

import numpy as np

from callwise.operators.space_tree import grown


def test_few_leaves_are_in_reach_and_none_is_missed():
    rng = np.random.default_rng(4)
    # Groups that only all five features together keep apart.
    x = (rng.integers(0, 2, (6000, 5)) * 1000 + rng.integers(0, 60, (6000, 5))).astype(float)
    tree = grown(x[:1500], 64)
    leaf = tree.place(x)
    assert tree.leaves == 64 and np.bincount(leaf).max() < 300
    held = np.unique(leaf)
    tree = tree.with_boxes(held, *(np.array([f(x[leaf == c], axis=0) for c in held]) for f in (np.min, np.max)))
    d2 = ((x[:300, None] - x[None]) ** 2).sum(axis=2)
    d2[np.arange(300), np.arange(300)] = np.inf
    nearest = d2.min(axis=1)
    row, cell = tree.within(x[:300], nearest)
    met = set(zip(row.tolist(), cell.tolist()))
    assert all((r, leaf[c]) in met for r, c in zip(*np.nonzero(d2 <= nearest[:, None])))
    assert len(met) < 4 * 300


def test_equal_vectors_stay_in_one_leaf():
    tree = grown(np.ones((50, 3)), 8)
    assert tree.leaves == 1 and tree.place(np.ones((4, 3))).tolist() == [0] * 4
