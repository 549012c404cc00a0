"""Suffix arrays of one shard in numpy: sorting, common prefixes, search."""

from __future__ import annotations

import numpy as np


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and for each the range it comes from."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def packed_bytes(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one big-endian number (zeros beyond the end)."""
    padded = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(text)]
    return out


def sort_suffixes(first: np.ndarray, width: int, depth: int) -> np.ndarray:
    """Positions in the order of their next ``depth`` symbols or more.

    ``first`` orders the positions by their next ``width`` symbols.  Groups of
    equal suffixes are refined by the rank of the suffix ``width`` further on,
    which doubles the sorted width each time (Larsson and Sadakane); suffixes
    that are alone in their group are not touched again.
    """
    n = len(first)
    order = np.argsort(first)
    ranked = first[order]
    new = np.ones(n + 1, dtype=bool)
    new[1:n] = ranked[1:] != ranked[:-1]
    rank = np.zeros(n + 1, dtype=np.int64)
    rank[order] = 1 + np.maximum.accumulate(np.where(new[:n], np.arange(n), 0))
    slots = np.flatnonzero(~(new[:-1] & new[1:]))
    while len(slots) and width < depth:
        suffixes = order[slots]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + width, n)]
        within = np.argsort(key)
        suffixes, key = suffixes[within], key[within]
        order[slots] = suffixes
        new = np.ones(len(slots) + 1, dtype=bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[suffixes] = 1 + np.maximum.accumulate(np.where(new[:-1], slots, 0))
        slots = slots[~(new[:-1] & new[1:])]
        width *= 2
    return order


def common_prefixes(packed: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before, up to ``most``.

    ``order`` must be complete, not only up to some depth.  Uses Kasai's bound: a suffix that starts d bytes later shares at most d
    bytes less with its predecessor.  Positions are filled in from coarse to
    fine steps, each starting at the bound its left neighbour gives.
    """
    n = len(packed)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int64)
    ends = np.concatenate([packed, np.zeros(1, np.uint64)])
    step = 512
    while step:
        at = np.arange(0, n, step) if step == 512 else np.arange(step, n, 2 * step)
        length = np.maximum(shared[at - step] - step, 0) if step < 512 else np.zeros(len(at), np.int64)
        open_ = np.flatnonzero((before[at] >= 0) & (length < most))
        length[before[at] < 0] = 0
        while len(open_):
            x, y = at[open_] + length[open_], before[at[open_]] + length[open_]
            differ = ends[np.minimum(x, n)] ^ ends[np.minimum(y, n)]
            equal = sum((differ >> np.uint64(shift) == 0).astype(np.int64) for shift in range(0, 64, 8))
            length[open_] += np.minimum(equal, n - np.maximum(x, y))
            open_ = open_[(equal == 8) & (np.maximum(x, y) + 8 < n) & (length[open_] < most)]
        shared[at] = np.minimum(length, most)
        step //= 2
    return shared[order]


def find(text: np.ndarray, order: np.ndarray, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``order`` the suffixes that begin with each pattern start and end.

    Binary search for all rows of ``patterns`` at once; only the first
    ``lengths`` symbols of a row count.
    """
    width = patterns.shape[1]
    padded = np.concatenate([text, np.full(width, text.dtype.type(0))])
    rows, counts = np.arange(len(patterns)), np.arange(width) < lengths[:, None]

    def bound(after_equal: bool) -> np.ndarray:
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(order), np.int64)
        while (low < high).any():
            middle = (low + high) // 2
            part = padded[order[np.minimum(middle, len(order) - 1)][:, None] + np.arange(width)]
            differs = (part != patterns) & counts
            first = differs.argmax(axis=1)
            less = np.where(differs[rows, first], part[rows, first] < patterns[rows, first], after_equal)
            going = low < high
            low, high = np.where(going & less, middle + 1, low), np.where(going & ~less, middle, high)
        return low

    return bound(False), bound(True)
