"""Viterbi search over many short words at once, in numpy."""

from __future__ import annotations

import numpy as np

_BASE, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = 18


class PieceTable:
    """Hash table of pieces and their beginnings: score and id by text hash."""

    def __init__(self, nodes: dict[str, tuple[float, int]]):
        bits = max(SLOT_BITS, (4 * len(nodes)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.score, self.number = np.zeros(1 << bits), np.full(1 << bits, -1, np.int32)
        for text, (score, number) in nodes.items():
            key = 0
            for char in text:
                key = (key * int(_BASE) + ord(char) + 1) & 0xFFFFFFFFFFFFFFFF
            slot = (key * int(_SPREAD) & 0xFFFFFFFFFFFFFFFF) >> int(self.shift)
            while self.keys[slot]:
                if self.keys[slot] == key:
                    raise ValueError("two pieces have one hash")
                slot = (slot + 1) & self.mask
            self.keys[slot], self.score[slot], self.number[slot] = key, score, number

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1."""
        slots = (keys * _SPREAD >> self.shift).astype(np.int64)
        there = self.keys[slots]
        open_ = np.flatnonzero((there != keys) & (there != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            there[open_] = self.keys[slots[open_]]
            open_ = open_[(there[open_] != keys[open_]) & (there[open_] != 0)]
        slots[there == 0] = -1
        return slots


def best_paths(chars: np.ndarray, lengths: np.ndarray, table: PieceTable, longest: int, unknown: float,
               unknown_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best path through each row of ``chars`` and their number.

    Rows hold code points padded with zeros; characters without a piece must be
    ASCII and get the id in ``unknown_ids``.
    """
    rows, width = chars.shape
    chars = np.ascontiguousarray(chars.T).astype(np.uint64)
    score = np.full((width + 1, rows), -np.inf)
    score[0] = 0
    back, ids = np.zeros((width + 1, rows), np.int16), np.zeros((width + 1, rows), np.int32)

    def improve(at: np.ndarray, begin: int, end: int, value: np.ndarray, number: np.ndarray) -> None:
        better = np.flatnonzero(value > score[end][at])
        at = at[better]
        score[end][at], back[end][at], ids[end][at] = value[better], begin, number[better]

    for begin in range(width):
        at = inside = np.flatnonzero(lengths > begin)
        key, single = np.zeros(len(at), np.uint64), np.zeros(rows, bool)
        for end in range(begin + 1, min(begin + longest, width) + 1):
            if not len(at):
                break
            # Behind the end of a word stands a zero, which no piece contains.
            key = key * _BASE + chars[end - 1][at] + np.uint64(1)
            slot = table.find(key)
            known = np.flatnonzero(slot >= 0)
            at, key, slot = at[known], key[known], slot[known]
            number = table.number[slot]
            whole = np.flatnonzero(number >= 0)
            improve(at[whole], begin, end, score[begin][at[whole]] + table.score[slot[whole]], number[whole])
            if end == begin + 1:
                single[at[whole]] = True
        lost = inside[~single[inside]]
        improve(lost, begin, begin + 1, score[begin][lost] + unknown,
                unknown_ids[np.minimum(chars[begin][lost], np.uint64(127)).astype(np.int64)])

    out, count, at = np.zeros((rows, width), np.int32), np.zeros(rows, np.int64), lengths.copy()
    while (left := np.flatnonzero(at > 0)).size:
        count[left] += 1
        out[left, width - count[left]] = ids[at[left], left]
        at[left] = back[at[left], left]
    return out, count
