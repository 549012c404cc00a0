"""Exact quantiles in bounded memory, for columns with any number of values.

Each pass counts the rows below, at and between a few cut values and sketches
the rows between them.  The sketch places a wanted rank between two new cuts
that hold a small part of those rows, and the next pass looks only there.  A
value is taken only when the counts prove that it has the wanted rank, so the
sketch decides how many passes are needed (three for a million rows, about five
for a trillion) but never the result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points read from each sketch; its own rank error is a tenth of their distance.
POINTS = 1000


def _sketches(values: DataFrame, cuts: dict[str, list[float]]) -> dict[str, dict[int, tuple]]:
    """Per column and cell the row count and evenly spaced values.  Odd cells hold
    the rows equal to a cut, even ones the rows between cuts."""
    entries = []
    for c, bounds in cuts.items():
        v = F.col(f"`{c}`").cast("double")
        cell = sum(((v > x).cast("int") + (v >= x).cast("int") for x in bounds), F.lit(0))
        entries.append(F.struct(F.lit(c).alias("column_name"), v.alias("value"), cell.alias("cell")))
    between = F.when(F.col("cell") % 2 == 0, F.col("value"))
    rows = (values.select(F.inline(F.array(*entries)))
            .filter(F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy("column_name", "cell")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(between, [i / POINTS for i in range(POINTS + 1)], 10 * POINTS).alias("points"))
            .collect())  # a few cells per column
    out: dict[str, dict[int, tuple]] = {c: {} for c in cuts}
    for r in sorted(rows, key=lambda r: r["cell"]):
        out[r["column_name"]][r["cell"]] = (r["n"], r["points"])
    return out


def _next_cuts(points: list[float], rank: int, n: int) -> set[float]:
    """Values that enclose the given rank of ``n`` sketched rows; the value itself
    where each row has its own point."""
    at = (rank + 1) * POINTS // n
    return {points[at]} if n <= POINTS else {points[max(at - 1, 0)], points[min(at + 2, POINTS)]}


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float | None]]:
    """Per column its quantiles, by linear interpolation between the two values
    next to position share * (n - 1).  Nulls and NaN are skipped; a column without
    other values gives None."""
    values = df.select(*[F.col(f"`{c}`") for c in columns]).persist()
    spots: dict[str, list[float]] = {}
    found: dict[str, dict[int, float]] = {c: {} for c in columns}
    cuts: dict[str, list[float]] = {c: [] for c in columns}
    try:
        while cuts:
            following = {}
            for c, cells in _sketches(values, cuts).items():
                if c not in spots:
                    n_values = sum(n for n, _ in cells.values())
                    spots[c] = [s * (n_values - 1) for s in shares] if n_values else []
                fresh: set[float] = set()
                for rank in {f(p) for p in spots[c] for f in (math.floor, math.ceil)} - found[c].keys():
                    below = 0
                    for cell, (n, points) in cells.items():
                        if rank < below + n:
                            break
                        below += n
                    if cell % 2:
                        found[c][rank] = cuts[c][cell // 2]
                    else:
                        # The old cuts around the cell stay, so it shrinks with every pass.
                        fresh |= _next_cuts(points, rank - below, n) | set(cuts[c][max(cell // 2 - 1, 0):cell // 2 + 1])
                if fresh:
                    following[c] = sorted(fresh)
            cuts = following
    finally:
        values.unpersist()
    return {c: [_between(found[c], p) for p in spots[c]] or [None] * len(shares) for c in columns}


def _between(values: dict[int, float], position: float) -> float:
    low, part = values[math.floor(position)], position % 1
    return low if not part else low * (1 - part) + values[math.ceil(position)] * part
