"""Exact k-nearest-neighbour search over integer feature vectors.

Spark has no exact k-NN join, and a cross join is quadratic, so the search is
blocked:

1. A k-d tree over all features, with its cuts taken from a bounded sample, deals the
   rows into blocks of about ``max_block`` rows (:mod:`space_tree`).  The sample only
   decides where the cuts are.  Blocks that turn out larger, such as many equal rows,
   are split by a seeded hash of the row id.
2. One task finds every row's k nearest block-mates (:mod:`near_rows`).  The k-th
   distance ``r`` bounds the true k-th distance.
3. A row can only have closer neighbours in blocks whose bounding box lies within
   ``r``.  Blocks are large, so few rows have any, and only these travel.  They are
   dealt into groups of about ``GROUP_ROWS``, each searched with its own copy of the
   block, so no task loads all rows that reach a popular one.
4. What they find there is merged per row and the k best kept with a group-limited
   window (ranked by squared distance, then neighbour id).

Distances are computed exactly in float64 on integer features.  Ties at equal
distance go to the smaller neighbour id; identical vectors are distinct
neighbours at distance 0.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.operators.near_rows import Block, best, farthest, within
from callwise.operators.space_tree import SpaceTree, grown
from callwise.session import stored

MAX_BLOCK = 32_768
GROUP_ROWS = 65_536
#: Smaller tables get smaller blocks, so that every core has a few, down to this size.
BLOCKS_PER_CORE = 4
LEAST_BLOCK = 1024
#: Rows that place the cuts of the tree, for each block and at most.
SAMPLE_PER_BLOCK = 50
SAMPLE_ROWS = 500_000

CANDIDATES_SCHEMA = "id long, nb_id long, d2 double"


def _matrix(pdf: pd.DataFrame, col: str) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype="float64") for v in pdf[col]])


def knn(points: DataFrame, k: int, id_col: str = "id", vec_col: str = "features",
        max_block: int = MAX_BLOCK, seed: int = 42) -> DataFrame:
    """(id, rank, neighbour_id, distance) for the k nearest other rows of each row.

    The input is cached while the search runs and the answer is written to
    the shared work folder.
    """
    base = points.select(F.col(id_col).cast("long").alias("id"),
                         F.transform(F.col(vec_col), lambda x: x.cast("double")).alias("x"))
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    held = [base]
    try:
        result = _search(base, k, max_block, seed, held)
        if result is None:
            return points.sparkSession.createDataFrame([], "id long, rank int, neighbour_id long, distance double")
        # The search reads its input several times; with the answer stored, the
        # cached input can be released.
        return stored(result)
    finally:
        for table in held:
            table.unpersist()


def knn_within(points: DataFrame, part: str, k: int) -> DataFrame:
    """(part, id, rank, neighbour_id): the k nearest rows of each row of ``points``
    (part, row_id, features) within its own part, for all parts in one search.

    The number of the part becomes one more feature, with steps that are longer than
    the way between any two rows of one part.
    """
    width = points.select(F.max(F.size("features"))).first()[0] or 0
    bounds = points.agg(F.max(part).alias("last"), *(
        (F.max(F.col("features")[i]) - F.min(F.col("features")[i])).cast("double") for i in range(width))).first()
    parts, step = (bounds["last"] or 0) + 1, 1 + math.ceil(math.hypot(*(b or 0.0 for b in bounds[1:])))
    apart = points.select((F.col("row_id") * parts + F.col(part)).alias("id"),
                          F.concat(F.array(F.col(part).cast("bigint") * step), F.col("features").cast("array<bigint>")).alias("features"))
    return (knn(apart, k).where(F.pmod("id", F.lit(parts)) == F.pmod("neighbour_id", F.lit(parts)))
            .select(F.pmod("id", F.lit(parts)).cast("int").alias(part), F.expr(f"(id - pmod(id, {parts})) div {parts}").alias("id"), "rank",
                    F.expr(f"(neighbour_id - pmod(neighbour_id, {parts})) div {parts}").alias("neighbour_id")))


def deal(reach: DataFrame, pts: DataFrame, group_rows: int) -> tuple[DataFrame, DataFrame]:
    """Rows by the block they reach, and the rows of the blocks (``b_`` columns), both with
    the group (``deal``) in which they meet: about ``group_rows`` rows and a copy of the block."""
    # One row for each block.
    groups = F.broadcast(reach.groupBy("cell", "sub").agg(F.ceil(F.count("*") / group_rows).alias("groups")))
    rows = reach.join(groups, ["cell", "sub"]).withColumn("deal", F.pmod(F.xxhash64("id"), "groups")).drop("groups")
    copies = pts.join(groups, ["cell", "sub"]).withColumn("deal", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)))
    return rows, copies.select(*[F.col(c).alias("b_" + c) for c in ("id", "x", "cell", "sub", "deal")])


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _tree(pts: DataFrame, n: int, max_block: int, seed: int) -> SpaceTree:
    leaves = min(math.ceil(n / max_block), SAMPLE_ROWS // SAMPLE_PER_BLOCK)
    if leaves == 1:
        return grown(np.zeros((0, 1)), 1)
    share = min(1.0, leaves * SAMPLE_PER_BLOCK / n)
    drawn = pts.where(F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("x")
    return grown(_vectors(drawn.toArrow().column(0).combine_chunks()), leaves)


def _lists(row: np.ndarray, n: int, *columns: np.ndarray) -> list[pa.Array]:
    """A list for each of n rows from values in the order of the rows."""
    ends = pa.array(np.append(0, np.bincount(row, minlength=n).cumsum()).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns]


def _search(pts: DataFrame, k: int, max_block: int, seed: int, held: list[DataFrame]) -> DataFrame | None:
    """The k best per row, or None without rows.  Tables cached on the way are added to ``held``."""
    n = pts.count()
    if n == 0:
        return None

    # 1. a block for each row
    cores = pts.sparkSession.sparkContext.defaultParallelism
    max_block = min(max_block, max(LEAST_BLOCK, math.ceil(n / (BLOCKS_PER_CORE * cores))))
    tree = _tree(pts, n, max_block, seed)

    def place(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.place(_vectors(batch.column(1))))], names=["id", "x", "cell"])

    pts = pts.mapInArrow(place, "id long, x array<double>, cell long")
    width = pts.select(F.size("x")).first()[0]
    # One row for each leaf, and their number is bounded.
    boxes = pts.groupBy("cell").agg(F.count("*").alias("rows"), F.array(*(F.min(F.col("x")[i]) for i in range(width))).alias("lo"),
                                    F.array(*(F.max(F.col("x")[i]) for i in range(width))).alias("hi")).toPandas()
    subs = np.ones(tree.leaves, np.int64)
    subs[boxes["cell"]] = np.ceil(boxes["rows"] / (2 * max_block))
    tree = tree.with_boxes(boxes["cell"].to_numpy(), _matrix(boxes, "lo"), _matrix(boxes, "hi"))
    crowded = {int(c): int(subs[c]) for c in np.flatnonzero(subs > 1)}
    parts = F.lit(1)
    if crowded:
        table = pts.sparkSession.createDataFrame(list(crowded.items()), "cell long, parts long")
        pts, parts = pts.join(F.broadcast(table), "cell", "left"), F.coalesce("parts", F.lit(1))
    pts = pts.select("id", "x", "cell", F.pmod(F.xxhash64(F.lit(seed), F.col("id")), parts).cast("long").alias("sub"))

    # 2. search within blocks; a row keeps its vector only if other blocks are within reach
    def own_block(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, x, cell, sub = (rows.column("id").to_numpy(), _vectors(rows.column("x").combine_chunks()),
                             rows.column("cell")[0].as_py(), rows.column("sub")[0].as_py())
        near = Block(ids, x, k).inside()
        r2 = farthest(near, len(ids), k)
        row, to = within(tree, x, r2)
        # every part of a crowded block, but not the row's own
        part = np.arange(subs[to].sum()) - np.repeat(subs[to].cumsum() - subs[to], subs[to])
        row, to = np.repeat(row, subs[to]), np.repeat(to, subs[to])
        other = (to != cell) | (part != sub)
        row, to, part = row[other], to[other], part[other]
        order, far = np.argsort(row, kind="stable"), np.unique(row)
        return pa.table([pa.array(ids), *_lists(np.repeat(far, x.shape[1]), len(ids), x[far].ravel()), pa.array(r2),
                         *_lists(near[0], len(ids), *near[1:]), *_lists(row[order], len(ids), to[order], part[order])],
                        names=["id", "x", "r2", "nb_id", "d2", "cells", "subs"])

    blocks = 2 * int(subs.sum())
    own = pts.repartition(blocks, "cell", "sub").groupBy("cell", "sub").applyInArrow(
        own_block, "id long, x array<double>, r2 double, nb_id array<long>, d2 array<double>, cells array<long>, subs array<long>")
    own = own.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(own)

    # 3. search the blocks within reach
    def other_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            return pa.table({"id": pa.array([], pa.int64()), "nb_id": pa.array([], pa.int64()), "d2": pa.array([], pa.float64())})
        there = Block(block.column("b_id").to_numpy(), _vectors(block.column("b_x").combine_chunks()), k)
        row, nb_id, d2 = best(there.visited(_vectors(queries.column("x").combine_chunks()), queries.column("r2").to_numpy()), k)
        return pa.table({"id": queries.column("id").to_numpy()[row], "nb_id": nb_id, "d2": d2})

    reaching = own.where(F.size("cells") > 0)
    reach = reaching.select("id", "x", "r2", F.inline(F.arrays_zip("cells", "subs")).alias("cell", "sub"))
    rows, copies = deal(reach, pts, GROUP_ROWS)
    far = rows.groupBy("cell", "sub", "deal").cogroup(copies.groupBy("b_cell", "b_sub", "b_deal")).applyInArrow(
        other_block, CANDIDATES_SCHEMA)

    # 4. merge candidates and keep the k best per row
    cands = reaching.select("id", F.inline(F.arrays_zip("nb_id", "d2"))).unionByName(far)
    w = Window.partitionBy("id").orderBy("d2", "nb_id")
    merged = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select("id", "rank", "nb_id", "d2")
    done = (own.where(F.size("cells") == 0).select("id", F.posexplode(F.arrays_zip("nb_id", "d2")).alias("rank", "near"))
            .select("id", F.col("rank") + 1, "near.nb_id", "near.d2"))
    return done.union(merged).toDF("id", "rank", "nb_id", "d2").select(
        "id", F.col("rank").cast("int"), F.col("nb_id").alias("neighbour_id"), F.sqrt("d2").alias("distance"))
