"""Rebalancing of training rows: SMOTE oversampling, Tomek-link cleaning and
both combined.

Rows are ``(row_id, features array<int>, label)`` with label 1 the minority.
Neighbours come from the exact blocked search in :mod:`neighbours`.  Random
draws are seeded hashes of (seed, row id, draw number), so results do not
depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.operators.neighbours import knn, knn_within
from callwise.operators.ranking import exact_rank, seeded_hash
from callwise.session import stored

# Synthetic rows get negative ids -(source id * 2^20 + draw + 1); draws per
# source row stay below 2^20.
DRAW_BITS = 20


def _unit(seed: int, *cols) -> F.Column:
    """Uniform draw in [0, 1) from a seeded 64-bit hash."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def smote(rows: DataFrame, k: int = 5, seed: int = 42, minority: int = 1) -> DataFrame:
    """Original rows (kind 'original') plus synthetic minority rows (kind
    'synthetic') until both labels are equal in size.

    Each synthetic row is ``x + u * (nb - x)`` truncated toward zero, for a
    minority row x, one of its k nearest minority neighbours nb and one u in
    [0, 1) shared by all features.  Every minority row makes
    floor(needed / minority rows) synthetic rows, and the rows first in
    seeded-hash order make one more, so the total is exact.
    """
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_min = counts.get(minority, 0)
    n_max = max([v for c, v in counts.items() if c != minority], default=0)
    needed = n_max - n_min
    originals = rows.select(F.lit("original").alias("kind"), "row_id", "features", "label")
    if needed <= 0 or n_min == 0:
        return originals
    # The minority rows are read four times; storing them saves coding all rows anew.
    minor = stored(rows.filter(F.col("label") == minority).select("row_id", "features"))
    per_row, extra = divmod(needed, n_min)
    if per_row + 1 >= 2 ** DRAW_BITS:
        raise ValueError("too many synthetic rows per minority row")
    nbrs = knn(minor, k, id_col="row_id", vec_col="features", seed=seed)
    # Spark takes the vectors for far smaller than they are and would send all of them to every task.
    nb_feats = nbrs.join(minor.select(F.col("row_id").alias("neighbour_id"), F.col("features").alias("nb")).hint("merge"),
                         "neighbour_id")
    # at most k neighbours per row
    lists = nb_feats.groupBy(F.col("id").alias("row_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "nb"))).alias("nbs"))
    hashed = minor.withColumn("_h", seeded_hash(seed, "row_id")).withColumn("_g", F.lit(0))
    ranked = exact_rank(hashed, ["_g"], "_h", n_min, uniform=True, rank_col="_r")
    draws = ranked.select("row_id", "features",
                          (F.lit(per_row) + F.when(F.col("_r") < extra, 1).otherwise(0)).alias("_m"))
    draws = draws.filter(F.col("_m") > 0).join(lists, "row_id")
    draws = draws.select("row_id", "features", "nbs",
                         F.explode(F.sequence(F.lit(0), F.col("_m") - 1)).alias("draw"))
    pick = (F.pmod(F.xxhash64(F.lit(seed), F.col("row_id"), F.col("draw"), F.lit("nb")), F.size("nbs")) + 1)
    u = _unit(seed, F.col("row_id"), F.col("draw"), F.lit("u"))
    nb = F.element_at("nbs", pick.cast("int"))["nb"]
    synth = draws.select(
        F.lit("synthetic").alias("kind"),
        (-(F.col("row_id") * (1 << DRAW_BITS) + F.col("draw") + 1)).alias("row_id"),
        F.zip_with("features", nb, lambda a, b: (a + u * (b - a)).cast("int")).alias("features"),
        F.lit(minority).alias("label"))
    return originals.unionByName(synth)


def tomek_pairs(rows: DataFrame, seed: int = 42) -> DataFrame:
    """(a, b, label_a, label_b) for mutual nearest neighbours with different labels (a < b)."""
    nn = knn(rows.select("row_id", "features"), 1, id_col="row_id", vec_col="features", seed=seed) \
        .select(F.col("id").alias("a"), F.col("neighbour_id").alias("b"))
    back = nn.select(F.col("a").alias("b"), F.col("b").alias("a_back"))
    mutual = nn.join(back, "b").filter((F.col("a") == F.col("a_back")) & (F.col("a") < F.col("b")))
    # As large as the rows themselves, so never a broadcast.
    labels = rows.select("row_id", "label").hint("merge")
    return (mutual.join(labels.select(F.col("row_id").alias("a"), F.col("label").alias("label_a")), "a")
            .join(labels.select(F.col("row_id").alias("b"), F.col("label").alias("label_b")), "b")
            .filter(F.col("label_a") != F.col("label_b")).select("a", "b", "label_a", "label_b"))


def tomek_links(rows: DataFrame, majority: int = 0, seed: int = 42) -> DataFrame:
    """All rows except the majority-label member of every Tomek link."""
    pairs = tomek_pairs(rows, seed)
    drop = pairs.select(F.when(F.col("label_a") == majority, F.col("a")).otherwise(F.col("b")).alias("row_id"))
    return rows.join(drop, "row_id", "left_anti")


def smote_tomek(rows: DataFrame, k: int = 5, seed: int = 42, minority: int = 1) -> DataFrame:
    """SMOTE, then both members of every Tomek link in the enlarged set removed."""
    # The enlarged set is read by the neighbour search and again for its result.
    enlarged = stored(smote(rows, k, seed, minority))
    pairs = tomek_pairs(enlarged, seed)
    drop = pairs.select(F.explode(F.array("a", "b")).alias("row_id"))
    return enlarged.join(drop, "row_id", "left_anti")


def resample(rows: DataFrame, sampler: str, seed: int = 42) -> DataFrame:
    """Applies a named sampler ('none', 'smote', 'tomek', 'smote_tomek') to
    (row_id, features, label) rows; returns the same columns."""
    if sampler in ("none", "original"):
        return rows.select("row_id", "features", "label")
    if sampler == "smote":
        return smote(rows, seed=seed).select("row_id", "features", "label")
    if sampler == "tomek":
        return tomek_links(rows, seed=seed).select("row_id", "features", "label")
    if sampler == "smote_tomek":
        return smote_tomek(rows, seed=seed).select("row_id", "features", "label")
    raise ValueError(f"unknown sampler {sampler!r}")


def resample_parts(rows: DataFrame, sampler: str, seed: int = 42, k: int = 5, minority: int = 1) -> DataFrame:
    """``resample`` for many training sets at once: rows are (part, row_id, features,
    label), and each part is resampled by itself.  All parts share their searches."""
    columns = ["part", "row_id", "features", "label"]
    if sampler == "none":
        return rows.select(*columns)
    if sampler == "smote_tomek":
        return without_links(stored(_smote_parts(rows, seed, k, minority)), (0, 1))
    if sampler == "tomek":
        return without_links(rows.select(*columns), (1 - minority,))
    return _smote_parts(rows, seed, k, minority)


def _smote_parts(rows: DataFrame, seed: int, k: int, minority: int) -> DataFrame:
    counts = rows.groupBy("part").agg(F.count_if(F.col("label") == minority).alias("few"), F.count("*").alias("n"))
    counts = counts.select("part", "few", (F.col("n") - 2 * F.col("few")).alias("needed")).where("few > 0 AND needed > 0")
    minor = rows.where(F.col("label") == minority).select("part", "row_id", "features")
    near = (knn_within(minor, "part", k).join(minor.select("part", F.col("row_id").alias("neighbour_id"), F.col("features").alias("nb")).hint("merge"),
                                              ["part", "neighbour_id"])
            .groupBy("part", F.col("id").alias("row_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "nb"))).alias("nbs")))
    ranked = exact_rank(minor.withColumn("_h", seeded_hash(seed, "row_id")), ["part"], "_h", minor.count(), uniform=True, rank_col="_r")
    # One row for each part, so the counts are small whatever the rows.
    draws = (ranked.join(F.broadcast(counts), "part").join(near, ["part", "row_id"])
             .withColumn("_m", F.expr("int(needed div few + if(_r < needed % few, 1, 0))")).where("_m > 0")
             .select("part", "row_id", "features", "nbs", F.explode(F.sequence(F.lit(0), F.col("_m") - 1)).alias("draw")))
    pick = F.pmod(F.xxhash64(F.lit(seed), "row_id", "draw", F.lit("nb")), F.size("nbs")) + 1
    u = _unit(seed, F.col("row_id"), F.col("draw"), F.lit("u"))
    made = draws.select("part", (-(F.col("row_id") * (1 << DRAW_BITS) + F.col("draw") + 1)).alias("row_id"),
                        F.zip_with("features", F.element_at("nbs", pick.cast("int"))["nb"], lambda a, b: (a + u * (b - a)).cast("int"))
                        .alias("features"), F.lit(minority).alias("label"))
    return rows.select("part", "row_id", "features", "label").union(made)


def without_links(rows: DataFrame, labels: tuple[int, ...]) -> DataFrame:
    """The rows without the members of Tomek links that have one of the labels."""
    near = knn_within(rows, "part", 1)
    back = near.select("part", F.col("id").alias("neighbour_id"), F.col("neighbour_id").alias("id"))
    label = rows.select("part", F.col("row_id").alias("id"), "label")
    other = label.select("part", F.col("id").alias("neighbour_id"), F.col("label").alias("other"))
    links = (near.select("part", "id", "neighbour_id").join(back, ["part", "id", "neighbour_id"], "left_semi")
             .join(label, ["part", "id"]).join(other, ["part", "neighbour_id"]).where("label <> other"))
    return rows.join(links.where(F.col("label").isin(*labels)).select("part", F.col("id").alias("row_id")), ["part", "row_id"], "left_anti") \
        .select(*rows.columns)
