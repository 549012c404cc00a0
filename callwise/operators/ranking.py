"""Exact ranks within groups without a global window, and the splits and folds
built on them.

A row's rank by a key inside its group is computed in two levels: rows are
put in buckets that are monotonic in the key, bucket sizes are counted and
turned into offsets (a small table: groups x buckets), and the rank inside a
bucket comes from a window partitioned by (group, bucket).  No task ever
holds more than one bucket, so a class holding most rows still spreads over
many tasks.  Hash keys are uniform, so their top bits are the bucket; other
keys use boundaries from approximate quantiles.

Splits draw rows by a seeded 64-bit hash of the row key, so the choice is
fixed by the seed and independent of partitioning and row order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.functions.columns import bucketize

ROWS_PER_BUCKET = 200_000
MAX_BUCKET_BITS = 20


def _bucket_bits(n: int) -> int:
    return max(0, min(MAX_BUCKET_BITS, math.ceil(math.log2(max(1, n / ROWS_PER_BUCKET)))))


def seeded_hash(seed: int, key: str):
    """Uniform signed 64-bit hash of (seed, key)."""
    return F.xxhash64(F.lit(seed), F.col(key))


def exact_rank(df: DataFrame, groups: list[str], key: str, n_rows: int, uniform: bool = False,
               rank_col: str = "rank") -> DataFrame:
    """Adds the 0-based rank of each row by ``key`` within its group.

    ``uniform`` keys (seeded hashes) are bucketed by their top bits in
    unsigned order; others by approximate-quantile boundaries.  Keys must be
    distinct within a group for ranks to be unique.
    """
    bits = _bucket_bits(n_rows)
    if uniform:
        # Unsigned order: flip the sign bit, then keep the top bits.
        ordered = F.col(key).bitwiseXOR(F.lit(-(2 ** 63)))
        df = df.withColumn("_okey", ordered)
        bucket = F.shiftrightunsigned(F.col(key), 64 - bits) if bits else F.lit(0)
        df = df.withColumn("_bucket", bucket.cast("bigint"))
    else:
        df = df.withColumn("_okey", F.col(key))
        if bits:
            probs = [i / 2 ** bits for i in range(1, 2 ** bits)]
            bounds = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, 10_000).alias("b")).first()["b"]
            splits = [-float("inf")] + sorted(set(bounds or [])) + [float("inf")]
            df = bucketize(df.withColumn("_kd", F.col(key).cast("double")), splits, "_kd", "_bucket").drop("_kd")
        else:
            df = df.withColumn("_bucket", F.lit(0).cast("double"))
    sizes = df.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy("_okey")
    ranked = df.withColumn("_in", F.row_number().over(inside) - 1)
    # offsets has one row per (group, bucket): at most groups x 2^MAX_BUCKET_BITS rows.
    return ranked.join(F.broadcast(offsets), [*groups, "_bucket"]) \
        .withColumn(rank_col, (F.col("_offset") + F.col("_in")).cast("bigint")) \
        .drop("_okey", "_bucket", "_offset", "_in")


def test_quotas(class_counts: dict, test_share: float = 0.2) -> dict:
    """Test rows per class: ceil(share * n) in total, floor shares first, the
    remaining units to the largest fractional parts, ties to the larger class."""
    n = sum(class_counts.values())
    n_test = math.ceil(test_share * n - 1e-9)
    quotas, rema = {}, []
    for c, nc in class_counts.items():
        exact = n_test * nc / n if n else 0
        quotas[c] = math.floor(exact)
        rema.append((exact - quotas[c], nc, c))
    missing = n_test - sum(quotas.values())
    for _, _, c in sorted(rema, key=lambda t: (-t[0], -t[1], str(t[2])))[:missing]:
        quotas[c] += 1
    return quotas


def _class_counts(df: DataFrame, label: str) -> dict:
    # One row per class: the label has a handful of values.
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(df: DataFrame, key: str, label: str = "label", test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds ``split`` ('test' or 'train') with exact per-class test quotas."""
    counts = _class_counts(df, label)
    quotas = test_quotas(counts, test_share)
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    ranked = exact_rank(hashed, [label], "_h", sum(counts.values()), uniform=True, rank_col="_r")
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]) if quotas \
        else F.create_map().cast("map<int,int>")
    return ranked.withColumn("split", F.when(F.col("_r") < F.element_at(quota, F.col(label)), "test")
                             .otherwise("train")).drop("_h", "_r")


def random_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` with exactly ceil(share * n) test rows chosen by a seeded hash."""
    n = df.count()
    n_test = math.ceil(test_share * n - 1e-9)
    hashed = df.withColumn("_h", seeded_hash(seed, key)).withColumn("_g", F.lit(0))
    ranked = exact_rank(hashed, ["_g"], "_h", n, uniform=True, rank_col="_r")
    return ranked.withColumn("split", F.when(F.col("_r") < n_test, "test").otherwise("train")) \
        .drop("_h", "_r", "_g")


def stratified_folds(df: DataFrame, key: str, label: str = "label", k: int = 5) -> DataFrame:
    """Adds ``fold``: within each class rows ordered by key are cut into k
    contiguous blocks whose sizes differ by at most one, larger blocks first."""
    counts = _class_counts(df, label)
    ranked = exact_rank(df, [label], key, sum(counts.values()), uniform=False, rank_col="_r")
    size = F.element_at(F.create_map(*[x for c, n in counts.items() for x in (F.lit(c), F.lit(n))]), F.col(label))
    q = F.floor(size / k)
    r = size % k
    big = r * (q + 1)
    fold = F.when(F.col("_r") < big, F.floor(F.col("_r") / (q + 1))).otherwise(r + F.floor((F.col("_r") - big) / q))
    return ranked.withColumn("fold", fold.cast("int")).drop("_r")
