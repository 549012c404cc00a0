"""Keyed upsert of loads into a stored table, keeping the latest load per key.

The stored table is written as numbered snapshots ``<target>/version=<n>``.
An upsert reads the newest complete snapshot, unions the new loads, keeps per
key the row with the greatest order value (older loads lose, exact repeats
collapse), and writes the next snapshot.  Merging the same loads again, in
any order or batching, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callwise.session import path_exists
from callwise.sources.tables import latest_per_key


def _snapshots(spark: SparkSession, target: str) -> tuple[list[int], int]:
    """Numbers of the complete snapshots, and the next number that is free."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return [], 0
    found, free = [], 0
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and name[8:].isdigit():
            free = max(free, int(name[8:]) + 1)
            if path_exists(spark, f"{target}/{name}/_SUCCESS"):
                found.append(int(name[8:]))
    return sorted(found), free


def upsert_latest(spark: SparkSession, updates: DataFrame, target: str, key: str,
                  order_col: str) -> DataFrame:
    """Merge ``updates`` into the table at ``target``; returns the new snapshot."""
    versions, free = _snapshots(spark, target)
    combined = updates
    if versions:
        stored = spark.read.parquet(f"{target}/version={versions[-1]}")
        combined = stored.unionByName(updates.select(*stored.columns))
    merged = latest_per_key(combined, key, order_col)
    out = f"{target}/version={free}"
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
