"""Exact splits, folds, neighbours and resampling against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from callwise.operators import near_rows, neighbours, ranking, resample
from callwise.operators.neighbours import knn


def _points(spark, n=600, seed=3, dups=20):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(-300, 4000, n), rng.integers(0, 2500, n), rng.integers(0, 4, n),
                         rng.integers(0, 2, n)])
    x[5:5 + dups] = x[5]  # repeated feature vectors
    ids = rng.permutation(np.arange(1000, 1000 + n))
    labels = (rng.random(n) < 0.15).astype(int)
    df = spark.createDataFrame([(int(i), [int(v) for v in row], int(lab)) for i, row, lab in zip(ids, x, labels)],
                               "row_id long, features array<int>, label int")
    return df, x, ids, labels


def _brute(x, ids, k):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1).astype(float)
    np.fill_diagonal(d, np.inf)
    return {int(ids[a]): [int(ids[j]) for j in np.lexsort((ids, d[a]))[:k]] for a in range(len(ids))}


@pytest.mark.parametrize("k,block", [(5, 64), (1, 40), (3, 10_000)])
def test_knn_matches_brute_force(spark, k, block):
    df, x, ids, _ = _points(spark)
    got = knn(df, k, id_col="row_id", max_block=block).toPandas()
    got = got.sort_values(["id", "rank"]).groupby("id")["neighbour_id"].apply(list).to_dict()
    assert got == _brute(x, ids, k)


def test_knn_with_rows_dealt_into_small_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 16)
    df, x, ids, _ = _points(spark, n=300)
    got = knn(df, 3, id_col="row_id", max_block=64).toPandas().sort_values(["id", "rank"])
    assert got.groupby("id")["neighbour_id"].apply(list).to_dict() == _brute(x, ids, 3)


def test_few_rows_travel_to_other_blocks(spark, monkeypatch):
    travelled, deal = [], neighbours.deal

    def counted(reach, *others):
        travelled.append(reach.count())
        return deal(reach, *others)

    monkeypatch.setattr(neighbours, "deal", counted)
    df, x, ids, _ = _points(spark, n=4000)
    got = knn(df, 5, id_col="row_id").toPandas().sort_values(["id", "rank"])
    assert got.groupby("id")["neighbour_id"].apply(list).to_dict() == _brute(x, ids, 5)
    assert 0 < travelled[0] < 450


@pytest.mark.parametrize("k", [1, 3])
def test_leaves_of_a_block_miss_no_neighbour(monkeypatch, k):
    monkeypatch.setattr(near_rows, "LEAF_ROWS", 16)
    rng = np.random.default_rng(5)
    # Many rows are equal, more than a leaf holds.
    x = np.vstack([rng.integers(0, 30, (500, 3)), np.full((100, 3), 7)]).astype(float)
    ids = rng.permutation(600)
    row, near, _ = near_rows.Block(ids, x, k).inside()
    want = _brute(x, ids, k)
    assert near.reshape(-1, k).tolist() == [want[int(i)] for i in ids] and (row == np.repeat(np.arange(600), k)).all()


def test_rows_of_a_popular_block_are_dealt_into_bounded_groups(spark):
    reach = spark.range(5000).selectExpr("id", "array(0d) x", "0L cell", "if(id < 4900, 0L, 1L) sub")
    pts = spark.range(30).selectExpr("id", "array(1d) x", "0L cell", "id % 3 sub")
    rows, blocks = neighbours.deal(reach, pts, 500)
    assert rows.groupBy("sub", "deal").count().agg(F.max("count")).first()[0] < 750
    met = rows.join(blocks, (F.col("sub") == F.col("b_sub")) & (F.col("deal") == F.col("b_deal")))
    assert met.count() == met.select("id", "b_id").distinct().count() == 5000 * 10


def test_stratified_split_quotas_and_stability(spark):
    df = spark.range(1000).select(F.col("id").alias("key"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    a = ranking.stratified_split(df, "key", "label").filter("split = 'test'")
    counts = {r.label: r["count"] for r in a.groupBy("label").count().collect()}
    n1 = 143
    quotas = ranking.test_quotas({0: 1000 - n1, 1: n1})
    assert counts == quotas and sum(quotas.values()) == 200
    b = ranking.stratified_split(df.repartition(13), "key", "label").filter("split = 'test'")
    assert sorted(r.key for r in a.collect()) == sorted(r.key for r in b.collect())


def test_random_split_exact_size(spark):
    df = spark.range(1001).select(F.col("id").alias("key"))
    s = ranking.random_split(df, "key")
    assert s.filter("split = 'test'").count() == 201


def test_folds_are_contiguous_and_balanced(spark):
    df = spark.range(103).select(F.col("id").alias("key"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    f = ranking.stratified_folds(df, "key", "label", 5).toPandas()
    for _, part in f.groupby("label"):
        part = part.sort_values("key")
        sizes = part.groupby("fold").size().tolist()
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
        assert part["fold"].is_monotonic_increasing


def test_tomek_example(spark):
    # one feature, points 0, 10, 11, 30 with labels 0, 0, 1, 0: drop point 10
    df = spark.createDataFrame([(1, [0], 0), (2, [10], 0), (3, [11], 1), (4, [30], 0)],
                               "row_id long, features array<int>, label int")
    kept = sorted(r.row_id for r in resample.tomek_links(df).collect())
    assert kept == [1, 3, 4]


def test_smote_balances_and_interpolates(spark):
    df, x, ids, labels = _points(spark, n=400, dups=5)
    out = resample.smote(df).toPandas()
    counts = out.groupby("label").size().to_dict()
    assert counts[0] == counts[1]
    orig = out[out.kind == "original"]
    assert len(orig) == 400
    minority = {int(i): np.array(f) for i, f, lab in zip(ids, x.tolist(), labels) if lab == 1}
    lo = np.min(np.stack(list(minority.values())), axis=0)
    hi = np.max(np.stack(list(minority.values())), axis=0)
    for f in out[out.kind == "synthetic"]["features"]:
        assert np.all(np.array(f) >= lo) and np.all(np.array(f) <= hi)


def test_smote_tomek_keeps_classes_equal(spark):
    df, _, _, _ = _points(spark, n=300, dups=3)
    out = resample.smote_tomek(df).toPandas()
    counts = out.groupby("label").size().to_dict()
    assert counts[0] == counts[1]


@pytest.mark.parametrize("sampler", ["smote", "tomek", "smote_tomek"])
def test_parts_are_resampled_as_if_alone(spark, sampler):
    df, *_ = _points(spark, n=300, dups=3)
    both = df.withColumn("part", F.lit(0)).union(df.where("row_id % 3 > 0").withColumn("part", F.lit(1)))
    got = resample.resample_parts(both.select("part", "row_id", "features", "label"), sampler)
    for part, rows in ((0, df), (1, df.where("row_id % 3 > 0"))):
        alone = resample.resample(rows, sampler).collect()
        assert sorted(tuple(r) for r in got.where(F.col("part") == part).drop("part").collect()) == sorted(map(tuple, alone))


@pytest.mark.parametrize("many", [False, True])
def test_vectors_are_not_sent_to_every_task(spark, many):
    df, *_ = _points(spark, n=300, dups=3)
    out = resample.resample_parts(df.withColumn("part", F.lit(0)), "smote") if many else resample.smote(df)
    plan = out._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "neighbour_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
