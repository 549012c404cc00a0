"""Single rules of the jobs, each on a few rows made up for the test."""

import json
import random

import pytest
from pyspark.sql import functions as F

from callwise import schema
from callwise.functions.columns import to_int_truncated
from callwise.operators import evaluate
from callwise.operators.evaluate import best_threshold, roc_auc
from callwise.operators.merge import upsert_latest
from callwise.operators.neighbours import knn
from callwise.plans import ingest, training
from callwise.session import complete_runs, run_path
from callwise.streaming import score_stream

REQUESTS = "request_id long, received_ts timestamp_ntz, endpoint string, body string"
RECORD = {c: 20 if c in schema.INTEGER_FEATURES else "x" for c in schema.FEATURES}


def test_a_line_break_ends_no_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("-1.9",)], "t string")
    assert [r[0] for r in df.select(to_int_truncated(F.col("t"))).collect()] == [12, None, None, -1]


def test_late_and_repeated_requests_are_scored_once(spark, tmp_path, monkeypatch):
    """The newer half lands first, the older one after a restart."""
    monkeypatch.setattr(score_stream, "score_checked", lambda model, codes, checked: checked.select(
        "request_id", "record_no", F.when(F.size("reasons") == 0, "scored").otherwise("rejected").alias("status"),
        F.lit(None).cast("string").alias("prediction"), F.lit(None).cast("double").alias("probability"),
        F.lit(None).cast("string").alias("tier"), F.concat_ws(",", "reasons").alias("reason")))
    rows = spark.range(40).selectExpr(
        "id AS request_id", "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, int(id * 9)) AS received_ts",
        "'/predict' AS endpoint", f"'{json.dumps(RECORD)}' AS body")
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in ("request_id >= 20", "request_id < 25"):
        rows.where(part).write.mode("append").parquet(source)
        score_stream.run_score_stream(spark.readStream.schema(REQUESTS).parquet(source), out, str(tmp_path / "state"), None, {})
    got = [r.request_id for r in spark.read.parquet(f"{out}/results").collect()]
    assert sorted(got) == list(range(40))


def test_logistic_model_scores_after_observed_metrics(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ingest.quarantine_contact_lines(spark, folder).count()
    row = training.train_logistic(spark, folder).first()
    assert row.test_rows > 0 and row.roc_auc > 0.6


def test_neighbour_at_exactly_the_tie_distance(spark):
    points = [(10, [0, 0, 0]), (20, [1, 1, 1]), (5, [-1, -1, -1]), (30, [-100] * 3), (40, [100] * 3)]
    df = spark.createDataFrame(points, "id long, features array<int>")
    got = {r.id: r.neighbour_id for r in knn(df, 1, max_block=3).collect()}
    assert got[10] == 5


@pytest.mark.parametrize("crowded", [0, 60])
def test_neighbours_with_many_ties(spark, crowded):
    rng = random.Random(6)
    points = [(i, [rng.randint(0, 4) for _ in range(3)]) for i in range(120)] + [(1000 + i, [9, 9, 9]) for i in range(crowded)]
    got = {}
    for r in knn(spark.createDataFrame(points, "id long, features array<int>"), 3, max_block=16).collect():
        got.setdefault(r.id, {})[r.rank] = r.neighbour_id
    for i, x in points:
        near = sorted((sum((a - b) ** 2 for a, b in zip(x, y)), j) for j, y in points if j != i)[:3]
        assert [got[i][k] for k in (1, 2, 3)] == [j for _, j in near]


def test_auc_and_threshold_against_all_pairs(spark):
    rng = random.Random(8)
    rows = [("v", round(rng.random(), 2), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "version string, score double, label int")
    pos, neg = ([s for _, s, y in rows if y == want] for want in (1, 0))
    expected = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)
    for keys in ([], ["version"]):
        assert roc_auc(df, keys).first().roc_auc == pytest.approx(expected)
    small = spark.createDataFrame([("v", 0.2, 0), ("v", 0.3, 1), ("v", 0.6, 1)], df.schema)
    best = best_threshold(small, ["version"]).first()
    assert (best.threshold, best.f1, best.selected) == (0.3, 1.0, 2) and best.default_f1 == pytest.approx(2 / 3)


def test_curves_of_unrounded_scores(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), rng.choice([rng.random(), round(rng.random(), 1), 1.0, 0.0]), rng.randint(0, 1)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "version string, score double, label int")
    roc, pr = (f(df, ["version"]).orderBy("version", "point").collect() for f in (evaluate.roc_curve, evaluate.pr_curve))
    for version in "ab":
        mine = [(s, y) for v, s, y in rows if v == version]
        positives = sum(y for _, y in mine)
        sums = [(float("inf"), 0, 0)]
        for t in sorted({s for s, _ in mine}, reverse=True):
            here = [y for s, y in mine if s == t]
            sums.append((t, sums[-1][1] + sum(here), sums[-1][2] + len(here) - sum(here)))
        kept = [p for i, p in enumerate(sums) if i in (0, len(sums) - 1)
                or any(sums[i - 1][c] + sums[i + 1][c] != 2 * p[c] for c in (1, 2))]
        got = [r for r in roc if r.version == version]
        assert [r.point for r in got] == list(range(len(kept)))
        assert [(r.threshold, round(r.tpr * positives), round(r.fpr * (len(mine) - positives))) for r in got] == kept
        full = next(i for i, p in enumerate(sums) if p[1] == positives)
        points = [(tp / positives, tp / (tp + fp)) for _, tp, fp in sums[full:0:-1]] + [(0.0, 1.0)]
        got = [r for r in pr if r.version == version]
        assert [(r.point, r.recall, r.precision) for r in got] == [(i, *p) for i, p in enumerate(points)]
        area = sum((a[0] - b[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
        assert all(r.pr_auc == pytest.approx(area) for r in got)


def test_interrupted_writes_are_passed_over(spark, tmp_path):
    """Folders without a success marker stand for runs that broke off."""
    loads = spark.createDataFrame([(1, 5), (1, 7), (2, 1)], "k int, t int")
    (tmp_path / "merged" / "version=0").mkdir(parents=True)
    assert upsert_latest(spark, loads, str(tmp_path / "merged"), "k", "t").count() == 2
    assert upsert_latest(spark, loads, str(tmp_path / "merged"), "k", "t").count() == 2

    (tmp_path / "runs" / "run=1").mkdir(parents=True)
    loads.write.parquet(str(tmp_path / "runs" / "run=2"))
    assert complete_runs(spark, str(tmp_path / "runs")) == [str(tmp_path / "runs" / "run=2")]


def test_second_ingest_becomes_the_current_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = ingest.ingest_contact_files(spark, folder)
    ingest.ingest_lines(spark, ingest.contact_lines(spark, folder).where("line_no < 20"),
                        run_path(spark, folder, "ingested") + "/contacts")
    assert 0 < ingest.current_ingested(spark, folder).count() < first.count()


def test_binned_area_is_close_to_the_exact_one(spark):
    rows = [("a" if i % 3 else "b", (i * 7919 % 1000) / 999, int(i * 7919 % 1000 + i % 400 > 700)) for i in range(2000)]
    df = spark.createDataFrame(rows + [("c", 0.5, 1)], "version string, score double, label int")
    exact = {r.version: r.roc_auc for r in evaluate.roc_auc(df, ["version"]).collect()}
    near = {r.version: r.roc_auc for r in evaluate.approx_roc_auc(df, ["version"]).collect()}
    assert set(near) == {"a", "b"} and all(abs(near[v] - exact[v]) <= 0.005 for v in near)
