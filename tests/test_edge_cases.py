"""Hand-made edge cases for the column rules, statistics and decisions."""

import math

import pytest
from pyspark.sql import functions as F

from callwise.functions.columns import clean_field, tier, to_int_truncated
from callwise.operators import evaluate, profile
from callwise.operators.contract import ColumnRule, Contract
from callwise.operators.features import fit_encoding


def test_int_cast_rule(spark):
    values = ["x", "1.9", "-1.9", " 7 ", "", "3000000000", "1e2", ".5", "5.", "+4", "-0", "NaN", '"12"']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_int_truncated(clean_field(F.col("v")))).collect()]
    assert got == [None, 1, -1, 7, None, None, None, 0, 5, 4, 0, None, 12]


def test_clean_field_keeps_spaces_inside_quotes(spark):
    df = spark.createDataFrame([(' " a " ',)], "v string")
    assert df.select(clean_field(F.col("v"))).first()[0] == " a "


def test_confidence_tiers_at_thresholds(spark):
    df = spark.createDataFrame([(0.49996,), (0.5,), (0.69996,), (0.7,), (None,)], "p double")
    assert [r[0] for r in df.select(tier(F.col("p"))).collect()] == ["Low", "Medium", "Medium", "High", None]


def _contract(**rules):
    return Contract(tuple(ColumnRule(name=n, **r) for n, r in rules.items()))


def test_numeric_summary_example(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 2, 3, 4, 7, 9, 20, 50, 100]], "x int")
    r = profile.numeric_summary(df, ["x"]).first()
    assert (r.q25, r.median, r.q75) == (2.25, 5.5, 17.25)
    assert r.std == pytest.approx(31.874058, abs=1e-6)
    assert r.skewness == pytest.approx(2.202082, abs=1e-6)
    assert r.kurtosis == pytest.approx(4.692077, abs=1e-6)


def test_constant_column_moments_are_zero(spark):
    df = spark.createDataFrame([(5,)] * 4, "x int")
    r = profile.numeric_summary(df, ["x"]).first()
    assert (r.std, r.skewness, r.kurtosis) == (0.0, 0.0, 0.0)


def test_fit_encoding_code_point_order(spark):
    df = spark.createDataFrame([("may",), ("apr",), ("Z",), ("jan",), ("may",)], "month string")
    codes = {r.value: r.code for r in fit_encoding(df, ["month"]).collect()}
    assert codes == {"Z": 0, "apr": 1, "jan": 2, "may": 3}


def test_binary_metrics_golden_counts(spark):
    rows = [(1, 1)] * 608 + [(0, 1)] * 369 + [(1, 0)] * 450 + [(0, 0)] * 7616
    df = spark.createDataFrame(rows, "label int, pred int").withColumn("g", F.lit(1))
    r = evaluate.binary_metrics(df, ["g"]).first()
    assert r.accuracy == pytest.approx(0.90943, abs=1e-5)
    assert r.precision == pytest.approx(0.62231, abs=1e-5)
    assert r.recall == pytest.approx(0.57467, abs=1e-5)
    assert r.f1 == pytest.approx(0.59754, abs=1e-5)


def test_binary_metrics_without_positive_predictions(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "label int, pred int").withColumn("g", F.lit(1))
    r = evaluate.binary_metrics(df, ["g"]).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)


def test_roc_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "label int, score double")
    r = evaluate.roc_auc(df.withColumn("g", F.lit(1)), ["g"]).first()
    # pairs: (0.5 vs 0.5) half, (0.5 vs 0.1) win, (0.9 vs both) wins -> 3.5 / 4
    assert r.roc_auc == pytest.approx(0.875)
