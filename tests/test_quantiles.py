"""Exact quantiles agree with sorting, whatever the values look like."""

import math

import numpy as np
import pandas as pd
import pytest

from callwise.operators import quantiles
from callwise.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]


def _columns(n):
    rng = np.random.default_rng(5)
    huge = rng.normal(size=n)
    huge[:3] = [1e300, -1e300, math.inf]
    half = rng.integers(-50, 50, n).astype(float)
    half[rng.random(n) < 0.5] = None
    return pd.DataFrame({
        "continuous": rng.normal(size=n), "skewed": np.exp(rng.normal(size=n) * 20), "huge": huge,
        "few": rng.integers(0, 3, n), "one_value_and_rest": np.where(rng.random(n) < 0.4, 7.0, rng.random(n) * 14),
        "constant": 4, "half missing": half, "sorted": np.arange(n), "missing": [None] * n})


@pytest.mark.parametrize("n,points", [(1, 1000), (2, 1000), (999, 1000), (60_001, 1000), (20_000, 10)])
def test_equal_to_sorting(spark, monkeypatch, n, points):
    # few points a sketch make many passes, as very large tables do
    monkeypatch.setattr(quantiles, "POINTS", points)
    table = _columns(max(n, 3)).head(n)
    types = ", ".join(f"`{c}` {'bigint' if c in ('few', 'constant', 'sorted') else 'double'}" for c in table)
    rows = [[None if v is None or v != v else v for v in r] for r in table.astype(object).values.tolist()]
    got = exact_quantiles(spark.createDataFrame(rows, types).repartition(7), list(table), SHARES)
    for c in table:
        values = table[c].dropna().astype(float).to_numpy()
        expected = np.quantile(values, SHARES).tolist() if len(values) else [None] * len(SHARES)
        if c == "huge" and n > 2:
            expected[-1] = math.inf
        assert got[c] == pytest.approx(expected), c


def test_no_rows(spark):
    assert exact_quantiles(spark.createDataFrame([], "x int"), ["x"], [0.5]) == {"x": [None]}
