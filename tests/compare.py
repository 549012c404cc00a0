"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["contacts", "contact_lines", "score_requests", "prediction_log", "model_registry", "contract_columns"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def close(a, b, tol=1e-6) -> bool:
    if a == b:
        return True
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) == 10 or len(str(b)) == 10 else a == b
    return a == b


def mismatches(spark_df, sql: str, data_dir: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result (as multisets)."""
    got = spark_df.toPandas()
    exp = duck(data_dir).execute(sql).df()
    problems = []
    if list(got.columns) != list(exp.columns):
        return [f"columns differ: {list(got.columns)} vs {list(exp.columns)}"]
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
    a, b = rows_of(got, list(got.columns)), rows_of(exp, list(exp.columns))
    for x, y in zip(a, b):
        if not close(x, y):
            problems.append(f"spark {x} != sql {y}")
            if len(problems) >= limit:
                break
    return problems
