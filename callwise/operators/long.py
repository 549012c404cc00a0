"""Long (column_name, value) views of wide tables.

Most column statistics here are computed from value counts: the table is
unpivoted and immediately aggregated by (column, value), so the partial
aggregate runs in the same stage as the scan and only distinct values are
shuffled.  Windows that follow run over distinct values of one column,
bounded by the column's value domain rather than by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, columns: list[str], keys: list[str] | None = None,
            value_type: str = "bigint", keep_nulls: bool = False) -> DataFrame:
    """(keys..., column_name, value) with one row per input row and column."""
    keys = keys or []
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(value_type).alias("value"))
        for c in columns
    ])
    out = df.select(*keys, F.inline(entries))
    return out if keep_nulls else out.filter(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: list[str], keys: list[str] | None = None,
                 value_type: str = "bigint", count_exprs: dict[str, Column] | None = None) -> DataFrame:
    """(keys..., column_name, value, count...) over non-null values.

    ``count_exprs`` maps output names to boolean conditions (evaluated on the
    input row) counted per value; by default a plain ``count``.
    """
    keys = keys or []
    cond_cols = {name: cond.alias(name) for name, cond in (count_exprs or {}).items()}
    long = unpivot(df.select(*keys, *[F.col(f"`{c}`") for c in columns], *cond_cols.values()),
                   columns, keys + list(cond_cols), value_type)
    if not count_exprs:
        return long.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return long.groupBy(*keys, "column_name", "value").agg(
        *[F.count_if(F.col(name)).alias(name) for name in cond_cols])
