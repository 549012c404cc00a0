"""Profiling of the call table: counts, moments, quantiles, outliers,
histograms, correlations and independence tests.

Exact quartiles are found in a few counting passes of bounded memory when a job is
built; jobs over the same rows can share them (``quartiles``).  Moments come
from Spark's streaming central-moment aggregates with the small-sample
corrections applied to the single result row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwise.functions.stats import chi2_sf
from callwise.operators.long import unpivot, value_counts
from callwise.operators.quantiles import exact_quantiles

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def table_profile(rows: DataFrame, columns_of: DataFrame) -> DataFrame:
    """One row: row count of ``rows`` plus the column layout of ``columns_of``."""
    fields = columns_of.schema.fields
    types = [(f.name, f.dataType.simpleString()) for f in fields]
    numeric = [n for n, t in types if t in NUMERIC_TYPES or t.startswith("decimal")]
    categorical = [n for n, t in types if t == "string"]
    type_map = F.create_map(*[x for n, t in types for x in (F.lit(n), F.lit(t))])
    return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(fields)).cast("int").alias("column_count"),
        type_map.alias("column_types"),
        F.array(*[F.lit(n) for n in numeric]).cast("array<string>").alias("numeric_columns"),
        F.array(*[F.lit(n) for n in categorical]).cast("array<string>").alias("categorical_columns"))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column and in total, with percentages."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                        F.try_divide(F.col(f"n{i}") * 100.0, F.col("_rows")).alias("null_pct"))
               for i, c in enumerate(cols)]
    total = sum((F.col(f"n{i}") for i in range(len(cols))), F.lit(0))
    entries.append(F.struct(F.lit("*total*").alias("column_name"), total.cast("bigint").alias("null_count"),
                            F.try_divide(total * 100.0, F.col("_rows") * len(cols)).alias("null_pct")))
    return agg.select(F.inline(F.array(*entries)))


def _corrected_moments(n: Column, g1: Column, g2: Column):
    """Bias-corrected skewness G1 and excess kurtosis from population g1, g2."""
    n = n.cast("double")
    skew = F.try_divide(g1 * F.sqrt(n * (n - 1)), n - 2)
    kurt = F.try_divide(((n + 1) * g2 + 6) * (n - 1), (n - 2) * (n - 3))
    return skew, kurt


def quartiles(df: DataFrame, columns: list[str]) -> dict[str, list[float | None]]:
    """Exact q1, median and q3 of each column."""
    return exact_quantiles(df, columns, [0.25, 0.5, 0.75])


def numeric_summary(df: DataFrame, columns: list[str], known: dict | None = None) -> DataFrame:
    """Moments, quartiles and extremes per integer column (nulls skipped).

    Constant columns get std, skewness and kurtosis 0.  ``known``: the quartiles,
    if at hand.
    """
    known = known or quartiles(df, columns)
    entries = []
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                 F.max(x).alias(f"max{i}"), F.skewness(x).alias(f"g1_{i}"),
                 F.kurtosis(x).alias(f"g2_{i}")]
    agg = df.agg(*aggs)
    for i, c in enumerate(columns):
        n = F.col(f"n{i}")
        constant = F.col(f"min{i}") == F.col(f"max{i}")
        skew, kurt = _corrected_moments(n, F.col(f"g1_{i}"), F.col(f"g2_{i}"))
        q1, median, q3 = (F.lit(q).cast("double") for q in known[c])
        entries.append(F.struct(
            F.lit(c).alias("column_name"), n.alias("n"), F.col(f"mean{i}").alias("mean"),
            median.alias("median"),
            F.when(constant, 0.0).otherwise(F.col(f"std{i}")).alias("std"),
            F.col(f"min{i}").cast("int").alias("min"), F.col(f"max{i}").cast("int").alias("max"),
            F.when(constant, 0.0).otherwise(skew).alias("skewness"),
            F.when(constant, 0.0).otherwise(kurt).alias("kurtosis"),
            q1.alias("q25"), q3.alias("q75")))
    return agg.select(F.inline(F.array(*entries)))


def _fences(q1: float | None, q3: float | None, k: float) -> tuple[Column, Column]:
    """Bounds k interquartile ranges below q1 and above q3; null without quartiles."""
    low, high = (None, None) if q1 is None else (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return F.lit(low).cast("double"), F.lit(high).cast("double")


def iqr_outliers(df: DataFrame, columns: list[str], k: float = 1.5, known: dict | None = None) -> DataFrame:
    """Fences at q1 - k*iqr and q3 + k*iqr; rows strictly outside them and their
    share of all rows (nulls included).  Nothing is removed.  A column without
    values has null fences and no outliers."""
    known = known or quartiles(df, columns)
    aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`")
        q1, _, q3 = known[c]
        low, high = _fences(q1, q3, k)
        aggs.append(F.count_if((x < low) | (x > high)).alias(f"out{i}"))
        first, third = F.lit(q1).cast("double"), F.lit(q3).cast("double")
        entries.append(F.struct(
            F.lit(c).alias("column_name"), first.alias("q1"), third.alias("q3"), (third - first).alias("iqr"),
            low.alias("lower"), high.alias("upper"), F.col(f"out{i}").alias("outlier_count"),
            F.try_divide(F.col(f"out{i}") * 100.0, F.col("_rows")).alias("outlier_pct")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def boxplot_stats(df: DataFrame, columns: list[str], k: float = 1.5, known: dict | None = None) -> DataFrame:
    """Quartiles and whiskers (most extreme values inside the fences)."""
    known = known or quartiles(df, columns)
    aggs, entries = [], []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`")
        q1, median, q3 = known[c]
        low, high = _fences(q1, q3, k)
        aggs += [F.min(F.when(x >= low, x)).cast("int").alias(f"low{i}"),
                 F.max(F.when(x <= high, x)).cast("int").alias(f"high{i}"),
                 F.count_if((x < low) | (x > high)).alias(f"out{i}")]
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            *[F.lit(q).cast("double").alias(name) for q, name in ((q1, "q1"), (median, "median"), (q3, "q3"))],
            F.col(f"low{i}").alias("whisker_low"), F.col(f"high{i}").alias("whisker_high"),
            F.col(f"out{i}").alias("n_outside")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def class_balance(df: DataFrame, target: str = "y", imbalance_ratio: float = 1.5) -> DataFrame:
    """Count and share per target value as stored; largest/smallest ratio."""
    counts = df.filter(F.col(target).isNotNull()).groupBy(target).agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    ratio = F.max("count").over(everything) / F.min("count").over(everything)
    return counts.select(
        target, "count", (F.col("count") * 100.0 / F.sum("count").over(everything)).alias("pct"),
        ratio.alias("ratio"), (ratio > imbalance_ratio).alias("imbalanced"))


def histogram(df: DataFrame, columns: list[str], bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max] per column, last bin closed; every bin
    is listed, empty ones with count 0."""
    counts = value_counts(df, columns, value_type="double")
    rng = counts.groupBy("column_name").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    lo = F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max"))
    rng = rng.select("column_name", lo.alias("lo"), hi.alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / bins)

    def edge(b):
        return F.col("lo") + b * F.col("w")

    j = counts.join(rng, "column_name")
    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("w")), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    j = j.withColumn("_b", guess)
    # Correct the division's rounding against the bin edges themselves.
    j = j.withColumn("_b", F.when(F.col("value") < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
    j = j.withColumn("_b", F.when((F.col("value") >= edge(F.col("_b") + 1)) & (F.col("_b") < bins - 1),
                                  F.col("_b") + 1).otherwise(F.col("_b")))
    binned = j.groupBy("column_name", (F.col("_b") + 1).alias("bin")).agg(F.sum("count").alias("count"))
    grid = rng.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(binned, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        F.when(F.col("bin") == bins, F.col("lo") + bins * F.col("w"))
        .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def code_strings(df: DataFrame, string_columns: list[str]) -> DataFrame:
    """Replace each string column by its code 0..k-1 in ascending code-point
    order of its distinct non-null values; null stays null."""
    return apply_codes(df, code_table(df, string_columns), string_columns)


# Largest code dictionary applied as literal maps; larger ones are joined.
MAX_DICTIONARY = 100_000


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str],
                suffix: str = "", max_dictionary: int = MAX_DICTIONARY) -> DataFrame:
    """Map each column's values through a (column_name, value, code) table.

    A code table is an encoder dictionary (one entry per distinct category).
    When it has at most ``max_dictionary`` entries it is read once and
    applied as literal maps inside the projection, like a fitted
    ``StringIndexer``; a larger one is joined per column instead.  Values
    without a code become null.  With a suffix the codes are added as
    ``<column><suffix>``; without one they replace the column.
    """
    entries = codes.select("column_name", "value", "code").limit(max_dictionary + 1).collect()
    if len(entries) <= max_dictionary:
        maps: dict[str, dict[str, int]] = {c: {} for c in columns}
        for e in entries:
            if e["column_name"] in maps:
                maps[e["column_name"]][e["value"]] = e["code"]
        out = df
        for c in columns:
            m = maps[c]
            lookup = F.create_map(*[x for k, v in sorted(m.items()) for x in (F.lit(k), F.lit(v))]) \
                if m else F.create_map().cast("map<string,int>")
            coded = F.when(F.col(f"`{c}`").isNull(), F.lit(None).cast("int")).otherwise(
                F.try_element_at(lookup, F.col(f"`{c}`"))).cast("int")
            out = out.withColumn(c + suffix, coded)
        return out
    out = df
    for c in columns:
        m = codes.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(m, out[f"`{c}`"] == m[f"_v_{c}"], "left").drop(f"_v_{c}")
        out = out.withColumn(c + suffix, F.col(f"_c_{c}")).drop(f"_c_{c}") if suffix else \
            out.drop(c).withColumnRenamed(f"_c_{c}", c)
    return out


def code_table(df: DataFrame, string_columns: list[str]) -> DataFrame:
    """(column_name, value, code): codes 0..k-1 by ascending code point per column."""
    distinct = unpivot(df, string_columns, value_type="string").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", "value", (F.dense_rank().over(w) - 1).cast("int").alias("code"))


def _pairwise_moments(columns: list[str], shift: list[float]):
    """Per-partition pairwise-complete sums for every column pair, as one row."""
    k = len(columns)

    def run(batches):
        n = np.zeros((k, k))
        s1 = np.zeros((k, k))
        s2 = np.zeros((k, k))
        sxy = np.zeros((k, k))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64") - np.asarray(shift)
            present = ~np.isnan(x)
            z = np.where(present, x, 0.0)
            m = present.astype("float64")
            n += m.T @ m
            s1 += z.T @ m
            s2 += (z * z).T @ m
            sxy += z.T @ z
        yield pd.DataFrame({"part": [np.concatenate([n.ravel(), s1.ravel(), s2.ravel(), sxy.ravel()])]})
    return run


def correlation_matrix(df: DataFrame, columns: list[str], string_columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are
    non-null; null for fewer than two rows or a constant side.

    Each task reduces its rows to pairwise-complete counts, sums, sums of
    squares and cross products (k x k matrices from NumPy matrix products, on
    values shifted by the column means for numerical stability); Spark sums
    those per-task matrices and the correlations follow from the totals.
    """
    coded = code_strings(df.select(*[F.col(f"`{c}`") for c in columns]), string_columns)
    coded = coded.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    means = coded.agg(*[F.avg(f"`{c}`").alias(f"m{i}") for i, c in enumerate(columns)]).first()
    shift = [means[f"m{i}"] or 0.0 for i in range(len(columns))]
    parts = coded.mapInPandas(_pairwise_moments(columns, shift), "part array<double>")
    k = len(columns)
    totals = parts.select(F.posexplode("part").alias("pos", "v")).groupBy("pos").agg(F.sum("v").alias("v"))
    t = np.zeros(4 * k * k)
    # one row per statistic and pair: 4 k^2 numbers
    for r in totals.collect():
        t[r["pos"]] = r["v"]
    n, s1, s2, sxy = (t[i * k * k:(i + 1) * k * k].reshape(k, k) for i in range(4))
    rows = []
    for i in range(k):
        for j in range(k):
            m = n[i, j]
            corr = None
            if m >= 2:
                va = s2[i, j] - s1[i, j] ** 2 / m
                vb = s2[j, i] - s1[j, i] ** 2 / m
                cov = sxy[i, j] - s1[i, j] * s1[j, i] / m
                # a side constant over the pair's rows leaves only rounding residue
                if va > 1e-12 * max(s2[i, j], 1e-300) and vb > 1e-12 * max(s2[j, i], 1e-300):
                    corr = 1.0 if i == j else float(min(1.0, max(-1.0, cov / math.sqrt(va * vb))))
            rows.append((columns[i], columns[j], corr))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, corr double")


def contingency_table(df: DataFrame, columns: list[str], target: str = "y",
                      classes: tuple[str, str] = ("no", "yes")) -> DataFrame:
    """Counts of each non-null feature value by target class, zero cells included."""
    kept = df.filter(F.col(target).isin(*classes))
    long = unpivot(kept, columns, [target], "string")
    counts = long.groupBy("column_name", "value", target).agg(F.count(F.lit(1)).alias("count"))
    cells = long.select("column_name", "value").distinct().select(
        "column_name", "value", F.explode(F.array(*[F.lit(c) for c in classes])).alias(target))
    return cells.join(counts, ["column_name", "value", target], "left").select(
        "column_name", "value", target, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def chi_square(contingency: DataFrame, target: str = "y", alpha: float = 0.05) -> DataFrame:
    """Chi-square independence test per column from a contingency table, with
    Yates' correction when dof = 1."""
    w_col = Window.partitionBy("column_name")
    t = contingency.select(
        "*",
        F.sum("count").over(Window.partitionBy("column_name", "value")).alias("row_total"),
        F.sum("count").over(Window.partitionBy("column_name", target)).alias("class_total"),
        F.sum("count").over(w_col).alias("n"))
    t = t.withColumn("e", F.try_divide(F.col("row_total") * F.col("class_total"), F.col("n").cast("double")))
    per = t.groupBy("column_name").agg(
        F.count_distinct("value").alias("values"),
        F.count_distinct(F.when(F.col("class_total") > 0, F.col(target))).alias("classes"),
        F.collect_list(F.struct("count", "e")).alias("cells"))
    dof = ((F.col("values") - 1) * (F.col("classes") - 1)).cast("int")
    c = F.when(dof == 1, 0.5).otherwise(0.0)
    stat = F.aggregate(
        "cells", F.lit(0.0),
        lambda acc, x: acc + F.when(
            x["e"] > 0,
            F.pow(F.greatest(F.abs(x["count"] - x["e"]) - c, F.lit(0.0)), 2) / x["e"]).otherwise(0.0))
    res = per.select("column_name", dof.alias("dof"), F.when(dof == 0, 0.0).otherwise(stat).alias("statistic"))
    res = res.withColumn("p_value", F.when(F.col("dof") <= 0, 1.0)
                         .otherwise(chi2_sf(F.col("statistic"), F.col("dof").cast("double"))))
    return res.select(
        "column_name", "statistic", "dof", "p_value", (F.col("p_value") < alpha).alias("significant"),
        F.when(F.col("p_value") < 0.001, "***").when(F.col("p_value") < 0.01, "**")
        .when(F.col("p_value") < 0.05, "*").otherwise("").alias("stars"))


def approx_numeric_summary(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Exact n, min, max and mean with approximate percentiles 1, 25, 50, 75, 99.

    ``percentile_approx`` keeps a bounded sketch per partition, so this stays
    cheap at any table size; its rank error is at most n / accuracy.
    """
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
                 F.avg(x).alias(f"mean{i}"), F.percentile_approx(x, probs, accuracy).alias(f"p{i}")]
    agg = df.agg(*aggs)
    entries = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"min{i}").cast("int").alias("min"),
        F.col(f"max{i}").cast("int").alias("max"), F.col(f"mean{i}").alias("mean"),
        *[F.col(f"p{i}")[k].cast("int").alias(name) for k, name in enumerate(["q01", "q25", "q50", "q75", "q99"])])
        for i, c in enumerate(columns)]
    return agg.select(F.inline(F.array(*entries)))
