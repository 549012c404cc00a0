"""Feature preparation: category codes, model input assembly, scaling,
imputation, a ratio feature and class weights.

Category codes number each string column's distinct values 0..k-1 in
ascending code-point order.  Fitted statistics (codes, means, deviations) are
small models: they are computed by one aggregate and applied as literals in a
projection, exactly like MLlib's fitted ``StringIndexer`` or ``StandardScaler``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise import schema
from callwise.operators.profile import apply_codes, code_table


def fit_encoding(clean: DataFrame, columns: list[str] = schema.STRING_FEATURES) -> DataFrame:
    """(column_name, value, code) over the distinct values of each column."""
    return code_table(clean, columns)


def apply_encoding(df: DataFrame, codes: DataFrame, columns: list[str] = schema.STRING_FEATURES,
                   suffix: str = "_code") -> DataFrame:
    """Adds ``<column>_code`` (null for values without a code) and ``unseen``,
    the names of columns whose value has no code, in column order."""
    coded = apply_codes(df, codes, columns, suffix=suffix)
    unseen = F.array_compact(F.array(*[F.when(F.col(c + suffix).isNull(), F.lit(c)) for c in columns]))
    return coded.withColumn("unseen", unseen.cast("array<string>"))


def encode_features(df: DataFrame, codes: DataFrame,
                    string_columns: list[str] = schema.STRING_FEATURES) -> DataFrame:
    """Replaces string features by their codes, keeping contract order."""
    return apply_codes(df, codes, string_columns)


def assemble_features(clean: DataFrame, codes: DataFrame, key: str = schema.CONTACT_ID) -> DataFrame:
    """(key, features array<int> in contract order, label)."""
    coded = encode_features(clean, codes)
    return coded.select(key, F.array(*[F.col(f"`{c}`").cast("int") for c in schema.FEATURES]).alias("features"),
                        F.col("label").cast("int").alias("label"))


def standard_scale(df: DataFrame, columns: list[str], key: str = schema.CONTACT_ID) -> DataFrame:
    """(x - mean) / population std per column; 0 for a constant column."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = []
    for i, c in enumerate(columns):
        mean, std = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or not std:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(std)).alias(c))
    return df.select(key, *out)


def impute_mean(df: DataFrame, columns: list[str], key: str = schema.CONTACT_ID) -> DataFrame:
    """Nulls replaced by the column mean (as doubles); all-null columns stay null."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return df.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(stats[f"m{i}"]).cast("double")).alias(c)
                            for i, c in enumerate(columns)])


def ratio_feature(df: DataFrame, key: str = schema.CONTACT_ID) -> DataFrame:
    """age / (balance + 1); null when either is null or the denominator is 0."""
    return df.select(key, F.try_divide(F.col("age").cast("double"),
                                       (F.col("balance").cast("bigint") + 1).cast("double"))
                     .alias("age_balance_ratio"))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n / (classes * count) per label present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    return counts.select(label, "count", (F.sum("count").over(everything)
                                          / (F.count(F.lit(1)).over(everything) * F.col("count"))).alias("weight"))
