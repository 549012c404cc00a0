"""Column expressions shared by jobs; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callwise import schema

# A plain decimal: optional sign, digits, optional '.' and digits, with at least one digit.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_one_cr(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def clean_field(c: Column) -> Column:
    """Strip leading and trailing spaces, then delete every double quote."""
    return F.regexp_replace(F.trim(c), '"', "")


def to_int_truncated(c: Column) -> Column:
    """Integer part of a plain decimal, truncated toward zero; null when not a
    plain decimal or outside the 32-bit range."""
    sign = F.regexp_extract(c, r"^([+-]?)", 1)
    digits = F.regexp_extract(c, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(c.rlike(PLAIN_DECIMAL), whole.try_cast("int"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0 (metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def tier(p: Column, high: float = schema.HIGH_TIER, medium: float = schema.MEDIUM_TIER) -> Column:
    """Confidence tier of a probability of yes; null stays null."""
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p >= high, F.lit("High"))
            .when(p >= medium, F.lit("Medium"))
            .otherwise(F.lit("Low")))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def binary_counts(label: Column, pred: Column) -> list[Column]:
    """tp, fp, fn, tn aggregate expressions over 0/1 label and prediction columns."""
    return [
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
    ]


def binary_scores(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    """accuracy, precision, recall, f1 from confusion counts; 0 on a zero denominator."""
    return [
        safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def bucketize(df, splits: list[float], input_col: str, output_col: str):
    """Bucket index of ``input_col`` for sorted split points (first -inf, last
    +inf), by binary search in MLlib's ``Bucketizer``; one bucket gives 0."""
    from pyspark.ml.feature import Bucketizer
    if len(splits) < 3:
        return df.withColumn(output_col, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=input_col, outputCol=output_col).transform(df)
