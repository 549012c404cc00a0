"""Exploratory profile of the current call table.

Each job profiles the current rows (latest load per call record) and returns
a long table: one row per column, bin, pair or class.  ``explore_contacts``
runs them all and saves the combined report for model selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise import schema
from callwise.operators import profile
from callwise.operators.segments import target_segments
from callwise.sources.files import write_json_report
from callwise.session import run_path
from callwise.sources.tables import contacts, current_contacts


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, column types, numeric and categorical columns."""
    raw = contacts(spark, data_dir)
    return profile.table_profile(current_contacts(spark, data_dir), raw)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and in total."""
    return profile.null_counts(current_contacts(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, quartiles and extremes of each integer feature."""
    return profile.numeric_summary(current_contacts(spark, data_dir), schema.INTEGER_FEATURES)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the 1.5 IQR fences per integer feature; nothing removed."""
    return profile.iqr_outliers(current_contacts(spark, data_dir), schema.INTEGER_FEATURES)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers per integer feature."""
    return profile.boxplot_stats(current_contacts(spark, data_dir), schema.INTEGER_FEATURES)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per target value, with the imbalance ratio."""
    return profile.class_balance(current_contacts(spark, data_dir), schema.TARGET)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins per integer feature."""
    return profile.histogram(current_contacts(spark, data_dir), schema.INTEGER_FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of contract columns, strings label-coded."""
    return profile.correlation_matrix(current_contacts(spark, data_dir), schema.CONTRACT_COLUMNS,
                                      schema.STRING_FEATURES + [schema.TARGET])


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each categorical value by target class, zero cells included."""
    return profile.contingency_table(current_contacts(spark, data_dir), schema.STRING_FEATURES)


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence test of each categorical feature with the target."""
    return profile.chi_square(profile.contingency_table(current_contacts(spark, data_dir),
                                                        schema.STRING_FEATURES))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each integer feature over every loaded row."""
    return profile.approx_numeric_summary(contacts(spark, data_dir), schema.INTEGER_FEATURES)


# What is known of a client before a call.
CLIENT_FEATURES = ["job", "marital", "education", "default", "housing", "loan", "poutcome"]


def find_target_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client groups that subscribe far more often than average, to focus the next
    campaign on them."""
    answered = current_contacts(spark, data_dir).filter(F.col(schema.TARGET).isin(schema.POSITIVE, schema.NEGATIVE))
    calls = answered.withColumn("label", (F.col(schema.TARGET) == schema.POSITIVE).cast("int"))
    return target_segments(calls, CLIENT_FEATURES, "label")


def explore_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every profile over the current table and saves them as one JSON
    report: one row per (section, key) with the section's fields as JSON text.
    Returns the saved report."""
    cur = current_contacts(spark, data_dir).cache()
    try:
        known = profile.quartiles(cur, schema.INTEGER_FEATURES)
        sections = {
            "summary": (profile.numeric_summary(cur, schema.INTEGER_FEATURES, known=known), "column_name"),
            "outliers": (profile.iqr_outliers(cur, schema.INTEGER_FEATURES, known=known), "column_name"),
            "boxplot": (profile.boxplot_stats(cur, schema.INTEGER_FEATURES, known=known), "column_name"),
            "class_balance": (profile.class_balance(cur, schema.TARGET), schema.TARGET),
            "histogram": (profile.histogram(cur, schema.INTEGER_FEATURES),
                          F.concat_ws(":", "column_name", F.col("bin").cast("string"))),
            "correlation": (profile.correlation_matrix(cur, schema.CONTRACT_COLUMNS,
                                                       schema.STRING_FEATURES + [schema.TARGET]),
                            F.concat_ws(":", "column_a", "column_b")),
            "chi_square": (profile.chi_square(profile.contingency_table(cur, schema.STRING_FEATURES)),
                           "column_name"),
            "nulls": (profile.null_counts(cur), "column_name"),
        }
        parts = []
        for name, (df, key) in sections.items():
            key_col = F.col(key) if isinstance(key, str) else key
            parts.append(df.select(F.lit(name).alias("section"), key_col.cast("string").alias("key"),
                                   F.to_json(F.struct(*df.columns)).alias("fields")))
        report = parts[0]
        for p in parts[1:]:
            report = report.unionByName(p)
        out = run_path(spark, data_dir, "reports", "exploration")
        write_json_report(report, out)
    finally:
        cur.unpersist()
    return spark.read.schema("section string, key string, fields string").json(out)
