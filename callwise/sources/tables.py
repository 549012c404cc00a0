"""Readers of the project's tables and the standard views derived from them.

``current_contacts`` keeps the latest load of every call record.  It is a
``row_number() = 1`` window per ``contact_id``, which Spark plans with a
partial group limit before the shuffle, so repeated loads are dropped map-side
and only one row per id and partition crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwise import schema
from callwise.operators.contract import Contract, clean_row, contract_from_table
from callwise.session import read_table


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse logged repeats: rows equal in ``key`` are identical copies."""
    return df.dropDuplicates([key])


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contacts")


def current_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact_id the row with the greatest loaded_ts, all columns unchanged."""
    return latest_per_key(contacts(spark, data_dir), schema.CONTACT_ID, schema.LOADED_TS)


def load_contract(spark: SparkSession, data_dir: str) -> Contract:
    return contract_from_table(read_table(spark, data_dir, "contract_columns"))


def clean_contacts(spark: SparkSession, data_dir: str, contract: Contract | None = None) -> DataFrame:
    """Current contacts whose 17 contract columns meet the contract, with a 0/1 label."""
    contract = contract or load_contract(spark, data_dir)
    cur = current_contacts(spark, data_dir)
    return (cur.filter(clean_row(contract, schema.CONTRACT_COLUMNS))
            .withColumn("label", (F.col(schema.TARGET) == schema.POSITIVE).cast("int")))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions with logged repeats removed (one row per prediction_id)."""
    return one_per_key(read_table(spark, data_dir, "prediction_log"), "prediction_id")


def predictions_with_actuals(spark: SparkSession, data_dir: str, need: str = "prediction",
                             extra: list[str] | None = None) -> DataFrame:
    """Served predictions joined by contact_id to the contact's current outcome.

    Keeps rows whose ``need`` column ('prediction' or 'probability') is not null
    and whose current ``y`` is exactly yes or no.  Adds ``label`` (1 = yes) and
    ``pred`` (1 when the served prediction is yes).
    """
    preds = predictions(spark, data_dir).filter(F.col(need).isNotNull())
    cols = [schema.CONTACT_ID, F.col(schema.TARGET).alias("_actual")] + (extra or [])
    actual = (current_contacts(spark, data_dir)
              .filter(F.col(schema.TARGET).isin(schema.POSITIVE, schema.NEGATIVE))
              .select(*cols))
    return (preds.join(actual, schema.CONTACT_ID, "inner")
            .withColumn("label", (F.col("_actual") == schema.POSITIVE).cast("int"))
            .withColumn("pred", (F.col("prediction") == schema.POSITIVE).cast("int"))
            .drop("_actual"))


def split_baseline(df: DataFrame, end: str = schema.BASELINE_END) -> DataFrame:
    """Adds ``is_base``: true for calls before ``end`` (the drift baseline)."""
    return df.withColumn("is_base", F.col(schema.CONTACT_TS) < F.to_timestamp_ntz(F.lit(end)))
