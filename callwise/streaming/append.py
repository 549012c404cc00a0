"""Appends a stream to a Parquet table, exactly once and restartable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from callwise.streaming.score_stream import STATE_STORE

DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def append_stream(frame: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts appending ``frame`` to the Parquet files in ``out``; with
    ``available_now`` waits until all input at hand is worked off.  State is kept
    on disk, so it may outgrow an executor's memory."""
    spark = frame.sparkSession
    writer = frame.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        query = writer.start(out)
    finally:
        spark.conf.set(STATE_STORE, provider)
    if available_now:
        query.awaitTermination()
    return query
