"""Counts the traffic of the scoring service while requests arrive.

The stream reduces each request to four numbers and appends them; a daily
report is a sum over those small rows.  A request belongs to the day on which it
was received, however late it reaches the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.sources.requests import customer_records, within_rules


def request_sizes(requests: DataFrame) -> DataFrame:
    """(day, endpoint, malformed, records, rejected) per request; a request that
    is sent again with the same id counts once."""
    once = requests.dropDuplicates(["request_id"])
    records = once.select(F.to_date("received_ts").alias("day"), "endpoint",
                          customer_records(F.col("endpoint"), F.col("body")).alias("records"))
    return records.select(
        "day", "endpoint", F.col("records").isNull().alias("malformed"),
        F.coalesce(F.array_size("records"), F.lit(0)).alias("records"),
        F.coalesce(F.array_size(F.filter("records", lambda r: ~within_rules(r))), F.lit(0)).alias("rejected"))


def daily_traffic(sizes: DataFrame) -> DataFrame:
    """Requests, unusable bodies, customer records and rejected records per day
    and endpoint."""
    return sizes.groupBy("day", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("malformed").alias("malformed"),
        F.sum("records").alias("records"), F.sum("rejected").alias("rejected"))
