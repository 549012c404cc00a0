"""Continuous scoring of logged scoring requests.

Requests are deduplicated by request_id, however late a repeat or a request
comes, parsed with a declared (VARIANT) representation, validated, and scored with
the published model in one pass (scores of rejected records are masked).
Results are appended to a Parquet file sink; a second stream reads the
committed results and appends the rejected ones to a side table.  Each
sink's checkpoint and commit log make every record land exactly once across
stops and restarts, and nothing already written is ever rewritten.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.sources.requests import parse_and_check

REQUEST_SCHEMA = "request_id long, received_ts timestamp_ntz, endpoint string, body string"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
RESULT_COLUMNS = ["request_id", "record_no", "status", "prediction", "probability", "tier", "reason"]
RESULT_SCHEMA = ("request_id bigint, record_no int, status string, prediction string, probability double, "
                 "tier string, reason string")


def score_checked(model: PipelineModel, codes: dict, checked: DataFrame) -> DataFrame:
    """Results for parsed-and-checked records in one pass: 'scored' with
    prediction, probability and tier, or 'rejected' with a reason and null
    scores (failed checks, or a category the model does not know)."""
    from callwise.plans.training import score_records
    out = score_records(model, codes, checked, ["request_id", "record_no", "reasons"])
    valid = F.size("reasons") == 0
    scored = valid & F.col("reason").isNull()
    reason = (F.when(~valid, F.concat_ws(",", "reasons"))
              .when(F.col("reason").isNotNull(), F.concat(F.lit("unknown:"), F.col("reason"))))
    return out.select("request_id", "record_no",
                      F.when(scored, "scored").otherwise("rejected").alias("status"),
                      *[F.when(scored, F.col(c)).alias(c) for c in ("prediction", "probability", "tier")],
                      reason.alias("reason"))


def run_score_stream(stream: DataFrame, out: str, checkpoint: str, model: PipelineModel,
                     codes: dict, available_now: bool = True):
    """Starts the scoring of the streaming requests ``stream``.  Every result
    is appended to the Parquet sink ``<out>/results``; a second stream reads
    the committed results and appends the rejected ones to ``<out>/rejected``.
    Each sink is exactly-once through its own checkpoint.

    The ids seen are kept for good, in a state store on disk, so no request is
    ever too late."""
    results = score_checked(model, codes, parse_and_check(stream.dropDuplicates(["request_id"])))
    spark = stream.sparkSession

    def start(frame: DataFrame, name: str):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(f"{out}/{name}")

    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        first = start(results, "results")
    finally:
        spark.conf.set(STATE_STORE, provider)
    if available_now:
        first.awaitTermination()
    committed = spark.readStream.schema(RESULT_SCHEMA).parquet(f"{out}/results")
    second = start(committed.filter(F.col("status") == "rejected"), "rejected")
    if available_now:
        second.awaitTermination()
    return [first, second]
