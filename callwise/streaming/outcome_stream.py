"""Matches served predictions with the outcomes of their calls as both arrive.

A stream-stream join on the call id finds every load of a call that brings an
outcome in time.  It is appended to a log next to the prediction itself, so a
prediction is visible at once and gains its outcome when that comes.
``matched_predictions`` reads the log: the earliest outcome in time decides.

An outcome counts if it was loaded at most ``max_days`` after the score.  Only
these two times matter, not when a row reaches the stream: a delayed file or a
restart never changes the result.  That is why both sides of the join are kept
(on disk) and not dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise import schema

PREDICTION_SCHEMA = ("prediction_id long, contact_id long, model_version string, scored_ts timestamp_ntz, "
                     "prediction string")
OUTCOME_SCHEMA = "contact_id long, loaded_ts timestamp_ntz, y string"
MAX_DAYS = 30


def outcome_log(predictions: DataFrame, loads: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Each streaming prediction once without an outcome, and once more for every
    load that brings one in time.  Rows without a prediction are left out."""
    served = predictions.filter(F.col("prediction").isNotNull())
    known = loads.filter(F.col("y").isin(schema.POSITIVE, schema.NEGATIVE)).select(
        F.col("contact_id").alias("_call"), F.col("loaded_ts").alias("outcome_ts"), F.col("y").alias("actual"))
    in_time = F.col("outcome_ts") <= F.col("scored_ts") + F.make_dt_interval(F.lit(max_days))
    matches = served.join(known, (F.col("contact_id") == F.col("_call")) & in_time).drop("_call")
    waiting = served.select("*", F.lit(None).cast("timestamp_ntz").alias("outcome_ts"),
                            F.lit(None).cast("string").alias("actual"))
    return waiting.unionByName(matches)


def matched_predictions(log: DataFrame) -> DataFrame:
    """One row per prediction with its earliest outcome in time; without one,
    ``actual``, ``outcome_ts`` and ``correct`` are null."""
    # min skips nulls, so the row without an outcome counts only when it is alone.
    outcome = F.when(F.col("outcome_ts").isNotNull(), F.struct("outcome_ts", "actual"))
    kept = ["contact_id", "model_version", "scored_ts", "prediction"]
    found = log.groupBy("prediction_id").agg(F.min(F.struct(*kept)).alias("p"), F.min(outcome).alias("o"))
    return found.select("prediction_id", "p.*", "o.actual", "o.outcome_ts",
                        (F.col("p.prediction") == F.col("o.actual")).alias("correct"))
