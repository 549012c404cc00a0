"""Jobs that watch the served model: quality of served predictions against
actual outcomes, feature and score drift, degradation against registered
quality, and the retraining decision.

Served predictions are joined to actual outcomes by contact_id (never by
position).  Drift compares current calls before 2024 (baseline) with the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwise import schema
from callwise.functions.columns import binary_counts, binary_scores, month_start, tier
from callwise.operators import evaluate
from callwise.operators.drift import (distribution_drift as drift_by_distance, drift_summary as summarise,
                                      ks_against_reference, ks_two_sample, quality_comparison as quality)
from callwise.operators.long import value_counts
from callwise.sources.files import write_json_report
from callwise.session import read_table, run_path
from callwise.sources.tables import current_contacts, predictions, predictions_with_actuals, split_baseline

VERSION = "model_version"
DEGRADATION_THRESHOLD = 0.05
DRIFT_PCT_TRIGGER = 30.0


def _labelled(spark, data_dir, need="prediction", extra=None):
    return predictions_with_actuals(spark, data_dir, need, extra).withColumnRenamed("probability", "score")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 per model version."""
    return evaluate.binary_metrics(_labelled(spark, data_dir), [VERSION])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of served probabilities per model version."""
    return evaluate.roc_auc(_labelled(spark, data_dir, "probability"), [VERSION])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC per model version from probabilities binned to a fixed grid."""
    return evaluate.approx_roc_auc(_labelled(spark, data_dir, "probability"), [VERSION])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts with shares, per model version."""
    return evaluate.confusion_matrix(_labelled(spark, data_dir), [VERSION])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 per model version."""
    return evaluate.classification_report(_labelled(spark, data_dir), [VERSION])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points per model version."""
    return evaluate.roc_curve(_labelled(spark, data_dir, "probability"), [VERSION])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points and trapezoid area per model version."""
    return evaluate.pr_curve(_labelled(spark, data_dir, "probability"), [VERSION])


def segment_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per model version and occupation segment."""
    m = evaluate.binary_metrics(_labelled(spark, data_dir, extra=["job"]), [VERSION, "job"])
    return m.drop("accuracy")


def confidence_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence tier of each served prediction from its probability."""
    return predictions(spark, data_dir).select("prediction_id", "probability",
                                               tier(F.col("probability")).alias("tier"))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions per class (null included) and model version."""
    counts = predictions(spark, data_dir).groupBy(VERSION, "prediction").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.withColumn("pct", F.col("count") * 100.0 / F.sum("count").over(Window.partitionBy(VERSION)))


def tier_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions per month, model version and confidence tier."""
    p = predictions(spark, data_dir).filter(F.col("probability").isNotNull())
    return p.groupBy(month_start(F.col("scored_ts")).alias("month"), VERSION,
                     tier(F.col("probability")).alias("tier")).agg(F.count(F.lit(1)).alias("count"))


def track_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accuracy, precision, recall and F1 of all served predictions."""
    lab = _labelled(spark, data_dir).withColumn("period", month_start(F.col("scored_ts")))
    m = evaluate.binary_metrics(lab, ["period"])
    return m.select("period", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
                    "accuracy", "precision", "recall", "f1")


def _registry(spark, data_dir):
    return read_table(spark, data_dir, "model_registry")


def _registry_f1(spark, data_dir):
    return _registry(spark, data_dir).select(F.col("version").alias(VERSION),
                                             F.col("test_metrics.f1").alias("baseline_f1"))


def degradation_check(spark: SparkSession, data_dir: str,
                      threshold: float = DEGRADATION_THRESHOLD) -> DataFrame:
    """Live F1 per model version against its registered test F1."""
    live = evaluate.binary_metrics(_labelled(spark, data_dir), [VERSION]).select(
        VERSION, F.col("f1").alias("current_f1"))
    j = live.join(_registry_f1(spark, data_dir), VERSION, "left")
    drop = F.col("baseline_f1") - F.col("current_f1")
    return j.select(VERSION, "current_f1", "baseline_f1", drop.alias("drop"),
                    F.when(F.col("baseline_f1") != 0, drop * 100.0 / F.col("baseline_f1")).alias("drop_pct"),
                    F.coalesce(drop > threshold, F.lit(False)).alias("degraded"))


def monthly_degradation(spark: SparkSession, data_dir: str,
                        threshold: float = DEGRADATION_THRESHOLD) -> DataFrame:
    """Month-by-month live F1 per model version against its registered F1."""
    lab = _labelled(spark, data_dir).withColumn("month", month_start(F.col("scored_ts")))
    live = lab.groupBy(VERSION, "month").agg(*binary_counts(F.col("label"), F.col("pred")))
    live = live.select(VERSION, "month", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
                       binary_scores(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))[3].alias("current_f1"))
    j = live.join(_registry_f1(spark, data_dir), VERSION, "left")
    return j.select(VERSION, "month", "rows", "current_f1", "baseline_f1",
                    F.coalesce(F.col("baseline_f1") - F.col("current_f1") > threshold, F.lit(False)).alias("degraded"))


def _contact_ks(spark, data_dir):
    return ks_two_sample(split_baseline(current_contacts(spark, data_dir)), schema.INTEGER_FEATURES)


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS drift test per integer feature, pre-2024 calls against 2024 calls."""
    return _contact_ks(spark, data_dir)


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and names of drifted integer features."""
    return summarise(_contact_ks(spark, data_dir), schema.INTEGER_FEATURES)


def monthly_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS drift of each integer feature per 2024 month against the baseline."""
    cur = split_baseline(current_contacts(spark, data_dir))
    base = value_counts(cur.filter("is_base"), schema.INTEGER_FEATURES, value_type="double") \
        .withColumnRenamed("count", "ref_count")
    months = cur.filter(~F.col("is_base")).withColumn("month", month_start(F.col(schema.CONTACT_TS)))
    now = value_counts(months, schema.INTEGER_FEATURES, keys=["month"], value_type="double") \
        .withColumnRenamed("count", "cur_count")
    res = ks_against_reference(base, now, ["month", "column_name"], ["column_name"])
    return res.select("month", "column_name", "n", "m", "statistic", "p_value", "drift")


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance-based drift per feature with a table-level verdict."""
    return drift_by_distance(split_baseline(current_contacts(spark, data_dir)),
                             schema.INTEGER_FEATURES, schema.STRING_FEATURES)


def quality_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality of baseline and current calls side by side."""
    cur = split_baseline(current_contacts(spark, data_dir)).withColumn(
        "side", F.when(F.col("is_base"), "baseline").otherwise("current"))
    return quality(cur, schema.INTEGER_FEATURES, schema.STRING_FEATURES + [schema.TARGET],
                   schema.CONTRACT_COLUMNS)


def served_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS drift of served probabilities per model version and month against
    the version's first month."""
    p = predictions(spark, data_dir).filter(F.col("probability").isNotNull()) \
        .withColumn("month", month_start(F.col("scored_ts")))
    counts = p.groupBy(VERSION, "month", F.col("probability").alias("value")).agg(
        F.count(F.lit(1)).alias("cnt"))
    first = counts.groupBy(VERSION).agg(F.min("month").alias("_first"))
    c = counts.join(first, VERSION)
    ref = c.filter(F.col("month") == F.col("_first")).select(VERSION, "value", F.col("cnt").alias("ref_count"))
    cur = c.filter(F.col("month") > F.col("_first")).select(VERSION, "month", "value",
                                                            F.col("cnt").alias("cur_count"))
    res = ks_against_reference(ref, cur, [VERSION, "month"], [VERSION])
    return res.select(VERSION, "month", "n", "m", "statistic", "p_value", "drift")


def retrain_decision(spark: SparkSession, data_dir: str, threshold: float = DEGRADATION_THRESHOLD,
                     drift_trigger: float = DRIFT_PCT_TRIGGER) -> DataFrame:
    """Retrain per served model version when the drifted share of integer
    features exceeds the trigger or its live F1 has degraded."""
    summary = summarise(_contact_ks(spark, data_dir), schema.INTEGER_FEATURES).select("drift_pct")
    deg = degradation_check(spark, data_dir, threshold).select(VERSION, "degraded")
    # The one-row summary is spread over the per-version rows by a window
    # over their union, avoiding a join without keys.
    both = deg.withColumn("drift_pct", F.lit(None).cast("double")).unionByName(
        summary.select(F.lit(None).cast("string").alias(VERSION), F.lit(None).cast("boolean").alias("degraded"),
                       "drift_pct"))
    both = both.withColumn("drift_pct", F.max("drift_pct").over(Window.partitionBy()))
    res = both.filter(F.col(VERSION).isNotNull())
    drifted = F.col("drift_pct") > drift_trigger
    return res.select(
        VERSION, "drift_pct", "degraded", (drifted | F.col("degraded")).alias("retrain"),
        F.array_compact(F.array(F.when(drifted, F.lit("drift")),
                                F.when(F.col("degraded"), F.lit("degradation")))).alias("reasons"))


HEALTH_SCHEMA = ("feature_count int, drifted_count int, drift_pct double, current_f1 double, "
                 "baseline_f1 double, degraded boolean, retrain boolean")


def monitor_model_health(spark: SparkSession, data_dir: str, threshold: float = DEGRADATION_THRESHOLD,
                         drift_trigger: float = DRIFT_PCT_TRIGGER, year_start: str = schema.BASELINE_END) -> DataFrame:
    """One-row health check: feature drift, 2024 live F1 against the newest
    registered model's test F1, degradation and the retraining decision.  The
    report, with a timestamp and the reasons, is written as JSON."""
    summary = summarise(_contact_ks(spark, data_dir), schema.INTEGER_FEATURES)
    lab = _labelled(spark, data_dir).filter(F.col("scored_ts") >= F.to_timestamp_ntz(F.lit(year_start)))
    live = lab.agg(*binary_counts(F.col("label"), F.col("pred")))
    live = live.select(binary_scores(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))[3].alias("current_f1"))
    newest = _registry(spark, data_dir).agg(
        F.max_by(F.col("test_metrics.f1"), F.col("trained_ts")).alias("baseline_f1"))
    parts = (summary.select("feature_count", "drifted_count", "drift_pct",
                            F.lit(None).cast("double").alias("current_f1"), F.lit(None).cast("double").alias("baseline_f1"))
             .unionByName(live.select(*[F.lit(None).cast(t).alias(c) for c, t in
                                        (("feature_count", "int"), ("drifted_count", "int"), ("drift_pct", "double"))],
                                      "current_f1", F.lit(None).cast("double").alias("baseline_f1")))
             .unionByName(newest.select(*[F.lit(None).cast(t).alias(c) for c, t in
                                          (("feature_count", "int"), ("drifted_count", "int"), ("drift_pct", "double"),
                                           ("current_f1", "double"))], "baseline_f1")))
    row = parts.agg(*[F.max(c).alias(c) for c in
                      ("feature_count", "drifted_count", "drift_pct", "current_f1", "baseline_f1")])
    degraded = F.coalesce(F.col("baseline_f1") - F.col("current_f1") > threshold, F.lit(False))
    drifted = F.col("drift_pct") > drift_trigger
    report = row.select("*", degraded.alias("degraded"), (drifted | degraded).alias("retrain"),
                        F.array_compact(F.array(F.when(drifted, F.lit("drift")),
                                                F.when(degraded, F.lit("degradation")))).alias("reasons"),
                        F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).alias("generated_at"))
    out = run_path(spark, data_dir, "reports", "monitoring")
    write_json_report(report, out)
    return spark.read.schema(HEALTH_SCHEMA).json(out)


def cv_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population std of each registered version's fold F1s."""
    r = _registry(spark, data_dir)
    folds = F.coalesce(F.col("fold_f1"), F.array().cast("array<double>"))
    n = F.size(folds)
    mean = F.aggregate(folds, F.lit(0.0), lambda a, x: a + x) / n
    var = F.aggregate(folds, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n
    return r.select("version", n.cast("int").alias("n_folds"),
                    F.when(n > 0, mean).alias("f1_mean"), F.when(n > 0, F.sqrt(var)).alias("f1_std"))


def select_best_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered version with the highest test F1; earliest trained wins ties."""
    r = _registry(spark, data_dir).filter(F.col("test_metrics.f1").isNotNull())
    best = r.agg(F.min(F.struct((-F.col("test_metrics.f1")).alias("neg_f1"), F.col("trained_ts"),
                                F.col("version"), F.col("model_name"), F.col("sampler"),
                                F.col("test_metrics.f1").alias("f1"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.version", "b.model_name", "b.sampler", "b.f1")


def acceptance_gate(spark: SparkSession, data_dir: str, min_f1: float = schema.MIN_F1,
                    min_roc_auc: float = schema.MIN_ROC_AUC) -> DataFrame:
    """Whether each registered version clears the F1 and ROC-AUC floors."""
    r = _registry(spark, data_dir).select("version", F.col("test_metrics.f1").alias("f1"),
                                          F.col("test_metrics.roc_auc").alias("roc_auc"))
    f1_ok = F.coalesce(F.col("f1") >= min_f1, F.lit(False))
    auc_ok = F.coalesce(F.col("roc_auc") >= min_roc_auc, F.lit(False))
    reason = F.concat_ws(",", F.array_compact(F.array(F.when(~f1_ok, F.lit("f1")),
                                                      F.when(~auc_ok, F.lit("roc_auc")))))
    return r.select("version", "f1", "roc_auc", (f1_ok & auc_ok).alias("accepted"),
                    F.when(f1_ok & auc_ok, F.lit(None).cast("string")).otherwise(reason).alias("reason"))


def calibration_by_version(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability of served probabilities: per model version and probability
    decile, the mean served P(yes) against the observed share of yes among
    calls with a known outcome.  A well calibrated model has them close."""
    lab = _labelled(spark, data_dir, "probability")
    cell = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    g = lab.groupBy(VERSION, cell.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_probability"),
        F.avg("label").alias("observed_rate"))
    return g.select(VERSION, "bin", (F.col("bin") / float(bins)).alias("lower"),
                    ((F.col("bin") + 1) / float(bins)).alias("upper"), "rows", "mean_probability",
                    "observed_rate", (F.col("observed_rate") - F.col("mean_probability")).alias("gap"))


def outcome_arrival_lag(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """How long after a call its outcome is first loaded, per calendar month of
    the call: calls, calls with a known outcome, median and 90th-percentile lag
    in days, and the share of outcomes loaded more than ``late_days`` after
    the call.  Live quality figures of a month are provisional until most of
    its outcomes have arrived."""
    loads = read_table(spark, data_dir, "contacts")
    known = F.col(schema.TARGET).isin(schema.POSITIVE, schema.NEGATIVE)
    per_call = loads.groupBy(schema.CONTACT_ID).agg(
        F.min(schema.CONTACT_TS).alias("call_ts"),
        F.min(F.when(known, F.col(schema.LOADED_TS))).alias("first_outcome_ts"))
    lag = F.datediff(F.col("first_outcome_ts").cast("date"), F.col("call_ts").cast("date"))
    return per_call.withColumn("lag", lag).groupBy(month_start(F.col("call_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("calls"), F.count("lag").alias("with_outcome"),
        F.percentile("lag", 0.5).alias("median_lag_days"), F.percentile("lag", 0.9).alias("p90_lag_days"),
        F.try_divide(F.count_if(F.col("lag") > late_days), F.count("lag").cast("double")).alias("late_share"))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version, the probability cut-off with the best F1 on served
    calls (the highest one of equals), next to the F1 at 0.5."""
    return evaluate.best_threshold(_labelled(spark, data_dir, "probability"), [VERSION])


UNIDENTIFIED_CLIENT = 1000000000


def client_call_frequency(spark: SparkSession, data_dir: str, placeholder: int = UNIDENTIFIED_CLIENT) -> DataFrame:
    """Calls per client and calendar month.  ``placeholder`` is the client id that
    stands for callers nobody could identify; its rows are marked."""
    month = F.trunc(F.col(schema.CONTACT_TS), "month").alias("month")
    return (current_contacts(spark, data_dir).groupBy("client_id", month).agg(F.count("*").alias("calls"))
            .withColumn("placeholder", F.col("client_id") == placeholder))
