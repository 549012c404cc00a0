"""Jobs that prepare training data, rebalance it, and train, compare, tune,
publish and apply classifiers.

Training rows are the clean current calls (no nulls, integers within the
contract bounds, strings exactly in their domains).  Features are the 16
contract features with strings coded 0..k-1 in code-point order; the label is
1 for 'yes'.  The test split is stratified with exact quotas and fixed by a
seed.  Samplers only ever touch training rows.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise import schema
from callwise.functions.columns import tier
from callwise.operators import features as feat
from callwise.operators import evaluate, ranking, resample, train
from callwise.operators.histogram_trees import Rules
from callwise.operators.joint_fits import Fit, JointFits
from callwise.operators.joint_logistic import logistic_scores
from callwise.operators.neighbours import knn
from callwise.operators.contract import clean_row
from callwise.operators.train import ModelSpec
from callwise.plans.validation import overall_status, validation_report
from callwise.session import path_exists, run_path, state_path, work_dir
from callwise.sources.files import write_csv, write_json_report
from callwise.sources.tables import clean_contacts, current_contacts, load_contract, split_baseline

KEY = schema.CONTACT_ID
SAMPLERS = ("none", "smote", "tomek", "smote_tomek")
COMPARED_MODELS = ("logistic_regression", "decision_tree", "random_forest", "boosted_trees")
EXPERIMENT_MODELS = COMPARED_MODELS + ("xgboost", "lightgbm")
DEFAULT_SPEC = ModelSpec("boosted_trees")
BOOSTING_GROUPS = 3
#: Whether Spark deletes the shuffle files of a query as soon as it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass
class Prepared:
    """Clean rows coded and split: ``rows`` holds contact_id, label, split and
    the 16 coded features as an int array."""
    clean: DataFrame
    codes_df: DataFrame
    codes: dict
    rows: DataFrame

    def release(self):
        self.rows.unpersist()
        self.clean.unpersist()


def prepare(spark: SparkSession, data_dir: str, seed: int = schema.SEED) -> Prepared:
    # The codes, the class sizes and the split each read the clean rows.
    clean = clean_contacts(spark, data_dir).select(KEY, *schema.FEATURES, "label").persist(StorageLevel.MEMORY_AND_DISK)
    codes_df = feat.fit_encoding(clean)
    codes = train.codes_dict(codes_df)
    coded = SQLTransformer(statement=train.encoding_statement(codes)).transform(clean)
    base = coded.select(KEY, "label", F.array(*[F.col(c).cast("int") for c in train.FEATURE_COLS]).alias("features"))
    rows = ranking.stratified_split(base, KEY, "label", seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(clean, codes_df, codes, rows)


def _as_rows(df: DataFrame) -> DataFrame:
    """(row_id, features, label) view used by the samplers."""
    return df.select(F.col(KEY).alias("row_id"), "features", "label")


def fit_on(rows: DataFrame, codes: dict, spec: ModelSpec, seed: int = schema.SEED):
    """Resamples (per the spec) and fits; rows are (row_id, features, label)."""
    data = resample.resample(rows, spec.sampler, seed) if spec.sampler != "none" else rows
    fit = train.tree_fit(spec)
    if fit and fit.rate:
        return train.boosted_pipeline(stored_rows(data), codes, fit)
    vec = train.spread_for_training(train.vectors_from_arrays(data)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = vec.count()
        return train.fit_pipeline(vec, codes, spec, n, seed), n
    finally:
        vec.unpersist()


def _split(p: Prepared, name: str) -> DataFrame:
    return _as_rows(p.rows.filter(F.col("split") == name))


def _evaluate(model: PipelineModel, rows: DataFrame) -> dict:
    scored = train.score_vectors(model, train.vectors_from_arrays(rows))
    return train.quality(scored).first().asDict()


def _split_set(p: Prepared) -> DataFrame:
    """The training split as set 0, with the test split held out."""
    return stored_rows(p.rows.select(F.lit(0).alias("fit"), F.col(KEY).alias("row_id"), "features", "label",
                                     (F.col("split") == "test").alias("held")))


def _fit_and_test(spark, data_dir, spec: ModelSpec) -> DataFrame:
    p = prepare(spark, data_dir)
    try:
        # A single tree needs few passes, and its estimator merges leaves that predict the same.
        fit = None if spec.name == "decision_tree" else train.tree_fit(spec)
        if fit:
            q = train.quality(joint_scores(_split_set(p), {0: (0, fit)})).first().asDict()
        else:
            model, _ = fit_on(_split(p, "train"), p.codes, spec)
            q = _evaluate(model, _split(p, "test"))
    finally:
        p.release()
    return spark.createDataFrame([(q["rows"], q["f1"], q["roc_auc"])], "test_rows bigint, f1 double, roc_auc double")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1, unscaled features): test rows, F1, ROC-AUC."""
    return _fit_and_test(spark, data_dir, ModelSpec("logistic_regression"))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-10 Gini decision tree: test rows, F1, ROC-AUC."""
    return _fit_and_test(spark, data_dir, ModelSpec("decision_tree"))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree random forest: test rows, F1, ROC-AUC."""
    return _fit_and_test(spark, data_dir, ModelSpec("random_forest"))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 3, rate 0.1): test rows, F1, ROC-AUC."""
    return _fit_and_test(spark, data_dir, ModelSpec("boosted_trees"))


def train_leafwise_trees(spark: SparkSession, data_dir: str, rounds: int = 100, rate: float = 0.1, leaves: int = 50,
                         depth: int = 15) -> DataFrame:
    """Boosted trees that always divide next the leaf whose split helps most, with the
    size of each round's tree and the test quality of all trees up to it."""
    p = prepare(spark, data_dir)
    try:
        rows = _split_set(p)
    finally:
        p.release()
    joint = JointFits(rows, {0: Fit(Rules(depth, leaves=leaves, min_rows=20, l2=1.0), rounds, rate=rate)})
    _, models = joint.boosted()
    scored = stored_rows(joint.round_by_round(models).withColumn("pred", (F.col("score") > 0.5).cast("int")))
    shapes = spark.createDataFrame([(i + 1, t.leaves, t.depth) for i, t in enumerate(models[0])], "round int, leaves int, depth int")
    return (shapes.join(evaluate.binary_metrics(scored, ["round"]).select("round", F.col("f1").alias("test_f1")), "round")
            .join(evaluate.roc_auc(scored, ["round"]).select("round", F.col("roc_auc").alias("test_roc_auc")), "round"))


def feature_importance(spark: SparkSession, data_dir: str, spec: ModelSpec = ModelSpec("random_forest")) -> DataFrame:
    """Impurity-decrease importances of a tree ensemble, ranked."""
    out = "feature string, importance double, rank int"
    fit = train.tree_fit(spec)
    if fit is None:
        return spark.createDataFrame([], out)
    p = prepare(spark, data_dir)
    try:
        rows = _split(p, "train")
        data = stored_rows(resample.resample(rows, spec.sampler) if spec.sampler != "none" else rows)
    finally:
        p.release()
    joint = JointFits(data.select(F.lit(0).alias("fit"), "row_id", "features", "label", F.lit(False).alias("held")), {0: fit})
    imp = joint.importances()[0].tolist()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))
    ranks = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(schema.FEATURES[i], float(imp[i]), ranks[i]) for i in range(len(imp))], out)


def cross_validate(spark: SparkSession, data_dir: str, spec: ModelSpec = DEFAULT_SPEC, k: int = 5) -> DataFrame:
    """Per-fold F1 of k-fold stratified cross-validation on the training split,
    with mean and population std."""
    p = prepare(spark, data_dir)
    try:
        sets = _training_sets(p, (spec.sampler,), k)
        scored = joint_scores(sets, {f: (f, train.tree_fit(spec)) for f in range(k)})
        found = {r["fit"]: r["f1"] for r in evaluate.binary_metrics(scored, ["fit"]).collect()}
        scores = [found.get(f, 0.0) for f in range(k)]
    finally:
        p.release()
    mean = sum(scores) / len(scores)
    std = (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5
    return spark.createDataFrame([(f, s, mean, std) for f, s in enumerate(scores)],
                                 "fold int, f1 double, f1_mean double, f1_std double")


COMPARE_SCHEMA = ("sampler string, model string, accuracy double, precision double, recall double, "
                  "f1 double, roc_auc double, cv_f1_mean double")


def _training_sets(p: Prepared, samplers, folds: int) -> DataFrame:
    """One training set for each sampler and fold, numbered sampler by sampler: the
    rows outside the fold, resampled, with the fold held out.  The last set of a
    sampler is the whole training split with the test split held out."""
    train_rows = _split(p, "train")
    folded = ranking.stratified_folds(train_rows, "row_id", "label", folds).select(F.col("fold").alias("part"), *train_rows.columns)
    parts = folded.union(_split(p, "test").select(F.lit(folds).alias("part"), *train_rows.columns)).persist(StorageLevel.MEMORY_AND_DISK)
    columns = ["row_id", "features", "label"]
    numbers = F.explode(F.sequence(F.lit(0), F.lit(folds))).alias("set")
    every = parts.select("part", *columns, numbers)
    inside = every.where((F.col("part") != F.col("set")) & (F.col("part") != folds)).select(F.col("set").alias("part"), *columns)
    held = every.where(F.col("part") == F.col("set")).select(F.col("set").alias("part"), *columns)

    def build(sampler: str):
        return lambda: stored_rows(resample.resample_parts(inside, sampler))

    try:
        # SMOTE with Tomek links starts from the result of SMOTE, where that is wanted too.
        first = [s for s in samplers if s != "smote_tomek" or "smote" not in samplers]
        made = dict(zip(first, train.run_parallel([build(s) for s in first])))
        if len(made) < len(samplers):
            made["smote_tomek"] = stored_rows(resample.without_links(made["smote"], (0, 1)))
        held = stored_rows(held)
    finally:
        parts.unpersist()
    sets = [made[s].withColumn("held", F.lit(False)).union(held.withColumn("held", F.lit(True)))
            .select((F.col("part") + i * (folds + 1)).alias("fit"), *columns, "held") for i, s in enumerate(samplers)]
    return reduce(DataFrame.union, sets)


def stored_rows(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint()


def joint_scores(sets: DataFrame, wanted: dict[int, tuple[int, Fit | None]]) -> DataFrame:
    """(fit, variant, label, score, pred) of held-out rows.  ``wanted`` maps each fit
    to the number of its training set and its rules; without rules the model is a
    logistic regression."""
    def rows(numbers):
        chosen = F.array(*(F.struct(F.lit(f).alias("fit"), F.lit(wanted[f][0]).alias("of")) for f in numbers))
        return (sets.withColumnRenamed("fit", "number").select("*", F.inline(chosen)).where("of = number")
                .select("fit", "row_id", "features", "label", "held"))

    columns = ["fit", "variant", "label", "score"]
    logistic = [f for f, (_, fit) in wanted.items() if fit is None]
    voting = {f: fit for f, (_, fit) in wanted.items() if fit and not fit.rate}
    boosting = {f: fit for f, (_, fit) in wanted.items() if fit and fit.rate}
    tasks = []
    if logistic:
        tasks.append(lambda: stored_rows(logistic_scores(rows(logistic), "fit").select(*columns)))
    if voting:
        tasks.append(lambda: stored_rows(JointFits(rows(voting), voting).votes().select(*columns)))
    # Boosting waits for its jobs more than it computes, so a few groups of fits run at once.
    for start in range(min(BOOSTING_GROUPS, len(boosting))):
        group = dict(list(boosting.items())[start::BOOSTING_GROUPS])
        tasks.append(lambda group=group: stored_rows(JointFits(rows(group), group).boosted()[0].select(*columns)))
    return reduce(DataFrame.union, train.run_parallel(tasks)).withColumn("pred", (F.col("score") > 0.5).cast("int"))


def _compare(spark, p: Prepared, models, samplers=None, folds: int = 5) -> list[tuple]:
    """Test metrics and k-fold F1 of every (sampler, model).  All folds of all models
    are fitted together."""
    samplers = SAMPLERS if samplers is None else samplers
    sets = _training_sets(p, samplers, folds)
    n_sets = len(samplers) * (folds + 1)
    fits = {m * n_sets + number: (number, train.tree_fit(ModelSpec(model))) for m, model in enumerate(models) for number in range(n_sets)}
    scored = joint_scores(sets, fits)
    metrics = {r["fit"]: r for r in evaluate.binary_metrics(scored, ["fit"]).collect()}
    areas = {r["fit"]: r["roc_auc"] for r in
             evaluate.roc_auc(scored.where(F.col("fit") % (folds + 1) == folds), ["fit"]).collect()}
    results = []
    for i, sampler in enumerate(samplers):
        for m, model in enumerate(models):
            first = m * n_sets + i * (folds + 1)
            q, cv = metrics[first + folds], [metrics[first + f]["f1"] for f in range(folds)]
            results.append((sampler, model, q["accuracy"], q["precision"], q["recall"], q["f1"], areas[first + folds], sum(cv) / folds))
    return results


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics and 5-fold F1 for every sampler and model on one split."""
    p = prepare(spark, data_dir)
    try:
        rows = _compare(spark, p, COMPARED_MODELS)
    finally:
        p.release()
    return spark.createDataFrame(rows, COMPARE_SCHEMA)


# Random-forest grid: trees x depth x minimum leaf rows x class weight.
FOREST_GRID = [
    {"n_estimators": t, "max_depth": d, "min_samples_leaf": leaf, "class_weight": w}
    for t in (100, 200) for d in (10, 20, None) for leaf in (1, 2) for w in ("balanced", None)
]
# Boosted-tree grids of the two boosted-tree presets.
LIGHTGBM_GRID = [
    {"n_estimators": t, "max_depth": d, "learning_rate": r, "num_leaves": leaves}
    for t in (100, 200) for d in (5, 10, 15) for r in (0.01, 0.1) for leaves in (31, 50)
]
XGBOOST_GRID = [
    {"n_estimators": t, "max_depth": d, "learning_rate": r, "subsample": s}
    for t in (100, 200) for d in (3, 5, 7) for r in (0.01, 0.1) for s in (0.8, 1.0)
]
GRIDS = {"random_forest": FOREST_GRID, "lightgbm": LIGHTGBM_GRID, "xgboost": XGBOOST_GRID}


def _params_text(params: dict) -> dict:
    return {k: ("None" if v is None else str(v)) for k, v in params.items()}


def _grid(p: Prepared, model: str, grid: list[dict], sampler: str = "none", folds: int = 3):
    """k-fold F1 of every grid point, the number of the best, and its test F1 when
    fitted on the whole training split.

    Forests that differ only in size or depth are prefixes of one forest, so they
    share its trees.  All of them are fitted on the whole split too, together with
    the folds, so the best needs no further run.
    """
    sets = _training_sets(p, (sampler,), folds)
    rules = [train.tree_fit(ModelSpec(model, params)) for params in grid]
    shared: dict[Fit, list[int]] = {}
    for i, fit in enumerate(rules):
        key = fit if fit.rate else replace(fit, trees=0, variants=(), rules=replace(fit.rules, depth=train.MAX_TREE_DEPTH))
        shared.setdefault(key, []).append(i)
    fits, place = {}, {}
    for g, (key, members) in enumerate(shared.items()):
        variants = tuple(v for i in members for v in rules[i].variants)
        fit = key if key.rate else replace(key, trees=max(rules[i].trees for i in members), variants=variants)
        for fold in range(folds + 1):
            fits[g * (folds + 1) + fold] = (fold, fit)
        place.update({i: (g * (folds + 1), v) for v, i in enumerate(members)})
    f1 = {(r["fit"], r["variant"]): r["f1"] for r in evaluate.binary_metrics(joint_scores(sets, fits), ["fit", "variant"]).collect()}
    scores = [sum(f1[first + fold, v] for fold in range(folds)) / folds for first, v in (place[i] for i in range(len(grid)))]
    best = max(range(len(grid)), key=lambda i: (scores[i], -i))
    return scores, best, f1[place[best][0] + folds, place[best][1]]


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold F1 over the random-forest grid, refit of the best on the
    training split and its test F1."""
    p = prepare(spark, data_dir)
    try:
        scores, best, test_f1 = _grid(p, "random_forest", FOREST_GRID)
    finally:
        p.release()
    rows = [(i, _params_text(g), scores[i], i == best, test_f1 if i == best else None)
            for i, g in enumerate(FOREST_GRID)]
    return spark.createDataFrame(rows, "candidate int, params map<string,string>, cv_f1 double, "
                                       "best boolean, test_f1 double")


def run_model_experiments(spark: SparkSession, data_dir: str, select_by: str = "f1") -> DataFrame:
    """Compares every sampler with six classifiers, tunes the winner by grid
    search where it has a grid, and stores the chosen specification as JSON.
    Returns the comparison with the chosen row marked and its tuned parameters."""
    p = prepare(spark, data_dir)
    try:
        rows = _compare(spark, p, EXPERIMENT_MODELS)
        metric = COMPARE_SCHEMA.split(", ").index(next(c for c in COMPARE_SCHEMA.split(", ") if c.startswith(select_by + " ")))
        best = max(range(len(rows)), key=lambda i: (rows[i][metric], -i))
        sampler, model = rows[best][0], rows[best][1]
        tuned = train.full_params(ModelSpec(model))
        if model in GRIDS:
            _, b, _ = _grid(p, model, GRIDS[model], sampler)
            tuned = {**tuned, **GRIDS[model][b]}
    finally:
        p.release()
    spec = {"model_name": model, "sampler": sampler, "params": _params_text(tuned), "selected_by": select_by}
    out = run_path(spark, data_dir, "experiments", "chosen_spec")
    write_json_report(spark.createDataFrame([(json.dumps(spec),)], "spec string"), out)
    result = [(*r, i == best, _params_text(tuned) if i == best else None) for i, r in enumerate(rows)]
    return spark.createDataFrame(result, COMPARE_SCHEMA + ", selected boolean, tuned_params map<string,string>")


# ---------------------------------------------------------------- publishing

REGISTRY_SCHEMA = ("version string, model_name string, sampler string, trained_ts timestamp_ntz, "
                   "params map<string,string>, test_metrics struct<accuracy:double,precision:double,recall:double,f1:double,roc_auc:double>, "
                   "train_metrics struct<accuracy:double,precision:double,recall:double,f1:double,roc_auc:double>, "
                   "train_rows int, test_rows int, feature_names array<string>")


def _models_root(spark, data_dir):
    return state_path(spark, data_dir, "models")


def train_and_publish(spark: SparkSession, data_dir: str, spec: ModelSpec = DEFAULT_SPEC,
                      min_f1: float = schema.MIN_F1, min_roc_auc: float = schema.MIN_ROC_AUC) -> dict:
    """Validates the clean rows, trains, evaluates on train and test, gates on
    the quality floors and publishes the model when accepted."""
    contract = load_contract(spark, data_dir)
    cur = current_contacts(spark, data_dir)
    is_clean = clean_row(contract, schema.CONTRACT_COLUMNS)
    root = _models_root(spark, data_dir)
    cur.filter(~is_clean).write.mode("errorifexists").parquet(run_path(spark, data_dir, "models", "rejected_rows"))
    report = validation_report(cur.filter(is_clean).select(*schema.CONTRACT_COLUMNS, schema.CONTACT_TS), contract)
    if overall_status(report) == "FAIL":
        raise RuntimeError("validation failed; training stopped")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = now.strftime("v_%Y%m%d_%H%M%S_%f")
    p = prepare(spark, data_dir)
    try:
        sets = p.rows.select(KEY, *[F.col("features")[i].alias(c) for i, c in enumerate(schema.FEATURES)],
                             F.col("label").alias("target"), "split")
        write_csv(sets, f"{root}/training_sets/{version}", partition_by=["split"])
        model, n_fit = fit_on(_split(p, "train"), p.codes, spec)
        test_q = _evaluate(model, _split(p, "test"))
        train_q = _evaluate(model, _split(p, "train"))
    finally:
        p.release()
    accepted = bool(test_q["f1"] >= min_f1 and (test_q["roc_auc"] or 0) >= min_roc_auc)
    result = {"version": version, "train_rows": train_q["rows"], "test_rows": test_q["rows"],
              "accuracy": test_q["accuracy"], "precision": test_q["precision"], "recall": test_q["recall"],
              "f1": test_q["f1"], "roc_auc": test_q["roc_auc"], "accepted": accepted}
    if accepted:
        model.write().save(f"{root}/{version}/model")
        p.codes_df.write.mode("errorifexists").parquet(f"{root}/{version}/codes")

        def metrics(q):
            return tuple(q[m] for m in ("accuracy", "precision", "recall", "f1", "roc_auc"))

        write_json_report(spark.createDataFrame(
            [(version, spec.name, spec.sampler, now, _params_text(train.full_params(spec)), metrics(test_q),
              metrics(train_q), int(n_fit), int(test_q["rows"]), list(schema.FEATURES))], REGISTRY_SCHEMA),
            f"{root}/registry/{version}")
    return result


def train_and_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: train and test sizes, test metrics and whether the model was accepted."""
    r = train_and_publish(spark, data_dir)
    return spark.createDataFrame([(int(r["train_rows"]), int(r["test_rows"]), r["accuracy"], r["precision"],
                                   r["recall"], r["f1"], r["roc_auc"], r["accepted"])],
                                 "train_rows bigint, test_rows bigint, accuracy double, precision double, "
                                 "recall double, f1 double, roc_auc double, accepted boolean")


def published_version(spark: SparkSession, data_dir: str) -> str | None:
    """Newest accepted version in the local registry, or None."""
    reg = f"{_models_root(spark, data_dir)}/registry"
    if not path_exists(spark, reg):
        return None
    row = spark.read.schema(REGISTRY_SCHEMA).json(f"{reg}/*").agg(F.max_by("version", "trained_ts").alias("v")).first()
    return row["v"] if row else None


def load_published(spark: SparkSession, data_dir: str, train_if_missing: bool = True):
    """(PipelineModel, codes DataFrame) of the published model; trains and
    publishes one first when none exists and ``train_if_missing``."""
    version = published_version(spark, data_dir)
    if version is None and train_if_missing:
        train_and_publish(spark, data_dir)
        version = published_version(spark, data_dir)
    if version is None:
        raise RuntimeError("no published model")
    root = _models_root(spark, data_dir)
    return PipelineModel.load(f"{root}/{version}/model"), spark.read.parquet(f"{root}/{version}/codes")


def scoring_reason(codes: dict) -> F.Column:
    """Name of the first feature (contract order) that makes a row unscorable:
    null, a category unknown to the model, or outside the scoring bounds."""
    reason = F.lit(None).cast("string")
    for c in reversed(schema.FEATURES):
        col = F.col(f"`{c}`")
        bad = col.isNull()
        if c in schema.STRING_FEATURES:
            known = list(codes.get(c, {}).keys())
            bad = bad | ~col.isin(known) if known else F.lit(True)
        elif c in schema.SCORING_BOUNDS:
            lo, hi = schema.SCORING_BOUNDS[c]
            bad = bad | (col < lo) | ((col > hi) if hi is not None else F.lit(False))
        reason = F.when(bad, F.lit(c)).otherwise(reason)
    return reason


def score_records(model: PipelineModel, codes: dict, records: DataFrame, keys: list[str]) -> DataFrame:
    """Scores the 16-feature records in one pass: prediction, probability (4
    places, half-even), tier on the unrounded probability, and for records
    that cannot be scored the first failing field as ``reason`` with null
    scores.  Every record goes through the model once; the scores of
    unscorable records (null or unknown features) are masked."""
    with_reason = records.withColumn("reason", scoring_reason(codes))
    scored = train.with_probability(model.transform(with_reason)).withColumnRenamed("p_yes", "_p")
    ok = F.col("reason").isNull()
    return scored.select(
        *keys, F.when(ok, F.when(F.col("_p") > 0.5, "yes").otherwise("no")).alias("prediction"),
        F.when(ok, F.bround("_p", 4)).alias("probability"), F.when(ok, tier(F.col("_p"))).alias("tier"),
        "reason")


def score_contacts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every current call record with the published model and writes
    the scored table; unscorable rows carry the first failing field."""
    model, codes_df = load_published(spark, data_dir)
    codes = train.codes_dict(codes_df)
    out = score_records(model, codes, current_contacts(spark, data_dir), [KEY])
    path = run_path(spark, data_dir, "scored", "contacts")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ data preparation

def _clean(spark, data_dir):
    return clean_contacts(spark, data_dir)


def fit_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of each categorical feature over the clean rows."""
    return feat.fit_encoding(_clean(spark, data_dir))


def apply_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes fitted on pre-2024 clean rows applied to 2024 calls, with unseen values flagged."""
    clean = split_baseline(_clean(spark, data_dir))
    codes = feat.fit_encoding(clean.filter("is_base"))
    now = split_baseline(current_contacts(spark, data_dir)).filter(~F.col("is_base"))
    coded = feat.apply_encoding(now, codes)
    return coded.select(KEY, *[f"{c}_code" for c in schema.STRING_FEATURES], "unseen")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input per clean row: 16 coded features in contract order and the 0/1 label."""
    clean = _clean(spark, data_dir)
    return feat.assemble_features(clean, feat.fit_encoding(clean))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the clean rows with exact per-class test quotas."""
    return ranking.stratified_split(_clean(spark, data_dir).select(KEY, "label"), KEY, "label") \
        .select(KEY, "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k stratified contiguous folds of the clean rows ordered by contact_id."""
    return ranking.stratified_folds(_clean(spark, data_dir).select(KEY, "label"), KEY, "label", k) \
        .select(KEY, "label", "fold")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded unstratified 80/20 split of all current calls."""
    return ranking.random_split(current_contacts(spark, data_dir).select(KEY), KEY).select(KEY, "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the clean rows."""
    return feat.class_weights(_clean(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer features of the clean rows standardised to mean 0, population std 1."""
    return feat.standard_scale(_clean(spark, data_dir), schema.INTEGER_FEATURES)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing integer features of the current calls filled with the column mean."""
    return feat.impute_mean(current_contacts(spark, data_dir), schema.INTEGER_FEATURES)


def ratio_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """age / (balance + 1) for every current call."""
    return feat.ratio_feature(current_contacts(spark, data_dir))


def _coded_rows(spark, data_dir) -> DataFrame:
    clean = _clean(spark, data_dir)
    return _as_rows(feat.assemble_features(clean, feat.fit_encoding(clean)))


def nearest_minority_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each clean subscriber call, its k nearest other subscriber calls."""
    minor = _coded_rows(spark, data_dir).filter(F.col("label") == 1)
    return knn(minor, k, id_col="row_id", vec_col="features").select(
        F.col("id").alias(KEY), "rank", "neighbour_id", "distance")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows plus synthetic subscriber rows until both classes are equal."""
    out = resample.smote(_coded_rows(spark, data_dir))
    return out.select("kind", F.when(F.col("kind") == "original", F.col("row_id")).alias(KEY), "features", "label")


def tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows without the majority member of each Tomek link."""
    return resample.tomek_links(_coded_rows(spark, data_dir)).select(F.col("row_id").alias(KEY), "label")


def smote_tomek(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE, then both members of every Tomek link removed."""
    out = resample.smote_tomek(_coded_rows(spark, data_dir))
    return out.select("kind", F.when(F.col("kind") == "original", F.col("row_id")).alias(KEY), "features", "label")


def resampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the clean rows under each sampler."""
    # Four methods follow each other, and only their counts are needed again.
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    rows = _coded_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = []
        for method in SAMPLERS:
            name = "original" if method == "none" else method
            counts = resample.resample(rows, method).groupBy("label").agg(F.count(F.lit(1)).alias("count"))
            parts.extend((name, r["label"], r["count"]) for r in counts.collect())
    finally:
        rows.unpersist()
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.createDataFrame(parts, "method string, label int, count bigint")

