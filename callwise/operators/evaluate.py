"""Classification quality of scored rows.

Input is any table of 0/1 ``label``, 0/1 ``pred`` and a ``score`` (P(yes)),
with optional grouping columns.  Curves and the exact ROC-AUC aggregate rows
by (group, score) first, so running sums run over distinct scores per group,
never over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.functions.columns import binary_counts, binary_scores, safe_ratio


def binary_metrics(df: DataFrame, keys: list[str], label: str = "label", pred: str = "pred") -> DataFrame:
    """tp, fp, fn, tn and accuracy, precision, recall, f1 per group."""
    counts = df.groupBy(*keys).agg(*binary_counts(F.col(label), F.col(pred)))
    return counts.select(*keys, "tp", "fp", "fn", "tn",
                         *binary_scores(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")))


def confusion_matrix(df: DataFrame, keys: list[str], classes: tuple[str, str] = ("no", "yes"),
                     label: str = "label", pred: str = "pred") -> DataFrame:
    """Counts per (actual, predicted) cell with zero cells, and share of the group."""
    counts = df.groupBy(*keys, label, pred).agg(F.count(F.lit(1)).alias("count"))
    cells = F.array(*[F.struct(F.lit(a).alias("_l"), F.lit(p).alias("_p"))
                      for a in (0, 1) for p in (0, 1)])
    grid = df.select(*keys).distinct().select(*keys, F.inline(cells))
    j = grid.join(counts, [grid[k] == counts[k] for k in keys]
                  + [grid["_l"] == counts[label], grid["_p"] == counts[pred]], "left")
    name = F.array(*[F.lit(c) for c in classes])
    out = j.select(*[grid[k] for k in keys],
                   F.element_at(name, grid["_l"] + 1).alias("actual"),
                   F.element_at(name, grid["_p"] + 1).alias("predicted"),
                   F.coalesce(counts["count"], F.lit(0)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy(*keys))
    return out.withColumn("pct", F.col("count") * 100.0 / total)


def classification_report(df: DataFrame, keys: list[str], classes: tuple[str, str] = ("no", "yes"),
                          label: str = "label", pred: str = "pred") -> DataFrame:
    """Per-class precision, recall, f1 and support, plus accuracy, macro and
    weighted averages, per group."""
    c = df.groupBy(*keys).agg(*binary_counts(F.col(label), F.col(pred)))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    neg = (safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), safe_ratio(2 * tn, 2 * tn + fn + fp), tn + fp)
    pos = (safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(2 * tp, 2 * tp + fp + fn), tp + fn)
    acc = safe_ratio(tp + tn, total)

    def row(entry, p, r, f, s):
        return F.struct(F.lit(entry).alias("entry"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    w_neg, w_pos = neg[3] / total, pos[3] / total
    rows = F.array(
        row(classes[0], *neg), row(classes[1], *pos),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (neg[0] + pos[0]) / 2, (neg[1] + pos[1]) / 2, (neg[2] + pos[2]) / 2, total),
        row("weighted avg", neg[0] * w_neg + pos[0] * w_pos, neg[1] * w_neg + pos[1] * w_pos,
            neg[2] * w_neg + pos[2] * w_pos, total))
    return c.select(*keys, F.inline(rows))


def score_counts(df: DataFrame, keys: list[str], score: str, label: str = "label") -> DataFrame:
    """(keys..., score, pos, neg): labelled rows per distinct score."""
    return df.groupBy(*keys, score).agg(
        F.sum(F.col(label)).cast("bigint").alias("pos"),
        F.sum(1 - F.col(label)).cast("bigint").alias("neg"))


#: Score ranges whose running sums are taken apart from each other.
SCORE_CELLS = 4096


def _score_cell(score: str):
    """Range of a score; ranges follow the order of the scores, NaN being the highest."""
    cell = F.least(F.greatest(F.floor(F.col(score) * SCORE_CELLS), F.lit(0)), F.lit(SCORE_CELLS))
    return F.when(F.isnan(score), F.lit(SCORE_CELLS)).otherwise(cell).alias("_cell")


def roc_auc_from_counts(counts: DataFrame, keys: list[str], score: str) -> DataFrame:
    """Exact ROC-AUC (ties count one half) from per-score counts; null when a
    group lacks either class.

    Scores are dealt into ranges: the negatives below a score are those of lower
    ranges plus those below it in its own range, so no task sorts all scores.
    """
    counts = counts.select("*", _score_cell(score))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    lower = (counts.groupBy(*keys, "_cell").agg(F.sum("neg").alias("_cell_neg"))
             .select(*keys, "_cell", F.coalesce(F.sum("_cell_neg").over(before), F.lit(0)).alias("_lower")))
    w = Window.partitionBy(*keys, "_cell").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = (counts.withColumn("_in_cell", F.coalesce(F.sum("neg").over(w), F.lit(0)))
             .join(lower, [*keys, "_cell"]).withColumn("_neg_below", F.col("_in_cell") + F.col("_lower")))
    agg = below.groupBy(*keys).agg(
        F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") / 2.0)).alias("_wins"))
    return agg.select(*keys, "positives", "negatives",
                      F.try_divide(F.col("_wins"), F.col("positives") * F.col("negatives").cast("double"))
                      .alias("roc_auc"))


def roc_auc(df: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    return roc_auc_from_counts(score_counts(df, keys, score, label), keys, score)


def approx_roc_auc(df: DataFrame, keys: list[str], score: str = "score", label: str = "label",
                   bins: int = 1000) -> DataFrame:
    """ROC-AUC from scores binned to ``bins`` equal cells of [0, 1]; pairs in
    one cell count one half.  State is bounded by the grid, whatever the data."""
    cell = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    binned = df.withColumn("_bin", cell)
    res = roc_auc_from_counts(score_counts(binned, keys, "_bin", label), keys, "_bin")
    return res.filter((F.col("positives") > 0) & (F.col("negatives") > 0))


def _cumulative(df: DataFrame, keys: list[str], score: str, label: str) -> DataFrame:
    """(keys..., threshold, pos, neg, tp, fp, P, N, next, _cell) per distinct score: its own
    rows, the rows with at least this score, the group's totals, and ``next``, the pos and
    neg of the next lower score (null at the last one).

    Sums and neighbours are found inside score ranges first and then over one row per
    range, so no task sorts all scores of a group.  Keys are not null.
    """
    counts = score_counts(df, keys, score, label).select(
        *keys, F.col(score).cast("double").alias("threshold"), "pos", "neg", _score_cell(score))
    down = Window.partitionBy(*keys).orderBy(F.desc("_cell"))
    higher = down.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*keys)
    cells = counts.groupBy(*keys, "_cell").agg(
        F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"), F.max_by(F.struct("pos", "neg"), "threshold").alias("_first"))
    cells = cells.select(
        *keys, "_cell", F.lead("_first").over(down).alias("_next"), F.sum("_pos").over(everything).alias("P"),
        F.sum("_neg").over(everything).alias("N"), *(F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(c) for c in ("_pos", "_neg")))
    inside = Window.partitionBy(*keys, "_cell").orderBy(F.desc("threshold"))
    in_cell = counts.select("*", F.sum("pos").over(inside).alias("tp"), F.sum("neg").over(inside).alias("fp"),
                            F.lead(F.struct("pos", "neg")).over(inside).alias("next"))
    return in_cell.join(cells, [*keys, "_cell"]).select(
        *keys, "threshold", "pos", "neg", (F.col("tp") + F.col("_pos")).alias("tp"), (F.col("fp") + F.col("_neg")).alias("fp"),
        "P", "N", F.coalesce("next", "_next").alias("next"), "_cell")


def _numbered(points: DataFrame, keys: list[str], order) -> DataFrame:
    """Adds ``point``: the place of each threshold in its group from 0, in the given
    order (``F.asc`` or ``F.desc``), counted over score ranges."""
    before = Window.partitionBy(*keys).orderBy(order("_cell")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = points.groupBy(*keys, "_cell").agg(F.count("*").alias("_n")).select(
        *keys, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy(order("threshold"))) - 1
    return points.withColumn("_in", place).join(offsets, [*keys, "_cell"]).withColumn("point", (F.col("_in") + F.col("_offset")).cast("int"))


def roc_curve(df: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """ROC points per group from a start point at +Infinity, dropping points
    where the curve goes on by the same step."""
    cum = _cumulative(df, keys, score, label)
    # A step is the rows of one score, so it stays the same if the next score has as many.
    bends = F.col("next").isNull() | (F.col("next.pos") != F.col("pos")) | (F.col("next.neg") != F.col("neg"))
    kept = _numbered(cum.where(bends), keys, F.desc).withColumn("point", F.col("point") + 1)
    start = kept.where(F.col("next").isNull()).withColumns(
        {"point": F.lit(0), "threshold": F.lit(float("inf")), "tp": F.lit(0).cast("bigint"), "fp": F.lit(0).cast("bigint")})
    return kept.unionByName(start).select(
        *keys, "point", "threshold", F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"))


def pr_curve(df: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Precision-recall points per group with positives, down to the highest
    threshold reaching full recall, plus the (recall 0, precision 1) end
    point; pr_auc is the trapezoid area over recall.  Takes at least one key."""
    tp, fp, before_tp, before_fp = F.col("tp"), F.col("fp"), F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    # The point before a threshold is known from its own rows; before the first is the end point.
    before = F.coalesce(F.try_divide(before_tp, before_tp + before_fp), F.lit(1.0))
    kept = _cumulative(df, keys, score, label).where((F.col("P") > 0) & (before_tp < F.col("P"))).withColumns(
        {"precision": tp / (tp + fp), "recall": tp / F.col("P"), "_area": F.col("pos") / F.col("P") * (tp / (tp + fp) + before) / 2})
    whole = kept.groupBy(*keys).agg(F.sum("_area").alias("pr_auc"), F.count("*").cast("int").alias("point"))
    points = _numbered(kept, keys, F.asc).select(*keys, "point", "threshold", "precision", "recall")
    end = whole.select(*keys, "point", F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(end).join(whole.select(*keys, "pr_auc"), keys)


def best_threshold(scored: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per group, the distinct score that as a cut-off (at or above: positive)
    gives the best F1; the highest one wins a tie."""
    counts = scored.groupBy(*keys, score).agg(F.count("*").alias("n"), F.sum(label).alias("pos"))
    down = Window.partitionBy(*keys).orderBy(F.desc(score))
    whole = Window.partitionBy(*keys)
    default = F.col(score) > 0.5
    sums = counts.select(
        *keys, score, F.sum("n").over(down).alias("selected"), F.sum("pos").over(down).alias("tp"),
        F.sum("n").over(whole).alias("rows"), F.sum("pos").over(whole).alias("positives"),
        F.sum(F.when(default, F.col("n")).otherwise(0)).over(whole).alias("default_selected"),
        F.sum(F.when(default, F.col("pos")).otherwise(0)).over(whole).alias("default_tp"))
    f1 = safe_ratio(2 * F.col("tp"), F.col("selected") + F.col("positives"))
    best = sums.groupBy(*keys).agg(F.max_by(F.struct("*"), F.struct(f1, score)).alias("b")).select("b.*")
    return best.select(
        *keys, "rows", F.col(score).alias("threshold"), "selected", safe_ratio(F.col("tp"), F.col("selected")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("positives")).alias("recall"), f1.alias("f1"),
        safe_ratio(2 * F.col("default_tp"), F.col("default_selected") + F.col("positives")).alias("default_f1"))
