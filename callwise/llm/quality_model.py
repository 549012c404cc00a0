"""Quality classifier: boosted trees over statistics of the whole text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from callwise.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from callwise.llm.texts import labelled_sample, map_texts

STATISTICS = ["log_bytes", "log_words", "mean_word", "distinct_words", "top_word", "repeated_pairs", "upper", "lower",
              "digits", "beyond_ascii", "sentence_marks", "shouts", "commas", "symbols", "bars", "lines_per_word",
              "distinct_lines", "entropy"]
_GROUPS = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), b".?", b"!", b",;:", b"#*$%&<>{}=_\\^~@", b"|"]
_MEMBERS = np.array([[b in g for b in range(256)] for g in _GROUPS], dtype=float).T


def text_statistics(text: bytes) -> list[float]:
    """The values named in STATISTICS; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    pairs = ids[1:] * len(seen) + ids[:-1]
    pairs.sort()
    share = counts[counts > 0] / len(text)
    lines = text.split(b"\n")
    n = len(words)
    return [np.log(len(text)), np.log(n), len(text) / n, len(seen) / n, np.bincount(ids).max() / n,
            np.count_nonzero(pairs[1:] == pairs[:-1]) / n, *(counts @ _MEMBERS / len(text)),
            len(lines) / n, len(set(lines)) / len(lines), -(share * np.log2(share)).sum()]


def _statistics(texts: list[bytes]) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=float).reshape(len(texts), len(STATISTICS))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                      max_rows: int = 20000) -> BoostedTrees:
    """Fit on at most ``max_rows`` labelled texts, chosen by a hash of their ids."""
    def columns(texts: list[bytes]) -> dict:
        return dict(zip(STATISTICS, _statistics(texts).T))

    table = map_texts(labelled_sample(docs, labels, id_col, text_col, label_col, max_rows), ["label"], "text",
                      dict.fromkeys(STATISTICS, "double"), columns).toArrow()
    x = np.stack([table[s].to_numpy() for s in STATISTICS], axis=1)
    return fit_boosted_trees(x, table["label"].to_numpy().astype(float))


def score_quality(model: BoostedTrees, df: DataFrame, keep: list[str], text_col: str, out_col: str = "score") -> DataFrame:
    """``keep`` columns and the probability that the whole text is of good
    quality; null counts as an empty text, whose statistics are all zero."""
    return map_texts(df, keep, text_col, {out_col: "double"},
                     lambda texts: {out_col: model.probability(_statistics(texts))})
