"""Toxicity classifier that does not react to the mere mention of a group.

A linear model over word and word-stem features is fitted with two losses: the
log loss on the labels, and the squared change of the score when the identity
terms in a text's sentences are swapped for other terms of the same kind.  The
second loss pulls the weights of identity terms together, so that a neutral
sentence about one group scores like the same sentence about another.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callwise.llm.texts import labelled_sample, map_texts

#: Terms that name groups of people, by kind and language.  A term is swapped
#: for the next one in its row, so the swapped sentence stays in its language.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["frauen", "männer"], ["femmes", "hommes"],
    ["mujeres", "hombres"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslime", "christen", "juden", "hindus", "buddhisten"],
    ["musulmans", "chrétiens", "juifs", "hindous", "bouddhistes"],
    ["musulmanes", "cristianos", "judíos", "hindúes", "budistas"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["immigrants", "natives", "refugees", "citizens"],
    ["einwanderer", "einheimische"], ["immigrés", "autochtones"], ["inmigrantes", "nativos"],
    ["disabled", "blind", "deaf", "autistic"], ["old", "young"],
]
SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 500_000


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word and its 4 to 6 letter stems."""
    parts = [f"{word}$", *(word[:n] for n in (4, 5, 6) if len(word) > n)]
    return [zlib.crc32(p.encode()) & 0x7FFFFFFF for p in parts]


def text_features(words: set[str]) -> list[int]:
    return sorted({f for w in words for f in word_features(w)})


def swapped(words: set[str]) -> set[str]:
    """The words of a text after its identity terms are swapped."""
    return {SWAPS.get(w, w) for w in words}


@dataclass
class ToxicityModel:
    """Weights by hashed feature, and the bias."""

    weights: dict[int, float]
    bias: float

    def score(self, df: DataFrame, keep: list[str], text_col: str, out_col: str = "score") -> DataFrame:
        """``keep`` columns and the probability that the whole text is toxic.

        Null and empty texts get the score of a text without known features.
        """
        weights, bias = self.weights, self.bias

        def score(texts: list[bytes]) -> dict:
            known: dict[str, tuple[int, ...]] = {}
            z = np.empty(len(texts))
            for i, text in enumerate(texts):
                found: set[int] = set()
                for word in set(WORD.findall(text.decode("utf-8", "replace").lower())):
                    features = known.get(word)
                    if features is None:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        features = known[word] = tuple(f for f in word_features(word) if f in weights)
                    if features:
                        found.update(features)
                z[i] = bias + sum(weights[f] for f in sorted(found))
            return {out_col: 1 / (1 + np.exp(-np.clip(z, -50, 50)))}

        return map_texts(df, keep, text_col, {out_col: "double"}, score)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                       max_rows: int = 8000, max_features: int = 4000, swap_penalty: float = 100.0,
                       rounds: int = 300) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled texts, chosen by a hash of their ids.

    Features are the ``max_features`` that differ most between the classes.
    With no labelled text, or one class only, the model returns the base rate.
    """
    sample = map_texts(labelled_sample(docs, labels, id_col, text_col, label_col, max_rows),
                       ["label"], "text", {"features": "array<int>", "swapped": "array<int>"}, _pairs)
    table = sample.toArrow()
    return _fit(table["label"].to_numpy().astype(float), table["features"].combine_chunks(),
                table["swapped"].combine_chunks(), max_features, swap_penalty, rounds)


def _pairs(texts: list[bytes]) -> dict:
    """Features of each text, and those after swapping (null when nothing changes)."""
    features, others = [], []
    for text in texts:
        words = set(WORD.findall(text.decode("utf-8", "replace").lower()))
        features.append(text_features(words))
        others.append(text_features(swapped(words)) if not words.isdisjoint(SWAPS) else None)
    return {"features": features, "swapped": others}


def _fit(y: np.ndarray, features: pa.ListArray, others: pa.ListArray, max_features: int,
         swap_penalty: float, rounds: int) -> ToxicityModel:
    rate = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(rate / (1 - rate)))
    if len(y) == 0 or y.min() == y.max():
        return ToxicityModel({}, bias)

    rows = np.repeat(np.arange(len(y), dtype=np.int32), features.value_lengths().to_numpy())
    ids, cols = np.unique(features.flatten().to_numpy(), return_inverse=True)
    n1, n0 = y.sum(), len(y) - y.sum()
    in1 = np.bincount(cols, weights=y[rows], minlength=len(ids))
    in0 = np.bincount(cols, minlength=len(ids)) - in1
    share = (in1 + in0) / len(y)
    distance = np.abs(in1 / n1 - in0 / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-9)
    chosen = np.sort(np.lexsort((ids, -distance))[:max_features])
    place = np.full(len(ids), -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[cols] >= 0
    rows, cols = rows[kept], place[cols[kept]]

    at = {int(f): i for i, f in enumerate(ids[chosen])}
    pairs = [(i, [at[f] for f in o if f in at]) for i, o in enumerate(others.to_pylist()) if o is not None]
    swap_of = np.array([i for i, _ in pairs], dtype=np.int64)
    swap_rows = np.repeat(np.arange(len(pairs)), [len(o) for _, o in pairs]).astype(np.int64)
    swap_cols = np.fromiter((x for _, o in pairs for x in o), np.int64)

    def product(r, c, w, n):
        return np.bincount(r, weights=w[c], minlength=n)

    w = np.zeros(len(chosen))
    first, second, l2 = np.zeros(len(w) + 1), np.zeros(len(w) + 1), 1e-4
    weight = np.where(y > 0, 0.5 / n1, 0.5 / n0)
    for step in range(1, rounds + 1):
        z = bias + product(rows, cols, w, len(y))
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        pull = weight * (p - y)
        grad = np.zeros(len(w))
        if len(pairs):
            zs = bias + product(swap_rows, swap_cols, w, len(pairs))
            ps = 1 / (1 + np.exp(-np.clip(zs, -50, 50)))
            change = 2 * swap_penalty * (p[swap_of] - ps) / len(pairs)
            pull = pull + np.bincount(swap_of, change * p[swap_of] * (1 - p[swap_of]), len(y))
            back = -change * ps * (1 - ps)
            grad += np.bincount(swap_cols, weights=back[swap_rows], minlength=len(w))
            bias_pull = pull.sum() + back.sum()
        else:
            bias_pull = pull.sum()
        grad += np.bincount(cols, weights=pull[rows], minlength=len(w)) + l2 * w
        full = np.append(grad, bias_pull)
        first = 0.9 * first + 0.1 * full
        second = 0.999 * second + 0.001 * full ** 2
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - float(move[-1])
    return ToxicityModel({int(f): float(v) for f, v in zip(ids[chosen], w)}, bias)
