"""Ranked search, whitening and license scans against brute force, as the queries
return them, over small tables that each test writes."""

import math
import random
import re

import numpy as np
import pytest

from callwise.llm import lexical_search, queries
from callwise.llm.license_rules import license_rules, scan_licenses
from callwise.llm.spectral_whitening import components_of, fit_whitening, identity_error

DOCS = "doc_id bigint, text string, score int, n_words string"


def save(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def ranked(docs, items, k):
    """Score every document for every item, word by word."""
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    texts = [(i, split(t)) for i, t in docs]
    n_docs, terms = sum(bool(w) for _, w in texts), sum(len(w) for _, w in texts)
    out = []
    for item, text in items:
        scores = []
        for doc, words in texts:
            score = 0
            for term in set(split(text)):
                df = sum(term in w for _, w in texts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                m = 50 + (50 * len(words) * n_docs) // terms if terms else 50
                score += weight * ((10 ** 9 * words.count(term)) // (1000 * words.count(term) + 20 * m))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("shard, words_at_once", [(4096, 4096), (16, 10)])
def test_ranked_documents_equal_scoring_all(spark, tmp_path, monkeypatch, shard, words_at_once):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard)
    monkeypatch.setattr(lexical_search, "WORDS_AT_ONCE", words_at_once)
    rng = random.Random(3)
    vocabulary = [f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    pick = [1 / (i + 1) for i in range(60)]
    docs = [(i, " ".join(rng.choices(vocabulary, pick, k=rng.randint(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(80)] + [(900, None), (901, ""), (902, "!?"), (None, docs[7][1])]
    items = [(i, " ".join(rng.choices(vocabulary, k=8))) for i in range(6)] + [(3, docs[7][1]), (50, None), (51, "nowhere")]
    folder = save(spark, tmp_path, documents=([(i, t, 1, "x") for i, t in docs], DOCS), benchmark=(items, "item_id bigint, text string"))
    got = [tuple(r) for r in queries.ranked_documents(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(ranked(docs, items, 50), key=str)


def test_summaries_save_scores_once_good_documents_are_known():
    words = np.arange(4)
    asked = lexical_search.Queries(words, np.array([[5.0], [5.0], [1.0], [0.0]]))
    best = lexical_search.Best(1, 2)
    rows, terms = np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])
    assert lexical_search.search_shard(np.array([8, 9]), rows, terms, np.full(4, 10), asked, best) == 0
    saved = lexical_search.search_shard(np.arange(20, 30), np.arange(10), np.full(10, 2), np.full(10, 10), asked, best)
    assert saved == 10 and best.ids[0].tolist() == [8, 9]


def test_search_of_empty_tables(spark, tmp_path):
    item = [(1, "some words")]
    for name, docs, items in (("a", [], item), ("b", [(1, None, 1, "x")], item), ("c", [(1, "some", 1, "x")], [])):
        folder = save(spark, tmp_path / name, documents=(docs, DOCS), benchmark=(items, "item_id bigint, text string"))
        assert queries.ranked_documents(spark, folder).count() == 0


@pytest.mark.parametrize("values", [np.arange(1, 13), [1e6, 1, 1, 1, 1], [3, 3, 3], [5, 1e-9, 0, 0], [7], [0, 0]])
def test_components_solve_the_eigenproblem(values):
    rng = np.random.default_rng(2)
    q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    a = q * np.array(values, float) @ q.T
    got, vectors = components_of((a + a.T) / 2)
    assert np.allclose(got, sorted(values, reverse=True), atol=1e-12 * max(values) + 1e-15)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * got, atol=1e-11 * max(values) + 1e-15)


def test_whitened_embeddings(spark, tmp_path):
    rng = np.random.default_rng(4)
    data = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    data[:100] = data[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data.astype(np.float32))]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x")]
    kind = "vec_id bigint, embedding array<float>, whitened string"
    got = queries.whitened_embeddings(spark, save(spark, tmp_path, embeddings=(rows + odd, kind))).toPandas()
    x = np.floor(64 * data.astype(np.float32).astype(float)) + 1_000_000
    e, v = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 300 * 6 and set(got.n) == {300} and got.identity_error.max() < 1e-9
    for component, part in got.groupby("component"):
        part = part.sort_values("vec_id")
        want = (x - x.mean(axis=0)) @ v[:, -component] / np.sqrt(e[-component])
        assert np.allclose(part.whitened * np.sign(part.whitened.iloc[0] * want[0]), want, atol=1e-8)
        assert np.allclose(part.explained, e[-component] / e.sum())
        assert part.deviation.tolist() == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()


def test_whitening_odd_vectors(spark):
    def vectors(rows):
        return spark.createDataFrame([(r,) for r in rows], "v array<double>")
    assert len(fit_whitening(vectors([]), "v").variances) == 0
    assert len(fit_whitening(vectors([[1.0, 2.0]] * 3), "v").variances) == 0
    ragged = vectors([[1.0], [1.0, 2.0], [], [3.0, 1.0]])
    model = fit_whitening(ragged, "v")
    assert model.n == 4 and model.sums == [5.0, 3.0] and identity_error(model, ragged, "v") < 1e-9


NOTICES = [  # made-up notices for the test
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0", 1, "apache"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3.0-or-later", 0, ""),
    ("the MIT License, the mit\nlicense; MIT licenses", "mit", 2, "mit"),
    ("CC BY-NC 4.0 and see http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0,cc-by,cc-by-nc-4.0", 1, "cc-by"),
    ("This file is under GNU General Public License version 2", "gpl,gpl-2.0", 1, "gpl"),
    ("mit der Lizenz kommt man nicht weit", "", 0, ""), ("", "", 0, ""), (None, "", 0, ""), ("ccby ccc by", "", 0, ""),
]


def test_license_mentions(spark, tmp_path):
    rows = [(i, text, 1, "x") for i, (text, *_) in enumerate(NOTICES)]
    got = queries.license_mentions(spark, save(spark, tmp_path, documents=(rows, DOCS))).collect()
    for r in sorted(got, key=lambda r: r.doc_id):
        text, labels, n_base, base = NOTICES[r.doc_id]
        words = re.findall("[0-9a-z]+", (text or "").lower())
        spots = [i for p in ("gnu general public license", "apache license", "cc by", "mit license")
                 for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        assert (r.labels, r.n_base, r.base_labels, r.n_words) == (labels, n_base, base, len(words))
        assert (r.first_word, r.last_word) == (min(spots, default=None), max(spots, default=None))
        assert (r.score > 0) == bool(labels) and r.score <= 1


def test_surer_findings_suppress_those_inside_them(spark):
    rules = license_rules()
    assert len(rules) > 200 and [r.kind for r in rules] == sorted((r.kind for r in rules), key=["identifier", "address", "sentence", "notice", "name"].index)
    text = "released under the GNU Affero General Public License version 3, not the zlib license " * 2
    found = scan_licenses(spark.createDataFrame([(text, "x")], "text string, labels string"), [], "text").first()
    assert found.labels == ["agpl-3.0", "zlib"] * 2 and found.kinds == ["notice", "name"] * 2
    assert found.places == [0, 11, 14, 25]
