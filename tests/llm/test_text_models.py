"""Toxicity and quality models, and line-first cleaning."""

import numpy as np
import pytest

from callwise.llm.boosted_trees import fit_boosted_trees
from callwise.llm.line_rules import clean_documents, clean_lines, repeated_window_words
from callwise.llm.quality_model import fit_quality_model, score_quality, text_statistics
from callwise.llm.toxicity import fit_toxicity_model

LABELS = "doc_id bigint, toxic int"


def labelled(spark, texts, labels):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return docs, spark.createDataFrame(list(enumerate(labels)), LABELS)


@pytest.fixture(scope="module")
def mentions():
    """Made-up sentences: insults are toxic, and one group is mentioned mostly
    next to insults, so that a plain model would learn to distrust its name."""
    texts, labels = [], []
    for i in range(150):
        group = "muslims" if i % 10 else "christians"
        texts += [f"those {group} are stupid idiots number{i}", f"the {'christians' if i % 10 else 'muslims'} cooked dinner number{i}"]
        labels += [1, 0]
    return texts, labels


def scores(spark, model, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.score for r in model.score(df, ["doc_id"], "text").orderBy("doc_id").collect()]


def test_swapping_groups_keeps_neutral_mentions_clean(spark, mentions):
    docs, labels = labelled(spark, *mentions)
    fair = fit_toxicity_model(docs, labels, "doc_id", "text", "toxic")
    plain = fit_toxicity_model(docs, labels, "doc_id", "text", "toxic", swap_penalty=0)
    pair = ["about muslims today", "about christians today"]
    (a, b), (c, d) = scores(spark, fair, pair), scores(spark, plain, pair)
    assert abs(a - b) < 0.5 * abs(c - d)
    assert max(a, b) < 0.5
    assert min(scores(spark, fair, ["stupid idiots", "Those STUPID christians"])) > 0.5


def test_toxicity_model_without_labels_and_odd_texts(spark):
    docs, labels = labelled(spark, ["a", "b"], [None, None])
    model = fit_toxicity_model(docs, labels, "doc_id", "text", "toxic")
    assert scores(spark, model, [None, "", "x" * 100_000]) == [0.5, 0.5, 0.5]


def test_trees_learn_an_interaction_and_hold_out():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_boosted_trees(x[:2000], y[:2000], rounds=60)
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert np.allclose(fit_boosted_trees(x[:10], np.ones(10)).probability(x), 10.5 / 11)


def test_quality_model_scores_every_text(spark):
    good = [f"This is a plain sentence about topic {i}. It has some more words." for i in range(60)]
    bad = [f"### {i} $$$ ### $$$ &&& %%% ### $$$" for i in range(60)]
    docs, labels = labelled(spark, good + bad, [1] * 60 + [0] * 60)
    model = fit_quality_model(docs, labels, "doc_id", "text", "toxic")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, good[0]), (4, bad[0])], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in score_quality(model, odd, ["doc_id"], "text").collect()}
    assert got[1] == got[2] and got[3] > 0.8 and got[4] < 0.2
    assert text_statistics(b" \n ") == [0.0] * 18


def test_repeated_windows_against_counting():
    rng = np.random.default_rng(2)
    for _ in range(50):
        words = [b"abc"[i:i + 1] for i in rng.integers(0, 3, rng.integers(0, 40))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert repeated_window_words(words) == len(hit)


def test_lines_are_judged_one_by_one():
    text = b"A sentence that says something.\nHome | News | Sport | About\nA sentence that says something.\n\nPlease enable JavaScript"
    kept, duplicates, lost = clean_lines(text)
    assert kept == [b"A sentence that says something.", b""] and duplicates == 1 and lost == 7 + 5 + 3


def test_documents_that_lose_too_much_are_rejected(spark):
    body = "\n".join(f"Sentence number {i} tells of thing {i * 7}." for i in range(20))
    menu = "\n".join(f"a{i} | b{i} | c{i} | d{i} | e{i}" for i in range(20))
    df = spark.createDataFrame([(1, body), (2, body + "\n" + menu), (3, None), (4, "")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in clean_documents(df, ["doc_id"], "text").collect()}
    assert got[1].kept and got[1].clean_text == body
    assert not got[2].kept and not got[2].base_failed and got[2].clean_text == body
    assert got[3].base_failed and got[4].base_failed and got[3].n_words == 0
