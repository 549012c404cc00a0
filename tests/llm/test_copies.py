"""Near duplicates, repeated passages and benchmark passages against brute force."""

import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from callwise.llm import decontamination, repeated_passages, simhash
from callwise.llm.components import connected_components
from callwise.llm.suffix_arrays import common_prefixes, packed_bytes, sort_suffixes

ROWS = "doc_id bigint, text string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


def test_fingerprint_counts_every_shingle():
    text = "The cat  sat\nthe CAT sat on"
    tokens = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + 3]), 42) for i in range(len(tokens) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % 2 ** 64 == bits
    assert simhash.fingerprint(b" ") == 0
    assert simhash.fingerprint(b"One two") % 2 ** 64 == xxhash.xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("crowded", [500, 3])
def test_index_finds_every_near_pair(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    base = rng.getrandbits(64)
    prints |= {base ^ (i << 20) for i in range(40)}
    prints = sorted(prints)
    df = spark.createDataFrame([(i, p - 2 ** 64 if p >= 2 ** 63 else p) for i, p in enumerate(prints)],
                               "node bigint, fingerprint bigint")
    got = {(r.a, r.b) for r in simhash.near_fingerprints(df).collect()}
    assert got == {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 3}


def test_components_of_a_long_chain_and_an_empty_graph(spark):
    chain = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 101)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()))
    assert got == {**{i: 0 for i in range(1, 31)}, 101: 100}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicate_groups_with_odd_rows(spark):
    text = words(random.Random(1), 300)
    rows = [(5, text), (3, text), (9, text + " end"), (7, None), (8, ""), (6, "other words here"), (None, text)]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, ROWS), "doc_id", "text").collect()}
    assert got[5].component_id == got[3].component_id == got[None].component_id == 3
    assert got[7].fingerprint == "0" * 16 and got[7].component_id == got[8].component_id == 7
    assert got[6].component_id == 6
    assert simhash.near_duplicate_groups(spark.createDataFrame([], ROWS), "doc_id", "text").count() == 0


@pytest.mark.parametrize("text", [b"banana" * 300, b"a" * 1200, bytes(range(256)) * 3, b"x"])
def test_suffix_order_and_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    packed = packed_bytes(data)
    order = sort_suffixes(packed, 8, len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(packed, order, 100)
    for i in range(1, len(text)):
        a, b = text[order[i - 1]:], text[order[i]:]
        n = next((k for k in range(min(len(a), len(b), 100)) if a[k] != b[k]), min(len(a), len(b), 100))
        assert shared[i] == n


def covered(texts, length):
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    out = []
    for t in texts:
        hit = set()
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                hit.update(range(i, i + length))
        out.append(bytes(b for i, b in enumerate(t) if i not in hit))
    return out


@pytest.mark.parametrize("shard", [1 << 20, 900, 1])
def test_passages_are_cut_wherever_they_repeat(spark, monkeypatch, shard):
    """Small shards make anchors and keys span several of them."""
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard)
    rng = random.Random(3)
    passage = words(rng, 60)
    texts = [words(rng, 40) + passage[:170 + i] + "é" + words(rng, 40) for i in range(12)]
    texts += [passage, passage, passage + passage, "ab" * 400, None, "", words(rng, 3000), words(rng, 30)]
    df = spark.createDataFrame(list(enumerate(texts)), ROWS)
    got = repeated_passages.remove_repeated_passages(df, ["doc_id"], "doc_id", "text", length=160).orderBy("doc_id").collect()
    assert [bytes(r.rest) for r in got] == covered([(t or "").encode() for t in texts], 160)


@pytest.mark.parametrize("common", [130, 200])
def test_no_group_grows_with_the_texts_around_a_common_block(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 1)
    rng = random.Random(5)
    block = words(rng, 60)[:common]
    texts = [words(rng, 40)[:150] + block + words(rng, 40)[:150] for _ in range(80)]
    df = spark.createDataFrame(list(enumerate(texts)), ROWS).repartition(2)
    at = repeated_passages._regions(df, "doc_id", "text", 160)
    wanted = at.join(at.groupBy("anchor").count().where("count > 40").withColumnRenamed("count", "kinds"), "anchor").drop("content")
    pieces = repeated_passages._region_texts(df, wanted, "doc_id", "text", 160)
    keys = pieces.columns[:pieces.columns.index("id")]
    assert wanted.count() > 40
    assert pieces.where("bytes IS NOT NULL").groupBy(*keys).count().agg({"count": "max"}).first()[0] <= 8
    got = repeated_passages.remove_repeated_passages(df, ["doc_id"], "doc_id", "text", length=160).orderBy("doc_id").collect()
    assert [bytes(r.rest) for r in got] == covered([t.encode() for t in texts], 160)


def test_rows_that_repeat_an_id(spark):
    rng = random.Random(6)
    text, other, third = words(rng, 300), words(rng, 300), words(rng, 300)
    rows = [(1, text), (1, text), (1, third), (2, other), (3, None), (3, None), (None, "short"), (None, "short")]
    docs = spark.createDataFrame(rows, ROWS)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(
        [(1, text), (1, third), (2, other), (3, None)] + [(None, "short")] * 2, key=str)


@pytest.mark.parametrize("n", [51, 70, 100])
def test_repeated_passages_of_over_fifty_words_go(spark, n):
    rng = random.Random(n)
    own = [words(rng, 80, "abcdefghijklmnop") for _ in range(8)]
    passage = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))
    texts = [f"{a} {passage} {b}" for a, b in zip(own[::2], own[1::2])]
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(list(enumerate(texts)), ROWS), "").orderBy("doc_id").collect()
    for r, a, b in zip(cut, own[::2], own[1::2]):
        # Letters next to the passage may be alike by chance and go with it.
        assert passage[:20] not in r.text and r.text.startswith(a[:-4]) and r.text.endswith(b[4:])
        assert len(r.text) <= len(a + b)


def test_texts_without_an_id_are_compared(spark):
    rng = random.Random(8)
    passage, own = words(rng, 90)[:250], [words(rng, 60) for _ in range(3)]
    rows = [(None, own[0] + passage + own[1], 5), (None, own[0] + passage + own[1], 6), (4, own[2] + passage[20:220], 7)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, span_id int")
    got = repeated_passages.remove_repeated_passages(df, ["span_id"], "doc_id", "text", length=160).orderBy("span_id").collect()
    assert [bytes(r.rest) for r in got] == covered([t.encode() for _, t, _ in rows], 160)


def test_benchmark_matches_against_brute_force(spark):
    rng = random.Random(4)
    items = [words(rng, n, "abc") for n in (30, 25, 6, 12)] + [None, "...", "Aa Bb"]
    docs = [words(rng, 50, "abc") + " " + items[0][20:120].upper() + ", " + words(rng, 9, "abc"), items[1] + " " + items[1],
            "x aa bb y", items[2], None, "", words(rng, 500, "ab")]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(list(enumerate(docs)), ROWS), spark.createDataFrame(list(enumerate(items)), "item_id int, text string"),
        ["doc_id"], "text", "item_id", "text").orderBy("doc_id").collect()
    norm = decontamination.normal_words
    for row, doc in zip(found, docs):
        tokens, hit, names = norm((doc or "").encode()), set(), set()
        for name, item in enumerate(items):
            want = norm((item or "").encode())
            for at in range(max(len(want) - 9, min(len(want), 1))):
                window = want[at:at + 10]
                for i in range(len(tokens) - len(window) + 1):
                    if tokens[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        names.add(str(name))
        assert (row.n_words, row.n_hit, {m.match_items for m in row.matches}) == (len(tokens), len(hit), names)
    assert found[1].matches[0].match_words == len(norm(items[1].encode()))


@pytest.mark.parametrize("block", [32_000_000, 150])
def test_rows_with_one_id_keep_their_own_matches(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    items = spark.createDataFrame([(1, "one two three"), (2, "four five six"), (3, "seven eight")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "one two three"), (1, "four five six"), (None, "a b c"), (None, "a b c")], ROWS)
    found = decontamination.benchmark_matches(docs, items, ["doc_id"], "text", "item_id", "text").collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, [m.match_items for m in r.matches]) for r in found) == [
        (0, 3, 0, []), (0, 3, 0, []), (1, 3, 3, ["1"]), (1, 3, 3, ["2"])]
