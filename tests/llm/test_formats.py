"""Tokens, web archives, URL rules and chats: round trips and brute force."""

import hashlib
import io
import json
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from callwise.llm import queries, warc
from callwise.llm.chat_format import canonical_turns, escape, format_chats, format_turns, read_chats, read_turns, unescape
from callwise.llm.sentencepiece_stream import decode_ids, encode_texts, load_vocabulary
from callwise.llm.url_rules import judge_urls

TEXTS = ["Hello world", "", None, " leading and  double  spaces ", "tabs\tand\nlines", "naïve ▁ mark 漢字 🙂", "x" * 5000,
         "ab" * 3000 + " end", "\x00nul", "a" * 39 + " " + "b" * 41]


def as_unigram(model: bytes) -> bytes:
    """The same model file with its type set to unigram, whose library search
    maximises the sum of scores like ours."""
    def varint(at):
        value = shift = 0
        while True:
            value |= (model[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if model[at - 1] < 128:
                return value, at

    at = 0
    while at < len(model):
        tag, at = varint(at)
        size, at = varint(at)
        if tag == 2 << 3 | 2:
            end, inner = at + size, at
            while inner < end:
                tag, inner = varint(inner)
                if tag == 3 << 3:
                    return model[:inner] + b"\x01" + model[inner + 1:]
                value, inner = varint(inner) if tag & 7 in (0, 2) else (0, inner + 4)
                inner += value if tag & 7 == 2 else 0
        at += size
    raise ValueError("no trainer settings")


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_decoding_gives_back_every_text(spark, vocabulary):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    ids = encode_texts(df, ["doc_id", "text"], "text", vocabulary)
    assert all(r.exact for r in ids.collect())
    got = decode_ids(ids, ["doc_id"], "ids", vocabulary).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == [t or "" for t in TEXTS]


def test_side_by_side_search_equals_the_stream(vocabulary):
    texts = [(t or "").encode() for t in TEXTS]
    for text, ids in zip(texts, vocabulary.encode_all(texts)):
        assert ids.tolist() == vocabulary.encode(text.decode()).tolist()


def test_no_path_scores_higher(vocabulary):
    """Against a plain search over all splits, and against the library's own."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        library = sentencepiece.SentencePieceProcessor(model_proto=as_unigram(file.read()))
    rng = random.Random(1)
    for text in ["Hello world, this is a test.", *("".join(rng.choices("etaoinsh ", k=60)) for _ in range(40))]:
        marked, best = "▁" + text.replace(" ", "▁"), [0.0]
        for end in range(1, len(marked) + 1):
            best.append(max(best[at] + vocabulary.nodes[marked[at:end]][0] for at in range(end)
                            if vocabulary.nodes.get(marked[at:end], (0, -1))[1] >= 0))
        score = sum(map(library.get_score, vocabulary.encode(text).tolist()))
        assert score == best[-1] and score >= sum(map(library.get_score, library.encode(text)))


def test_every_split_size_reads_each_record_once(tmp_path):
    records = [warc.record_bytes(str(i), "response", "http://x/ä b\n", None, "d", 9, b"payload %d" % i * (i * 50)) for i in range(30)]
    data = b"".join(records[:10]) + b"\x1f\x8b\x08 no record" + b"".join(records[10:])
    for split in (100, 1000, 10 ** 6):
        found = [warc.parse_record(r) for at in range(0, len(data), split)
                 for r in warc.records_in(io.BytesIO(data), at, min(at + split, len(data)))]
        assert [f[0] for f in found] == [f"<urn:page:{i}>" for i in range(30)]
        assert found[7][-1] == b"payload 7" * 350


def test_archives_hold_every_page_and_revisits(spark):
    same = "<p>" + "same " * 40
    rows = [(4, "http://a/1", same), (2, None, same), (3, "http://a/3", "short"), (9, "u", "short"), (5, "é", None), (6, "", same)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.record_id[10:-1]: r for r in warc.read_archives(spark, warc.write_archives(pages, "page_id", "url", "html"), 200).collect()}
    assert len(got) == 6
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {"4": "<urn:page:2>", "6": "<urn:page:2>"}
    assert bytes(got["2"].payload).decode() == same and got["4"].payload_bytes == len(same) and got["5"].payload_bytes == 0
    empty = warc.write_archives(pages.limit(0), "page_id", "url", "html")
    assert warc.read_archives(spark, empty).count() == 0


def test_archives_are_read_by_many_tasks(spark, tmp_path):
    pages = [(i if i else None, f"http://a/{i}", f"{i} " * 40) for i in range(40)]
    records = warc.read_archives(spark, warc.write_archives(
        spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(1), "page_id", "url", "html"), 500)
    assert records.select(F.spark_partition_id()).distinct().count() >= 8
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = queries.web_archive_records(spark, str(tmp_path)).collect()
    assert {r.page_id for r in got} == {p for p, *_ in pages} and all(r.intact for r in got)
    assert {r.page_id: r.payload_digest for r in got} == {p: hashlib.sha256(h.encode()).hexdigest() for p, _, h in pages}


def test_longest_rule_decides_and_subdomains_count(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("x.com/en/", "block"), ("www.x.com/en/", "allow"), ("net/es/", "block")],
                                  "rule string, verdict string")
    urls = ["http://X.com/en/1", "https://www.x.com/en/1?q", "http://notx.com/en/", "http://a.net/es/", "http://a.net/de/",
            "http://x.com", "no url", None, "http://x.com.net/en/"]
    expected = ["x.com/en/", "www.x.com/en/", "com/", "net/es/", None, None, None, None, None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = judge_urls(pages, rules, ["page_id"], "url").orderBy("page_id").collect()
    assert [r.rule for r in got] == expected
    assert [r.verdict for r in got] == ["block", "allow", "allow", "block"] + ["allow"] * 5
    assert (got[0].host, got[0].path, got[7].host) == ("x.com", "/en/1", "")
    none = judge_urls(pages, rules.limit(0), ["page_id"], "url", default="block").collect()
    assert {r.verdict for r in none} == {"block"} and len(none) == len(urls)


def test_repeated_pages_are_all_judged(spark):
    rules = spark.createDataFrame([("x.com/", "block"), ("x.com/a", "allow"), ("com/", "block")], "rule string, verdict string")
    urls = ["http://x.com/a?1", "http://x.com/a?2", "http://x.com/a?2", "http://y.org/", "http://y.org/", None, None]
    pages = spark.createDataFrame([(1, u) for u in urls], "site int, url string")
    got = judge_urls(pages, rules, ["site"], "url").collect()
    assert sorted((r.host, r.rule or "", r.verdict) for r in got) == (
        [("", "", "allow")] * 2 + [("x.com", "x.com/a", "allow")] * 3 + [("y.org", "", "allow")] * 2)


# The chat turns below are made up for these tests.
@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\/s>", "<|user|>\n</s>\n", "[\\\\INST]", "<<SYS>> <</SYS>>", ""])
def test_control_strings_survive(text):
    assert unescape(escape(text)) == text
    turns = [("user", text), ("a|>b\\", text), ("assistant", text)]
    formatted, starts, ends = format_turns(turns)
    assert list(read_turns(formatted)) == turns
    assert unescape(formatted[starts[0]:ends[0]]) == text


def test_layouts_lead_to_the_same_turns(spark):
    turns = [("user", "hi"), ("assistant", "")]
    records = [{"prompt": "hi", "response": None}, {"id": 7, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": ""}]},
               {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": ""}]}]
    assert all(canonical_turns(json.dumps(r))[1] == turns for r in records)
    odd = [json.dumps(records[0]), "{", None, '{"other": 1}', '{"messages": 3}', "[]"]
    df = spark.createDataFrame(list(enumerate(odd)), "conv_id bigint, record string")
    got = read_chats(format_chats(df, ["conv_id"], "record"), ["conv_id"]).orderBy("conv_id").collect()
    assert [r.n_turns for r in got] == [2, 0, 0, 0, 0, 0]
