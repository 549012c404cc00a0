"""Ranked lexical search with geometrically blocked posting lists.

The documents are read once into short rows that hold only words of the queries.
A task then indexes these rows in shards: each word's posting list is clustered
by the similarity of its documents, and each cluster keeps a summary, the
greatest impact of every word in any of its documents.  The product of a query
and a summary is never below the score of a document in the cluster, so a cluster
is skipped only when that bound lies below the score a document needs to enter the
best found so far.  What is left is scored exactly; the result is that of scoring
every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.llm.texts import map_texts, stored, words_of

SHARD_DOCS = 4096
CLUSTERS = 64
#: Queries are searched together as long as they have at most this many different words.
WORDS_AT_ONCE = 4096
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Word weights of some queries: ``words`` are the numbers of the words in
    the rows, ``weights`` has a row for each of them and a column for each query."""

    words: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self.of_word = [np.flatnonzero(row) for row in self.weights]
        self.of_query = [np.flatnonzero(column) for column in self.weights.T]


class Best:
    """The best documents of each query so far, equal scores by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries
        self.needed = np.ones(queries)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[first], ids[first]
        if len(first) == self.k:
            self.needed[query] = max(1, scores[first[-1]])


def search_shard(ids: np.ndarray, rows: np.ndarray, words: np.ndarray, impacts: np.ndarray, queries: Queries,
                 best: Best) -> int:
    """Search documents given by their (row, word, impact) entries; returns how
    many document scores the summaries saved."""
    table = np.zeros((len(ids), len(queries.words)), np.float32)
    table[rows, words] = impacts
    pivots = table[np.linspace(0, len(ids) - 1, min(CLUSTERS, len(ids))).astype(int)]
    cluster = (table @ pivots.T).argmax(axis=1)
    order = np.argsort(cluster, kind="stable")
    table, cluster, ids = table[order], cluster[order], ids[order]
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    rows = place[rows]
    by_word = np.lexsort((rows, words))
    rows, words = rows[by_word], words[by_word]
    ends = np.searchsorted(words, np.arange(len(queries.words) + 1))

    open_, ruled_out = np.int8(1), np.int8(2)
    state = np.zeros((len(ids), queries.weights.shape[1]), np.int8)
    for word in np.flatnonzero(np.diff(ends)):
        asking, posting = queries.of_word[word], rows[ends[word]:ends[word + 1]]
        if not len(asking):
            continue
        starts = np.flatnonzero(np.diff(cluster[posting], prepend=-1))
        beside = np.flatnonzero(queries.weights[:, asking].any(axis=1))
        summary = np.maximum.reduceat(table[posting[:, None], beside], starts, axis=0)
        bound = summary.astype(np.float64) @ queries.weights[beside[:, None], asking]
        verdict = np.where(bound >= best.needed[asking], open_, ruled_out)
        sizes = np.diff(np.append(starts, len(posting)))
        at = (posting[:, None], asking)
        state[at] = np.maximum(state[at], np.repeat(verdict, sizes, axis=0))
    for query, own in enumerate(queries.of_query):
        candidates = np.flatnonzero(state[:, query] == open_)
        if len(candidates):
            # Sums stay far below 2^53, so they are exact in doubles.
            scores = (table[candidates[:, None], own].astype(np.float64) @ queries.weights[own, query]).astype(np.int64)
            scored = scores >= best.needed[query]
            best.add(query, scores[scored], ids[candidates[scored]])
    return int((state == ruled_out).sum())


def _search(postings: DataFrame, queries: Queries, documents: int, terms: int, k: int) -> DataFrame:
    """(query, doc_id, score): the best ``k`` documents of each task."""
    local = np.full(int(queries.words.max()) + 1, -1)
    local[queries.words] = np.arange(len(queries.words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.weights.shape[1], k)
        for whole in batches:
            for first in range(0, whole.num_rows, SHARD_DOCS):
                batch = whole.slice(first, SHARD_DOCS)
                ids = batch.column(0).fill_null(_NO_ID).to_numpy()
                length = 50 + 50 * batch.column(1).to_numpy() * documents // terms
                lists = batch.column(2)
                rows = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
                words, times = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
                inside = words < len(local)
                inside[inside] = local[words[inside]] >= 0
                rows, words, times = rows[inside], local[words[inside]], times[inside]
                if len(rows):
                    impacts = 1_000_000_000 * times // (1000 * times + 20 * length[rows])
                    search_shard(ids, rows, words, impacts, queries, best)
        for query, (ids, scores) in enumerate(zip(best.ids, best.scores)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), query)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                names=["query", "doc_id", "score"])

    return postings.mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def _query_blocks(items: list[set[int]]) -> Iterator[list[int]]:
    """Numbers of queries that together have at most WORDS_AT_ONCE words; a
    query with more words stands alone."""
    block, words = [], set()
    for number, own in enumerate(items):
        if block and len(words | own) > WORDS_AT_ONCE:
            yield block
            block, words = [], set()
        block.append(number)
        words |= own
    if words:
        yield block


def ranked_search(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str,
                  k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every item.

    A word counts more the fewer documents hold it, and less with each further
    time it stands in a document and with that document's length.  Only documents
    with a score above 0 are listed, equal scores by smaller id, a null id last.
    Null and empty texts match nothing.  ``id_col`` is a bigint; rows that repeat
    an id are ranked one by one, and so are items.  The items are a set of queries
    that the driver holds; the documents only have to fit the cluster.
    """
    spark = docs.sparkSession
    asked = items.select(item_col, F.coalesce(F.col(item_text_col).cast("binary"), F.lit(b"")).alias("text")).collect()
    number: dict[bytes, int] = {}
    sets = [{number.setdefault(w, len(number)) for w in words_of(bytes(r["text"]))} for r in asked]

    def count(texts: list[bytes]) -> dict:
        sizes, found, times = [], [], []
        for text in texts:
            words = words_of(text)
            known = np.fromiter((number.get(w, -1) for w in words), np.int32, len(words))
            own, often = np.unique(known[known >= 0], return_counts=True)
            sizes.append(len(words))
            found.append(own)
            times.append(often.astype(np.int32))
        return {"n": sizes, "words": found, "times": times}

    postings = stored(map_texts(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")),
                                ["doc_id"], "text", {"n": "bigint", "words": "array<int>", "times": "array<int>"}, count))
    total = postings.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    holding = dict(postings.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * holding.get(w, 0) + 1)))
                       for w in range(len(number))], np.float64)

    found = spark.createDataFrame([], "item bigint, doc_id bigint, score bigint")
    for block in _query_blocks(sets) if total["documents"] else ():
        words = np.array(sorted(set().union(*(sets[i] for i in block))))
        weights = np.zeros((len(words), len(block)))
        for column, i in enumerate(block):
            own = np.searchsorted(words, sorted(sets[i]))
            weights[own, column] = weight[words[own]]
        part = _search(postings, Queries(words, weights), total["documents"], total["terms"], k)
        found = found.union(part.select(F.col("query") + block[0], "doc_id", "score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(i, r[item_col]) for i, r in enumerate(asked)],
                                  f"item bigint, item_id {items.schema[item_col].dataType.simpleString()}")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
