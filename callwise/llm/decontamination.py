"""Find benchmark passages in training texts with suffix arrays, and drop them.

Each task sorts the word suffixes of its shard of the training texts and
searches every suffix of the benchmark items in that array.  The matches are
joined into the longest verbatim runs, with their place in text and item.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.llm.suffix_arrays import find, sort_suffixes, spread
from callwise.llm.texts import map_texts, stored, utf8

#: Upper case to lower case; every other byte that is no digit, letter or part
#: of a character beyond ASCII becomes a space.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
                    for b in range(256))
FIELDS = {"n_words": "bigint", "match_items": "array<int>", "match_starts": "array<int>", "match_words": "array<int>",
          "item_starts": "array<int>"}
BLOCK_BYTES = 32_000_000


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class ItemSuffixes:
    """Distinct windows of the items' words, and where in which item each stands."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    item: np.ndarray
    offset: np.ndarray


def item_suffixes(texts: list[bytes], window: int) -> ItemSuffixes:
    """One window per item suffix of at least ``window`` words; a shorter item,
    unless it has no words, is one window as a whole."""
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for item, text in enumerate(texts):
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in normal_words(text)]
        for at in range(max(len(ids) - window + 1, min(len(ids), 1))):
            found.setdefault(tuple(ids[at:at + window]), []).append((item, at))
    windows = np.zeros((len(found), window), dtype=np.int32)
    for row, words in enumerate(found):
        windows[row, :len(words)] = words
    places = np.array([p for ps in found.values() for p in ps], dtype=np.int64).reshape(-1, 2)
    first = np.concatenate([[0], np.cumsum([len(ps) for ps in found.values()], dtype=np.int64)]).astype(np.int64)
    return ItemSuffixes(numbers, windows, np.array([len(w) for w in found], dtype=np.int64), first,
                        places[:, 0], places[:, 1])


def shard_matches(texts: list[bytes], items: ItemSuffixes) -> dict:
    """Longest matches of the items in each text of a shard."""
    number, parts, sizes = items.numbers.get, [], []
    for text in texts:
        words = normal_words(text)
        sizes.append(len(words))
        parts.append(np.array([number(w, 0) for w in words] + [0], dtype=np.int32))
    out = {"n_words": sizes, **{k: [[] for _ in texts] for k in list(FIELDS)[1:]}}
    if not texts or not len(items.windows):
        return out
    words = np.concatenate(parts)
    doc_first = np.cumsum([0] + [s + 1 for s in sizes])

    # Only runs of item words that are long enough for a window take part.
    known = np.concatenate([[0], words > 0, [0]]).astype(np.int8)
    run_starts, run_ends = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
    long_enough = run_ends - run_starts >= items.lengths.min()
    places, _ = spread(run_starts[long_enough], run_ends[long_enough] + 1)
    if not len(places):
        return out
    shard = words[places]
    order = sort_suffixes(shard, 1, items.windows.shape[1])
    low, high = find(shard, order, items.windows, items.lengths)
    hits, window = spread(low, high)
    if not len(hits):
        return out
    place = places[order[hits]]

    # Windows that follow each other in the same item and text are one match.
    of_item, hit = spread(items.first[window], items.first[window + 1])
    at, item, offset, length = place[hit], items.item[of_item], items.offset[of_item], items.lengths[window[hit]]
    ranked = np.lexsort((at, at - offset, item))
    at, item, offset, length = at[ranked], item[ranked], offset[ranked], length[ranked]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (at[1:] - at[:-1] != offset[1:] - offset[:-1]) | (at[1:] - at[:-1] != 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at)) - 1
    doc = np.searchsorted(doc_first, at[begin], side="right") - 1
    for d, *values in zip(doc.tolist(), item[begin].tolist(), (at[begin] - doc_first[doc]).tolist(),
                          (at[end] + length[end] - at[begin]).tolist(), offset[begin].tolist()):
        for name, value in zip(list(FIELDS)[1:], values):
            out[name][d].append(value)
    return out


def benchmark_matches(docs: DataFrame, items: DataFrame, keep: list[str], text_col: str, item_id_col: str,
                      item_text_col: str, window: int = 10) -> DataFrame:
    """``keep`` columns, ``n_words``, ``n_hit`` and the matches of every text.

    ``matches`` lists the longest verbatim runs as (item id as string, first word
    in the text, words, first word in the item); ``n_hit`` counts the text's
    words inside any of them.  Null texts have no words and null items match
    nothing.  The items are searched in blocks whose size is bounded, one block
    being the usual case; with several, the rows of ``docs`` are numbered and
    stored, and the blocks' matches are put together by that number.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("item"), utf8(item_text_col).alias("words"))
    size = items.agg(F.coalesce(F.sum(F.length("words") + 100), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    found, columns = None, keep
    if blocks > 1:
        docs = stored(docs.select(*dict.fromkeys([*keep, text_col]), F.monotonically_increasing_id().alias("row_number")))
        columns = [*keep, "row_number"]
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).toArrow()
        suffixes, names = item_suffixes(table["words"].to_pylist(), window), table["item"].to_pylist()
        part = map_texts(docs, columns, text_col, {**FIELDS, "match_items": "array<string>"},
                         lambda texts, s=suffixes, n=names: _named(shard_matches(texts, s), n))
        found = part if found is None else found.union(part)
    if blocks > 1:
        found = found.groupBy("row_number").agg(*(F.first(c).alias(c) for c in [*keep, "n_words"]),
                                                *(F.flatten(F.collect_list(c)).alias(c) for c in list(FIELDS)[1:]))
    covered = """aggregate(array_sort(arrays_zip(match_starts, match_words)), struct(0L AS upto, 0L AS n),
        (a, m) -> struct(greatest(a.upto, bigint(m.match_starts + m.match_words)) AS upto,
                         a.n + greatest(0L, m.match_starts + m.match_words - greatest(a.upto, bigint(m.match_starts))) AS n),
        a -> a.n)"""
    return found.selectExpr(*(f"`{k}`" for k in keep), "n_words", f"{covered} AS n_hit",
                            "arrays_zip(match_items, match_starts, match_words, item_starts) AS matches")


def _named(found: dict, names: list[str]) -> dict:
    return {**found, "match_items": [[names[i] for i in items] for items in found["match_items"]]}
