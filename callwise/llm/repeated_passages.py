"""Remove long passages that also stand anywhere else in the corpus.

A passage of ``length`` bytes is repeated when the same bytes start at another
place, in any text.  The search has three steps:

1. Every passage start is assigned to an anchor, the smallest of the hashed
   64-byte strings inside the passage.  Equal passages have equal anchors, so
   text under an anchor that occurs once needs no further look.  Neighbouring
   starts with one anchor form a region.  Regions that are equal as a whole are
   repeated; one of each kind goes on.
2. The different regions of an anchor meet in one shard.  Its suffix array and
   common prefixes show which passages are repeated.  An anchor with very many
   regions is divided by the anchor's place in the passage and by the bytes that
   all passages with such a place have in common, which equal passages share.
   Pieces that are equal as a whole are repeated; one of each kind goes on.  So
   a group has a bounded number of pieces, however many texts hold the anchor.
   Where it still needs several shards, their sorted passages are merged by
   binary search.
3. The covered bytes are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.llm.suffix_arrays import common_prefixes, packed_bytes, sort_suffixes
from callwise.llm.texts import map_texts, slices, stored, utf8

GRAM = 64
CHUNK = 1 << 19
SHARD_BYTES = 1 << 19
MOST_KINDS = 1 << 15
_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64)


def rolling_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """64-bit polynomial hash of the ``width`` bytes from each position on."""
    n = len(text) - width + 1
    power, block = _SYMBOLS[text], 1
    out, done = np.zeros(max(n, 0), np.uint64), 0
    while n > 0:
        if width & block:
            out = out * np.uint64(pow(_BASE, block, 1 << 64)) + power[done:done + n]
            done += block
        if done == width:
            break
        power = power[:-block] * np.uint64(pow(_BASE, block, 1 << 64)) + power[block:]
        block *= 2
    return out


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    size = 1
    n = len(values) - width + 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])


def _chunks(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text number, first byte, bytes) in groups of about CHUNK bytes; a longer
    text is divided so that every passage lies whole in one piece."""
    group, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, CHUNK // 2):
            piece = text[at:at + CHUNK // 2 + length - 1]
            if group and size + len(piece) > CHUNK:
                yield group
                group, size = [], 0
            group.append((i, at, piece))
            size += len(piece)
    if group:
        yield group


def anchored_regions(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of passage starts with one anchor: text number, first start, number
    of starts, bytes from first start to anchor, anchor hash and content hash."""
    for group in _chunks(texts, length):
        joined = b"".join(piece for *_, piece in group)
        hashes = rolling_hashes(np.frombuffer(joined, np.uint8), GRAM)
        least = window_minimum(hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1)
        sizes = np.array([len(piece) for *_, piece in group])
        begins = np.cumsum(sizes) - sizes
        starts = np.concatenate([np.arange(b, b + s - length + 1) for b, s in zip(begins, sizes)])
        anchor = (least[starts] & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(first, len(starts)))
        at, anchor = starts[first], anchor[first]
        owner = np.searchsorted(begins, at, side="right") - 1
        digest = xxhash.xxh3_64_intdigest
        content = np.array([digest(joined[a:b]) for a, b in zip(at.tolist(), (at + count + length - 1).tolist())],
                           dtype=np.uint64)
        yield (np.array([i for i, *_ in group])[owner], at - begins[owner] + np.array([a for _, a, _ in group])[owner],
               count, anchor - at, hashes[anchor].view(np.int64), content.view(np.int64))


def _regions(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    names = ["start", "starts", "to_anchor", "anchor", "content"]

    def run(batches):
        for batch in batches:
            for part in slices(batch, 1):
                for owner, *columns in anchored_regions(part.column(1).to_pylist(), length):
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(owner)), *(pa.array(c.astype(np.int64)) for c in columns)],
                        names=["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), utf8(text_col)).mapInArrow(
        run, f"id {kind}, " + ", ".join(f"{n} bigint" for n in names))


class Kinds:
    """Pieces met so far, to tell those that are equal as a whole."""

    def __init__(self):
        self.first: dict[tuple, tuple | None] = {}

    def copies(self, kind: tuple, place: tuple) -> list[tuple]:
        """The places now known to be repeated: none for a new kind, the first
        place too when a kind comes for the second time."""
        if kind not in self.first:
            self.first[kind] = place
            return []
        first, self.first[kind] = self.first[kind], None
        return [first, place] if first else [place]

    def shrink(self) -> None:
        """Forget kinds when there are too many, those met once before others."""
        if len(self.first) > MOST_KINDS:
            self.first = {k: None for k, place in self.first.items() if place is None}
            if len(self.first) > MOST_KINDS // 2:
                self.first = {}


def _region_texts(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """The bytes of the wanted regions by anchor, many-sided anchors in parts.
    Pieces without bytes are known to be repeated.

    The texts come sorted by id, so that a task that runs again makes the same rows.
    """
    places = length - GRAM + 1

    def run(batches):
        kinds, digest = Kinds(), xxhash.xxh3_64_intdigest

        def pieces(key, text, r):
            parts = min(places, 1 + r["kinds"] * 2 * length // SHARD_BYTES)
            width = -(-places // parts)
            at, end, anchor = r["start"], r["start"] + r["starts"], r["start"] + r["to_anchor"]
            while at < end:
                part = (anchor - at) // width
                upto = min(end, at + (anchor - at) % width + 1)
                piece, copies, shared = text[at:upto + length - 1], [], 0
                if parts > 1:
                    shared = digest(text[anchor - part * width:anchor - (part + 1) * width + 1 + length]) >> 1
                    copies = kinds.copies((r["anchor"], part, piece), (key, at, upto - at))
                for place in copies:
                    yield r["anchor"], part, digest(f"{place[:2]}") >> 1, *place, None
                if not copies:
                    yield r["anchor"], part, shared, key, at, upto - at, piece
                at = upto

        for batch in batches:
            out, types = [], [*[pa.int64()] * 3, batch.schema.field(0).type, *[pa.int64()] * 2, pa.binary()]
            for key, text, regions in zip(*(c.to_pylist() for c in batch.columns)):
                for r in regions:
                    out += pieces(key, text, r)
                    kinds.shrink()
                    if len(out) >= 2000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
                        out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    names = ["anchor", "part", "shared", "id", "start", "starts", "bytes"]
    per_text = wanted.groupBy("id").agg(F.collect_list(F.struct("start", "starts", "to_anchor", "anchor", "kinds")).alias("regions"))
    per_text = per_text.withColumn("regions", F.sort_array("regions")).hint("merge")
    return (docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")).join(per_text, "id")
            .select("id", "text", "regions")
            .mapInArrow(run, f"anchor bigint, part bigint, shared bigint, id {kind}, start bigint, starts bigint, bytes binary"))


class Shard:
    """Region texts whose passages are compared through one suffix array."""

    def __init__(self, rows: list[tuple], length: int):
        self.rows = rows
        text = np.frombuffer(b"".join(r[-1] for r in rows), np.uint8)
        sizes = np.array([len(r[-1]) for r in rows])
        self.begins = np.cumsum(sizes) - sizes
        self.starts = np.concatenate([np.arange(b, b + r[3]) for b, r in zip(self.begins, rows)])
        packed = packed_bytes(text)
        order = sort_suffixes(packed, 8, len(text))
        kind = np.cumsum(common_prefixes(packed, order, length) < length)
        kinds = np.empty(len(text), dtype=np.int64)
        kinds[order] = kind
        kinds = kinds[self.starts]
        self.repeated = np.bincount(kinds, minlength=len(text) + 1)[kinds] > 1
        self.text, self.length = text, length

    def spans(self) -> Iterator[tuple]:
        """(id, first start, starts) of the repeated passages."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], self.repeated.astype(np.int8), [0]])))
        counts = np.cumsum([0] + [r[3] for r in self.rows])
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            row = int(np.searchsorted(counts, a, side="right")) - 1
            while a < b:
                upto = min(b, int(counts[row + 1]))
                yield self.rows[row][1], self.rows[row][2] + a - int(counts[row]), upto - a
                a, row = upto, row + 1


def merge_shards(shards: list[Shard]) -> None:
    """Mark passages that are repeated across shards: each shard's sorted passage
    hashes are looked up by binary search in those of the shards before it."""
    known, owner, place = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for number, shard in enumerate(shards):
        hashes = rolling_hashes(shard.text, shard.length)[shard.starts]
        values, first = np.unique(hashes, return_index=True)
        at = np.searchsorted(known, values)
        same = (at < len(known)) & (known[np.minimum(at, len(known) - 1)] == values) if len(known) else np.zeros(len(values), bool)
        shard.repeated |= np.isin(hashes, values[same])
        for other in np.unique(owner[at[same]]):
            shards[other].repeated[place[at[same]][owner[at[same]] == other]] = True
        known, owner, place = (np.insert(a, at[~same], b[~same]) for a, b in
                               ((known, values), (owner, np.full(len(values), number)), (place, first)))


def _repeated_in_shards(pieces: DataFrame, length: int) -> DataFrame:
    kind = pieces.schema["id"].dataType.simpleString()

    def run(batches):
        shards, rows, size, key, kinds, known = [], [], 0, None, Kinds(), []

        def close():
            if rows:
                shards.append(Shard(rows, length))
            if len(shards) > 1:
                merge_shards(shards)
            return spans([s for shard in shards for s in shard.spans()])

        def spans(found):
            return pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], id_type), *(pa.array([f[i] for f in found], pa.int64()) for i in (1, 2))],
                names=["id", "start", "starts"])

        for batch in batches:
            id_type = batch.schema.field(3).type
            for anchor, part, shared, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[-1] is None:
                    known.append(row[:-1])
                    continue
                if (anchor, part, shared) != key:
                    kinds = Kinds()
                    if size >= SHARD_BYTES or shards:
                        yield close()
                        shards, rows, size = [], [], 0
                key = (anchor, part, shared)
                copies = kinds.copies((row[-1],), tuple(row[:-1]))
                if copies:
                    known += copies
                    continue
                if size >= 2 * SHARD_BYTES:
                    shards.append(Shard(rows, length))
                    rows, size = [], 0
                rows.append((key, *row))
                size += len(row[-1])
            yield spans(known)
            known = []
        if rows or shards:
            yield close()

    keys = ["anchor", "part", "shared"]
    return (pieces.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, f"id {kind}, start bigint, starts bigint"))


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int = 400) -> DataFrame:
    """(id, start, starts): ``starts`` passages in a row, the first at byte
    ``start``, that also stand elsewhere.  Ids are taken as unique."""
    if length < 2 * GRAM:
        raise ValueError(f"passages must have at least {2 * GRAM} bytes")
    regions = stored(_regions(docs, id_col, text_col, length))
    kinds = regions.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start", "starts", "to_anchor")).alias("one"))
    anchors = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("places"))
               .where("places > 1").drop("places"))
    kinds = stored(kinds.join(anchors, "anchor"))
    copied = regions.join(kinds.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
    wanted = kinds.where("kinds > 1").select("one.*", "anchor", "kinds")
    compared = _repeated_in_shards(_region_texts(docs, wanted, id_col, text_col, length), length)
    return copied.select("id", "start", "starts").union(compared)


def _cut(texts: list[bytes], spans: list[list[dict] | None], length: int) -> dict:
    out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "rest": []}
    for text, found in zip(texts, spans):
        rest, upto, runs = [], 0, 0
        for start, end in sorted((s["start"], s["start"] + s["starts"] + length - 1) for s in found or ()):
            if start > upto or not runs:
                rest.append(text[upto:start])
                runs += 1
            upto = max(upto, end)
        rest.append(text[upto:])
        kept = b"".join(rest)
        for name, value in zip(out, (len(text), len(text) - len(kept), runs, kept)):
            out[name].append(value)
    return out


def remove_repeated_passages(docs: DataFrame, keep: list[str], id_col: str, text_col: str, length: int = 400,
                             as_text: bool = False) -> DataFrame:
    """``keep`` columns, ``n_bytes``, ``n_removed``, ``n_spans`` and ``rest``, the
    bytes left of every text, or with ``as_text`` its whole characters.

    Every place of a repeated passage is removed, the first included.  Null
    counts as an empty text.  Ids are taken as unique; texts without an id are
    told apart by what they say.
    """
    kind = docs.schema[id_col].dataType
    key = F.col(id_col) if isinstance(kind, T.StructType) else F.coalesce(id_col, F.xxhash64(text_col).cast(kind))
    packed = docs.select(F.struct(*keep).alias("kept"), key.alias("id"), F.col(text_col).alias("text"))
    spans = (repeated_spans(packed, "id", "text", length).groupBy(F.col("id").alias("span_id"))
             .agg(F.collect_list(F.struct("start", "starts")).alias("repeated_spans")))
    joined = packed.join(spans, packed.id == spans.span_id, "left")

    def cut(texts: list[bytes], found: list) -> dict:
        out = _cut(texts, found, length)
        return {**out, "rest": [r.decode("utf-8", "ignore") for r in out["rest"]]} if as_text else out

    made = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "rest": "string" if as_text else "binary"}
    return map_texts(joined, ["kept"], "text", made, cut, also=("repeated_spans",)).select("kept.*", *made)
