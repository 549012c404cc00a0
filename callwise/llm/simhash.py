"""Near-duplicate texts by SimHash fingerprints and a byte-position index."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.llm.components import connected_components
from callwise.llm.texts import map_texts

HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A bit is set when it is set in more than half of the shingles' hashes; a
    shorter text is one shingle, and a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    spans = list(zip(starts, ends[shingle_words - 1:])) or [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans[first:first + HASHES_AT_ONCE]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    set_bits = np.packbits(2 * ones > len(spans), bitorder="little")
    return int(set_bits.view("<i8")[0])


def add_fingerprints(df: DataFrame, keep: list[str], text_col: str, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``keep`` columns and the fingerprint (signed 64-bit) of every whole text."""
    return map_texts(df, keep, text_col, {"fingerprint": "bigint"},
                     lambda texts: {"fingerprint": [fingerprint(t, shingle_words, seed) for t in texts]})


#: Sets of 4 byte positions.  Fingerprints that differ in at most 3 bits share
#: at least 5 of their 8 bytes, and any 5 positions contain one of these sets.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
CROWDED = 500


def _mask(positions) -> int:
    """Signed 64-bit mask of whole bytes."""
    return int.from_bytes(bytes(255 * (p in positions) for p in range(8)), "little", signed=True)


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of ids whose distinct fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has one (node, fingerprint) per fingerprint.  Each fingerprint is
    posted under the bytes at every position set.  For fingerprints that meet,
    the equal bytes are tallied, pairs below the guaranteed minimum are dropped
    and the others are verified bit by bit.  A crowded posting list is divided
    by one more shared byte, which any true pair in it must have.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees pairs of at most 3 differing bits")
    sets = ", ".join(f"struct({i} AS positions, fingerprint & {_mask(s)}L AS shared)" for i, s in enumerate(POSITION_SETS))
    posted = prints.selectExpr("node", "fingerprint", f"inline(array({sets}))")
    lists = posted.groupBy("positions", "shared").count().where("count > 1")
    others = ", ".join(f"array({', '.join(f'{_mask([p])}L' for p in range(8) if p not in s)})" for s in POSITION_SETS)
    met = (posted.join(lists, ["positions", "shared"])
           .withColumn("mask", F.expr(f"explode(if(count > {CROWDED}, array({others})[positions], array(0L)))"))
           .selectExpr("node", "fingerprint", "positions", "shared", "mask", "fingerprint & mask AS more")).checkpoint()
    tally = " + ".join(f"int((x.fingerprint ^ y.fingerprint) & {_mask([p])}L = 0)" for p in range(8))
    keys = " AND ".join(f"x.{k} = y.{k}" for k in ("positions", "shared", "mask", "more"))
    return (met.alias("x").join(met.alias("y"), F.expr(f"{keys} AND x.node < y.node"))
            .where(F.expr(f"{tally} >= {8 - max_bits}"))
            .where(F.expr(f"bit_count(x.fingerprint ^ y.fingerprint) <= {max_bits}"))
            .selectExpr("x.node AS a", "y.node AS b").distinct())


def near_duplicate_groups(df: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_bits: int = 3,
                          seed: int = 42) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that chains of near fingerprints reach.

    Equal fingerprints are collapsed before the search, so a group of copies of
    any size costs one posting.  Null and empty texts have fingerprint zero and
    link like any other.  A null id gets the component of its fingerprint.
    """
    docs = add_fingerprints(df, [id_col], text_col, shingle_words, seed).checkpoint()
    prints = docs.groupBy("fingerprint").agg(F.min(id_col).alias("node")).checkpoint()
    roots = connected_components(near_fingerprints(prints, max_bits))
    groups = (prints.join(roots, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return docs.join(groups, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
