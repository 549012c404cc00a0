"""Allow and block rules for URLs: a Bloom filter first, then an exact join.

A rule names a host and the beginning of a path and also fits all subdomains.
Every host suffix and path beginning of a URL is looked up in a blocked Bloom
filter over the rules.  What passes is joined with the rules, which removes the
filter's false positives; of the rules that fit, the longest decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A filter has 16 bits for each rule, up to this size.  A longer list has
#: more false positives, which cost time in the join but change no result.
MOST_BLOCKS = 1 << 17
WORDS = 8
BROADCAST_RULES = 100_000
#: Odd multipliers below 2^31, one for each word of a block.
_SALTS = [1203114875, 1150766481, 284469595, 1729455261, 1884591559, 770785867, 667175239, 1550580529]


def url_parts(url_col: str) -> tuple[str, str]:
    """SQL for host (lower case A-Z) and path of a URL; both empty when there is
    no ``://`` or the URL is null."""
    rest = f"substring(`{url_col}`, locate('://', `{url_col}`) + 3)"
    host = f"translate(regexp_extract({rest}, '^[^/?#]*', 0), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    path = f"regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1)"
    return tuple(f"if(coalesce(locate('://', `{url_col}`), 0) > 0, {part}, '')" for part in (host, path))


def bloom_filter(rules: DataFrame, count: int) -> np.ndarray:
    """Blocks of eight 32-bit words; a key sets one bit in each word of one block."""
    blocks = min(MOST_BLOCKS, 1 + count // 16)
    hashed = rules.select(F.xxhash64("rule").alias("h"))
    bits = ", ".join(f"struct({w} AS word, shiftleft(1L, int(shiftrightunsigned(((h & 4294967295L) * {s}L) & 4294967295L, 27))) AS bit)"
                     for w, s in enumerate(_SALTS))
    table = (hashed.selectExpr(f"pmod(shiftright(h, 32), {blocks}L) AS block", f"inline(array({bits}))")
             .groupBy("block", "word").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros((blocks, WORDS), dtype=np.uint32)
    out[table["block"].to_numpy(), table["word"].to_numpy()] = table["bits"].to_numpy()
    return out


def may_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in the filter; never false for one that is."""
    block = blocks[(hashes >> 32) % len(blocks)]
    low = (hashes & 0xFFFFFFFF).astype(np.uint32)
    shift = (low[:, None] * np.array(_SALTS, dtype=np.uint32)) >> np.uint32(27)
    return ((block >> shift) & np.uint32(1)).all(axis=1)


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str], url_col: str, default: str = "allow") -> DataFrame:
    """``keep`` columns, ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    ``rules`` has (rule, verdict), a rule being a host followed by a path that
    starts with ``/``.  URLs that no rule fits have a null rule and the default
    verdict.  Every row is returned, repeated ones as often as they come; of rules
    listed twice the smallest verdict counts.
    """
    rules = (rules.where("rule IS NOT NULL").groupBy("rule").agg(F.min("verdict").alias("rule_verdict")))
    lengths = rules.selectExpr("length(regexp_extract(rule, '^[^/]*(.*)', 1)) AS n").agg(F.collect_set("n"), F.count("*")).first()
    count = lengths[1]
    blocks = bloom_filter(rules, count)
    host, path = url_parts(url_col)
    prefixes = f"transform(filter(array({', '.join(map(str, sorted(lengths[0])))}), n -> n <= length(path)), n -> left(path, n))" \
        if count else "array('')"
    suffixes = r"transform(sequence(1, size(split(host, '\\.'))), i -> substring_index(host, '.', i - 1 - size(split(host, '\\.'))))"
    keys = f"flatten(transform({suffixes}, h -> transform({prefixes}, p -> concat(h, p))))"
    urls = (pages.selectExpr(*(f"`{k}`" for k in keep), f"{host} AS host", f"{path} AS path")
            .selectExpr("*", f"{keys} AS keys").selectExpr("*", "transform(keys, k -> xxhash64(k)) AS hashes"))

    def run(batches):
        for batch in batches:
            keys, hashes = batch.columns[-2:]
            passed = may_contain(blocks, hashes.flatten().to_numpy())
            before = np.concatenate([[0], np.cumsum(passed)])
            offsets = hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
            possible = pa.ListArray.from_arrays(pa.array(before[offsets], pa.int32()), keys.flatten().filter(pa.array(passed)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], possible], names=batch.schema.names[:-1])

    possible = (urls.mapInArrow(run, urls.drop("hashes").schema).withColumn("n_keys", F.greatest(F.size("keys"), F.lit(1)))
                .withColumn("rule", F.explode_outer("keys")).drop("keys"))
    listed = F.broadcast(rules) if count <= BROADCAST_RULES else rules.hint("shuffle_hash")
    # Equal rows have equally many keys, so the rows of a group tell how often its row came.
    best = (possible.join(listed, "rule", "left")
            .groupBy(*keep, "host", "path")
            .agg(F.max(F.when(F.col("rule_verdict").isNotNull(), F.struct(F.length("rule"), "rule", "rule_verdict"))).alias("best"),
                 F.expr("count(*) div max(n_keys)").alias("times"))
            .withColumn("time", F.explode(F.expr("sequence(1L, times)"))))
    return best.select(*keep, "host", "path", "best.rule", F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))
