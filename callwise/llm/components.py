"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that is not itself
    the smallest of its component.

    Alternates two steps until nothing changes: link every larger neighbour of
    a node to the node's smallest neighbour, then link the smaller neighbours
    among themselves the same way.  Each component ends as a star around its
    smallest node, after about log(n) squared steps at worst.  Every round is
    checkpointed, so lost executors cost no more than one round.
    """
    links = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or state[0] == 0:
            return links.selectExpr("a AS node", "b AS component")
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outer = both.where("b > a").join(least, "a").selectExpr("b AS a", "low AS b").distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(least, "a").selectExpr("b AS a", "low AS b").union(least)
        links = inner.where("a <> b").distinct().checkpoint()
