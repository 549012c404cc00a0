"""Client groups that subscribe far more often than average."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def target_segments(calls: DataFrame, features: list[str], label: str, min_share: float = 0.01,
                    min_rate: float = 0.25, max_conditions: int = 3) -> DataFrame:
    """Segments of one to ``max_conditions`` conditions ``feature=value`` that hold
    at least ``min_share`` of all calls, have a rate of positive ``label`` (0 or 1)
    of at least ``min_rate``, and a greater rate than every broader segment.

    Calls are first counted per combination of all features, so the segments are
    formed from those few counts, whatever the number of calls.  A null feature
    is no value: such a call belongs to no segment with a condition on it.
    """
    cells = calls.groupBy(*features).agg(F.count(F.lit(1)).alias("calls"), F.sum(label).alias("hits"))
    chosen = [c for k in range(max_conditions + 1) for c in combinations(sorted(features), k)]
    # A segment is the list of its conditions, in the order of the features' names.
    segments = F.array(*[F.when(_all_present(names), F.array(*[_condition(n) for n in names]).cast("array<string>"))
                         for names in chosen])
    counted = (cells.select("calls", "hits", F.explode(F.array_compact(segments)).alias("conditions"))
               .groupBy("conditions").agg(F.sum("calls").alias("calls"), F.sum("hits").alias("hits"))
               .withColumn("rate", F.col("hits") / F.col("calls")))
    # The segment without conditions holds all calls.  It is broader than any other
    # and has no broader one itself, so the last join leaves it out.
    everything = counted.select(F.max_by(F.struct("calls", "rate"), F.size("conditions") == 0)).scalar()
    large = counted.filter((F.col("calls") >= min_share * everything["calls"]) & (F.col("rate") >= min_rate))
    broader = large.select("conditions", F.explode(_broader(max_conditions)).alias("part"))
    best = (broader.join(counted.select(F.col("conditions").alias("part"), F.col("rate").alias("part_rate")), "part")
            .groupBy("conditions").agg(F.max("part_rate").alias("best_broader")))
    return large.join(best, "conditions").filter(F.col("rate") > F.col("best_broader")).select(
        F.array_join("conditions", " & ").alias("segment"), "calls", F.col("hits").alias("subscriptions"), "rate",
        (F.col("rate") / everything["rate"]).alias("lift"))


def _condition(name: str):
    return F.concat(F.lit(f"{name}="), F.col(f"`{name}`"))


def _all_present(names: tuple[str, ...]):
    present = F.lit(True)
    for n in names:
        present = present & F.col(f"`{n}`").isNotNull()
    return present


def _broader(max_conditions: int):
    """All lists made by leaving out one or more conditions."""
    places = [keep for k in range(max_conditions) for keep in combinations(range(max_conditions), k)]
    size = F.size("conditions")
    parts = [F.when((size > len(keep)) & (size > max(keep, default=0)),
                    F.array(*[F.get("conditions", F.lit(i)) for i in keep]).cast("array<string>")) for keep in places]
    return F.array_compact(F.array(*parts))
