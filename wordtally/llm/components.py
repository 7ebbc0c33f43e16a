"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every id in ``links``; the component is its smallest member.

    First each task joins its own links into stars. Then steps alternate: every id links its
    larger neighbours to its smallest one, then its smaller neighbours. Only partial minima
    and links are shuffled, so an id with very many links never gathers them in one task.
    Each round is stored. It ends when a round changes nothing, after about log(n) rounds.
    Links with a null end and links of an id to itself join nothing.
    """
    pairs = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    stars = pairs.where("a <> b").mapInArrow(_local_stars, "high long, low long")
    stars, before = stored(stars.distinct(), "stars"), None
    while (now := _summary(stars)) != before:
        stars, before = stored(_small_star(_large_star(stars)), "stars"), now
    return (stars.select(F.col("high").alias("id"), F.col("low").alias("component"))
            .union(stars.select("low", "low")).distinct())


def _summary(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38)")))
                 .first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("low", "high")).toDF("id", "other")
    least = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
    return (both.where("other > id").join(least, "id")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(least, "high").where("low > least").select("low", "least")
    return moved.union(least.select("high", "least")).toDF("high", "low").distinct()


def _local_stars(batches):
    """Links of one task, joined: every id with the smallest id it reaches in this task."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.get(top, top) != top:
            top = parent[top]
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for batch in batches:
        for x, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            x, y = root(x), root(y)
            parent[max(x, y)] = parent[min(x, y)] = min(x, y)
    highs = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array(highs, pa.int64()), pa.array([root(x) for x in highs], pa.int64())],
        names=["high", "low"])
