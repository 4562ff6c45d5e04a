"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(member, component)`` for every end of a link ``(a, b)``; the component is its smallest member.

    Every vertex points all its neighbours, and itself, to the smallest of
    them, until nothing changes. Each round is one aggregation and one join
    over the links, stored under ``folder``; a component is never gathered in
    one task or on the driver. Links with a NULL end and self-links add nothing.
    """
    edges = stored(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{folder}/round0",
    )
    before, turn = None, 0
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before, turn = now, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        pointed = both.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = lowest.select("a", F.col("low").alias("b"))
        edges = stored(pointed.unionByName(own).where("a > b").distinct(), f"{folder}/round{turn}")
    roots = edges.select("b").distinct().select(F.col("b").alias("member"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("member"), F.col("b").alias("component")).unionByName(roots)
