"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.frames import stored


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (``a``, ``b``): the smallest id it can reach.

    Alternates two contractions until every id hangs directly on its smallest
    one: neighbours above an id move to its minimum, then neighbours below it
    do. Minima are aggregated before they are joined back, so an id with very
    many links is never gathered in one place.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = large.union(links.join(low.where("low = a").select(F.col("a").alias("b")), "b", "left_semi").select("a", "b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.union(low).where("a <> b").distinct(), "links")
