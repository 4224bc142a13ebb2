"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.llm.tables import stored


def _turned(edges: DataFrame) -> DataFrame:
    """Each link in both directions."""
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component.

    ``links`` has two id columns, in any order and with repeats. Each turn
    points the larger neighbours of every id at its smallest one, and then the
    smaller ones (large-star and small-star), until nothing changes. All that
    remains are stars. Turns needed grow with the logarithm of the ids; each one
    works on at most as many links as there were.
    """
    first, second = links.columns
    edges = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a != b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = _turned(edges)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = stored(small.where("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
