"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b); a component is named
    after its smallest node.

    Alternating star contraction: every node first ties its larger neighbours,
    then its smaller ones, to the smallest node it sees, until nothing moves.
    The rounds grow with the logarithm of a component's size, and a node with
    very many links only ever passes through partial aggregation and joins."""
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = lambda frame: frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, mark(edges)
    while before != now:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select("b", "least").unionByName(small.select(F.col("a").alias("b"), "least"))
        edges = stored(small.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
