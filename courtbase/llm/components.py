"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbase.llm.common import saved


def _nearest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest node in its neighbourhood."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = both.join(least, "a").select(F.when(F.lit(larger), F.col("b") > F.col("a")).otherwise(True).alias("use"), "a", "b", "least")
    links = linked.where("use").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        links = links.union(linked.select("a", F.col("least").alias("b")))
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each ``node`` that has an edge, as ``label``; ``edges`` has columns ``a`` and ``b``.

    Alternates two steps that turn every component into a star around its
    smallest node, in a number of rounds that grows with the logarithm of the
    longest path. Each round's edges are written out; only a count and a
    checksum of them reach the driver.
    """
    edges = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = _state(edges)
    while True:
        edges = saved(_nearest(_nearest(edges, True), False), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select("b", "b").distinct()
    )
