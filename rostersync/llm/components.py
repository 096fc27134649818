"""Connected components of an edge table, by repeated joins.

Edges shrink towards stars: each round links every node's larger neighbours to
its smallest neighbour, then every node's smaller neighbours to their smallest.
Both steps use a minimum per node, which merges before the shuffle, and a join,
which adaptive execution splits when one node has very many edges. Nothing but
two numbers per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.session import cut_lineage


def _stars(edges: DataFrame) -> DataFrame:
    """One round over edges (a, b) with a > b."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    large = (both.where("v > u").join(low, "u")
             .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = (large.join(least, "a").where("b != m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return small.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots themselves.

    ``root`` is the smallest node reachable. Self-loops, repeated edges and
    edges in either direction are fine; an edge with a null end links nothing.
    """
    edges = cut_lineage(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(edges)
    while before[0]:
        edges = cut_lineage(_stars(edges))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
