"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsready.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Every round points the larger neighbours of a node, then the node and its
    smaller neighbours, at the smallest of them.  The edges become stars around the smallest
    nodes in about log(n) rounds.  Minima are combined before each shuffle and
    the joins can split a node with very many edges."""
    edges = scratch.save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = scratch.save(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        after = scratch.save(small.select("e.a", "e.b").where("a > b").distinct())
        # Stars: no node points at two others, and none that is pointed at points further.
        moved = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").limit(1).count()
        if not moved and after.groupBy("a").count().where("count > 1").limit(1).count() == 0:
            break
        scratch.drop(edges)
        scratch.drop(large)
        edges = after
    return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
