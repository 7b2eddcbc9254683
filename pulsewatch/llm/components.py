"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.storage import written


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, which leads to a node without links of its own."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("own")), F.struct(F.col("b").alias("node"), F.lit(0).alias("own"))))
    nodes = links.select(ends.alias("e")).groupBy("e.node").agg(F.sum("e.own").alias("links"), F.min("e.own").alias("least"))
    return nodes.filter("links > 1 OR (links = 1 AND least = 0)").isEmpty()


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Move links to the smallest neighbour: those to larger nodes, or those to smaller ones."""
    move = lambda node: F.struct(F.col(node).alias("a"), F.col("low").alias("b"))
    if large:
        around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = around.filter("b > a").join(least, "a").select(move("b").alias("link"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a").select(F.explode(F.array(move("a"), move("b"))).alias("link"))
    moved = moved.select("link.*").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return written(moved, "components")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named after its
    smallest node. Links are rewired in large-star and small-star steps until each node points
    at that node, in a number of steps that grows with the logarithm of the graph's width."""
    now = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while not _settled(now):
        now = _star(_star(now, True), False)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(now.select("b", "b").distinct())
