"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.scratch import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of `edges` (a, b): rows (node, component), the smallest node of each.

    In each round every node joins its neighbour of least random rank, and the
    edges are redrawn between the joined nodes. That removes a constant share
    of the nodes a round, whatever the shape of the graph, so that the rounds
    grow with the logarithm of its size. Minima are combined before each
    shuffle, so a node with very many neighbours is no hot key. Self-loops and
    repeated edges do no harm; no edges give no rows.
    """
    left = saved(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b").distinct(), "edges")
    nodes = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("at", F.col("node"))
    nodes, turn = saved(nodes, "nodes"), 0
    while not left.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))
        both = left.union(left.select("b", "a"))
        joins = saved(both.groupBy(F.col("a").alias("from")).agg(F.min(rank("b")).alias("best"))
                      .select("from", F.least(F.struct(F.xxhash64(F.lit(turn), "from").alias("rank"),
                                                       F.col("from").alias("node")), "best")["node"].alias("to")), "joins")
        nodes = saved(nodes.join(joins, F.col("at") == F.col("from"), "left")
                      .select("node", F.coalesce("to", "at").alias("at")), "nodes")
        ends = (left.join(joins, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
                .join(joins, F.col("b") == F.col("from")).select("a", F.col("to").alias("b")))
        left = saved(ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                     .distinct(), "edges")
    smallest = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "at").select("node", "component")
