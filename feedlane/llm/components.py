"""Connected components of a graph too large for one machine.

In each round every node joins the neighbour that comes first in some order,
itself included, and the edges between joined nodes shrink to edges between
what is left.  The first rounds order nodes by id, which ends stars at once;
later ones by a new hash each, under which any graph loses a constant share of
its nodes a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), the component being its smallest node."""
    edges = stored(edges.select("a", "b").filter("a != b").distinct(), "edges")
    joined, turn = None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = (lambda c: F.col(c)) if turn < 2 else (lambda c, turn=turn: F.xxhash64(F.col(c), F.lit(turn)))
        first = both.groupBy("a").agg(F.min(F.struct(order("b").alias("rank"), F.col("b").alias("node"))).alias("first"))
        step = stored(first.select(F.col("a").alias("node"), F.least("first", F.struct(order("a").alias("rank"), F.col("a").alias("node")))["node"].alias("into")), "joined")
        at = step.select(F.col("node").alias("a"), F.col("into").alias("x"))
        to = step.select(F.col("node").alias("b"), F.col("into").alias("y"))
        edges = stored(edges.join(at, "a").join(to, "b").filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        if joined is None:
            joined = step
        else:
            later = step.select(F.col("node").alias("into"), F.col("into").alias("next"))
            joined = joined.join(later, "into", "left").select("node", F.coalesce("next", "into").alias("into"))
        turn += 1
    if joined is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    joined = stored(joined, "joined")
    smallest = joined.groupBy("into").agg(F.min("node").alias("component"))
    return joined.join(smallest, "into").select("node", "component")
