"""Connected components of a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import stored


def _shuffled(node: Column) -> Column:
    """A one-to-one scramble of ids, so that chains of neighbouring ids shrink quickly."""
    node = node.bitwiseXOR(F.shiftleft(node, 13))
    node = node.bitwiseXOR(F.shiftrightunsigned(node, 7))
    return node.bitwiseXOR(F.shiftleft(node, 17))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to, directly or not) for links ``a``, ``b``.

    Each step points every node to its smallest neighbour in a scrambled order
    and goes on with the links between the nodes pointed to, until none is
    left. The number of steps grows with the logarithm of the longest chain.
    """
    left = stored(links.select(_shuffled(F.col("a")).alias("a"), _shuffled(F.col("b")).alias("b")), "links")
    steps = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        steps.append(stored(both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("next")), "pointers"))
        to = steps[-1]
        moved = left.join(to.withColumnsRenamed({"node": "a", "next": "a2"}), "a").join(to.withColumnsRenamed({"node": "b", "next": "b2"}), "b")
        left = stored(moved.select(F.col("a2").alias("a"), F.col("b2").alias("b")).where("a <> b").distinct(), "links")
    nodes = links.select("a").union(links.select("b")).distinct().select(F.col("a").alias("node"), _shuffled(F.col("a")).alias("at"))

    def follow(rows: DataFrame, pointers: DataFrame) -> DataFrame:
        hop = pointers.withColumnsRenamed({"node": "at", "next": "to"})
        return rows.join(hop, "at", "left").select("node", F.coalesce("to", "at").alias("at"))

    ends = stored(reduce(follow, steps, nodes), "component-ends")
    return ends.join(ends.groupBy("at").agg(F.min("node").alias("component")), "at").select("node", "component")
