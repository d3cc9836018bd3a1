"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafscore.llm.tables import materialise


def _priority(node: Column) -> Column:
    """A fixed random-looking order of the nodes; it keeps long chains shrinking fast."""
    return F.struct(F.xxhash64(node), node)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one type).

    ``component`` is one node of the component.  In each round every node joins the
    neighbour that comes first in a fixed random order, if that precedes the node itself,
    and the edges are redrawn between the joined nodes.  The edges left shrink by a
    factor each round, so the rounds grow with the logarithm of the longest chain.
    Neighbours are reduced per task before the shuffle, so a hub node is no hot key.
    """
    a, b = edges.columns
    left = materialise(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "edges")
    steps = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(_priority(F.col("b"))).alias("first"))
        own = _priority(F.col("a"))
        step = nearest.select(
            F.col("a").alias("node"), F.when(F.col("first") < own, F.col("first")[left.columns[1]]).otherwise(F.col("a")).alias("next")
        )
        step = materialise(step, "component-step")
        steps.append(step)
        for end in ("a", "b"):
            left = left.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("next", end)
        left = materialise(left.where("a <> b").distinct(), "edges")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().withColumnRenamed("next", "component")
    while steps:
        later = found.select(F.col("node").alias("next"), F.col("component").alias("later"))
        found = materialise(
            steps.pop().join(later, "next", "left").select("node", F.coalesce("later", "next").alias("component")),
            "components",
        )
    return found
