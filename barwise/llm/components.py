"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.tables import saved


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least id around it: the neighbours
    above the node, or the node and those below it."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    # Written first: Spark can then split a node with many neighbours over tasks.
    least = saved(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least")), "least-neighbours")
    linked = both.join(least, "a")
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    below = linked.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return below.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is
    its least node.

    Alternates between the two ways of relinking until nothing changes, which
    takes a number of steps that grows with the logarithm of the graph."""
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = saved(edges.where("a != b").select(high, low).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = saved(_relink(_relink(edges, larger=True), larger=False), "edges")
    roots = edges.select(F.col("b").alias("a"), "b")
    return edges.unionByName(roots).distinct().select(F.col("a").alias("node"), F.col("b").alias("component"))
