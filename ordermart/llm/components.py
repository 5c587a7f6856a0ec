"""Connected components of a link table of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.frames import checkpointed


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the larger ones, or the others and the node."""
    if larger:
        around = _both_ways(edges)
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = around.join(smallest, "a")
    if larger:
        new = linked.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        new = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b")))
    return new.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    The number of steps grows with the logarithm of the longest chain. Nodes
    without a link to another node are not in the result. Null ends are ignored.
    """
    edges = checkpointed(links.select("a", "b").dropna().filter(F.col("a") != F.col("b")).distinct())
    before = None
    while True:
        edges = checkpointed(_toward_smallest(_toward_smallest(edges, larger=True), larger=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
