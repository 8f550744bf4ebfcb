"""Connected components of a graph that is kept as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import tables


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Every round first links each node's larger neighbours to the smallest one,
    then each node's smaller neighbours. The edges turn into stars around the
    smallest nodes within a few rounds, and stay as many as before at most.
    """
    edges = tables.store(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()
        large = tables.store(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = tables.store(small.filter("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.groupBy("a").agg(F.min("b").alias("b"))
    return nodes.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
