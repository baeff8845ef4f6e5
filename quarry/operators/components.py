"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.sinks import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy("a").agg(F.least("a", F.min("b")).alias("centre"))
    return both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("centre").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them. Edges have ``a > b``."""
    centre = edges.groupBy("a").agg(F.min("b").alias("centre"))
    moved = edges.join(centre, "a").where("b > centre").select(F.col("b").alias("a"), F.col("centre").alias("b"))
    return moved.unionByName(centre.select("a", F.col("centre").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that is linked to another; a component
    is named by its smallest node. Nodes may be numbers or text.

    Alternates two star contractions until every node links to the smallest of its component.
    No step gathers a component in one task, and each step's links are a written table.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(links.select(larger.alias("a"), smaller.alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
