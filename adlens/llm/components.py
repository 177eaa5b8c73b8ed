"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import stored


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("low", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Two kinds of steps alternate until nothing changes: one links larger
    neighbours to the smallest node around, the other pulls smaller ones in.
    Each keeps the components and never adds edges, and the graph ends as one
    star per component after a number of rounds that grows with the logarithm
    of the size.  Every round is written to shared storage.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    print_of = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = print_of(edges)
    while before[0]:
        edges = stored(_smaller_to_smallest(_to_smallest_neighbour(edges)), "edges")
        now = print_of(edges)
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
