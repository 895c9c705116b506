"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _starred(edges: DataFrame, large: bool) -> DataFrame:
    """One step of the star contraction: link neighbours to the least node around, larger ones or the others.

    Only one row per node is gathered; no node's neighbours are ever listed.
    """
    around = edges.select("a", "b")
    if large:
        around = around.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    linked = around.join(least, "a")
    if large:
        linked = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return linked.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node of its component (root) for each node of ``edges`` (a, b, both long).

    Nodes without an edge to another node don't appear. Each round replaces
    the edges by links to smaller nodes, until every component is a star; the
    number of rounds grows with the logarithm of the component's size.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = cut_lineage(edges)
    before = mark(edges)
    while True:
        edges = cut_lineage(_starred(_starred(edges, large=True), large=False))
        after = mark(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select(F.col("b"), F.col("b")).distinct())
        before = after
