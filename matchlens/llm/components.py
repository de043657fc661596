"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.workspace import materialize


def _hang_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it instead of to the node itself."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(least, "u")
    if larger_only:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                           F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; the component is its least node.

    Each round first hangs the larger neighbours of every node on the least
    node around it, then the smaller ones, until every component is a star. The
    number of rounds grows with the logarithm of the longest path. Rows hold two
    numbers, minima combine before the shuffle, and a node with very many
    neighbours is split by adaptive execution. Each round is written to the
    shared folder, so a lost executor costs no earlier round.
    """
    flip = lambda e: e.select(F.col("v").alias("u"), F.col("u").alias("v"))
    edges = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if mark == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = mark
        large = _hang_on_least(edges.union(flip(edges)), larger_only=True)
        small = _hang_on_least(large.where("u <> v").distinct(), larger_only=False)
        edges = materialize(small.where("u <> v").distinct(), "links")
