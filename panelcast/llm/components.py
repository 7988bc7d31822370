"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.store import written


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum over them that changes with any of them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``edges`` (``a``, ``b``).

    Each round links the larger neighbours of a node, then the smaller ones,
    to the smallest of them, until every node hangs on its root.  The number
    of edges never grows, and rounds grow with the logarithm of the number of
    nodes.  Every round is written to the shared folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")).where("a < b").distinct()
    last = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        lowest = both.groupBy("b").agg(F.min("a").alias("low")).select("b", F.least("b", "low").alias("low"))
        # Larger neighbours of each node hang on the lowest node around it.
        large = both.join(lowest, "b").where("a > b").select(F.col("a").alias("b"), F.col("low").alias("a")).distinct()
        large = written(large, "links")
        lowest = large.groupBy("b").agg(F.min("a").alias("low"))
        # A node and its smaller neighbours hang on the lowest of these.
        small = large.join(lowest, "b").select(F.explode(F.array("a", "b")).alias("b"), F.col("low").alias("a"))
        edges = written(small.where("a < b").distinct(), "links")
        state = _state(edges)
        if state == last:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        last = state
