"""Connected components of a graph given as edges, in a few distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.llm.common import store


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _star(links: DataFrame) -> DataFrame:
    """Every node's links ``(a, b)`` moved to the smallest node among ``a`` and its partners."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return links.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); ``root`` is the component's smallest node.

    Large-star and small-star steps take turns: each node hands its larger, then its smaller
    partners to the smallest one that it knows, until nothing changes.  The number of rounds
    grows with the logarithm of the component's size, and edges never multiply.  Each round is
    written to the scratch folder.  Loops and repeated edges do no harm.
    """
    edges = store(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        large = _star(_both_ways(edges)).filter("b > a and b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = _star(large.distinct())
        small = small.select("b", "root").union(small.select("a", "root")).toDF("a", "b").filter("a != b").distinct()
        edges = store(small, "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
