"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.storage import stored


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (``larger_only``: the larger ones) to the smallest in reach."""
    if larger_only:
        sides = edges.union(edges.select("b", "a"))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # A minimum per node combines before the shuffle, so a node with very many links is no burden.
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = sides.join(least, "a")
    if larger_only:
        linked = linked.where("b > a").select("b", "m")
    else:
        linked = linked.select("b", "m").union(least.select("a", "m"))
    return linked.toDF("a", "b").where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node with a link.

    ``edges`` has two columns of one ordered type. Alternating star rounds shorten all paths
    at once, so their number grows with the logarithm of the longest path. Every round is
    written to the shared folder and starts from the files of the one before.
    """
    edges = stored(edges.toDF("a", "b").where("a != b").distinct(), "component-edges")
    state = None
    while True:
        edges = stored(_towards_minimum(_towards_minimum(edges, True), False), "component-edges")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
