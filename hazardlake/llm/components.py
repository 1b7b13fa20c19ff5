"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b: numbers), ``node`` and the smallest node it is connected with, ``root``.

    Each round moves links towards small nodes: first every neighbour above a
    node is linked to the node's smallest neighbour, then every neighbour
    below it. The rounds end when all links point straight at a root, which
    takes about the logarithm of the longest path. Minima are combined before
    a shuffle, so a node with very many links does no harm. Each round is
    stored in the shared scratch folder, so the plan doesn't grow.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = saved(_to_smallest(_to_smallest(both, above=True), above=False), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def _to_smallest(links: DataFrame, above: bool) -> DataFrame:
    """Links (a above b) from every neighbour of a node, on one side of it, to the smallest one or the node itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(smallest, "a")
    if above:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()
