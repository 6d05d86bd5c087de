"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored


def component_roots(links: DataFrame) -> DataFrame:
    """For every node of links (a, b), the smallest node it is connected with.

    Each turn replaces a node's links by links to the smallest neighbour,
    first for its larger neighbours, then for its smaller ones. Chains at
    least halve each time, and the links end as stars around the smallest
    node of each component. Returns node, root; nodes without links are not
    listed.
    """
    links = stored(_pairs(links), "links")
    state = None
    while True:
        links = stored(_toward_smallest(_toward_smallest(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return nodes.union(links.select("a", "a").distinct())


def _pairs(links: DataFrame) -> DataFrame:
    """Each link once, as a < b."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of node and neighbours.

    The larger ones give at most one link for each that came in, repeats
    included; only the smaller ones' are reduced to distinct links.
    """
    turned = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if larger:
        turned = turned.union(links.select("a", "b"))
    least = turned.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = turned.join(least, "node")
    if larger:
        return moved.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    # A node whose only smaller neighbour is the smallest keeps that link.
    kept = least.select(F.col("least").alias("a"), F.col("node").alias("b"))
    return _pairs(moved.select(F.col("least").alias("a"), F.col("other").alias("b")).union(kept))
