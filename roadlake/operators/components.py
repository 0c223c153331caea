"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b); the component is its smallest node.

    Nodes are of any type that can be ordered.  In each pass every node hands the smallest node
    it knows to its larger neighbours, then to its smaller ones, until all links lead
    straight to the smallest node of their component.  The number of passes grows with
    the logarithm of the longest chain.  Links are spread by node and pre-aggregated, so a node
    with very many links is no burden for one task.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    digest = lambda rows: rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
    before = digest(links)
    while True:
        both = links.union(links.select("b", "a"))
        known = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
        larger = both.join(known, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _least_neighbour(larger)
        links = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct().checkpoint()
        after = digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
