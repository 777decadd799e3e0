"""Connected components of a graph of links, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fracstat.llm.store import written


def _to_smallest_of_all(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_smallest_of_smaller(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of these."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node or only larger neighbours."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("n"), F.min("up").alias("m")).where("n > 1 OR (n = 1 AND m = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    ``links`` has columns a and b; loops and repeated links don't matter. Both
    steps keep components as they are and flatten them into stars, in a number
    of turns that grows with the logarithm of their size.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while not _are_stars(links):
        links = _to_smallest_of_all(links).where("a <> b").distinct()
        links = written(_to_smallest_of_smaller(links).where("a <> b").distinct(), "components")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
