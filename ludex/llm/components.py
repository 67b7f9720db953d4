"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.plans import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Each node that can reach a smaller one, with the smallest that it can reach.

    ``links`` has columns ``a`` and ``b``; direction, repeats and links of a
    node with itself do not matter, and rows with a null are left out.  Returns
    ``node`` and ``component``.  The smallest node of a component has no row.

    Every round moves each node's links to its smallest neighbour, first from
    its larger neighbours, then from its smaller ones, until all links of a
    component meet in its smallest node.  Rounds grow with the logarithm of the
    node count.  Nodes with many links are aggregated before they are shuffled,
    and no node's links are ever gathered in one place.
    """
    links = _tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null"))
    links, before = cut_lineage(links), None
    while before != (before := _digest(links)):
        both = links.union(links.select("b", "a"))
        links = _tidy(_to_smallest(both).where("a > b"))
        smaller = _to_smallest(links)
        links = cut_lineage(_tidy(smaller.union(links.groupBy("a").agg(F.min("b").alias("b")))))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Replace each link a-b by b-m, where m is the smallest of a and all its neighbours."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
