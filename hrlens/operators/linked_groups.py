"""Groups of ids that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of an id to the smallest one, the id itself counted in."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("smallest"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct()


def _to_one(links: DataFrame) -> DataFrame:
    """Links an id and its smaller neighbours to the smallest of these; ``a`` is the larger id of each link."""
    smallest = links.groupBy("a").agg(F.min("b").alias("smallest"))
    others = links.join(smallest, "a").where("b <> smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return others.union(smallest).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, first) of every id in the (a, b) rows of ``links``, ``first`` being the smallest id of its group.

    Two steps by turns bring every link closer to the smallest id of its group, until all point there. That takes few turns even for
    long chains, and no group is ever gathered in one task. Rows with NULL or equal ids link nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before, now = materialize(links, "links"), None, (0, 0)
    while before != now:
        links = materialize(_to_one(_to_smallest(links)), "links")
        before, now = now, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    return links.select(F.col("a").alias("id"), F.col("b").alias("first")).union(links.select("b", "b").distinct())
