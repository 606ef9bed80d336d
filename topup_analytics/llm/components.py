"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; the root is the smallest node of its component.

    Each pass points every node and all its neighbours at the smallest of them,
    first for the larger neighbours and then for the smaller ones, until only
    stars are left. Sums and joins are distributed; a pass ends in a stored table.
    """
    stars = written(_directed(links), "links")
    before = _state(stars)
    while True:
        larger = _point(stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b"))), "b > a")
        new = written(_point(larger, "true"), "links")
        after = _state(new)
        if after == before:
            return new.select(F.col("a").alias("node"), F.col("b").alias("root")).union(new.select("b", "b").distinct())
        stars, before = new, after


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _point(links: DataFrame, which: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that satisfy ``which``, and ``a``, to the smallest of all."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    near = links.filter(which).join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = smallest.select("a", F.col("least").alias("b"))
    return _directed(near.union(own))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
