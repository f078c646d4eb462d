"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpanel.llm.tables import written


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its least neighbour or itself."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_least_neighbour(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the least of them; in `links` a > b."""
    least = _least_neighbour(links)
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node with a link, from links (a, b): the least node reachable.

    Alternates two rounds that move links towards the least node until every
    node has one link, to it.  Links to itself and repeated links do no harm.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        links = written(_small_star(_large_star(links)), "links")
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionAll(links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct())
