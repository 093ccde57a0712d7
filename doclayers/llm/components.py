"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclayers.staging import stage


def _large_star(links: DataFrame) -> DataFrame:
    """Moves each node's larger neighbours to the smallest of its neighbourhood."""
    both = links.select(F.col("v").alias("node"), F.col("v").alias("near")).unionByName(
        links.select(F.col("u").alias("node"), F.col("v").alias("near"))
    )
    least = both.groupBy("node").agg(F.min("near").alias("low"))
    return links.join(least, F.col("v") == F.col("node")).select("u", F.col("low").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Moves each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(least, "u").where(F.col("v") > F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(least.select("u", F.col("low").alias("v"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and that one has none."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("up")))
    ups = ends.groupBy("node").agg(F.sum("up").alias("n"), F.min("up").alias("low"))
    return ups.where("n > 1 OR (n = 1 AND low = 0)").isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to a smaller one.

    ``component`` is the smallest node reachable; the smallest node itself and
    nodes without links have no row. Nodes may be of any type that sorts; links
    with a NULL end and links of a node to itself say nothing and are ignored.
    """
    now = stage(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where((F.col(a).isNotNull()) & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "links",
    )
    while not _settled(now):
        now = stage(_small_star(_large_star(now)), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
