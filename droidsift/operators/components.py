"""Connected components of a graph given as links between nodes.

Alternates two steps until the links stop changing. The large star moves every larger
neighbour of a node to the node's smallest neighbour, the small star does so for the
smaller ones. Each step is a minimum per node (combined map-side) and an equi-join, so
no node's neighbours are ever gathered in one place, and a chain of n nodes needs about
log(n) rounds. The result is one star per component around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(smallest, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, whose two columns hold the ends.

    `component` is the smallest node of the component. Links with a null end, repeated
    links and links from a node to itself are ignored. Runs until nothing changes.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint(eager=True)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
