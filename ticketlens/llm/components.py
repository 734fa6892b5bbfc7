"""Connected components of a link table, as joins and aggregates.

Alternates the large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each step moves links to the
smallest neighbour, so that every component ends as a star around its smallest
node. A node's neighbours are only ever aggregated, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.sources.store import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links from the smallest node of each neighbourhood to its other nodes."""
    if larger_only:  # large star: all neighbours, of which the larger ones move
        sides = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:  # small star: smaller neighbours and the node itself move
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = sides.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("m").alias("a"), "b")
    else:
        moved = joined.select(F.col("m").alias("a"), "b").union(least.select(F.col("m").alias("a"), F.col("a").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(spark: SparkSession, links: DataFrame, path: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each pair of steps is written below ``path``, which cuts the lineage. An empty
    link table gives an empty result; links of a node to itself are ignored.
    """
    current = stored(spark, links.where("a <> b").select("a", "b").distinct(), f"{path}/0")
    seen, step = None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, step = state, step + 1
        current = stored(spark, _star(_star(current, True), False), f"{path}/{step}")
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
