"""Connected components of a graph of links, by large-star and small-star steps.

Each step links neighbours to the smallest node they know of; the number of
steps grows with the logarithm of the longest chain, and no step gathers a
node's neighbours in one place, so a node may have any number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) of every linked node but the smallest of each component.

    `links` has columns a and b; nulls and links of a node to itself are ignored.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct(), "links"
    )
    seen = None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != seen:
        seen = state
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest one."""
    both = links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")), F.struct(F.col("low").alias("node"), F.col("high").alias("other"))
    )).alias("l")).select("l.*")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    return both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        links.join(least, "high")
        .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        .filter("high > low")
        .distinct()
    )
