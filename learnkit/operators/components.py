"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnkit.session import staged


def connected(links: DataFrame, x: str, y: str) -> DataFrame:
    """``node`` and ``part``, the smallest node of its component, for every node with a link.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Paths
    shorten quickly, and no step gathers a node's neighbours.
    """
    links = links.select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).where("u != v").distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u != v").distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
        links = staged(small.where("u != v").distinct(), "components")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("part")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("part")).distinct())
        state = seen
