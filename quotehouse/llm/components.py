"""Connected components of a large set of links, by alternating star operations.

Each round points every node's larger neighbours at its smallest neighbour, then its
smaller ones, until all links lead straight to the smallest node of a component. The
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.common import saved


def component_roots(links: DataFrame) -> DataFrame:
    """For links (a, b) between longs: each linked node with the smallest node it reaches.

    The smallest node itself has no row, nor has a node without links.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Larger neighbours go to the smallest of the neighbourhood.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.where("b > a").join(lowest, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # The same for the smaller neighbours and the node itself.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
