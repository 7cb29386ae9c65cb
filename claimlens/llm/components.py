"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of node ids); the component is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until the links no longer change: each step moves links to the smallest
    neighbour, so a chain shortens by half or more, and a node with many
    neighbours is only ever joined with one row of its own.
    """
    a, b = links.columns
    pair = (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    stars = saved(links.where(F.col(a) != F.col(b)).select(*pair).distinct(), "links")
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).head()) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = saved(small.unionByName(least.toDF("a", "b")).distinct(), "links")
    roots = stars.select("b").distinct()
    return stars.toDF("node", "component").unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
