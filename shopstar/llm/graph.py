"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, from links ``a`` and ``b``.

    Every round points a node's neighbours at the smallest of them, the larger
    ones first and then the smaller ones, until nothing changes. Long chains
    shrink by about half a round, and no node's neighbours are ever gathered.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.where("a > b").distinct(), "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("a"), "b").distinct()
            return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
