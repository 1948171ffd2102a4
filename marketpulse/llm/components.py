"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.documents import staged


def components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node that it is connected to, for every node with a link.

    `links` has the columns a and b. Each round hangs all larger neighbours of a node
    under its smallest neighbour, then does the same with the smaller ones, until
    every component is a star. Rounds are stored, so a lost executor costs one round.
    """
    stars = staged(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.unionByName(least.filter("a > m").select("a", F.col("m").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        joined = staged(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        if _same(stars, joined):
            return joined.select(F.col("a").alias("node"), F.col("b").alias("root"))
        stars = joined


def _same(one: DataFrame, other: DataFrame) -> bool:
    """Whether two sets of links are equal, by their number and the sum of their hashes."""
    def sums(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    return sums(one) == sums(other)
