"""Connected components of a graph of links, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rawlens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, below
    the smallest node it sees, until the links form stars. The number of links
    never grows, and a round halves the depth of what is left, so few rounds are
    needed however large a component is. Smallest neighbours are found by partial
    aggregation, so a node with very many links does not fill one task.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
