"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import cut_lineage, free_shuffles


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with ``m``, the least b of its a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("m")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a and b, integers); the component is its least id.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the least of them. Rows never exceed the
    distinct links, and a node with very many links is aggregated before it is
    joined. Each round is written to the shared checkpoint folder. Null ends and
    links from a node to itself are left out.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = cut_lineage(links.where("a != b").select(high, low).distinct())
    state = None
    while True:
        found = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if found == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = found
        free_shuffles(links.sparkSession)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        small = _with_least(large)
        links = cut_lineage(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(small.select("a", F.col("m").alias("b"))).distinct())
