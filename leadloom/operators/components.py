"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `root` for every node of `links` (columns `a`, `b`): the smallest
    node that it is connected with.

    Each round ties a node's larger neighbours, then its smaller ones, to the
    smallest node it knows; a few rounds suffice even for long chains. The smallest
    neighbours are written out before they are joined, so that Spark can
    split the links of a node with very many. Null ends and self-links are
    ignored; an empty table gives an empty table.
    """
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut_lineage(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = cut_lineage(both.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        larger = (
            links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(lowest, "a")
            .select(F.col("far").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        links = cut_lineage(larger, "links")
        lowest = cut_lineage(links.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        smaller = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = cut_lineage(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
