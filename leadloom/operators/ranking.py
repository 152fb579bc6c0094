"""Gap-free global positions without moving every row to one task.

An unpartitioned window would sort the whole table in a single task. Instead
rows are range-partitioned on the full ordering and sorted within each
partition; `monotonically_increasing_id` then encodes (partition, position in
partition). The result is written once as a table in the shared checkpoint
folder so the sampled range bounds cannot shift between stages, per-partition
counts (one row per partition, a proven bound) give each partition its offset,
and a broadcast join of those offsets yields the 1..N position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add `out`, the 1-based position of each row under `order`.

    `order` must be a total order (end it with a unique key) for the positions
    to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = (df.repartitionByRange(n, *order)
             .sortWithinPartitions(*order)
             .withColumn("_mid", F.monotonically_increasing_id()))
    fixed = cut_lineage(parts, "rank")
    fixed = fixed.withColumn("_p0", F.shiftright(F.col("_mid"), 33))
    pid = F.col("_p0")
    counts = fixed.groupBy(pid.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    # At most one row per partition, so this window and broadcast stay tiny.
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = fixed.join(F.broadcast(offsets), pid == F.col("_p"))
    return ranked.withColumn(
        out, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("int")
    ).drop("_mid", "_p", "_p0", "_off")


def rank_within(df: DataFrame, key: str, order: list[str], out: str = "position") -> DataFrame:
    """Add `out`, the 1-based position of each row under `order` among the rows with its `key`.

    A window over `key` would number a key with a third of all rows in one task. Here rows are dealt by ranges of (key, order), so
    such a key spans many tasks. Each numbers its own segment, and the sizes of the segments before it are added.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixed = cut_lineage(df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
                        .withColumn("_mid", F.monotonically_increasing_id()).withColumn("_p", F.shiftright("_mid", 33)), "rank")
    segments = fixed.groupBy(key, "_p").agg(F.min("_mid").alias("_first"), F.count("*").alias("_n")).select(
        key, "_p", "_first", (F.sum("_n").over(Window.partitionBy(key).orderBy("_p")) - F.col("_n")).alias("_before"))
    return fixed.join(segments, [key, "_p"]).withColumn(
        out, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")).drop("_mid", "_p", "_first", "_before")
