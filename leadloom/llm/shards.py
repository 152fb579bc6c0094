"""Training shards by vector bin packing.

Groups of equal texts are weighed in bytes, words and rows. Each group goes to the
shard where the dot product of its weights and the shard's residual capacity is highest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.text import WORD, packed
from leadloom.session import cut_lineage

#: What is balanced, and how much a shortage of each draws a group to a shard. Bytes must come out nearly equal.
WEIGHTS = {"bytes": 100.0, "tokens": 1.0, "rows": 1.0}


def pack(sizes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Shard of each group, largest first.

    `sizes` has a row per group and `room` a row per shard, both as shares of all
    data in the measures of `WEIGHTS`; `room` is used up.
    """
    weights, chosen = np.array(list(WEIGHTS.values())), np.empty(len(sizes), np.int32)
    drawn = sizes * weights
    for g in np.argsort(-drawn.sum(1), kind="stable"):
        chosen[g] = shard = int(np.argmax(room @ drawn[g]))
        room[shard] -= sizes[g]
    return chosen


def _pack_piece(total: list[float], left: np.ndarray, light_total: np.ndarray) -> Callable:
    """Packs the light groups of one piece into its share of what heavy groups left free."""
    def run(groups: pd.DataFrame) -> pd.DataFrame:
        sizes = groups[list(WEIGHTS)].to_numpy(float) / total
        share = sizes.sum(0) / np.maximum(light_total, 1e-300)
        # Pieces break ties at different shards, so that their small remainders even out.
        turn = int(groups["piece"].iloc[0]) % len(left)
        shard = pack(sizes, np.roll(left * share, -turn, axis=0))
        return pd.DataFrame({"group": groups["group"], "part": groups["part"],
                             "shard": ((shard + turn) % len(left)).astype("int32")})
    return run


def assign_shards(docs: DataFrame, shards: int = 16, columns: list[str] | None = None,
                  heavy_share: float = 0.005, piece_groups: int = 4096) -> DataFrame:
    """The given columns of `docs` (all by default), `size` (UTF-8 bytes and one),
    `shard` from 0 to `shards` - 1 and `slot`, gapless from 0 within each shard.

    Shards come out nearly equal in bytes, and close in words and rows. Equal texts go
    to one shard, except that a group of over a whole shard in any measure is first dealt into parts.
    Groups of more than `heavy_share` of a shard in any measure are at most
    3 * shards / heavy_share in number whatever the data's size; the driver packs them first.
    All others are packed in parallel, in pieces of about `piece_groups` groups, into the room that is left.

    A null text has no bytes or words and forms one group with empty texts. Repeated rows get
    slots of their own. Slots follow no promised order. Existing columns of the three
    names are replaced, and an empty table gives an empty table.
    """
    names = [c for c in columns or docs.columns if c not in ("size", "shard", "slot")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    items = cut_lineage(packed(
        docs, wanted=F.struct(*[docs[c] for c in names]), group=F.xxhash64(text),
        bytes=(F.octet_length(text) + 1).cast("long"),
        tokens=F.regexp_count(text, F.lit(WORD)).cast("long"),
    ).select(F.col("wanted").alias("row"), "group", "bytes", "tokens",
             F.monotonically_increasing_id().alias("place")), "shard-items")
    sums = [F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = [float(x or 1) for x in items.agg(*sums).first()]
    largest = lambda *cols: F.greatest(*[F.col(c) / F.lit(t) for c, t in zip(cols, total, strict=True)])

    # Groups of over a shard: at most 3 * shards of them. Parts of up to half a shard leave room to even out the rest.
    by_text = items.groupBy("group").agg(*sums)
    split = by_text.where(largest(*WEIGHTS) * shards > 1).select("group", F.ceil(largest(*WEIGHTS) * 2 * shards).cast("int").alias("parts"))
    items = items.join(F.broadcast(split), "group", "left").withColumn(
        "part", F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("place"), "parts")).cast("int")).drop("parts")
    groups = cut_lineage(items.groupBy("group", "part").agg(*sums), "shard-groups")
    heavy = largest(*WEIGHTS) > heavy_share / shards
    first = groups.where(heavy).orderBy("group", "part").toPandas()
    room = np.full((shards, len(WEIGHTS)), 1 / shards)
    first["shard"] = pack(first[list(WEIGHTS)].to_numpy(float) / total, room)
    light = groups.where(~heavy)
    n_light, *sizes = light.agg(F.count("*"), *[F.sum(c) for c in WEIGHTS]).first()
    light_total = np.array([float(x or 0) for x in sizes]) / total
    schema = "group bigint, part int, shard int"
    packed_light = light.withColumn("piece", F.pmod(F.xxhash64("group", "part"), F.lit(1 + n_light // piece_groups))) \
        .groupBy("piece").applyInPandas(_pack_piece(total, room, light_total), schema)
    packed_heavy = docs.sparkSession.createDataFrame(
        [(int(g), int(p), int(s)) for g, p, s in first[["group", "part", "shard"]].itertuples(index=False)], schema)
    chosen = cut_lineage(packed_light.unionByName(packed_heavy), "shard-choice")

    # A run is what one task wrote above; slots continue from run to run.
    placed = cut_lineage(items.join(chosen, ["group", "part"]).select(
        "row", F.col("bytes").alias("size"), "shard", "place", F.shiftright("place", 33).alias("run")), "shard-places")
    offsets = placed.groupBy("shard", "run").agg(F.count("*").alias("n")).select(
        "shard", "run", F.expr("sum(n) over (partition by shard order by run) - n").alias("offset"))
    return placed.withColumn("at", F.expr("row_number() over (partition by shard, run order by place) - 1")) \
        .join(offsets, ["shard", "run"]).select(
            *[F.col("row")[c].alias(c) for c in names], "size", "shard", (F.col("offset") + F.col("at")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write `docs` as Parquet, one folder `shard=N` per shard."""
    assign_shards(docs, shards).repartition("shard", F.floor(F.col("slot") / 1_000_000)) \
        .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, the checksum of its text, and its shard and slot."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, columns=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
