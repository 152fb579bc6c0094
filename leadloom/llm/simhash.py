"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most 2k bits have a common variant at most k
bits from each. Every distinct fingerprint emits all its variants within k
bits, and those that share one are neighbours.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.text import map_texts
from leadloom.operators.components import connected_components
from leadloom.session import cut_lineage

_CHUNK = 65_536  # shingles whose bits are counted at once


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z in lower case: a bit is
    set if it is set in over half of the shingles' XXH64 values (seed 42).

    A text with fewer words than a shingle is one shingle; one without words is 0.
    """
    parts = text.lower().split() if text else []
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(words)), strict=False) if len(parts) > words else iter([parts])
    digest, join = xxhash.xxh64_intdigest, b" ".join
    total, ones = max(1, len(parts) - words + 1), np.zeros(64, np.int64)
    for _ in range(0, total, _CHUNK):
        hashes = np.array([digest(join(s), 42) for s in islice(shingles, _CHUNK)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view("<i8")[0])


def _fingerprints(words: int) -> Callable:
    return lambda: lambda texts: [pa.array([fingerprint(t, words) for t in texts], pa.int64())]


def neighbours(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links `a`, `b` between distinct fingerprints (column `print`) that connect
    all pairs at most `max_bits` apart; `max_bits` is even.

    The fingerprints around one variant are all within reach of each other, so
    each is linked to the next in order rather than to all.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")
    masks = [sum(1 << i for i in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = prints.select("print", F.explode(F.transform(
        F.lit(signed).cast("array<bigint>"), lambda m: F.col("print").bitwiseXOR(m))).alias("variant"))
    before = F.expr("lag(print) over (partition by variant order by print)")
    return variants.select(before.alias("a"), F.col("print").alias("b")) \
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def group_near_copies(docs: DataFrame, words: int = 3, max_bits: int = 2,
                      columns: list[str] | None = None) -> DataFrame:
    """The given columns of `docs` (all by default), `fingerprint` (16 hex
    digits), `component_id` (the smallest `doc_id` reachable over links of at most
    `max_bits` differing bits) and `first`, true for exactly one row of each component.

    Equal fingerprints are merged before variants are made, so a group of
    copies costs as much as one document. Null and empty texts have fingerprint 0 and link
    like others. Repeated rows fall into one component, whose `first` row has
    the smallest `doc_id`; null ids come last, and a component without any id has a null
    `component_id`. Existing columns of the three names are replaced; an empty table gives an empty table.
    """
    names = [c for c in columns or docs.columns if c not in ("fingerprint", "component_id", "first")]
    source = docs.select(*dict.fromkeys([*names, "doc_id", "text"]))
    marked = map_texts(source, "print bigint", _fingerprints(words), list(dict.fromkeys([*names, "doc_id"])))
    marked = cut_lineage(marked.withColumn("place", F.monotonically_increasing_id()), "fingerprints")
    # Null ids sort after all others.
    best = F.min(F.struct(F.col("row")["doc_id"].isNull().alias("none"), F.col("row")["doc_id"].alias("id"), "place"))
    prints = cut_lineage(marked.groupBy("print").agg(best.alias("best")), "prints")
    roots = connected_components(neighbours(prints, max_bits))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "best", F.coalesce("root", "print").alias("root"))
    rooted = cut_lineage(rooted, "roots")
    groups = cut_lineage(rooted.groupBy("root").agg(F.min("best").alias("best")), "groups")
    groups = cut_lineage(rooted.select("print", "root").join(groups, "root").select("print", "best"), "groups")
    return marked.join(groups, "print").select(
        *[F.col("row")[c].alias(c) for c in names],
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("best")["id"].alias("component_id"),
        (F.col("best")["place"] == F.col("place")).alias("first"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the group of near copies it belongs to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return group_near_copies(docs, columns=["doc_id"]).select("doc_id", "fingerprint", "component_id")
