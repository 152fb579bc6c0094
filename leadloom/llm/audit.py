"""How quality filters interact: what each order of them keeps, repeats and loses.

Every document becomes a truth table: a 32-bit word whose bit S says whether it survives the set S of
filters (bit i of S is filter i). Adding up these words bit by bit gives the survivors of all 32
sets at once, from which every order of the filters follows without another look at the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.text import map_texts
from leadloom.session import cut_lineage

#: A: few words. B: few distinct words. C: many capitals. D: telling symbols. E: a copy of an earlier document.
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
_SYMBOL = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_INNER = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but the first


def failed(text: bytes) -> int:
    """The filters A to D that reject a text, as bits."""
    words = text.split()
    few = len(words) < 100
    dull = 100 * len(set(words)) < 80 * len(words)
    loud = 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 10 * len(text.translate(None, _INNER))
    return few | dull << 1 | loud << 2 | bool(_SYMBOL.search(text)) << 3


def _checks() -> Callable[[list], list[pa.Array]]:
    def run(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([failed(t or b"") for t in texts], pa.int32()),
                pa.array([hashlib.blake2b(t or b"", digest_size=16).digest() for t in texts], pa.binary())]
    return run


def survival_words(docs: DataFrame, part: str = "lang") -> DataFrame:
    """`doc_id`, `part` and `word`, the sets of filters that a document survives, as bits."""
    named = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    checked = cut_lineage(map_texts(named, "fails int, digest binary", _checks, ["doc_id", "part"]).select(
        "row.doc_id", "row.part", "fails", "digest"), "checked")
    # Joined by document, not by text alone, so the copies of one text are spread over all tasks.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    fails = F.col("fails") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)
    words = [sum(1 << kept for kept in range(SETS) if not kept & mask) for mask in range(SETS)]
    return checked.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.get(F.lit(words).cast("array<bigint>"), fails).alias("word"))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit `words` have each bit set, by carry-save addition.

    Three words of one weight make one of that weight (their sum without carries) and one of twice the weight (the carries)."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 1:
            n = -(-len(words) // 3)
            a, b, c = words[:n], words[n:2 * n], np.zeros(n, words.dtype)
            c[:len(words) - 2 * n] = words[2 * n:]
            carries.append(a & b | (a ^ b) & c)
            words = a ^ b ^ c
        counts += weight * (words[0] >> np.arange(32, dtype=words.dtype) & 1).astype(np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, good, toxic, word) to survivors of each set by the other three."""
    for batch in batches:
        frame = batch.to_pandas()
        for (part, good, toxic), rows in frame.groupby(["part", "good", "toxic"]):
            counts = positional_counts(rows["word"].to_numpy().astype(np.uint32))
            yield pa.RecordBatch.from_pydict({"part": [part], "good": [good], "toxic": [toxic], "kept": [counts]})


def _removed_before(order: Column) -> Column:
    """The set of the filters named in `order`."""
    return sum((F.when(order.contains(name), 1 << i).otherwise(0) for i, name in enumerate(FILTERS)), F.lit(0))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter does at each place of every order of all filters, for every value of the column `part`.

    One row for each `part`, `filter_order` and `step`: documents `kept` after it and `removed` by it, `redundant` ones
    that it would reject but that were gone already, `unique_fails` that no other filter rejects, `good_lost` and
    `toxic_lost` among the removed by their labels, and `shapley`, what the filter removes summed over all orders.

    A null text is empty and a null part is the empty string. A text's copies are those with larger ids than its first; rows that repeat
    an id and its text are no copies of each other, nor is one without an id. Labels repeated for a document count as one. An empty table gives no rows.
    """
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    known = survival_words(docs, part).join(marked, "doc_id", "left").select(
        "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"), "word")
    counts = known.mapInArrow(_counted, "part string, good int, toxic int, kept array<bigint>") \
        .select("part", "good", "toxic", F.posexplode("kept").alias("at", "n")).groupBy("part", "at").agg(
            F.sum("n").alias("all"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    # 32 entries for each part.
    parts = counts.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("at", "all", "good", "toxic"))).alias("left"))
    steps = parts.select("part", "left", F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])).alias("filter_order")) \
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    bit = _removed_before(own)
    steps = steps.select(
        "part", "filter_order", "step", own.alias("filter"), F.get("left", F.lit(0)).alias("none"), F.get("left", bit).alias("alone"),
        F.get("left", F.lit(SETS - 1) - bit).alias("others"), F.get("left", F.lit(SETS - 1)).alias("every"),
        F.get("left", _removed_before(F.substring("filter_order", F.lit(1), F.col("step") - 1))).alias("before"),
        F.get("left", _removed_before(F.substring("filter_order", F.lit(1), F.col("step")))).alias("after"))
    removed = F.expr("before.all - after.all")
    return steps.select(
        "part", "filter_order", "step", F.col("after.all").alias("kept"), removed.alias("removed"),
        (F.expr("none.all - alone.all") - removed).alias("redundant"), F.expr("others.all - every.all").alias("unique_fails"),
        F.expr("before.good - after.good").alias("good_lost"), F.expr("before.toxic - after.toxic").alias("toxic_lost"),
        F.expr("sum(before.all - after.all) over (partition by part, filter)").alias("shapley"))


def filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the filters do to the documents of each language, in every order."""
    return audit_filters(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
