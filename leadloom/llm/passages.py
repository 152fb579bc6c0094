"""Removal of repeated passages of words, with a count-min sketch as a first filter.

Every stretch of `length` words is a window. A first pass over the texts counts windows in sketches, one
for each task, which are merged into one. A sketch may count too much, never too little, so a second pass needs to
group only the windows that it takes for repeated, and groups those exactly.

A window is counted under its anchor, the least hash of the strings of `GRAM` words within it. Equal windows have
equal anchors, so an anchor's count is never below that of its windows. Neighbouring windows mostly share one
occurrence of an anchor, so one row stands for a run of about ten of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.llm.text import packed, row_key
from leadloom.session import cut_lineage

GRAM = 15
LINES = 2  # independent rows of counters; a window's estimate is the least of its counters
BLOCK = 1 << 16  # counters that are merged at once
_CHUNK = 1 << 18  # windows hashed at once; their places fit in _PLACE
_PLACE = np.uint64((1 << 20) - 1)
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_PIECE = 1 << 20  # bytes split into words at once


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of `text` in order, in lists of about `_PIECE` bytes."""
    at = 0
    while at < len(text):
        cut = _BLANK.search(text, at + _PIECE)
        end = cut.start() if cut else len(text)
        yield text[at:end].split()
        at = end + 1


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    base, n = 0x5851F42D4C957F2D, 2 * _CHUNK
    grow = lambda b: np.cumprod(np.where(np.arange(n) > 0, np.uint64(b), np.uint64(1)), dtype=np.uint64)
    return grow(base), grow(pow(base, -1, 1 << 64))


def stretch_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives 64-bit hashes of the stretches `start` to `end` of `values`."""
    up, down = _powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])])

    def of(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (sums[end] - sums[start]) * down[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return mixed ^ (mixed >> np.uint64(29))
    return of


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """For texts (doc, text): the hash function of a chunk of words, and its runs as arrays: document,
    place of its first word in the chunk and in the document, first and last window, anchor."""
    for batch in batches:
        docs, texts = batch.column(0).to_numpy(), batch.column(1)
        at = 0
        while at < len(docs):
            values, sizes, total, first = [], [], 0, at
            while at < len(docs) and total < _CHUNK:
                words = chain.from_iterable(word_lists(texts[at].as_py()))
                values.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64))
                sizes.append(len(values[-1]))
                total += sizes[-1]
                at += 1
            joined, starts = np.concatenate(values), np.concatenate([[0], np.cumsum(sizes)])
            for low in range(0, max(0, len(joined) - length + 1), _CHUNK):
                piece = joined[low:low + _CHUNK + length - 1]
                n = len(piece) - length + 1
                hashed, places = stretch_hashes(piece), np.arange(len(piece) - GRAM + 1)
                grams = hashed(places, places + GRAM)
                # Of equal grams the last counts, so the choice depends on the window alone.
                marked = (grams & ~_PLACE) | (_PLACE - places.astype(np.uint64))
                least = np.lib.stride_tricks.sliding_window_view(marked, length - GRAM + 1).min(1)
                owner = np.searchsorted(starts, np.arange(low, low + n), "right") - 1
                whole = np.arange(low, low + n) + length <= starts[owner + 1]
                label = np.where(whole, least, np.uint64(0))
                edge = np.flatnonzero(np.concatenate([[True], (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])]))
                last = np.concatenate([edge[1:], [n]]) - 1
                edge, last = edge[whole[edge]], last[whole[edge]]
                anchor = grams[(_PLACE - (least[edge] & _PLACE)).astype(np.int64)]
                yield hashed, docs[first:at][owner[edge]], edge + low - starts[owner[edge]], edge, last, anchor


def _counters(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each anchor in every line of a sketch of 2^`bits` counters a line."""
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)[:LINES]
    return [(anchors * f) >> np.uint64(64 - bits) for f in factors]


def _partial_sketch(length: int, bits: int) -> Callable:
    """Texts to the counters that their windows raise, by line and block. Two are as good as many."""
    def rows(anchors: np.ndarray) -> pa.RecordBatch:
        found, often = np.unique(anchors, return_counts=True)
        lines, blocks, cells = [], [], []
        for line, counters in enumerate(_counters(np.repeat(found, np.minimum(often, 2)), bits)):
            counters = np.sort(counters)
            block = counters // np.uint64(BLOCK)
            edges = np.flatnonzero(np.diff(block, prepend=np.uint64(1 << 63)))
            lines += [line] * len(edges)
            blocks.append(block[edges].astype(np.int64))
            cells += [c.astype("<u2").tobytes() for c in np.split(counters % np.uint64(BLOCK), edges[1:])] if len(edges) else []
        return pa.RecordBatch.from_arrays([pa.array(lines, pa.int32()), pa.array(np.concatenate(blocks)), pa.array(cells, pa.binary())],
                                          names=["line", "block", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for *_, anchors in _runs(batches, length):
            kept.append(anchors)
            size += len(anchors)
            if size > 4_000_000:
                yield rows(np.concatenate(kept))
                kept, size = [], 0
        if size:
            yield rows(np.concatenate(kept))
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sketches in order of line and block to one bit for each counter: whether it reaches two."""
    now, counts = None, np.zeros(BLOCK, np.int64)

    def full() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"line": pa.array([now[0]], pa.int32()), "block": pa.array([now[1]], pa.int64()),
                                           "often": [np.packbits(counts > 1, bitorder="little").tobytes()]})
    for batch in batches:
        for line, block, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (line, block) != now:
                if now:
                    yield full()
                now, counts = (line, block), np.zeros(BLOCK, np.int64)
            counts += np.bincount(np.frombuffer(cells, "<u2"), minlength=BLOCK)
    if now:
        yield full()


def sketch(texts: DataFrame, length: int, bits: int) -> np.ndarray:
    """For each line, a bit for each of its 2^`bits` counters: whether windows of `texts` (doc, text) raised it twice."""
    parts = texts.mapInArrow(_partial_sketch(length, bits), "line int, block bigint, cells binary")
    merged = parts.repartition("line", "block").sortWithinPartitions("line", "block") \
        .mapInArrow(_merged, "line int, block bigint, often binary")
    often = np.zeros((LINES, max(1, (1 << bits) // BLOCK), BLOCK // 8), np.uint8)
    for row in merged.toLocalIterator():
        often[row.line, row.block] = np.frombuffer(row.often, np.uint8)
    return often.reshape(LINES, -1)


def _candidates(length: int, bits: int, often) -> Callable:
    """Texts to the runs of windows that the sketch takes for repeated, with a hash of all that each covers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashed, doc, place, first, last, anchor in _runs(batches, length):
            keep = np.ones(len(anchor), bool)
            for line, counters in zip(often.value, _counters(anchor, bits), strict=True):
                keep &= (line[counters >> np.uint64(3)] >> (counters & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            doc, place, first, last, anchor = (x[keep] for x in (doc, place, first, last, anchor))
            sizes = last - first + 1
            ends = np.concatenate([[0], np.cumsum(sizes)])
            every = np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)
            covered = hashed(first, last + length) + sizes.astype(np.uint64)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc), pa.array(place), pa.array(anchor.view(np.int64)), pa.array(covered.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashed(every, every + length).view(np.int64)))],
                names=["doc", "first", "anchor", "covered", "windows"])
    return run


def repeated_spans(texts: DataFrame, length: int, bits: int) -> DataFrame:
    """`doc`, `from`, `to`: stretches of words of `texts` (doc, text) that are covered by repeated windows."""
    often = texts.sparkSession.sparkContext.broadcast(sketch(texts, length, bits))
    runs = cut_lineage(texts.mapInArrow(_candidates(length, bits, often), (
        "doc bigint, first bigint, anchor bigint, covered bigint, windows array<bigint>")), "runs")
    # Runs that cover the same words are repeated as a whole.
    kinds = cut_lineage(runs.groupBy("anchor", "covered").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "first", "windows")).alias("one")), "kinds")
    same = cut_lineage(kinds.where("n > 1").select("anchor", "covered"), "same-runs")
    whole = runs.join(same, ["anchor", "covered"]).select(
        "doc", F.col("first").alias("from"), (F.col("first") + F.size("windows") - 1 + length).alias("to"))
    # Where an anchor has runs of several kinds, their windows are compared one by one. Each kind needs to be there only once.
    mixed = cut_lineage(kinds.groupBy("anchor").count().where("count > 1").select("anchor"), "mixed-anchors")
    single = cut_lineage(kinds.join(mixed, "anchor").select(
        "anchor", "n", "one.doc", "one.first", F.posexplode("one.windows").alias("at", "window")), "windows")
    again = cut_lineage(single.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window"), "same-windows")
    parts = single.where("n = 1").join(again, ["anchor", "window"]).select(
        "doc", (F.col("first") + F.col("at")).alias("from"), (F.col("first") + F.col("at") + length).alias("to"))
    return whole.unionByName(parts)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text, cuts) to the text's remaining words, the maximal removed spans and the number of words."""
    span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            kept, removed, sizes = [], [], []
            for text, cuts in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                spans, words, at = [], [], 0
                for cut in sorted((c["from"], c["to"]) for c in cuts or []):
                    if spans and cut[0] <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(cut[1], spans[-1][1]))
                    else:
                        spans.append(cut)
                edges = [0, *(x for s in spans for x in s), 1 << 62]
                for piece in word_lists(text or b""):
                    stays = [piece[max(0, a - at):max(0, b - at)] for a, b in zip(edges[::2], edges[1::2], strict=True)
                             if a < at + len(piece) and b > at] if spans else [piece]
                    words += [b" ".join(s) for s in stays if s]
                    at += len(piece)
                kept.append(b" ".join(words))
                removed.append([{"from": a, "to": b} for a, b in spans])
                sizes.append(at)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, span),
                                              pa.array(sizes, pa.int64())], names=["row", "kept", "removed", "n_words"])


def cut_passages(docs: DataFrame, length: int = 35, columns: list[str] | None = None, bits: int = 26) -> DataFrame:
    """The given columns of `docs` (all by default), `kept` (the text's remaining words, joined by one blank), `removed`
    (the maximal stretches taken out, as word positions `from` and `to`) and `n_words` (before removal).

    A word goes if a window of `length` words around it also starts at another place, in any document or the same
    one. Words part at ASCII white space; windows are judged on the input and never cross documents.

    The sketch has 2^`bits` counters a line, whatever the data's size, and each task gets it as one bit a counter. With far more
    text than counters it lets more windows pass, which are then grouped for nothing; the result is the same.
    A null text has no words; repeated rows are repeats of each other; `length` is over `GRAM` and `bits` 16 at least. Existing columns of the
    three names are replaced; an empty table gives an empty table.
    """
    names = [c for c in columns or docs.columns if c not in ("kept", "removed", "n_words")]
    texts = docs.select(row_key().alias("doc"), F.col("text").cast("string").cast("binary").alias("text")) \
        .where(F.octet_length("text") >= 2 * length - 1)
    # A set, so that rows that are repeated very often add nothing.
    cuts = cut_lineage(repeated_spans(texts, length, bits).groupBy("doc").agg(
        F.collect_set(F.struct("from", "to")).alias("cuts")), "cuts")
    source = packed(docs.select(*dict.fromkeys([*names, "text", "doc_id"])), doc=row_key()).join(cuts, "doc", "left").select(
        F.struct(*[F.col("row")[c].alias(c) for c in names]).alias("row"),
        F.col("row")["text"].cast("string").cast("binary").alias("text"), "cuts")
    schema = StructType([source.schema["row"], *StructType.fromDDL(
        "kept string, removed array<struct<from: bigint, to: bigint>>, n_words bigint").fields])
    return source.mapInArrow(_cut, schema).select(*[F.col("row")[c].alias(c) for c in names], "kept", "removed", "n_words")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words in all and removed as repeated, and a digest of what remains."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return cut_passages(docs, columns=["doc_id"]).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
