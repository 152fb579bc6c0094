"""Removal of repeated passages: every byte of a long enough string that also
starts anywhere else in the corpus.

The suffixes of all texts are ordered only through their first `length` bytes, by
radix passes from the most significant digit. Suffixes whose digits so far differ
from all others drop out, and those equal after the last digit are the repeated strings.

The first digit of a suffix is the least hash of the `GRAM`-byte strings within its first
`length` bytes. Equal strings have it in common, and neighbouring suffixes mostly share one
place of it, so one row stands for a run of about a hundred of them. The next digits are what the
suffixes of a part of the run have in common: first for parts of `PART` suffixes, then for each alone.
Where all that two runs or parts cover is equal, each of their suffixes is repeated, and they are not divided further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.llm.text import packed, row_key
from leadloom.session import cut_lineage

GRAM = 200
PART = 16
_CHUNK = 1 << 19  # suffixes taken at once; their places fit in _PLACE
_PLACE = np.uint64((1 << 20) - 1)


@cache
def _powers(seed: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values for the 256 bytes, and the powers of an odd base and of its inverse modulo 2^64."""
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 1 << 64, 256, np.uint64)
    base = int(rng.integers(0, 1 << 62)) * 4 + 3
    grow = lambda b: np.cumprod(np.where(np.arange(n) > 0, np.uint64(b), np.uint64(1)), dtype=np.uint64)
    return values, grow(base), grow(pow(base, -1, 1 << 64))


class RollingHash:
    """64-bit hashes of any substrings of `data` (at most a chunk and its overlap)."""

    def __init__(self, data: np.ndarray, seed: int, room: int):
        values, up, self._down = _powers(seed, room)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[:len(data)])])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self._sums[end] - self._sums[start]) * self._down[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return mixed ^ (mixed >> np.uint64(29))


RUNS = "doc bigint, first bigint, last bigint, place bigint, digit bigint, covered bigint"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


def _joined(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of rows with their texts as one array of bytes, and where each text starts."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        group = np.cumsum(np.nan_to_num(sizes.astype(float))) // _CHUNK
        for first, n in _groups(group):
            part = batch.slice(first, n)
            texts = [t or b"" for t in part.column(column).to_pylist()]
            yield part, np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


def _groups(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
    return ((int(a), int(b - a)) for a, b in zip(edges, edges[1:], strict=False) if b > a)


def _rows(part: pa.RecordBatch, owner: np.ndarray, shift: np.ndarray, first: np.ndarray, last: np.ndarray,
          place: np.ndarray, digit: np.ndarray, covered: np.ndarray) -> pa.RecordBatch:
    """Rows of `RUNS`; `shift` turns places in the data into places in the text."""
    return pa.RecordBatch.from_arrays([
        part.column(0).take(pa.array(owner)), *(pa.array(x + shift) for x in (first, last, place)),
        pa.array(digit.view(np.int64)), pa.array((covered + (last - first).astype(np.uint64)).view(np.int64))],
        names=["doc", "first", "last", "place", "digit", "covered"])


def _runs(length: int, gram: int):
    """(doc, text) to rows of runs: suffixes `first` to `last` of a text share the place of their least gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room = _CHUNK + length
        for part, data, starts in _joined(batches):
            for at in range(0, max(0, len(data) - length + 1), _CHUNK):
                piece = data[at:at + room - 1]
                n = len(piece) - length + 1
                hashed = RollingHash(piece, 1, room)
                grams = hashed(slice(0, len(piece) - gram + 1), slice(gram, None))
                # Of equal grams the last counts, so the choice depends on the string alone.
                place = _PLACE - np.arange(len(grams), dtype=np.uint64)
                least = _sliding_min((grams & ~_PLACE) | place, length - gram + 1)
                owner = np.searchsorted(starts, np.arange(at, at + n), "right") - 1
                whole = np.arange(at, at + n) + length <= starts[owner + 1]
                label = np.where(whole, least, np.uint64(0))
                edge = np.flatnonzero(np.concatenate([[True], (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])]))
                last = np.concatenate([edge[1:], [n]]) - 1
                edge, last = edge[whole[edge]], last[whole[edge]]
                place = (_PLACE - (least[edge] & _PLACE)).astype(np.int64)
                yield _rows(part, owner[edge], at - starts[owner[edge]], edge, last, place, grams[place],
                            RollingHash(piece, 2, room)(edge, last + length))
    return run


def _parts(length: int, width: int):
    """(doc, text, runs) to rows of the runs' parts of up to `width` suffixes.

    Parts are cut at whole multiples of `width` before the run's place, so those of equal
    strings are cut alike. Their digit is what all suffixes of a whole part have in common.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room = _CHUNK + 2 * length
        for batch, data, starts in _joined(batches):
            runs = np.array([(k, r["first"], r["last"], r["place"]) for k, runs in enumerate(batch.column(2).to_pylist())
                             for r in runs], np.int64).reshape(-1, 4)
            low, high = (runs[:, 3] - runs[:, 2]) // width, (runs[:, 3] - runs[:, 1]) // width
            owner, first, last, place = np.repeat(runs, high - low + 1, axis=0).T
            number = np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high, strict=True)] or [low])
            near, far = place - number * width, place - number * width - width + 1
            first, last = np.maximum(first, far), np.minimum(last, near)
            where = starts[owner]
            for at in range(0, len(data), _CHUNK):
                mine = (first + where >= at) & (first + where < at + _CHUNK)
                if mine.any():
                    # A part's common string may start a little before its first suffix does.
                    piece, shift = data[at:at + room - 1], (where - at)[mine]
                    a, b = first[mine] + shift, last[mine] + shift
                    yield _rows(batch, owner[mine], -shift, a, b, place[mine] + shift,
                                RollingHash(piece, 3, room)(near[mine] + shift, far[mine] + shift + length),
                                RollingHash(piece, 4, room)(a, b + length))
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins spans (doc, from, to), ordered by doc and place, that touch each other."""
    for batch in batches:
        doc, start, end = (c.to_numpy() for c in batch.columns)
        if len(doc):
            new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[new]), pa.array(start[new]), pa.array(np.maximum.reduceat(end, new))], names=batch.schema.names)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text, cuts) to the text's remaining bytes and the maximal removed spans."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            kept, removed = [], []
            for text, cuts in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                text, spans = text or b"", []
                for cut in sorted((c["from"], c["to"]) for c in cuts or []):
                    if spans and cut[0] <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(cut[1], spans[-1][1]))
                    else:
                        spans.append(cut)
                edges = [0, *(x for s in spans for x in s), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"from": a, "to": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(kept, pa.binary()),
                pa.array(removed, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))],
                names=["row", "kept", "removed"])


def _side(table: DataFrame, lists: str | None = None, max_bytes: int = 32 << 20) -> DataFrame:
    """`table` for a join: sent to all executors if its rows, with the items of their `lists`, are small, else left to be shuffled."""
    size = F.lit(32) + (F.size(lists) * 32 if lists else 0)
    return F.broadcast(table) if (table.agg(F.sum(size)).first()[0] or 0) <= max_bytes else table


def _pass(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """One radix pass over rows of `RUNS`: the spans of those that are repeated as a whole, and those to divide, by document.

    Rows alone with their digit drop out. Where one digit has several kinds of rows, one row of each kind is
    divided, so that a part finds its equals also within rows that are settled.
    """
    runs = cut_lineage(runs, "runs")
    shared = cut_lineage(runs.groupBy("digit").count().where("count > 1").select("digit"), "digits")
    runs = cut_lineage(runs.join(_side(shared), "digit"), "shared-runs")
    kinds = cut_lineage(runs.groupBy("digit", "covered").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "first", "last", "place")).alias("one")), "kinds")
    whole = runs.join(_side(kinds.where("n > 1").select("digit", "covered")), ["digit", "covered"]) \
        .select("doc", F.col("first").alias("from"), (F.col("last") + length).alias("to"))
    # Written out, so that Spark can split the join for a digit with very many kinds.
    mixed = cut_lineage(kinds.groupBy("digit").count().where("count > 1").select("digit"), "mixed")
    divided = kinds.join(_side(mixed), "digit").groupBy("one.doc").agg(
        F.collect_set(F.struct("one.first", "one.last", "one.place")).alias("runs"))
    return whole, cut_lineage(divided, "divided")


def cut_repeats(docs: DataFrame, length: int = 400, columns: list[str] | None = None) -> DataFrame:
    """The given columns of `docs` (all by default), `kept` (the text's remaining UTF-8
    bytes) and `removed` (the maximal spans taken out, as byte positions `from` and `to`).

    A byte goes if a string of `length` bytes around it also starts at another place, in
    any document or the same one, overlaps included. Strings are judged on the input and never cross documents.

    Every pass counts digits with partial sums before the shuffle, so a passage in a
    third of all documents is no burden to one task. A null text is empty; repeated rows are
    repeats of each other; `length` is over `GRAM`. Existing columns `kept` and `removed` are
    replaced; an empty table gives an empty table.
    """
    names = [c for c in columns or docs.columns if c not in ("kept", "removed")]
    texts = docs.select(row_key().alias("doc"), F.col("text").cast("string").cast("binary").alias("text"))
    spans, divided = _pass(texts.where(F.octet_length("text") >= length).mapInArrow(_runs(length, GRAM), RUNS), length)
    for width in (PART, 1):
        # Repeated rows of a document hold the same strings; one of them is enough.
        opened = texts.join(_side(divided, "runs"), "doc").groupBy("doc").agg(F.first("text").alias("text"), F.first("runs").alias("runs"))
        whole, divided = _pass(opened.mapInArrow(_parts(length, width), RUNS), length)
        spans = spans.unionByName(whole)

    spans = spans.repartition("doc").sortWithinPartitions("doc", "from").mapInArrow(_merged, spans.schema)
    cuts = cut_lineage(spans.groupBy("doc").agg(F.collect_list(F.struct("from", "to")).alias("cuts")), "cuts")
    source = packed(docs.select(*dict.fromkeys([*names, "text", "doc_id"])), doc=row_key()) \
        .join(_side(cuts, "cuts"), "doc", "left").select(
            F.struct(*[F.col("row")[c].alias(c) for c in names]).alias("row"),
            F.col("row")["text"].cast("string").cast("binary").alias("text"), "cuts")
    schema = StructType([source.schema["row"], *StructType.fromDDL(
        "kept binary, removed array<struct<from: bigint, to: bigint>>").fields])
    return source.mapInArrow(_cut, schema).select(*[F.col("row")[c].alias(c) for c in names], "kept", "removed")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes in all, bytes and spans removed as repeated, and a digest of what remains."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return cut_repeats(docs, columns=["doc_id"]).select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
