"""Benchmark decontamination: find test items' passages in training documents.

The search is Wu and Manber's for many patterns, with words as its letters.
For all windows of one length, a table tells for each pair of words how far the
search may move on; a pair that no window holds lets it skip almost a whole
window. Where the table says zero, the bucket of windows that end in that pair is
compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.text import map_texts
from leadloom.session import cut_lineage

#: Digits, letters after lower-casing, and all bytes of characters outside ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def split_words(text: bytes | None) -> list[bytes]:
    return _WORD.findall(text.lower()) if text else []


class WindowSearch:
    """Shift table and suffix buckets for windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.skip), length - end)
            self.buckets[window[-self.block:]].append((window, items))

    def occurrences(self, words: list[bytes]) -> Iterable[tuple[int, set[str]]]:
        """Start and items of every occurrence, from left to right."""
        end, block = self.length, self.block
        while end <= len(words):
            pair = tuple(words[end - block:end])
            move = self.shift.get(pair, self.skip)
            if not move:
                start = end - self.length
                found = tuple(words[start:end])
                for window, items in self.buckets[pair]:
                    if window == found:
                        yield start, items
                move = 1
            end += move


def searches(items: Iterable[tuple[str, bytes]], window: int) -> list[WindowSearch]:
    """One search per window length: `window` words, or all words of a shorter item."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[at:at + length])].add(item)
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def _scanner(items: list[tuple[str, bytes]], window: int) -> Callable:
    def start() -> Callable:
        tables = searches(items, window)

        def scan(texts: list[bytes | None]) -> list[pa.Array]:
            counts, spans, found = [], [], []
            for text in texts:
                words, hits, ids = split_words(text), [], set()
                for table in tables:
                    for at, owners in table.occurrences(words):
                        hits.append((at, at + table.length))
                        ids |= owners
                merged: list[list[int]] = []
                for a, b in sorted(hits):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                counts.append(len(words))
                spans.append(merged)
                found.append(sorted(ids))
            return [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                    pa.array(found, pa.list_(pa.string()))]
        return scan
    return start


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, columns: list[str] | None = None,
               block_chars: int = 4_000_000) -> DataFrame:
    """The given columns of `docs` (all by default) and a struct `leak`:
    `n_words`, `n_hit` (words inside any occurrence of a test window), `spans`
    (their word positions, from and to) and `items` (ids of the items found, sorted as strings).

    `benchmark` has `item_id` and `text`. Its items go to the tasks in blocks of
    about `block_chars` characters; a larger benchmark takes one pass over the
    documents per block, so memory does not grow with it. Documents are never shuffled.

    A null text has no words and no hits; items without a word or with a null id are not
    searched for; items with one id count once; repeated documents are judged alike
    and all stay. An existing column `leak` is replaced. Empty tables are allowed.
    """
    names = [c for c in columns or docs.columns if c != "leak"]
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")) \
        .where(F.col("item").isNotNull() & F.col("text").isNotNull())
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    added = "n_words bigint, spans array<array<bigint>>, items array<string>"
    result = None
    for block in range(blocks):
        mine = [(r["item"], r["text"].encode()) for r in
                items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]
        source = docs if result is None else result
        wanted = names if blocks == 1 else list(dict.fromkeys([*names, "text"]))
        if result is not None:
            wanted = [*wanted, "leak"]
        marked = map_texts(source, added, _scanner(mine, window), wanted)
        spans, found = F.col("spans"), F.col("items")
        if result is not None:
            before = F.col("row")["leak"]
            spans, found = F.concat(before["spans"], spans), F.array_union(before["items"], found)
        marked = marked.select(*[F.col("row")[c].alias(c) for c in wanted if c != "leak"],
                               F.struct("n_words", spans.alias("spans"), found.alias("items")).alias("leak"))
        result = marked if block == blocks - 1 else cut_lineage(marked, "leaks")
    # Spans of one pass are apart; those of several passes may overlap.
    ordered = F.array_sort(F.col("leak")["spans"])
    union = F.aggregate(
        ordered, F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("end")),
        lambda a, s: F.struct((a["hit"] + F.greatest(F.lit(0), s[1] - F.greatest(s[0], a["end"]))).alias("hit"),
                              F.greatest(a["end"], s[1]).alias("end")))
    return result.select(*names, F.struct(
        F.col("leak")["n_words"].alias("n_words"), union["hit"].alias("n_hit"), ordered.alias("spans"),
        F.array_sort(F.col("leak")["items"]).alias("items")).alias("leak"))


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    leak = F.col("leak")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), columns=["doc_id"]).select(
        "doc_id", leak["n_words"].alias("n_words"), leak["n_hit"].alias("n_hit"),
        F.size(leak["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(leak["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (leak["n_hit"] > 0).alias("contaminated"))
