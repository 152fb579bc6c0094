"""Token ids in binary files that give any token without decoding its neighbours.

The ids are directly addressable codes. Each id is cut into bytes, lowest first.
Level 0 holds the first byte of every id, and a bitmap tells which ids go on; level 1
holds the next byte of those, and so on. The place of an id in the next level is
the number of set bits before it, which a directory of running counts gives in one step.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.session import checkpoint_dir, cut_lineage

MAGIC = b"DACTOK1\n"
_RUN = 512  # bits between two entries of a rank directory
_SLICE = 4 << 20  # bytes of text encoded, or of ids decoded, at once


def pack_ids(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A file's content: header, document table, then each level's bytes, bitmap and rank directory."""
    levels, rest = [], ids.astype("<u4")
    while True:
        more = rest > 255
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), _RUN), dtype="<u8"))]) \
            if len(more) else np.zeros(1)
        levels.append([(rest & 255).astype("u1"), np.packbits(more, bitorder="little"), ranks.astype("<u8")])
        rest = rest[more] >> 8
        if not len(rest):
            break
    head = np.array([len(doc_ids), len(levels), *(len(level[0]) for level in levels)], "<u8")
    table = [np.array([i is not None for i in doc_ids], "u1"), np.array([i or 0 for i in doc_ids], "<i8"),
             np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")]
    return MAGIC + b"".join(part.tobytes() for part in (head, *table, *(x for level in levels for x in level)))


class TokenFile:
    """Read access to one file's content; nothing is decoded before it is asked for."""

    def __init__(self, content: bytes):
        if content[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        self._at, self._content = len(MAGIC), content
        docs, levels = (int(x) for x in self._take("<u8", 2))
        sizes = [int(x) for x in self._take("<u8", levels)]
        known, ids = self._take("u1", docs), self._take("<i8", docs)
        self.doc_ids = [int(i) if k else None for k, i in zip(known, ids, strict=True)]
        self.starts = self._take("<u8", docs + 1).astype(np.int64)
        self.levels = [(self._take("u1", n), self._take("u1", -(-n // 8)), self._take("<u8", 1 + -(-n // _RUN)))
                       for n in sizes]

    def _take(self, kind: str, n: int) -> np.ndarray:
        part = np.frombuffer(self._content, kind, n, self._at)
        self._at += part.nbytes
        return part

    @staticmethod
    def _rank(level: tuple, at: int) -> int:
        """Set bits before position `at`."""
        _, bits, ranks = level
        run = at // _RUN
        inside = np.unpackbits(bits[run * _RUN // 8: -(-at // 8)], bitorder="little")[:at - run * _RUN]
        return int(ranks[run]) + int(inside.sum())

    def __getitem__(self, at: int) -> int:
        """The id at one position."""
        return int(self.read(at, at + 1)[0])

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids at positions `start` to `end`, without those around them."""
        ids, active = np.zeros(end - start, "<u4"), np.arange(end - start)
        for depth, level in enumerate(self.levels):
            if start == end:
                break
            ids[active] |= level[0][start:end].astype("<u4") << np.uint32(8 * depth)
            more = np.unpackbits(level[1][start // 8: -(-end // 8)], bitorder="little")[start % 8:][:end - start]
            active = active[more.astype(bool)]
            start = self._rank(level, start)
            end = start + len(active)
        return ids


#: The characters that byte-level models write for the bytes 0 to 255: printable ones stand for themselves.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + k) for k, b in enumerate(sorted({*range(256)}.difference(_PRINTABLE)))}
_BYTE_CHARS[0xFF] = " "  # never part of UTF-8, so it parts words and texts

_BLANK, _DIGIT, _LETTER, _MARK, _END = range(5)
_KINDS = {_BLANK: "[ \t\n\x0b\x0c\r\x85\xa0]", _DIGIT: "[0-9²³¹¼½¾]", _LETTER: "[A-Za-zªµºÀ-ÖØ-öø-ɏ]"}
#: The kind of each character up to U+024F; and of each byte, where those of longer characters count as marks.
_KIND = np.array([next((k for k, chars in _KINDS.items() if re.match(chars, chr(c))), _MARK) for c in range(0x250)], "u1")
_BYTE_KIND = np.concatenate([_KIND[:128], np.full(128, _MARK, "u1")])
_BYTE_KIND[0xFF] = _END


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where the words of UTF-8 texts start, each text ended by the byte 0xFF, which is a word of its own.

    Words are what byte-level models encode one by one: letters, digits or marks with the blank before them, the
    endings of "it's" or "we'll", and white space, of which the last character before a word stands alone.
    """
    kind = _BYTE_KIND[data]
    lead = np.flatnonzero((data >= 0xC0) & (data < 0xE0))
    kind[lead] = kind[lead + 1] = _KIND[(data[lead] & 31).astype("u2") << 6 | data[lead + 1] & 63]
    start = np.concatenate([[True], kind[1:] != kind[:-1], [True]])
    start[np.flatnonzero(kind == _END)] = True

    after = np.flatnonzero((kind[:-1] == _BLANK) & (kind[1:] != _BLANK) & (kind[1:] != _END)) + 1
    start[after - 1 - (data[after - 1] > 127)] = True
    start[after[data[after - 1] == ord(" ")]] = False

    quote = np.flatnonzero(start[:-1] & (data == ord("'")))
    one, two = data[quote + 1], data.take(quote + 2, mode="clip")
    size = np.isin(one, [*b"stmd"]) + 2 * (np.isin(one, [*b"rv"]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
    quote, size = quote[size > 0], size[size > 0]
    start[quote + 1] = False
    start[quote + 1 + size] = True
    return np.flatnonzero(start[:-1])


class WordCache(dict):
    """Ids, as bytes, of the words that byte-level models encode one by one; the model sees each frequent word once.

    Words are cut by the tokenizer's own rule for Latin letters and common punctuation. Texts with other characters, and
    those that hold the name of a special token, are encoded whole.
    """

    _OTHER = "[^\0-\u024f\u2010-\u2027\u2030-\u205e]"

    def __init__(self, tokenizer_file: str, limit: int = 400_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole, self._words, self._limit = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file), limit
        self._words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self._words.get_vocab()
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._sizes[[*vocabulary.values()]] = [*map(len, vocabulary)]
        special = [re.escape(t.content) for t in self._whole.get_added_tokens_decoder().values()]
        self._special, self._other = re.compile("|".join(special or ["(?!)"])), re.compile(self._OTHER)

    def _learn(self, words: list[bytes]) -> None:
        """Encode words, 1,000 at a time, and cut their ids apart by the tokens' lengths."""
        groups = [words[at:at + 1000] for at in range(0, len(words), 1000)]
        lines = [b"\xff".join(g).decode("latin-1").translate(_BYTE_CHARS) for g in groups]
        for group, found in zip(groups, self._words.encode_batch_fast(lines, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            ends = 4 * (1 + np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([*map(len, group)])))
            data, starts = ids.tobytes(), [0, *ends.tolist()]
            self.update(zip(group, [data[a:b] for a, b in zip(starts, starts[1:], strict=False)], strict=True))

    def _by_words(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; every different word of them is looked up once."""
        data = b"".join(t.encode() + b"\xff" for t in texts)
        starts = word_starts(np.frombuffer(data, "u1"))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) > self._limit:
            # The oldest half goes; what is frequent comes back at once.
            for word in [*islice(self, self._limit // 2)]:
                del self[word]
        self[b"\xff"] = b""
        self._learn([w for w in distinct if w not in self])
        ids = pa.array([*map(self.__getitem__, distinct)], pa.large_binary()).take(words.indices)
        _, places, content = ids.buffers()
        ends = np.frombuffer(places, np.int64)[np.flatnonzero(np.frombuffer(data, "u1")[starts] == 0xFF)].tolist()
        content = content.to_pybytes() if content else b""
        return (content[a:b] for a, b in zip([0, *ends], ends, strict=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        unusual = [bool(self._special.search(t) or not t.isascii() and self._other.search(t)) for t in texts]
        whole = iter(self._whole.encode_batch_fast([t for t, u in zip(texts, unusual, strict=True) if u], add_special_tokens=False))
        usual = [t for t, u in zip(texts, unusual, strict=True) if not u]
        cut = self._by_words(usual) if usual else iter(())
        return [np.array(next(whole).ids, "<u4").tobytes() if u else next(cut) for u in unusual]


@cache
def word_cache(tokenizer_file: str) -> WordCache:
    """One cache for all tasks that a worker process runs."""
    # Spark runs a task for each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCache(tokenizer_file)


def _opened(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def _slices(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring documents of about `_SLICE` in all, from where each one ends."""
    edges = [0, *(np.flatnonzero(np.diff(ends // _SLICE)) + 1).tolist(), len(ends)]
    return zip(edges, edges[1:], strict=False)


def _writer(folder: str, tokenizer_file: str, end_id: int, file_ids: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_cache(tokenizer_file), np.array([end_id], "<u4").tobytes()
        store, base = _opened(folder)
        docs, parts, size, number = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            # A name of its own for each attempt: only files of finished tasks reach the list.
            name = f"{base}/{uuid.uuid4().hex}.dac"
            with store.open_output_stream(name) as out:
                out.write(pack_ids(docs, [len(p) // 4 for p in parts], np.frombuffer(b"".join(parts), "<u4")))
            return pa.RecordBatch.from_pydict({
                "file": [name.rpartition("/")[2]], "task": [TaskContext.get().partitionId()], "number": [number],
                "n_docs": [len(docs)], "n_ids": [size]})

        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
            for first, last in _slices(np.cumsum(sizes, dtype=np.int64)):
                part = batch.slice(first, last - first).to_pydict()
                for doc, ids in zip(part["doc_id"], words.encode([t or "" for t in part["text"]]), strict=True):
                    docs.append(doc)
                    parts.append(ids + end)
                    size += len(parts[-1]) // 4
                    if size >= file_ids:
                        yield flush()
                        docs, parts, size, number = [], [], 0, number + 1
        if docs:
            yield flush()
    return write


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2,
                 file_ids: int = 16_000_000) -> DataFrame:
    """Encode all texts and write their ids in ascending order of `doc_id`.

    Every document ends with `end_id`. Tasks take ranges of ids and write files
    of about `file_ids` ids into `folder`, which all executors can reach. Returns the list of
    files: `file`, `n_docs`, `n_ids` and `start`, the number of ids in all files before it.

    A null text is encoded as empty, null ids (whole numbers otherwise) come first, repeated rows
    are written as often as they occur, other columns are ignored, and an empty table writes no file.
    """
    ranged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    _make_folder(folder)
    files = cut_lineage(ranged.mapInArrow(
        _writer(folder, tokenizer_file, end_id, file_ids),
        "file string, task bigint, number bigint, n_docs bigint, n_ids bigint"), "token-files")
    # One row for each task, so the first window stays small.
    tasks = files.groupBy("task").agg(F.sum("n_ids").alias("n")).select("task", (F.sum("n").over(
        Window.orderBy("task")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("task").orderBy("number")) - F.col("n_ids")
    return files.withColumn("within", within).join(tasks, "task").select("file", "n_docs", "n_ids", (F.col("before") + F.col("within")).alias("start"))


def _make_folder(folder: str) -> None:
    store, path = _opened(folder)
    store.create_dir(path, recursive=True)


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the listed files: `doc_id`, `start` (ids before it), `n_tokens`
    and `ids_crc32`, the checksum of its ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _opened(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{base}/{row['file']}") as stream:
                    tokens = TokenFile(stream.read())
                starts, sums = tokens.starts, []
                for first, last in _slices(4 * starts[1:]):
                    ids, places = tokens.read(starts[first], starts[last]), starts[first:last + 1] - starts[first]
                    sums += [zlib.crc32(ids[a:b]) for a, b in zip(places, places[1:], strict=False)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(tokens.doc_ids, pa.int64()), "start": starts[:-1] + row["start"],
                    "n_tokens": np.diff(starts),
                    "ids_crc32": pa.array(sums, pa.int64())})

    # A count of its own, as Spark would merge so few rows into one task.
    return files.repartition(max(1, min(files.count(), 20_000))).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids, then read place, length and checksum back from the files."""
    out = f"{checkpoint_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_tokens(write_tokens(docs, tokenizer, out), out)
