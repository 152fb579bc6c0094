"""SentencePiece encoding and decoding, with the model's own pieces.

For a model of scores, all pieces that occur in a text are the edges of its lattice, and the best way to every position gives
the segmentation with the highest total score (Viterbi). A model of merges knows only the order in which pieces were
formed. Its segmentation is what joining neighbours in that order leaves, which no sum of scores gives.
Texts are cut into words only where no piece can cross, so the pieces of the words are those of the text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.text import map_texts

SCHEMA = "id int, piece string, score double, bytes string"


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """`id`, `piece`, `score` and `bytes` (in hexadecimal) of a SentencePiece model.

    Pieces hold a plain blank for the model's blank mark. Byte pieces have no `piece`, control pieces no bytes.
    The scores of a model of merges are whole numbers, higher for what is joined earlier.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    known, rows = set(normal), []
    for i in ids:
        piece, score = model.id_to_piece(i).replace("▁", " "), model.get_score(i)
        if i in known:
            rows.append((i, piece, score, piece.encode().hex()))
        else:
            rows.append((i, None, None, piece[3:5] if model.is_byte(i) else ""))
    return spark.createDataFrame(rows, SCHEMA)


def _by_id(rows: list, column: str) -> Column:
    """A column of the piece table as one constant array, indexed by id."""
    return F.split(F.lit(",".join("" if r[column] is None else str(r[column]) for r in rows)), ",")


def word_pattern(pieces: Iterable[str]) -> str:
    """A pattern of words between which no piece can cross: two characters that
    stand side by side in a piece are never parted."""
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:], strict=False)}
    # Usually a blank only starts a piece, or follows another blank. Then each run of blanks can start a word.
    leads = all(a == " " for a, b in pairs if b == " ")
    group: dict[str, set[str]] = {}
    for a, b in pairs:
        if leads and a == " ":
            continue
        one, other = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not other:
            one |= other
            group.update(dict.fromkeys(other, one))
    groups = sorted({"".join(sorted(g)) for g in group.values()}, key=len, reverse=True)
    runs = "|".join([*(f"[{re.escape(g)}]+" for g in groups), "."])
    return f"(?s: *(?:{runs}))" if leads else f"(?s:{runs})"


class Lattice:
    """Finds the model's segmentation of texts. Short words are remembered."""

    def __init__(self, pieces: dict[str, tuple[float, int]], first_byte: int) -> None:
        self.pieces, self.first_byte = pieces, first_byte
        self.words = re.compile(word_pattern(pieces))
        self.unknown = min((score for score, _ in pieces.values()), default=0.0) - 10
        # What only starts pieces has no id, and its score is never the best.
        self.starts = {piece[:k]: (-math.inf, -1) for piece in pieces for k in range(1, len(piece))} | pieces
        self.known: dict[str, bytes] = {}
        self.order = {piece: -score for piece, (score, _) in pieces.items()}
        merges = len(pieces) > 1 and all(score == int(score) for score, _ in pieces.values())
        self.find = self.merged if merges else self.best

    def merged(self, word: str) -> list[int]:
        """The ids of what is left when neighbours that form a piece are joined, the earliest formed first, and of equals the first in the word."""
        parts: list[str | None] = [*word]
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        order = self.order.get
        queue = [(rank, at, 2) for at in range(len(parts) - 1) if (rank := order(word[at:at + 2])) is not None]
        heapify(queue)
        while queue:
            _, at, size = heappop(queue)
            one, right = parts[at], after[at]
            # Either part may have been joined to another since.
            if one is None or right == len(parts) or len(one) + len(parts[right]) != size:
                continue
            one, parts[right] = one + parts[right], None
            parts[at], following = one, after[right]
            after[at] = following
            if following < len(parts):
                before[following] = at
                if (rank := order(one + parts[following])) is not None:
                    heappush(queue, (rank, at, len(one) + len(parts[following])))
            if (left := before[at]) >= 0 and (rank := order(parts[left] + one)) is not None:
                heappush(queue, (rank, left, len(parts[left]) + len(one)))
        return [i for part in parts if part is not None for i in self._ids(part)]

    def _ids(self, piece: str) -> list[int]:
        known = self.pieces.get(piece)
        return [known[1]] if known else [self.first_byte + b for b in piece.encode()]

    def best(self, word: str) -> list[int]:
        """The ids of the way with the highest total score."""
        n, get = len(word), self.starts.get
        scores, origins, chosen = [0.0] + [-math.inf] * n, [0] * (n + 1), [-1] * (n + 1)
        for start in range(n):
            here = scores[start]
            if word[start] not in self.pieces and here + self.unknown > scores[start + 1]:
                scores[start + 1], origins[start + 1], chosen[start + 1] = here + self.unknown, start, -1
            for end in range(start + 1, n + 1):
                piece = get(word[start:end])
                if piece is None:
                    break
                if (score := here + piece[0]) > scores[end]:
                    scores[end], origins[end], chosen[end] = score, start, piece[1]
        ids, end = [], n
        while end:
            start = origins[end]
            ids += [chosen[end]] if chosen[end] >= 0 else [self.first_byte + b for b in reversed(word[start:end].encode())]
            end = start
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        ids = array("i", self.find(word)).tobytes()
        if len(word) <= 64:
            if len(self.known) >= 500_000:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers."""
        known = self.known.get
        return b"".join([known(w) or self._word(w) for w in self.words.findall(text)])


def _encoder(pieces: DataFrame, lead: str) -> Callable:
    table = pieces.collect()
    normal = {r["piece"]: (r["score"], r["id"]) for r in table if r["piece"] is not None}
    # Byte pieces have consecutive ids.
    first_byte = min((r["id"] for r in table if r["piece"] is None and r["bytes"] == "00"), default=0)

    def start() -> Callable[[list], list[pa.Array]]:
        lattice = Lattice(normal, first_byte)

        def run(texts: list[bytes | None]) -> list[pa.Array]:
            found = [lattice.encode(lead + t.decode()) if t else b"" for t in texts]
            ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))]
        return run
    return start


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """`word`, `ids` for each distinct `word`, in the model's segmentation.

    A character that is no piece is written as byte pieces, in a model of scores at a score below every piece's.
    """
    return map_texts(words.select(F.col("word").alias("text")).distinct(), "ids array<int>", _encoder(pieces, "")) \
        .select(F.col("row.text").alias("word"), "ids")


def encode(docs: DataFrame, pieces: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The given columns of `docs` (all by default) and `ids`, the piece ids of the text.

    `pieces` is a table as `piece_table` gives; its size is the model's, so it is sent to all tasks.
    Each text is encoded where it is read, so nothing is shuffled, however often rows repeat.

    As usual, a blank is put before the text. The ids are those of the model's own encoder, and `decode` gives every text back
    exactly; so that it can, the model's blank mark in a text is written as bytes, not taken for a blank.
    A null or empty text has no ids; repeated rows are encoded alike and all stay; an existing column
    `ids` is replaced; an empty table gives an empty table.
    """
    names = [c for c in columns or docs.columns if c != "ids"]
    return map_texts(docs, "ids array<int>", _encoder(pieces, " "), names) \
        .select(*[F.col("row")[c].alias(c) for c in names], "ids")


def decode(ids: Column, pieces: DataFrame) -> Column:
    """The text of piece ids, without the blank that `encode` puts first."""
    table = _by_id(pieces.orderBy("id").collect(), "bytes")
    spelled = F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")
    return F.substring(F.unhex(spelled).cast("string"), F.lit(2), F.length(spelled))


def piece_report(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Per document: its piece ids, and the checksum of the text that they decode to."""
    pieces = piece_table(spark, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode(docs, pieces, columns=["doc_id"]).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"),
        F.sha2(decode(F.col("ids"), pieces).cast("binary"), 256).alias("decoded_sha256"))
