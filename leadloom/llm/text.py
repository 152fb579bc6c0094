"""Column expressions that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character as it was.

    Pure ASCII strings take the fast built-in; it would also change accented
    capitals, so other strings are translated letter by letter.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BLANK_RUN))


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A join key for a document that is never null and tells apart different
    texts under one id; exact repeats of a row share it."""
    return F.xxhash64(F.lit(1), F.coalesce(F.col(id_column).cast("string"), F.lit("\x00")),
                      F.coalesce(F.col(text_column), F.lit("\x00")))


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """All columns of `df` as one struct `row`, beside working columns, so that
    no column of the input can clash with a working column."""
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row"),
                     *[c.alias(name) for name, c in columns.items()])


def map_texts(docs: DataFrame, added: str, start: Callable[[], Callable[[list], list[pa.Array]]],
              columns: list[str] | None = None, slice_rows: int = 500) -> DataFrame:
    """The given columns of `docs` (all by default) as the struct `row`, beside
    columns that Python computes from the texts.

    `added` is their schema. `start` runs once per task and returns a function
    from a list of UTF-8 texts (bytes or None) to one Arrow array per added column.
    Texts pass in small slices, and those that `columns` leaves out do not travel back.
    """
    names = columns or docs.columns
    df = docs.select(F.struct(*[docs[c] for c in names if c != "text"] or [F.lit(0).alias("none")]).alias("rest"),
                     F.col("text").cast("string").alias("text"))
    keep_text = "text" in names
    schema = StructType([df.schema["rest"], *([df.schema["text"]] if keep_text else []),
                         *StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                arrays = [part.column(0), *([part.column(1)] if keep_text else []), *compute(texts)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    out = df.mapInArrow(run, schema)
    row = F.struct(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in names])
    return out.select(row.alias("row"), *StructType.fromDDL(added).names)
