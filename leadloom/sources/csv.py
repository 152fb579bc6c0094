"""CSV in and out: headed files with quoting and byte-order marks, in parallel.

A value may hold line breaks, so a line of a file says nothing about where its record starts. What tells is whether the
quotes before it are even in number. Reading therefore takes two passes: the first counts the quotes of each
block of the files, whose running sum says how each block begins; the second cuts every block into records by itself. Records that cross
blocks come out in pieces, at most two for each block, and are put together afterwards.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage

BOM = "\ufeff"

_CUT = pa.schema([("source", pa.int32()), ("block", pa.int64()), ("at", pa.int64()), ("cells", pa.list_(pa.string())),
                  ("piece", pa.string()), ("opens", pa.bool_())])


def _present(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return bool(found)


def parse_records(text: str) -> list[list[str]]:
    """The records of whole CSV lines, without blank lines."""
    csv.field_size_limit(sys.maxsize)  # descriptions can be longer than the default allows
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def _cutter(blocks) -> Callable:
    """Lines (key of the block, text) to records, and to the pieces of those that cross blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, source, block, at, held, headless, quotes = None, 0, 0, 0, [], False, 0

        def rows(records: list[list[str]], piece: str | None = None, opens: bool | None = None) -> pa.RecordBatch:
            nonlocal at
            first, at = at, at + len(records)
            n = max(1, len(records)) if piece is not None else len(records)
            places = [first + k for k in range(n)] if piece is None or opens else [-1]
            return pa.RecordBatch.from_arrays([
                pa.array([source] * n, pa.int32()), pa.array([block] * n, pa.int64()), pa.array(places, pa.int64()),
                pa.array(records or [None] * n, pa.list_(pa.string())), pa.array([piece] * n, pa.string()), pa.array([opens] * n, pa.bool_())], schema=_CUT)

        for batch in batches:
            keys, lines = batch.column(0).to_numpy(), batch.column(1)
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for low, high in zip(edges, edges[1:], strict=False):
                if low == high:
                    continue
                if keys[low] != now:
                    if held:
                        yield rows([], "\n".join(held), not headless)
                    now, at, held = keys[low], 0, []
                    source, block, quotes = blocks.value[int(now)]
                    headless = quotes % 2 == 1
                part = lines.slice(low, high - low)
                counts = quotes + np.cumsum(pc.count_substring(part, '"').to_numpy(zero_copy_only=False))
                texts, ends, quotes = part.to_pylist(), np.flatnonzero(counts % 2 == 0), int(counts[-1])
                start = 0
                if headless and len(ends):
                    # What a block before this one began ends here.
                    start, headless = int(ends[0]) + 1, False
                    yield rows([], "\n".join([*held, *texts[:start]]), False)
                    held = []
                last = int(ends[-1]) + 1 if len(ends) else start
                if last > start:
                    yield rows(parse_records("\n".join([*held, *texts[start:last]]) + "\n"))
                    held = []
                held += texts[max(start, last):]
        if held:
            yield rows([], "\n".join(held), not headless)
    return run


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [next(iter(parse_records(text)), None) for text in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(cells, pa.list_(pa.string()))], names=["source", "block", "at", "cells"])


def csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """`source` (the number of the path), `position` (from 0, without gaps) and `cells` of every record, the header included.

    A path is a file or a folder of parts that make up one file in the order of their names. Quotes may stand only around
    a cell or, doubled, within a quoted one; lines end with `\\n` or `\\r\\n`. The blocks are those in which Spark reads text, so
    only a table with one row for each block comes to the driver.
    """
    lines = None
    for number, path in enumerate(paths):
        one = spark.read.option("lineSep", "\n").text(path).select(
            F.lit(number).alias("source"), F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"), "value")
        lines = one if lines is None else lines.unionByName(one)
    key = F.xxhash64("source", "file", "start").alias("key")
    counted = lines.groupBy("source", "file", "start").agg(
        F.sum(F.length("value") - F.length(F.translate("value", '"', ""))).alias("quotes"))
    blocks, before = {}, {}
    for number, r in enumerate(counted.orderBy("source", "file", "start").select("*", key).collect()):
        blocks[r.key] = (r.source, number, before.get(r.source, 0))
        before[r.source] = before.get(r.source, 0) + r.quotes
    cut = cut_lineage(lines.select(key, "value").mapInArrow(_cutter(spark.sparkContext.broadcast(blocks)), (
        "source int, block bigint, at bigint, cells array<string>, piece string, opens boolean")), "csv-records")
    # At most two pieces for each block.
    pieces = cut.where("piece is not null").withColumn("record", F.expr(
        "count_if(opens) over (partition by source order by block, at rows between unbounded preceding and current row)"))
    joined = pieces.groupBy("source", "record").agg(
        F.min(F.struct("block", "at")).alias("first"), F.array_sort(F.collect_list(F.struct("block", "at", "piece"))).alias("pieces")) \
        .select("source", "first.block", "first.at", F.array_join("pieces.piece", "\n").alias("text")) \
        .mapInArrow(_whole, "source int, block bigint, at bigint, cells array<string>")
    records = cut.where("piece is null").select("source", "block", "at", "cells").unionByName(joined)
    offsets = records.groupBy("source", "block").agg(F.count("*").alias("n")).select(
        "source", "block", F.expr("sum(n) over (partition by source order by block) - n").alias("offset"))
    return records.join(offsets, ["source", "block"]).select("source", (F.col("offset") + F.col("at")).alias("position"), "cells")


@dataclass
class CsvFiles:
    """Headed CSV files: `rows` are their records below the header, as `csv_records` gives them."""

    rows: DataFrame
    headers: list[list[str]]
    marked: list[bool]  # whether the file starts with a byte-order mark

    def column(self, name: str) -> Column:
        """The text under a header; null where it is empty or the file lacks the column."""
        places = [h.index(name) if name in h else None for h in self.headers]
        place = F.get(F.lit([-1 if p is None else p for p in places]), F.col("source"))
        return F.when(place >= 0, F.nullif(F.get("cells", place), F.lit(""))).alias(name)


def open_csv(spark: SparkSession, paths: list[str]) -> CsvFiles:
    """The files or folders of parts at `paths`, which exist."""
    records = cut_lineage(csv_records(spark, paths), "csv")
    first = {r.source: r.cells for r in records.where("position = 0").collect()}
    return CsvFiles(records.where("position > 0"), [first.get(n, []) for n in range(len(paths))], [_marked(spark, p) for p in paths])


def _marked(spark: SparkSession, path: str) -> bool:
    """Whether a file, or the first of a folder's parts, starts with a byte-order mark, which Spark's text reader skips."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((p.getPath().getName(), p.getPath()) for p in store.listStatus(root)
                   if p.getLen() and p.getPath().getName()[0] not in "._")
    if not parts:
        return False
    stream = store.open(parts[0][1])
    start = [stream.read() for _ in BOM.encode()]
    stream.close()
    return start == [*BOM.encode()]


def csv_scan(spark: SparkSession, paths: list[str] | str, columns: list[str]) -> DataFrame:
    """`seq` and the named columns of headed CSV files, as strings; absent columns are NULL.

    `seq` grows with the order of `paths` and of the rows in each file. Paths that do not exist are skipped.
    """
    paths = [p for p in ([paths] if isinstance(paths, str) else paths) if _present(spark, p)]
    if not paths:
        return spark.createDataFrame([], ", ".join(["seq bigint", *(f"`{c}` string" for c in columns)]))
    files = open_csv(spark, paths)
    # A source's rows get their own range of numbers.
    seq = F.shiftleft(F.col("source").cast("bigint"), 50) + F.col("position")
    return files.rows.select(seq.alias("seq"), *[files.column(c) for c in columns])


def _cell(column: str, alone: bool) -> Column:
    text = F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    # The only cell of a record is quoted when it is empty, as a blank line is no record.
    return F.when(text.rlike('[",\r\n]') | ((text == "") if alone else F.lit(False)), quoted).otherwise(text)


def csv_sink(df: DataFrame, path: str, columns: list[str], order: list[Column] | None = None, bom: bool = False) -> None:
    """Write one headed CSV file in parts: put together in the order of their names, they are the file.

    Rows stand in `order`, or as they come. The header is in the first part alone, after a byte-order mark if `bom` is set
    (for spreadsheets). NULLs and empty strings are written empty.
    """
    spark, alone = df.sparkSession, len(columns) == 1
    order = order or [F.monotonically_increasing_id()]
    top = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema], F.lit(0).alias("_below"))
    names = [f'"{c.replace(chr(34), chr(34) * 2)}"' if any(x in c for x in '",\r\n') else c for c in columns]
    line = F.when(F.col("_below") == 0, F.lit((BOM if bom else "") + ",".join(names))).otherwise(
        F.concat_ws(",", *[_cell(c, alone) for c in columns]))
    df.withColumn("_below", F.lit(1)).unionByName(top).orderBy("_below", *order).select(line.alias("value")) \
        .write.mode("errorifexists").text(path)
