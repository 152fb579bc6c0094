"""CSV files come back whole: quotes, line breaks and blanks in values, whatever blocks they are read in."""

import csv
import glob
import io
import random

import pytest
from pyspark.sql import functions as F

from leadloom.sources.csv import BOM, csv_records, csv_scan, csv_sink, open_csv

# Made-up cells with quotes, commas, line breaks, blanks and accents.
CELLS = ["", "plain", 'He said "hi"', "line1\nline2", "a,b", "  padded  ", '"', '""\n', "é ü\r\nß", "\n\n\n", "x" * 90, '",\n"', "日本"]


def whole(folder):
    """A folder of parts as one text."""
    return "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{folder}/part-*")))


@pytest.mark.parametrize("block", ["60", "500"])
def test_files_are_read_in_blocks(spark, tmp_path, block):
    """Blocks end anywhere: within quotes, between doubled ones, and before a line break."""
    rng = random.Random(block)
    files = []
    for n, end in enumerate(("\n", "\r\n", "\n")):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator=end, quoting=csv.QUOTE_ALL if n == 2 else csv.QUOTE_MINIMAL)
        writer.writerows([["k", "v", "w"], *([str(i), rng.choice(CELLS), rng.choice(CELLS)] for i in range(14))])
        (tmp_path / f"{n}.csv").write_bytes((out.getvalue() + (end if n == 1 else "")).encode())
        files.append([r for r in csv.reader(io.StringIO(out.getvalue(), newline="")) if r])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = csv_records(spark, [str(tmp_path / f"{n}.csv") for n in range(3)]).orderBy("source", "position").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.source, r.position, r.cells) for r in rows] == [(n, k, r) for n, file in enumerate(files) for k, r in enumerate(file)]


@pytest.mark.parametrize("bom", [True, False])
def test_round_trip_in_order(spark, tmp_path, bom):
    rows = [(i, CELLS[i % len(CELLS)], None if i % 7 == 0 else CELLS[i % 5]) for i in range(60)]
    df = spark.createDataFrame(rows, "k int, v string, `the, w` string").repartition(5)
    out = str(tmp_path / "t")
    csv_sink(df, out, ["v", "k", "the, w"], order=[F.desc("k")], bom=bom)
    text = whole(out)
    assert text.startswith(BOM) == bom and text.count(BOM) == bom and text.count("the, w") == 1
    back = csv_scan(spark, out, ["k", "v", "the, w", "absent"]).orderBy("seq").collect()
    assert [(int(r.k), r.v, r["the, w"], r.absent) for r in back] == [(k, v or None, w or None, None) for k, v, w in reversed(rows)]
    assert open_csv(spark, [out]).marked == [bom] and open_csv(spark, [out]).headers == [["v", "k", "the, w"]]


def test_one_column_and_missing_files(spark, tmp_path):
    out = str(tmp_path / "t")
    csv_sink(spark.createDataFrame([("a",), (None,), ("b",)], "v string"), out, ["v"])
    assert sorted(str(r.v) for r in csv_scan(spark, [str(tmp_path / "no"), out], ["v"]).collect()) == ["None", "a", "b"]
    csv_sink(spark.createDataFrame([], "v string"), str(tmp_path / "e"), ["v"], bom=True)
    assert csv_scan(spark, str(tmp_path / "e"), ["v"]).collect() == [] == csv_scan(spark, str(tmp_path / "no"), ["v"]).collect()
    (tmp_path / "quoted.csv").write_text(BOM + '"a ""b""",c\n1,2\n', encoding="utf-8")
    assert csv_scan(spark, str(tmp_path / "quoted.csv"), ['a "b"', "c"]).collect()[0][1:] == ("1", "2")
