"""Every document operator on odd rows, on an empty table, and beside columns with clashing names."""

import os

import pytest
from pyspark.sql import functions as F

from leadloom.llm import leaks, lines, pieces, quality, repeats, shards, simhash, tokens


@pytest.fixture(scope="module")
def table(spark):
    return pieces.piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def operators(spark, table):
    items = spark.createDataFrame([(1, "the Of and"), (2, None), (None, "x")], "item_id long, text string")
    return {
        "lines": lines.drop_repeated_lines,
        "quality": quality.judge_quality,
        "near copies": simhash.group_near_copies,
        "leaks": lambda d: leaks.find_leaks(d, items),
        "pieces": lambda d: pieces.encode(d, table),
        "repeats": repeats.cut_repeats,
        "shards": shards.assign_shards,
    }


#: Names that the operators use for columns of their own.
CLASHING = ["row", "rest", "doc", "print", "words", "lines", "place", "group", "part", "block", "word", "key", "pos", "id", "gone",
            "count", "spans", "items", "bytes", "from", "hit", "n", "h1", "digit", "run"]


@pytest.mark.parametrize("name", ["lines", "quality", "near copies", "leaks", "pieces", "repeats", "shards"])
def test_odd_rows_stay_and_empty_tables_pass(spark, docs, odd_rows, operators, name):
    df = docs(odd_rows).withColumns({c: F.lit("mine") for c in CLASHING})
    out = operators[name](df)
    assert {*df.columns} <= {*out.columns}
    rows = out.select("doc_id", *CLASHING).collect()
    assert sorted(r.doc_id or 0 for r in rows) == sorted(i or 0 for i, _ in odd_rows)
    assert all(r[c] == "mine" for r in rows for c in CLASHING)
    assert operators[name](docs([])).collect() == []


def test_token_files_of_odd_rows(spark, docs, odd_rows, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = tokens.write_tokens(docs(odd_rows), tokenizer, str(tmp_path / "a"), file_ids=500)
    rows = tokens.read_tokens(files, str(tmp_path / "a")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in odd_rows), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    assert files.count() > 3
    empty = tokens.write_tokens(docs([]), tokenizer, str(tmp_path / "b"))
    assert tokens.read_tokens(empty, str(tmp_path / "b")).collect() == []
