"""Turn raw documents into clean, tokenised training data, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as a table and
read again as the next stage's documents. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.leaks import find_leaks
from leadloom.llm.lines import drop_repeated_lines
from leadloom.llm.pieces import encode, piece_table
from leadloom.llm.quality import judge_quality
from leadloom.llm.simhash import group_near_copies
from leadloom.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs).where("quality.kept").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that recur across them."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: words in threes, at most two differing bits."""
    return group_near_copies(docs, words=3, max_bits=2).where("first").select(*docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark."""
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("leak.n_hit = 0").select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`doc_id`, `lang`, `source` and the text's piece ids."""
    pieces = piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode(docs, pieces, columns=["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_first_copies),
    ("decontamination", keep_unleaked),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
