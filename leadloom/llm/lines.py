"""Removal of lines that recur across documents: licence notes, cookie
banners, navigation and other boilerplate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.text import BLANKS, ascii_lower, packed, row_key
from leadloom.session import cut_lineage


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """`docs` with every line removed whose key occurs in `min_docs` or more documents.

    A line's key is the line without white space at both ends and with A-Z in
    lower case; keys under `min_chars` characters never count. The largest
    `doc_id` that holds a key keeps its lines. Returns the columns of `docs`
    with the new `text`, `n_lines` (before) and `n_dropped`; columns of these
    two names in the input are replaced.

    Only hashes, positions and ids of lines are shuffled to find the recurring
    keys, counted per document first, so that a line found in a third of all
    documents is spread over many tasks. Documents that lose lines are cut
    into the runs between them.

    A null or empty text is one empty line and comes back as an empty text.
    Rows equal in `doc_id` and `text` are one document and share its verdict; a
    null `doc_id` counts as a document but never keeps a recurring line unless no
    holder has an id. An empty table gives an empty table.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    lines = (
        docs.select(F.col("doc_id").alias("id"), row_key().alias("doc"), F.posexplode(keys).alias("pos", "key"))
        .where(F.char_length("key") >= min_chars)
        .withColumn("key", ascii_lower(F.col("key")))
        .select("id", "doc", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    lines = cut_lineage(lines, "lines")
    recurring = (
        lines.groupBy("h1", "h2", "doc").agg(F.max("id").alias("id"))
        .groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs)
    )
    # Written out, so that Spark can split the join's hot keys.
    recurring = cut_lineage(recurring, "recurring")
    dropped = (
        lines.join(recurring, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("doc").agg(F.sort_array(F.collect_set("pos")).alias("gone"))
    )
    kept_columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    cut = (
        packed(docs, doc=row_key()).join(dropped, "doc", "left")
        .withColumn("lines", F.split(F.coalesce(F.col("row")["text"], F.lit("")), "\n"))
    )
    # Between two dropped positions lies one run of kept lines.
    runs = F.transform(
        F.sequence(F.lit(0), F.size("gone")),
        lambda i: F.slice(
            "lines",
            F.when(i == 0, 1).otherwise(F.get("gone", i - 1) + 2),
            F.coalesce(F.get("gone", i), F.size("lines"))
            - F.when(i == 0, 0).otherwise(F.get("gone", i - 1) + 1)))
    cut = cut.withColumn("rest", F.when(F.col("gone").isNull(), F.coalesce(F.col("row")["text"], F.lit("")))
                         .otherwise(F.array_join(F.flatten(runs), "\n")))
    return cut.select(
        *[F.col("row")[c].alias(c) for c in kept_columns], F.col("rest").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped as boilerplate, and a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
