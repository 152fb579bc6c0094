"""Incremental landing of arriving records with Structured Streaming.

Each job reads an input folder as a file stream with a fixed schema and
`trigger(availableNow=True)`, so a run processes whatever has arrived and
stops; the streaming checkpoint remembers which files were done, so a
restarted run resumes where the last one stopped.

A landed table is kept in buckets by key, so that a micro-batch reads only the keys of the buckets that it touches, and
adds only rows whose key is new:

- `new-<batch>` holds the rows that a batch added. A record may arrive after one with a higher `seq` of its key; it then
  `replaces` that one.
- `base-<batch>`, written every so many batches, holds all rows up to that batch, so that reads never open many small files.
  Folders of batches up to the newest base are not read any more and may be deleted.

Replaying a batch after a crash starts from the folders before it and writes the same ones again. Keys are never
forgotten (no watermark), as the first-record rule requires.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table `name` of `folder` as a stream with the schema of what is there.

    A table is either a folder `<name>.parquet` of part files, to which new parts
    are added, or one or more files `<name>*.parquet` beside each other.
    """
    path = os.path.join(folder, f"{name}.parquet")
    r = spark.readStream
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if _is_folder(spark, path):
        return r.schema(spark.read.parquet(path).schema).parquet(path)
    pattern = f"{name}*.parquet"
    schema = spark.read.parquet(os.path.join(folder, pattern)).schema
    return r.schema(schema).option("pathGlobFilter", pattern).parquet(folder)


def first_per_key(batch: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """One row per key: the row with the lowest `order` (partially aggregated)."""
    cols = [c for c in batch.columns if c != key]
    return (batch.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(key, "_r.*"))


def versions(spark: SparkSession, table: str, kind: str, before: int | None = None) -> dict[int, str]:
    """The complete folders `<kind>-<batch>` of a table by batch, in order; those of batch `before` and later are left out."""
    store, root = _at(spark, table)
    if not store.exists(root):
        return {}
    found = {}
    for entry in store.listStatus(root):
        path = entry.getPath()
        name, _, batch = path.getName().rpartition("-")
        if name == kind and (before is None or int(batch) < before) and _exists(spark, f"{path.toString()}/_SUCCESS"):
            found[int(batch)] = path.toString()
    return dict(sorted(found.items()))


def live_rows(spark: SparkSession, table: str, key: str, before: int | None = None, base_before: int | None = None) -> DataFrame | None:
    """The first record of every key that arrived `before` a batch (by default, at all); None for a table without rows."""
    bases = versions(spark, table, "base", before if base_before is None else base_before)
    base = max(bases, default=-1)
    folders = [*([bases[base]] if bases else []), *(p for n, p in versions(spark, table, "new", before).items() if n > base)]
    rows = None
    for folder in folders:
        one = spark.read.parquet(folder)
        rows = one if rows is None else rows.unionByName(one)
    if rows is None:
        return None
    replaced = rows.where("replaces is not null").select("bucket", key, F.col("replaces").alias("seq"))
    return rows.join(replaced, ["bucket", key, "seq"], "left_anti")


def add_first_records(batch: DataFrame, batch_id: int, key: str, table: str, buckets: int = 64, base_every: int = 16) -> None:
    """Add the batch's rows (`key`, `seq` and others) whose key is new, or whose record came before the one known."""
    spark = batch.sparkSession
    first = first_per_key(batch, key).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).persist()
    touched = [r.bucket for r in first.select("bucket").distinct().collect()]
    known = live_rows(spark, table, key, batch_id)
    if known is None:
        added = first.withColumn("replaces", F.lit(None).cast("bigint"))
    else:
        seen = known.where(F.col("bucket").isin(touched)).select(key, F.col("seq").alias("replaces"))
        added = first.join(seen, key, "left").where("replaces is null or seq < replaces")

    def write(rows: DataFrame, kind: str) -> None:
        # Spark evens out the buckets: small ones share a task, large ones are split.
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/{kind}-{batch_id}")

    if touched:
        write(added, "new")
        if (batch_id + 1) % base_every == 0:
            # A base of this batch itself, from a run that crashed, is written anew.
            write(live_rows(spark, table, key, batch_id + 1, batch_id).withColumn("replaces", F.lit(None).cast("bigint")), "base")
    first.unpersist()


def run_keyed_ingest(stream: DataFrame, shape: Callable[[DataFrame], DataFrame], key: str,
                     table: str, checkpoint: str) -> None:
    """Process everything available: shape each batch and add the rows that come first for their key."""
    run_batched(stream, lambda batch, batch_id: add_first_records(shape(batch), batch_id, key, table), checkpoint)


def read_keyed_table(spark: SparkSession, table: str, key: str, schema: str) -> DataFrame:
    """The landed table: per key, the row with the lowest seq over all batches."""
    rows = live_rows(spark, table, key)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*StructType.fromDDL(schema).names)


def _at(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _at(spark, path)
    return fs.exists(p)


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _at(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_batched(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available with a custom per-batch writer."""
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
