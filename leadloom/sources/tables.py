"""Input tables as the jobs receive them.

Each input lives in `<folder>/<name>.parquet`. Feeds that may deliver the
same record twice carry a repeated `seq`; such copies are verbatim, so one
row per `seq` is kept (a partial aggregate before the shuffle keeps that cheap
even when a key repeats often).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Inputs whose rows sharing a `seq` are verbatim re-deliveries.
REDELIVERED = ("registry_raw", "directory_raw", "job_postings", "social_posts")

INPUTS = ("registry_raw", "directory_raw", "crawl_pages", "people_feed_a", "people_feed_b",
          "job_postings", "social_posts", "member_profiles", "email_directory",
          "waterfall_results", "research_notes", "public_suffixes", "directory_pages", "registry_exports",
          "profile_employers")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table exactly as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table with verbatim re-deliveries collapsed to one row per `seq`."""
    df = read_raw(spark, folder, name)
    if name in REDELIVERED:
        df = df.dropDuplicates(["seq"])
    return df


def input_state(spark: SparkSession, folder: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and change time of every file of the input tables in `folder`."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = {f"{name}.parquet" for name in INPUTS}
    found = []
    for entry in store.listStatus(root):
        if entry.getPath().getName() in tables:
            parts = store.listStatus(entry.getPath()) if entry.isDirectory() else [entry]
            found += [(p.getPath().toString(), p.getLen(), p.getModificationTime()) for p in parts]
    return tuple(sorted(found))
