"""The incremental jobs: registry companies, flat people items, social posts
and the sticky new sales-hire signal.

Each `ingest_*` processes what has arrived in an input folder and can be
stopped and run again; each `read_*` returns the landed table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.domains import SuffixRules
from ..functions.text import blank_null, utrim
from ..functions.urls import person_slug
from ..operators import people as pe
from ..operators import signals as sg
from .ingest import read_keyed_table, run_batched, run_keyed_ingest, stream_table, versions


COMPANIES = "company_key string, seq bigint, company_name string, website string, scraped_at timestamp"


def ingest_companies(spark: SparkSession, folder: str, run: str, files_per_batch: int | None = None,
                     name: str = "registry_raw") -> None:
    """Land registry records keyed by registry URL, else company name."""
    def shape(batch: DataFrame) -> DataFrame:
        key = F.coalesce(blank_null("registry_url"), blank_null("company_name"))
        return batch.select(key.alias("company_key"), "seq", "company_name", "website", "scraped_at")

    run_keyed_ingest(stream_table(spark, folder, name, files_per_batch), shape, "company_key",
                     os.path.join(run, "table"), os.path.join(run, "checkpoint"))


def read_companies(spark: SparkSession, run: str) -> DataFrame:
    return read_keyed_table(spark, os.path.join(run, "table"), "company_key", COMPANIES)


PEOPLE = "person_key string, seq bigint, domain string, full_name string, title string"


def ingest_people(spark: SparkSession, folder: str, run: str, rules: SuffixRules,
                  files_per_batch: int | None = None, name: str = "people_feed_b") -> None:
    """Land flat people items keyed by profile slug, else email, else item text."""
    def shape(batch: DataFrame) -> DataFrame:
        j = pe.people_normalize(batch, rules, keep=("item",))
        key = F.coalesce(person_slug("person_linkedin_url"), F.lower(blank_null("email")), F.col("item"))
        return j.select(key.alias("person_key"), "seq", "domain", "full_name", "title")

    run_keyed_ingest(stream_table(spark, folder, name, files_per_batch), shape, "person_key",
                     os.path.join(run, "table"), os.path.join(run, "checkpoint"))


def read_people(spark: SparkSession, run: str) -> DataFrame:
    return read_keyed_table(spark, os.path.join(run, "table"), "person_key", PEOPLE)


POSTS = "post_url string, seq bigint, target_url string, post_date string, content string"


def ingest_posts(spark: SparkSession, folder: str, run: str, files_per_batch: int | None = None,
                 name: str = "social_posts") -> None:
    """Land social posts, one row per post URL (post link, else share link)."""
    def shape(batch: DataFrame) -> DataFrame:
        url = F.coalesce(blank_null("linkedinUrl"), blank_null("shareLinkedinUrl"))
        return batch.select(url.alias("post_url"), "seq", F.col("query.targetUrl").alias("target_url"),
                            F.substring("postedAt.date", 1, 10).alias("post_date"), "content")

    run_keyed_ingest(stream_table(spark, folder, name, files_per_batch), shape, "post_url",
                     os.path.join(run, "table"), os.path.join(run, "checkpoint"))


def read_posts(spark: SparkSession, run: str) -> DataFrame:
    return read_keyed_table(spark, os.path.join(run, "table"), "post_url", POSTS)


def latest_hits(hits: DataFrame) -> DataFrame:
    """Per company (`domain`), the best hit of its latest `day`: the shortest time in the role, then the lowest `seq`.

    Taking the latest of latest hits gives the same again, so states and new hits can be combined in any order and any number of times."""
    fields = ["day", "seq", "months", "role", "start"]
    order = F.struct((-F.unix_date("day")).alias("d"), "months", "seq")
    return hits.groupBy("domain").agg(F.min_by(F.struct(*fields), order).alias("h")).select("domain", "h.*")


def accumulate_new_hires(spark: SparkSession, folder: str, run: str, owners: DataFrame,
                         files_per_batch: int | None = None, as_of=config.AS_OF,
                         name: str = "member_profiles") -> None:
    """Keep each company's latest new sales-leader hit, as a state that every micro-batch carries on.

    A batch reads the last state before it and writes `state-<batch>`. Days are data, not arrival order, so late or
    replayed files cannot move a company back to `No`. Older states are not read any more and may be deleted.
    """
    table = os.path.join(run, "table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The UTC day, whatever the session's time zone.
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
        t = sg.role_tenure(batch.withColumn("day", day), as_of, keep=("day",))
        hits = (t.where(F.col("months") <= config.NEW_HIRE_MAX_MONTHS).join(owners, t["profile_slug"] == owners["slug"])
                .select("domain", "day", "seq", "months", F.col("position").alias("role"), F.col("start_text").alias("start")))
        states = versions(spark, table, "state", batch_id)
        if states:
            hits = hits.unionByName(spark.read.parquet(states[max(states)]))
        latest_hits(hits).write.mode("overwrite").parquet(f"{table}/state-{batch_id}")

    run_batched(stream_table(spark, folder, name, files_per_batch), handle, os.path.join(run, "checkpoint"))


def read_new_hire_state(spark: SparkSession, run: str, leads: DataFrame) -> DataFrame:
    """Final sticky state: every lead company, `Yes` with its latest hit day's details."""
    states = versions(spark, os.path.join(run, "table"), "state")
    if states:
        state = spark.read.parquet(states[max(states)])
        j = leads.join(state.select("domain", F.struct("day", "seq", "months", "role", "start").alias("h")), "domain", "left")
    else:
        j = leads.withColumn("h", F.lit(None).cast(
            "struct<day:date,seq:bigint,months:int,role:string,start:string>"))
    has = F.col("h").isNotNull()
    return j.select(
        "domain", F.when(has, F.lit("Yes")).otherwise(F.lit("No")).alias("new_sales_hire_signal"),
        F.when(has, F.when(F.col("h.months") <= config.NEW_HIRE_HIGH_MONTHS, F.lit("HIGH"))
               .otherwise(F.lit("MED"))).alias("new_sales_hire_tier"),
        F.col("h.months").cast("int").alias("months"), F.col("h.role").alias("role"),
        F.col("h.start").alias("start"), F.col("h.day").alias("hit_day"))
