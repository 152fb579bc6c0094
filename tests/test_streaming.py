"""Incremental landing survives stops: files arrive over several runs and the
landed table equals the batch answer (first record per key)."""

import glob
import os
import re
import shutil
import tempfile


from pyspark.sql import functions as F

from leadloom.functions.text import blank_null
from leadloom.sources.tables import INPUTS
from leadloom.streaming import jobs


def test_company_ingest_restart_equals_batch(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "registry_raw.parquet"))
    src = tempfile.mkdtemp(prefix="leadloom-stream-src-")
    run = tempfile.mkdtemp(prefix="leadloom-stream-run-")
    parts = raw.randomSplit([0.4, 0.3, 0.3], seed=7)
    # First run sees two files, the second run (a restart) sees all three.
    def land(i):
        # Write one Parquet file with Spark, then drop it into the watched folder.
        tmp = tempfile.mkdtemp(prefix="leadloom-stream-part-")
        parts[i].coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "p"))
        part = glob.glob(os.path.join(tmp, "p", "part-*.parquet"))[0]
        shutil.copy(part, os.path.join(src, f"registry_raw_{i}.parquet"))

    for i in range(2):
        land(i)
    jobs.ingest_companies(spark, src, run, files_per_batch=1, name="registry_raw")
    land(2)
    jobs.ingest_companies(spark, src, run, files_per_batch=1, name="registry_raw")
    jobs.ingest_companies(spark, src, run, files_per_batch=1, name="registry_raw")
    got = {r.company_key: r.seq for r in jobs.read_companies(spark, run).collect()}
    key = F.coalesce(blank_null("registry_url"), blank_null("company_name"))
    want = {r.k: r.s for r in raw.select(key.alias("k"), "seq").where("k is not null")
            .groupBy("k").agg(F.min("seq").alias("s")).collect()}
    assert got == want


def test_post_ingest_replay_adds_nothing(spark, sf001):
    run = tempfile.mkdtemp(prefix="leadloom-stream-run-")
    jobs.ingest_posts(spark, sf001, run)
    first = sorted(map(tuple, jobs.read_posts(spark, run).collect()), key=str)
    jobs.ingest_posts(spark, sf001, run)
    again = sorted(map(tuple, jobs.read_posts(spark, run).collect()), key=str)
    assert first == again
    raw = spark.read.parquet(os.path.join(sf001, "social_posts.parquet"))
    url = F.coalesce(blank_null("linkedinUrl"), blank_null("shareLinkedinUrl"))
    want = {r.u: r.s for r in raw.select(url.alias("u"), "seq").where("u is not null")
            .groupBy("u").agg(F.min("seq").alias("s")).collect()}
    assert {r[0]: r[1] for r in first} == want


def test_people_ingest_replay_equals_batch(spark, sf001):
    from leadloom.functions.domains import SuffixRules
    from leadloom.functions.urls import person_slug
    from leadloom.operators.people import people_normalize
    rules = SuffixRules.from_table(spark.read.parquet(os.path.join(sf001, "public_suffixes.parquet")))
    run = tempfile.mkdtemp(prefix="leadloom-stream-run-")
    jobs.ingest_people(spark, sf001, run, rules)
    jobs.ingest_people(spark, sf001, run, rules)
    got = {r.person_key: r.seq for r in jobs.read_people(spark, run).collect()}
    feed = spark.read.parquet(os.path.join(sf001, "people_feed_b.parquet"))
    norm = people_normalize(feed, rules).join(feed.select("seq", "item"), "seq")
    key = F.coalesce(person_slug("person_linkedin_url"), F.lower(blank_null("email")), F.col("item"))
    want = {r.k: r.s for r in norm.select(key.alias("k"), "seq").groupBy("k").agg(F.min("seq").alias("s")).collect()}
    assert got == want


def test_new_hire_state_ignores_arrival_order(spark):
    # Made-up profile look-ups over three days for two companies; files land newest day first.
    schema = ("seq long, originalQuery struct<url:string,publicIdentifier:string>, linkedinUrl string, "
              "currentPosition array<struct<position:string,duration:string,"
              "startDate:struct<year:int,month:string,text:string>>>, fetched_at timestamp")
    import datetime as dt

    def row(seq, slug, title, dur, day):
        return (seq, (f"https://l.example/in/{slug}", None), None, [(title, dur, None)],
                dt.datetime(2026, 9, day, 12))

    days = {1: [row(1, "ann", "VP Sales", "3 mos", 1), row(2, "bob", "Head of Sales", "2 yrs", 1)],
            2: [row(3, "bob", "Head of Sales", "8 mos", 2)],
            3: [row(4, "ann", "Chief Revenue Officer", "1 yr", 3), row(5, "ann", "VP Sales", "2 mos", 3)]}
    src = tempfile.mkdtemp(prefix="leadloom-stream-src-")
    for day in (3, 1, 2):
        tmp = tempfile.mkdtemp(prefix="leadloom-stream-part-")
        spark.createDataFrame(days[day], schema).coalesce(1).write.parquet(os.path.join(tmp, "p"))
        part = glob.glob(os.path.join(tmp, "p", "part-*.parquet"))[0]
        shutil.copy(part, os.path.join(src, f"member_profiles_{day}.parquet"))
    owners = spark.createDataFrame([("ann", "a.com"), ("bob", "b.com")], "slug string, domain string")
    leads = spark.createDataFrame([("a.com",), ("b.com",), ("c.com",)], "domain string")
    run = tempfile.mkdtemp(prefix="leadloom-stream-run-")
    jobs.accumulate_new_hires(spark, src, run, owners, files_per_batch=1)
    got = {r.domain: (r.new_sales_hire_signal, r.new_sales_hire_tier, r.months, r.role)
           for r in jobs.read_new_hire_state(spark, run, leads).collect()}
    assert got == {"a.com": ("Yes", "HIGH", 2, "VP Sales"),
                   "b.com": ("Yes", "MED", 8, "Head of Sales"),
                   "c.com": ("No", None, None, None)}


def test_streams_read_folders_of_part_files(spark, sf001, tmp_path):
    """Every stream job gives the same rows for single files and for folders of parts, also over two runs."""
    from leadloom.plans import queries as Q

    folder = str(tmp_path / "in")
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)
        if name[:-8] in INPUTS:
            spark.read.parquet(path).repartition(3).write.parquet(os.path.join(folder, name))
    rows = lambda df: sorted(map(str, df.collect()))
    for job in (Q.incremental_company_ingest, Q.people_incremental_ingest, Q.post_stream_ingest, Q.new_hire_accumulate):
        run = str(tmp_path / job.__name__)
        want = rows(job(spark, sf001))
        assert want and rows(job(spark, folder, run)) == want
        assert rows(job(spark, folder, run)) == want


def test_empty_stream_keeps_types(spark, sf001, tmp_path):
    df = spark.read.parquet(os.path.join(sf001, "registry_raw.parquet"))
    df.limit(0).write.parquet(str(tmp_path / "in" / "registry_raw.parquet"))
    jobs.ingest_companies(spark, str(tmp_path / "in"), str(tmp_path / "run"))
    out = jobs.read_companies(spark, str(tmp_path / "run"))
    assert out.count() == 0
    assert dict(out.dtypes) == {"company_key": "string", "seq": "bigint", "company_name": "string",
                                "website": "string", "scraped_at": "timestamp"}


def test_changed_input_gives_a_new_answer(spark, sf001, sf01, tmp_path):
    from leadloom.plans import queries as Q

    for name in ("registry_raw", "directory_raw", "public_suffixes"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    before = Q.company_master(spark, str(tmp_path)).count()
    shutil.copyfile(os.path.join(sf01, "registry_raw.parquet"), tmp_path / "registry_raw.parquet")
    assert Q.company_master(spark, str(tmp_path)).count() > before


def records(spark, *rows):
    return spark.createDataFrame(list(rows), "k string, seq long, v string")


def test_a_batch_opens_only_its_buckets(spark, tmp_path):
    from leadloom.streaming.ingest import add_first_records, live_rows, read_keyed_table

    table = str(tmp_path / "t")
    add_first_records(records(spark, *((f"k{i}", 100 + i, "a") for i in range(40))), 0, "k", table, buckets=8)
    add_first_records(records(spark, ("k1", 50, "earlier"), ("k1", 60, "x"), ("k2", 900, "later")), 1, "k", table, buckets=8)
    add_first_records(records(spark, ("k1", 40, "first"), ("new", 901, "n")), 2, "k", table, buckets=8)
    got = {r.k: (r.seq, r.v) for r in read_keyed_table(spark, table, "k", "k string, seq long, v string").collect()}
    assert got == {f"k{i}": (100 + i, "a") for i in range(40)} | {"k1": (40, "first"), "new": (901, "n")}

    known = live_rows(spark, table, "k").where("bucket in (3, 5)").select("k", "seq")
    scans = re.findall(r"PartitionFilters: \[(.*?)\]", known._jdf.queryExecution().executedPlan().toString())
    assert len(scans) >= 3 and all("bucket" in s for s in scans)


def test_bases_and_replays_change_nothing(spark, tmp_path):
    from leadloom.streaming.ingest import add_first_records, read_keyed_table, versions

    table, want = str(tmp_path / "t"), {}
    batches = [records(spark, *((f"k{(7 * b + i) % 23}", 1000 - 10 * b + i, str(b)) for i in range(9))) for b in range(5)]
    for b, batch in enumerate(batches):
        for r in batch.collect():
            want[r.k] = min(want.get(r.k, (r.seq, r.v)), (r.seq, r.v))
        for _ in range(1 + b % 2):  # every other batch runs twice, as after a crash
            add_first_records(batch, b, "k", table, buckets=4, base_every=2)
    got = {r.k: (r.seq, r.v) for r in read_keyed_table(spark, table, "k", "k string, seq long, v string").collect()}
    assert got == want and [*versions(spark, table, "base")] == [1, 3] and [*versions(spark, table, "base", 3)] == [1]
