"""Laws of the whole pipeline on the sf0.01 and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from leadloom import config
from leadloom.operators import emails as em
from leadloom.operators import scoring as sc
from leadloom.plans import queries as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_drop_audit_adds_up(spark, folder):
    for r in Q.drop_audit(spark, folder).collect():
        assert r.rows_in == r.no_domain + r.country + r.headcount + r.duplicate + r.rows_out


def test_master_keys_and_ids(spark, folder):
    m = Q.company_master(spark, folder).collect()
    assert len({r.domain for r in m}) == len(m)
    ids = sorted(int(r.company_id[1:]) for r in m)
    assert ids == list(range(1, len(m) + 1))
    by_id = sorted(m, key=lambda r: r.company_id)
    keys = [(-r.priority_score,) for r in by_id]
    assert keys == sorted(keys)


def test_one_primary_per_company(spark, folder):
    for job in (Q.lead_sheet, Q.waterfall_round_one, Q.waterfall_round_two):
        rows = job(spark, folder).groupBy("domain").agg(
            F.count_if(F.col("is_primary_contact") == "Yes").alias("n")).collect()
        assert all(r.n == 1 for r in rows), job.__name__


def test_round_two_is_idempotent(spark, folder):
    b = Q._b(spark, folder)
    once = b.final_sheet
    twice, actions = em.waterfall_round_two(once, b.winners)
    cols = ["domain", "contact_name", "email", "email_status", "is_primary_contact", "dm_source"]
    assert sorted(map(tuple, once.select(*cols).collect()), key=str) == \
        sorted(map(tuple, twice.select(*cols).collect()), key=str)
    assert actions.where("action = 'inserted'").count() == 0


def test_consolidated_ranks_and_scale(spark, folder):
    rows = Q.consolidated_export(spark, folder).collect()
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    if rows:
        assert min(r.lead_score for r in rows) == 70
        assert all(70 <= r.lead_score <= 100 for r in rows)
    assert len({r.domain for r in rows}) == len(rows)


def test_quota_caps_sum_to_targets(spark, folder):
    caps = Q.quota_allocate(spark, folder).groupBy("category").agg(F.sum("cap").alias("s")).collect()
    ncat = len(caps)
    for r in caps:
        assert r.s == config.CATEGORY_TARGETS.get(r.category, config.QUOTA_TOTAL // ncat)


def test_qualified_contacts_law(spark, folder):
    disc = Q.people_discovery(spark, folder)
    q = Q.qualified_contacts(spark, folder)
    assert q.join(disc.where("excluded_vp_sales"), ["domain", "full_name"]).count() == 0
    sales = disc.where("is_sales").select("domain").distinct()
    assert q.select("domain").distinct().join(sales, "domain", "left_anti").count() == 0


def test_score_maxima_give_100(spark):
    row = [("Yes", "t" * 60, "HIGH", "x", "HIGH", "r", "HIGH", "Seed", "HIGH", "a@b.co", "Sales Leader", True)]
    df = spark.createDataFrame(row, "hiring_signal string, hiring_job_title string, tech_stack_tier string, "
                               "tech_stack_tools string, new_sales_hire_tier string, new_sales_hire_role string, "
                               "funding_intent string, last_funding_type string, linkedin_post_topic string, "
                               "email string, contact_seniority string, company_has_sales_leader boolean")
    r = sc.lead_score(df).first()
    assert r.lead_score == 100
    assert r.qualification_notes.startswith("Hiring:" + "t" * 40 + " | Uses outbound tool:x")


def test_rescale_example(spark):
    df = spark.createDataFrame([(0,), (1,), (3,), (4,)], "s int")
    got = sorted(r.p for r in sc.with_rescaled(df, "s", "p").collect())
    assert got == [70, 78, 92, 100]
    same = spark.createDataFrame([(5,), (5,)], "s int")
    assert {r.p for r in sc.with_rescaled(same, "s", "p").collect()} == {70}


def test_funnel_never_widens(spark, sf001):
    steps = {}
    for r in Q.lead_funnel(spark, sf001).orderBy("source", "step").collect():
        steps.setdefault(r.source, []).append(r.companies)
    assert all(len(s) == 8 and s == sorted(s, reverse=True) for s in steps.values()) and len(steps) == 2
