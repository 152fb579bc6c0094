"""The evidence table, the signals chosen from it, and the written deliverables, on whole input folders."""

import os

import pytest
from pyspark.sql import functions as F

from leadloom.plans import deliver
from leadloom.plans import queries as Q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df, columns=None):
    return sorted(map(str, df.select(*columns or df.columns).collect()))


def test_signals_equal_those_chosen_one_by_one(spark, folder):
    b = Q._b(spark, folder)
    for one in (b.hiring, b.tech, b.new_hire, b.post):
        assert rows(b.signals, one.columns) == rows(one)
    funding = b.funding.join(b.leads.select("domain"), "domain", "left_semi")
    assert rows(b.signals.where("funding_recency_months is not null"), funding.columns) == rows(funding.where("funding_recency_months is not null"))


def test_every_reported_signal_has_evidence(spark, folder):
    evidence = {(r.domain, r.signal) for r in Q.signal_evidence(spark, folder).collect()}
    assert Q.signal_evidence(spark, folder).groupBy("domain", "source_table", "seq").count().where("count > 1").count() == 0
    reported = {"hiring": "hiring_signal = 'Yes'", "tech_stack": "tech_stack_signal = 'Yes'", "funding": "funding_intent is not null",
                "new_hire": "new_sales_hire_signal = 'Yes'", "post": "linkedin_post_signal = 'Yes'"}
    for signal, condition in reported.items():
        assert {(r.domain, signal) for r in Q._b(spark, folder).signals.where(condition).collect()} <= evidence


def test_deliverables_come_back_from_their_files(spark, folder):
    got = deliver.export_files(spark, folder).orderBy("file", "position").collect()
    known = {(r.domain, r.contact_name or None, r.qualification_notes or None) for r in Q._b(spark, folder).scored.collect()}
    tables = {"consolidated": (Q.consolidated_export(spark, folder), "lead_score"), "final": (Q.final_export(spark, folder), "priority_score"),
              "full": (Q.full_export(spark, folder), "priority_score")}
    for name, (df, score) in tables.items():
        mine = [r for r in got if r.file == name]
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
        assert all(r.has_bom == (name != "full") for r in mine) and all(r.header[-2:] == ["email", "email_status"] for r in mine if name == "consolidated")
        texts = [c for c in ("domain", "contact_name", "email", "qualification_notes") if c in df.columns]
        assert sorted(str([r.score, *(r[c] for c in texts)]) for r in mine) == sorted(str([r[score], *(r[c] or None for c in texts)]) for r in df.collect())
        assert {(r.domain, r.contact_name, r.qualification_notes) for r in mine} <= known
        assert [r.score for r in mine] == sorted((r.score for r in mine), reverse=True)


def test_notes_of_the_master_by_row(spark, folder):
    audit = Q.company_notes_audit(spark, folder).collect()
    parts = {}
    for r in sorted(audit, key=lambda r: (r.domain, r.position)):
        parts.setdefault(r.domain, []).append(r)
    master = {r.domain: r for r in Q.company_master(spark, folder).collect()}
    assert parts and {d for d, r in master.items() if r.notes} == parts.keys()
    for domain, mine in parts.items():
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
        assert [(r.source != "registry", r.seq) for r in mine] == sorted((r.source != "registry", r.seq) for r in mine)
        assert "; ".join(r.note for r in mine) == master[domain].notes and mine[0].company_id == master[domain].company_id


def test_crawled_fields_have_five_rows_a_key(spark, folder):
    df = Q.crawl_vs_raw(spark, folder)
    assert df.groupBy("source", "company_key").count().where("count != 5").count() == 0
    wrong = df.where(F.when(F.lower("page_value") == F.lower("raw_value"), "match").when(F.expr("page_value is null and raw_value is null"), "neither")
                     .when(F.expr("raw_value is null"), "page_only").when(F.expr("page_value is null"), "raw_only").otherwise("differ") != F.col("outcome"))
    assert wrong.count() == 0
