"""Contacts, emails, jobs and posts on small made-up tables, with the expected rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadloom.functions.domains import SuffixRules
from leadloom.operators import emails as em
from leadloom.operators import listings
from leadloom.operators import people as pe
from leadloom.operators import scoring as sc
from leadloom.operators import signals as sg

RULES = SuffixRules.from_rows([("com", "normal"), ("io", "normal"), ("co.uk", "normal"), ("uk", "normal")])
PERSON = "https://l.example/in/"

CONTACTS = ("company_id string, domain string, company_name string, full_name string, title string, person_linkedin_url string, "
            "person_slug string, seniority_rank int, source_rank int, seq long, position int, source string")


def contact(domain, name, slug, rank, seq, source=0):
    return ("c1", domain, domain.split(".")[0], name, "CEO", slug and PERSON + slug, slug, rank, source, seq, 1, "a")


@pytest.fixture
def enriched(spark):
    contacts = spark.createDataFrame([
        contact("acme.io", "Ann Bo Lee", "ann", 2, 1), contact("acme.io", "Bob Ray", None, 1, 2), contact("acme.io", "Cher", "cher", 1, 3),
        contact("beta.com", "Dan Fox", "dan", 3, 5), contact("beta.com", "Eve Fox", None, 3, 4), contact("beta.com", "Joe Doe", None, 3, 4, 1)],
        CONTACTS)
    directory = spark.createDataFrame([
        (9, "Ann", "Lee", " ann@mail.acme.io ", "VALID", PERSON + "ANN/", "acme.io"),
        (8, "Ann", "Lee", "   ", "valid", PERSON + "ann", "acme.io"),
        (7, " BOB", "ray ", "bob@acme.io", " ", None, "www.acme.io"),
        (6, "Cher", "", "c@acme.io", "valid", None, "acme.io"),
        (5, "Dan", "Fox", "dan@old.co.uk", "valid", PERSON + "dan?x", "beta.com"),
        (4, "Eve", "Fox", "eve@other.com", "valid", None, "other.com")],
        "seq long, first_name string, last_name string, email_address string, email_status string, person_linkedin_url string, org_domain string")
    return em.email_enrichment(em.email_lookup(contacts, directory, RULES), RULES)


def test_email_lookup_and_enrichment(enriched):
    got = {r.full_name: (r.match, r.candidate_seq, r.email, r.email_status, r.email_source) for r in enriched.collect()}
    found = enriched.where("email is not null").first().email_source
    assert got == {
        "Ann Bo Lee": ("profile", 9, "ann@mail.acme.io", "VALID", found),
        "Bob Ray": ("name", 7, "bob@acme.io", "VALID", found),
        "Cher": (None, None, None, "not_found", None),
        "Dan Fox": ("profile", 5, None, "other_domain:old.co.uk", None),
        "Eve Fox": (None, None, None, "not_found", None),
        "Joe Doe": (None, None, None, "not_found", None)}


def test_primary_contact(enriched):
    """An email counts before seniority, seniority before arrival, and feed A before feed B."""
    primary = em.with_primary(enriched).where("is_primary").collect()
    assert {r.domain: r.full_name for r in primary} == {"acme.io": "Bob Ray", "beta.com": "Eve Fox"}


def test_jobs_of_a_company(spark):
    day = dt.date(2026, 9, 1)
    jobs = spark.createDataFrame([
        (1, "acme.io", "Account Executive", day, "u1", False), (2, "acme.io", "SDR", day - dt.timedelta(5), "u2", True),
        (3, "acme.io", "SDR", day - dt.timedelta(5), "u3", True), (4, "beta.com", "AE", day, "u4", False), (5, "beta.com", "AE", day, "u5", False)],
        "seq long, domain string, title string, posted_date date, url string, is_core boolean")
    assert {r.domain: r.seq for r in sg.best_job(jobs).collect()} == {"acme.io": 2, "beta.com": 4}


def test_best_post_prefers_pain_then_the_latest(spark):
    text = "cold email is dead\n" + "x" * 300
    posts = spark.createDataFrame([
        (1, (PERSON + "ann/",), text, ("2026-08-01 10:00:00",), "p1", None), (2, (PERSON + "ann",), text, ("2026-08-01 09:00:00",), None, "p2"),
        (3, (PERSON + "ann",), "our outbound team", ("2026-09-01 09:00:00",), "p3", None), (4, (PERSON + "zoe",), text, None, "p4", None)],
        "seq long, query struct<targetUrl: string>, content string, postedAt struct<date: string>, linkedinUrl string, shareLinkedinUrl string")
    owners = spark.createDataFrame([("ann", "acme.io")], "slug string, domain string")
    classified = sg.post_classify(posts)
    assert "content" not in classified.columns
    best = sg.best_post(classified, owners).collect()
    assert [(r.domain, r.seq, r.tier, r.post_url, r.snippet) for r in best] == [
        ("acme.io", 2, "HIGH", "p2", text[:160].replace("\n", " "))]


def test_role_tenure(spark):
    person = "struct<url: string, publicIdentifier: string>"
    place = "array<struct<position: string, duration: string, startDate: struct<year: int, month: string, text: string>>>"
    rows = [(1, (PERSON + "Ann", None), None, [("Advisor", "3 yrs", None), ("Head of Sales", "1 yr 2 mos", None)]),
            (2, (None, "BOB"), None, [("Cook", None, (2026, "March", None))]), (3, (None, None), PERSON + "cy", [("Cook", "", (None, None, "2025"))]),
            (4, (PERSON + "dee", None), None, []), (5, (None, None), None, [("Cook", None, (2025, "12", None))])]
    df = spark.createDataFrame(rows, f"seq long, originalQuery {person}, linkedinUrl string, currentPosition {place}")
    got = {r.seq: (r.profile_slug, r.position, r.months) for r in sg.role_tenure(df).collect()}
    assert got == {1: ("ann", "Head of Sales", 14), 2: ("bob", "Cook", 6), 3: ("cy", "Cook", 20), 5: (None, "Cook", 9)}


def test_people_from_both_feeds(spark):
    one = "struct<company_linkedin_url: string, job_title: string>"
    person = (f"struct<full_name: string, first_name: string, last_name: string, headline: string, linkedin_url: string, "
              f"location: struct<city: string, country_code: string>, experiences: array<{one}>>")
    results = [("  ", " Ann ", "Lee", "Boss", " u1 ", ("Leeds", ""), [("/company/old", "Cook"), ("/company/acme", " CEO ")]),
               ("Bob", None, None, " Head ", None, None, [("/company/old", None)]), (None, " ", None, None, None, (None, None), [])]
    feed = spark.createDataFrame([(1, "WWW.acme.io", "/company/acme", results), (2, None, None, [])],
                                 f"seq long, domain string, company_linkedin_url string, results array<{person}>")
    got = [tuple(r[c] for c in ("position", "domain", "full_name", "title", "person_linkedin_url", "location"))
           for r in pe.people_flatten(feed, RULES).orderBy("position").collect()]
    assert got == [(1, "acme.io", "Ann Lee", "CEO", "u1", "Leeds"), (2, "acme.io", "Bob", "Head", None, None), (3, "acme.io", None, None, None, None)]
    items = [(1, "x.com", '{"name": " ", "first_name": "Cy", "lastName": "Fox", "jobTitle": "CEO", "website": "https://beta.com/a"}'),
             (2, "shop.x.com", '{"fullName": "Dee", "website": ""}'), (3, "x.com", "not json")]
    df = spark.createDataFrame(items, "seq long, search_domain string, item string")
    assert [tuple(r) for r in pe.people_normalize(df, RULES).orderBy("seq").collect()] == [
        (1, "beta.com", "Cy Fox", "CEO", None, None), (2, "x.com", "Dee", None, None, None), (3, None, None, None, None, None)]


def test_column_profile_and_value_counts(spark):
    df = spark.createDataFrame([(1, " a ", 5), (1, " a ", 5), (2, "A", None), (3, " ", 5)], "seq long, t string, n int")
    got = {r.column_name: tuple(r)[1:] for r in listings.column_profile(df).collect()}
    assert got == {"t": (3, 2, 2 / 3, 2), "n": (3, 2, 2 / 3, 1)}
    assert {tuple(r) for r in listings.column_profile(df.limit(0)).collect()} == {("t", 0, 0, 0.0, 0), ("n", 0, 0, 0.0, 0)}
    counts = {(r.column_name, r.value): (r.rows, r.share) for r in listings.value_counts(df, ["t", "n"]).collect()}
    assert counts == {("t", "a"): (2, 0.5), ("t", "A"): (1, 0.25), ("t", "(blank)"): (1, 0.25), ("n", "5"): (3, 0.75), ("n", "(blank)"): (1, 0.25)}


def test_quota_top_up(spark):
    rows = [(i, f"u{i}", "sales-consulting") for i in range(700)] + [(900, "u1", "digital-marketing"), (901, " ", "digital-marketing"), (902, "v", "other")]
    got = listings.quota_top_up(spark.createDataFrame(rows, "seq long, directory_url string, category string")).collect()
    assert {(r.category, r.collected, r.lacking, r.cap) for r in got} == {
        ("sales-consulting", 700, 100, 100), ("digital-marketing", 0, 1600, 400), ("lead-generation", 0, 1600, 400)}
    assert len(got) == 12


def test_tier_and_grade_bounds(spark):
    df = spark.createDataFrame([(s,) for s in (70, 76, 77, 79, 80, 82, 83, 89, 90, 91)], "priority_score int")
    got = {r.priority_score: (r.g, r.t) for r in df.select("priority_score", sc.grade(F.col("priority_score")).alias("g"), sc.tier(F.col("priority_score")).alias("t")).collect()}
    assert {s: g for s, (g, _) in got.items()} == {70: "C", 76: "C", 77: "B", 79: "B", 80: "B", 82: "B", 83: "A", 89: "A", 90: "A", 91: "A+"}
    assert len({got[s][1] for s in (70, 80, 90)}) == 3 and got[79][1] == got[70][1] and got[89][1] == got[80][1]
