"""Column functions on small rows built here, with odd rows, checked against
plain-Python statements of the same rules."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from leadloom.functions.dates import FUNDING_DATE_FORMATS, months_since, parse_loose_date
from leadloom.functions.domains import SuffixRules, registrable_domain
from leadloom.functions.geo import country_code
from leadloom.functions.sizes import headcount_bounds
from leadloom.functions.titles import (discovery_rank, excluded_vp_sales, is_contact, is_sales,
                                       qualify_rank, recovery_class)
from leadloom.functions.urls import company_slug, person_slug, resolve_redirect

RULES = [("com", "normal"), ("uk", "normal"), ("co.uk", "normal"), ("io", "normal"), ("ck", "normal"),
         ("*.ck", "wildcard"), ("www.ck", "exception"), ("jp", "normal"), ("kawasaki.jp", "normal"),
         ("*.kawasaki.jp", "wildcard"), ("city.kawasaki.jp", "exception")]


def brute_domain(text, rules):
    """Plain statement of the public-suffix rule over label runs."""
    if text is None:
        return None
    s = text.strip().lower()
    if "://" in s:
        head, rest = s.split("://", 1)
        if head and head[0].isalpha():
            s = rest
    s = s.rsplit("@", 1)[-1]
    for ch in "/?#:":
        s = s.split(ch, 1)[0]
    s = s.rstrip(".")
    if not s:
        return None
    labels = s.split(".")
    normal = {r for r, k in rules if k == "normal"}
    wild = {r[2:] for r, k in rules if k == "wildcard"}
    exc = {r for r, k in rules if k == "exception"}
    n = len(labels)
    for i in range(n):
        if ".".join(labels[i:]) in exc:
            start = i + 1
            break
    else:
        start = None
        for i in range(n):
            run = ".".join(labels[i:])
            if run in normal or (n - i >= 2 and ".".join(labels[i + 1:]) in wild):
                start = i
                break
        if start is None:
            return None
    if start < 1 or labels[start - 1] == "":
        return None
    return ".".join(labels[start - 1:])


HOSTS = ["https://www.Example.com/about", "pat@mail.example.co.uk", "localhost", "co.uk", "N/A", "",
         None, "  HTTP://Shop.Example.CO.UK:8080/x?y=1 ", "a.b.ck", "b.ck", "www.ck", "x.www.ck",
         "city.kawasaki.jp", "a.city.kawasaki.jp", "foo.bar.kawasaki.jp", "kawasaki.jp", "a..com",
         "example.com.", "user@@host.io", " example.io ", "ftp://files.example.io#frag",
         "weird.unknowntld", "uk"]


def test_registrable_domain_matches_brute_force(spark):
    rules = SuffixRules.from_rows(RULES)
    df = spark.createDataFrame([(h,) for h in HOSTS], "h string")
    got = {r.h: r.d for r in df.select("h", registrable_domain("h", rules).alias("d")).collect()}
    for h in HOSTS:
        assert got[h] == brute_domain(h, RULES), h


def test_domain_is_its_own_domain(spark):
    rules = SuffixRules.from_rows(RULES)
    df = spark.createDataFrame([(h,) for h in HOSTS], "h string")
    again = df.select(registrable_domain("h", rules).alias("d")).select("d", registrable_domain("d", rules).alias("d2"))
    assert all(r.d == r.d2 for r in again.where("d is not null").collect())


def test_twenty_thousand_suffix_rules(spark):
    """As many rules as anybody has give the same domains, in about the same time."""
    many = RULES + [(f"r{i}.com" if i % 2 else f"*.w{i}.io", "normal" if i % 2 else "wildcard") for i in range(20_000)]
    hosts = HOSTS + ["a.b.r7.com", "r7.com", "x.y.w8.io", "y.w8.io", "w8.io"]
    rules = {n: SuffixRules.from_rows(r) for n, r in (("few", RULES), ("many", many))}
    df = spark.createDataFrame([(h,) for h in hosts], "h string")
    got = {r.h: r.d for r in df.select("h", registrable_domain("h", rules["many"]).alias("d")).collect()}
    assert got == {h: brute_domain(h, many) for h in hosts}
    took = {}
    for name in ("few", "many", "few", "many"):
        urls = spark.range(300_000).select(F.concat(F.lit("https://a.b"), "id", F.lit(".co.uk/x")).alias("h"))
        start = time.perf_counter()
        urls.agg(F.count(registrable_domain("h", rules[name]))).collect()
        took[name] = time.perf_counter() - start
    assert took["many"] < 2 * took["few"] + 1


@pytest.mark.parametrize("link,site", [
    ("https://d.example/go?u=https%3A%2F%2Facme.io%2F50%25off", "https://acme.io/50%off"),
    ("https://d.example/go?u=https%3A%2F%2Facme.io%2Fa+b", "https://acme.io/a+b"),
    ("https://d.example/go?u=&url=https%3A%2F%2Fother.io", None),
    ("https://d.example/go?url=acme.io%252Fcaf%25C3%25A9", "https://acme.io/café"),
    ("https://d.example/go?x=1#u=acme.io", "https://d.example/go?x=1#u=acme.io")])
def test_redirect_targets_keep_odd_characters(spark, link, site):
    assert spark.createDataFrame([(link,)], "w string").select(resolve_redirect("w").alias("r")).first().r == site


@pytest.mark.parametrize("text,code", [
    ("U.S.A.", "US"), ("TX", "US"), ("Wales", "UK"), ("CA", "CA"), ("ON", "CA"), ("tx", None),
    ("GB", None), (" united states ", "US"), ("Germany", None), ("", None), ("aus", "AU")])
def test_country_code(spark, text, code):
    r = spark.createDataFrame([(text,)], "c string").select(country_code("c").alias("x")).first()
    assert r.x == code


@pytest.mark.parametrize("text,lo,hi", [
    ("10 - 49", 10, 49), ("1,000 - 9,999", 1000, 9999), ("10,000+", 10000, 999999), ("7", 7, 7),
    ("Freelancer", None, None), ("", None, None), ("+", None, None), ("11-50", 11, 50)])
def test_headcount_bounds(spark, text, lo, hi):
    a, b = headcount_bounds("c")
    r = spark.createDataFrame([(text,)], "c string").select(a.alias("a"), b.alias("b")).first()
    assert (r.a, r.b) == (lo, hi)


@pytest.mark.parametrize("url,slug", [
    ("https://x/company/Acme-Co-Inc/", "acme"), ("/company/acme-agency", "acmeagency"),
    ("/company/the-group", None), ("https://x/company/cisco", "cis"), ("https://x/in/someone", None)])
def test_company_slug(spark, url, slug):
    assert spark.createDataFrame([(url,)], "u string").select(company_slug("u").alias("s")).first().s == slug


def test_person_slug_and_redirect(spark):
    df = spark.createDataFrame([
        ("https://l.example/in/Ann-B/?x=1", "https://r.dir.example/redirect?u=https%3A%2F%2Fwww.acme.io%2F"),
        (None, "https://dir.example/go?provider_website=https%253A%252F%252Facme.co.uk"),
        ("https://l.example/company/x", "  acme.io  "),
        ("https://l.example/in/", "   ")], "p string, w string")
    rows = df.select(person_slug("p").alias("s"), resolve_redirect("w").alias("r")).collect()
    assert [r.s for r in rows] == ["ann-b", None, None, None]
    assert [r.r for r in rows] == ["https://www.acme.io/", "https://acme.co.uk", "acme.io", None]


# Edge titles and their expected classes under every rule set.
TITLES = [
    ("Head of Sales", 1, 1, "Sales Leader", True, False, True),
    ("VP of Sales", 1, 1, "Sales Leader", True, True, False),
    ("Vice President of Sales", 4, 3, "Founder/CEO", True, True, False),
    ("Sales VP", 4, 4, "Sales Leader", True, False, True),
    ("Founder & VP Sales", 1, 1, "Founder/CEO", True, True, False),
    ("Founder & Investor", 3, 3, "Founder/CEO", False, False, True),
    ("Assistant to the CEO", 3, 3, "Founder/CEO", False, False, False),
    ("Product Owner", 3, 3, "Other", False, False, False),
    ("President", 4, 3, "Founder/CEO", False, False, True),
    ("Head of Growth", 2, 2, "Sales Leader", False, False, False),
    ("RevOps Manager", 2, 2, "Other", False, False, False),
    ("Business Development Manager", 4, 2, "Sales/Growth", True, False, True),
    ("Microsoft Alliance Lead", 1, 1, "Other", False, False, False),
    ("E.V.P. of Sales", 4, 4, "Sales/Growth", True, True, False),
]


def test_title_rules(spark):
    df = spark.createDataFrame([(t[0],) for t in TITLES] + [(None,)], "t string")
    got = df.select("t", discovery_rank("t").alias("d"), qualify_rank("t").alias("q"),
                    recovery_class("t").alias("r"), is_sales("t").alias("s"),
                    excluded_vp_sales("t").alias("x"), is_contact("t").alias("c")).collect()
    by = {r.t: (r.d, r.q, r.r, r.s, r.x, r.c) for r in got}
    for t in TITLES:
        assert by[t[0]] == t[1:], t[0]
    assert by[None] == (4, 4, "Other", False, False, False)


@pytest.mark.parametrize("text,months", [
    ("Sep 1, 2025", 12), ("Aug 31, 2025", 13), ("Sep 2024", 24), ("2024", 32), ("soon", None),
    ("September 01, 2025", 12), ("2025-09-01", 12), ("26", None), ("2027-01-01", -4), (None, None)])
def test_funding_months(spark, text, months):
    d = parse_loose_date("c", FUNDING_DATE_FORMATS)
    m = months_since(F.year(d), F.month(d), dt.date(2026, 9, 11))
    assert spark.createDataFrame([(text,)], "c string").select(m.alias("m")).first().m == months


def test_registrable_domain_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    labels = st.sampled_from(["a", "b", "co", "uk", "com", "io", "ck", "www", "city", "kawasaki", "jp",
                              "", "Example", "x-y"])
    hosts = st.builds(
        lambda parts, scheme, tail, ws: ws + scheme + ".".join(parts) + tail + ws,
        st.lists(labels, min_size=1, max_size=5),
        st.sampled_from(["", "https://", "HTTP://", "mailto:", "u@"]),
        st.sampled_from(["", "/", "/path?q=1", ":8080", ".", "#top"]),
        st.sampled_from(["", " ", "\t"]))
    rules = SuffixRules.from_rows(RULES)
    seen = []

    @settings(max_examples=300, deadline=None)
    @given(hosts)
    def collect(h):
        seen.append(h)

    collect()
    df = spark.createDataFrame([(h,) for h in seen], "h string")
    for r in df.select("h", registrable_domain("h", rules).alias("d")).collect():
        assert r.d == brute_domain(r.h, RULES), r.h
