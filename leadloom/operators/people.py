"""People: flatten and conform both people feeds, attach them to master
companies, rank titles and qualify companies.

Per-company facts (is anyone in sales? how many contacts?) are computed with
`groupBy` aggregations, which combine partially before the shuffle, and then
joined back; a company holding a large share of all people therefore never
lands whole in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import titles as T
from ..functions.domains import SuffixRules, registrable_domain
from ..functions.text import blank_null, first_non_blank
from ..functions.urls import person_slug

FEED_A, FEED_B = "feed_a", "feed_b"


def _joined_name(first, last):
    return F.nullif(F.concat_ws(" ", blank_null(first), blank_null(last)), F.lit(""))


def people_flatten(feed_a: DataFrame, rules: SuffixRules) -> DataFrame:
    """One row per person of the nested feed, with the best title at the
    searched company (its own titled experience, else the first experience,
    else the headline)."""
    e = feed_a.select("seq", "domain", "company_linkedin_url",
                      F.posexplode("results").alias("_pos", "p"))
    exps = F.col("p.experiences")
    at_company = F.filter(exps, lambda x: (x["company_linkedin_url"] == F.col("company_linkedin_url"))
                          & blank_null(x["job_title"]).isNotNull())
    title = F.coalesce(blank_null(F.get(at_company, 0)["job_title"]),
                       blank_null(F.get(exps, 0)["job_title"]),
                       blank_null(F.col("p.headline")))
    return e.select(
        "seq", (F.col("_pos") + 1).cast("int").alias("position"),
        registrable_domain("domain", rules).alias("domain"),
        F.coalesce(blank_null("p.full_name"), _joined_name("p.first_name", "p.last_name")).alias("full_name"),
        title.alias("title"),
        blank_null("p.linkedin_url").alias("person_linkedin_url"),
        F.nullif(F.concat_ws(", ", blank_null("p.location.city"), blank_null("p.location.country_code")),
                 F.lit("")).alias("location"))


def people_normalize(feed_b: DataFrame, rules: SuffixRules, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per flat feed item; each field takes the first non-blank key
    among its known aliases. Items that are not JSON objects give NULLs. Columns named in `keep` are passed on."""
    m = F.from_json("item", "map<string,string>")
    parsed = feed_b.select("seq", "search_domain", m.alias("m"), *keep)

    def k(*keys):
        return first_non_blank(*[F.col("m")[key] for key in keys])

    website = k("organizationWebsite", "companyWebsite", "organization_website_url", "website")
    full = F.coalesce(k("fullName", "name"),
                      _joined_name(k("firstName", "first_name"), k("lastName", "last_name")))
    ok = F.col("m").isNotNull()
    return parsed.select(
        "seq",
        F.when(ok, F.coalesce(registrable_domain(website, rules),
                              registrable_domain("search_domain", rules))).alias("domain"),
        F.when(ok, full).alias("full_name"),
        F.when(ok, k("title", "jobTitle", "headline", "personTitle")).alias("title"),
        F.when(ok, k("linkedinUrl", "linkedin_url", "profileUrl")).alias("person_linkedin_url"),
        F.when(ok, k("email")).alias("email"), *keep)


def people_union(flat_a: DataFrame, flat_b: DataFrame) -> DataFrame:
    """Both feeds (A before B, then seq, then position) without blank domains,
    first row per exact (domain, full_name)."""
    a = flat_a.select("domain", "full_name", "title", "person_linkedin_url",
                      F.lit(FEED_A).alias("source"), "seq", F.lit(0).alias("source_rank"),
                      "position", "location", F.lit(None).cast("string").alias("email"))
    b = flat_b.select("domain", "full_name", "title", "person_linkedin_url",
                      F.lit(FEED_B).alias("source"), "seq", F.lit(1).alias("source_rank"),
                      F.lit(0).alias("position"), F.lit(None).cast("string").alias("location"),
                      "email")
    rows = a.unionByName(b).where(F.col("domain").isNotNull())
    fields = [c for c in rows.columns if c not in ("domain", "full_name")]
    first = rows.groupBy("domain", "full_name").agg(
        F.min_by(F.struct(*fields), F.struct("source_rank", "seq", "position")).alias("r"))
    return first.select("domain", "full_name", "r.*")


def people_attach(union: DataFrame, master: DataFrame) -> DataFrame:
    """People at master companies, with the company's id, name and country."""
    companies = master.select("domain", "company_id", F.col("company_name"), "country")
    return union.join(companies, "domain", "inner")


def people_discovery(attached: DataFrame) -> DataFrame:
    """Seniority, sales flags and company qualification per person."""
    t = F.col("title")
    people = attached.select(
        "*",
        T.qualify_rank(t).alias("seniority_rank"),
        T.is_sales(t).alias("is_sales"),
        T.excluded_vp_sales(t).alias("excluded_vp_sales"),
        F.coalesce(T.is_contact(t), F.lit(False)).alias("is_contact"))
    qualified = people.groupBy("domain").agg(F.bool_or("is_sales").alias("company_qualified"))
    return people.join(qualified, "domain")


DISCOVERY_COLUMNS = ["company_id", "domain", "company_name", "country", "full_name", "title",
                     "seniority_rank", "is_sales", "excluded_vp_sales", "is_contact",
                     "person_linkedin_url", "source", "company_qualified"]

QUALIFIED_COLUMNS = ["company_id", "domain", "company_name", "full_name", "title",
                     "seniority_rank", "person_linkedin_url", "source"]


def qualified_contacts(discovery: DataFrame) -> DataFrame:
    """Real contacts at companies where someone holds a sales role."""
    return discovery.where(F.col("is_contact") & F.col("company_qualified")).withColumn(
        "person_slug", person_slug("person_linkedin_url"))


def company_flags(discovery: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per company: anyone in sales; a rank-1 leader among kept contacts; contact count."""
    roles = discovery.groupBy("domain").agg(F.bool_or("company_qualified").alias("has_sales_role"))
    kept = contacts.groupBy("domain").agg(
        F.bool_or(F.col("seniority_rank") == 1).alias("has_sales_leader"),
        F.count(F.lit(1)).alias("contacts"))
    return roles.join(kept, "domain", "left").select(
        "domain", "has_sales_role",
        F.coalesce("has_sales_leader", F.lit(False)).alias("has_sales_leader"),
        F.coalesce("contacts", F.lit(0)).cast("long").alias("contacts"))


def lost_companies(flags: DataFrame, master: DataFrame) -> DataFrame:
    """Qualified companies that kept no contact."""
    return (flags.where(F.col("has_sales_role") & (F.col("contacts") == 0))
            .join(master.select("domain", "company_id"), "domain").select("domain", "company_id"))


def qualification_summary(discovery: DataFrame, contacts: DataFrame, flags: DataFrame) -> DataFrame:
    """One-row funnel of the qualification step."""
    comp = flags.agg(
        F.count(F.lit(1)).alias("companies_searched"),
        F.count_if("has_sales_role").alias("companies_qualified"),
        F.count_if(~F.col("has_sales_role")).alias("companies_disqualified"),
        F.count_if(F.col("has_sales_role") & (F.col("contacts") == 0)).alias("companies_lost"))
    ppl = discovery.agg(F.count(F.lit(1)).alias("people_in"))
    kept = contacts.agg(F.count(F.lit(1)).alias("contacts_kept"),
                        *[F.count_if(F.col("seniority_rank") == r).alias(f"rank{r}") for r in (1, 2, 3, 4)])
    j = comp.crossJoin(ppl).crossJoin(kept)
    return j.select(
        *[F.col(c).cast("long") for c in ("companies_searched", "companies_qualified",
                                          "companies_disqualified", "companies_lost", "people_in",
                                          "contacts_kept")],
        (F.col("people_in") - F.col("contacts_kept")).cast("long").alias("people_dropped"),
        *[F.col(f"rank{r}").cast("long") for r in (1, 2, 3, 4)])


def distinct_titles(flat_a: DataFrame, flat_b: DataFrame) -> DataFrame:
    """Distinct non-NULL titles of both feeds."""
    return (flat_a.select("title").unionByName(flat_b.select("title"))
            .where(F.col("title").isNotNull()).distinct())


def title_rank(titles: DataFrame) -> DataFrame:
    t = F.col("title")
    return titles.select("title", T.discovery_rank(t).alias("discovery_rank"),
                         T.qualify_rank(t).alias("qualify_rank"),
                         T.recovery_class(t).alias("recovery_class"))


def contact_flags(titles: DataFrame) -> DataFrame:
    t = F.col("title")
    return titles.select("title", T.is_sales(t).alias("is_sales"),
                         T.excluded_vp_sales(t).alias("excluded_vp_sales"),
                         T.is_contact(t).alias("is_contact"))
