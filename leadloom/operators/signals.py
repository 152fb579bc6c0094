"""Buying signals per lead company: hiring, tech stack, funding, new sales
hire and social posts, plus the look-up work lists that feed them.

Each signal is reduced to one row per company with `min_by` / `max_by`
aggregations (partially combined before the shuffle, so a company with a
huge share of the evidence is not sorted in one task) and then left-joined
once onto the lead companies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import titles as T
from ..functions.dates import (FUNDING_DATE_FORMATS, START_TEXT_FORMATS, month_number,
                               months_since, parse_loose_date)
from ..functions.domains import SuffixRules, registrable_domain
from ..functions.text import blank_null, contains_any, is_blank, utrim
from ..functions.urls import company_slug, person_slug, reduced_name
from .ranking import global_rank

YES, NO = "Yes", "No"

# ---------------------------------------------------------------------------
# Who gets looked up
# ---------------------------------------------------------------------------


def people_targets(master: DataFrame) -> DataFrame:
    """Company pages to search for people; needs the company master only."""
    return master.where(~is_blank("linkedin_url")).select(
        F.lit("people").alias("kind"), utrim("linkedin_url").alias("target"), "domain",
        F.col("position").alias("_a1"), F.lit(0).cast("long").alias("_a2"), F.lit(0).alias("_a3"))


def signal_targets(master: DataFrame, sheet: DataFrame) -> DataFrame:
    """Look-up targets: company pages (people), primary profiles (posts) and
    leader profiles (tenure). Columns kind, target, domain plus arrival.

    Companies that share a page or a primary contact's profile each keep their row; a leader's profile stands once."""
    arrival = F.struct("source_rank", "seq", "position")
    primaries = sheet.where((F.col("is_primary_contact") == YES)
                            & person_slug("contact_linkedin_url").isNotNull())
    posts = primaries.select(F.lit("posts").alias("kind"), F.col("contact_linkedin_url").alias("target"), "domain",
                             F.col("source_rank").alias("_a1"), F.col("seq").alias("_a2"), F.col("position").alias("_a3"))
    leaders = sheet.where(T.is_leader_title("contact_title")
                          & person_slug("contact_linkedin_url").isNotNull())
    tenure = (leaders.groupBy(F.col("contact_linkedin_url").alias("target"))
              .agg(F.min_by(F.struct("domain", "source_rank", "seq", "position"), arrival).alias("w"))
              .select(F.lit("tenure").alias("kind"), "target", "w.domain",
                      F.col("w.source_rank").alias("_a1"), F.col("w.seq").alias("_a2"),
                      F.col("w.position").alias("_a3")))
    return people_targets(master).unionByName(posts).unionByName(tenure)


def slug_owners(targets: DataFrame, kind: str, last: bool) -> DataFrame:
    """(slug, domain): the company each person slug belongs to for one kind;
    the last (or first) target by arrival wins a shared slug."""
    t = targets.where(F.col("kind") == kind).withColumn("slug", person_slug("target")).where(
        F.col("slug").isNotNull())
    pick = F.max_by if last else F.min_by
    return t.groupBy("slug").agg(pick(F.col("domain"), F.struct("_a1", "_a2", "_a3")).alias("domain"))


def pending_work(targets: DataFrame, feed_a: DataFrame, rules: SuffixRules,
                 force: bool = False) -> DataFrame:
    """People-search targets without a usable response (non-empty results)."""
    t = targets.where(F.col("kind") == "people").select("domain", "target")
    if force:
        return t
    done = (feed_a.where(F.size("results") > 0)
            .select(registrable_domain("domain", rules).alias("domain"))
            .where(F.col("domain").isNotNull()).distinct())
    return t.join(done, "domain", "left_anti")


# ---------------------------------------------------------------------------
# Research notes
# ---------------------------------------------------------------------------


def notes_to_companies(notes: DataFrame, companies: DataFrame, rules: SuffixRules,
                       kind: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Attach research notes to companies: by registrable domain, or for a
    blank domain by an exact, unambiguous company name.

    Returns (matched notes with `domain`, unmatched notes).
    """
    n = notes if kind is None else notes.where(F.col("kind") == kind)
    n = n.withColumn("_nd", registrable_domain("domain", rules)).withColumn(
        "_blank", is_blank("domain")).withColumn("_name", utrim("company_name"))
    doms = companies.select(F.col("domain").alias("_cd"))
    names = (companies.groupBy(F.col("company_name").alias("_cn"))
             .agg(F.count(F.lit(1)).alias("_k"), F.first("domain").alias("_named"))
             .where(F.col("_k") == 1).drop("_k"))
    j = (n.join(doms, (~F.col("_blank")) & (F.col("_nd") == F.col("_cd")), "left")
         .join(names, F.col("_blank") & (F.col("_name") == F.col("_cn")), "left"))
    j = j.withColumn("_owner", F.coalesce("_cd", "_named"))
    cols = [c for c in notes.columns if c != "domain"]
    matched = j.where(F.col("_owner").isNotNull()).select(F.col("_owner").alias("domain"), *cols)
    unmatched = j.where(F.col("_owner").isNull()).select(*notes.columns)
    return matched, unmatched


def unmatched_evidence(notes: DataFrame, results: DataFrame, leads: DataFrame, master: DataFrame, rules: SuffixRules) -> DataFrame:
    """Research notes on signals and waterfall results that count for no lead company, why, and which lead they may mean.

    Notes without a domain and results of the first round go by company name, all others by domain."""
    domain, name = registrable_domain("domain", rules), utrim("company_name")
    rows = notes.where(F.col("kind").isin("hiring", "hiring_allow", "tech")).select(
        F.lit("research_notes").alias("source_table"), "seq", name.alias("company_name"), domain.alias("d"), is_blank("domain").alias("named")) \
        .unionByName(results.select(F.lit("waterfall_results").alias("source_table"), "seq", name.alias("company_name"), domain.alias("d"),
                                    (F.col("round") == 1).alias("named")))
    # A row is looked up by one key, its name or its domain; neither can be taken for the other.
    key = F.when(F.col("named"), F.struct(F.lit(True).alias("named"), F.col("company_name").alias("text"))).otherwise(
        F.struct(F.lit(False).alias("named"), F.col("d").alias("text")))

    def known(companies: DataFrame, out: str) -> DataFrame:
        keys = F.array(F.struct(F.lit(True).alias("named"), F.col("company_name").alias("text")), F.struct(F.lit(False).alias("named"), F.col("domain").alias("text")))
        return companies.select(F.explode(keys).alias("key")).groupBy("key").agg(F.count("*").alias(out)).where("key.text is not null")

    alike = leads.groupBy(reduced_name(F.col("company_name")).alias("reduced")).agg(
        F.count("*").alias("n"), F.first("domain").alias("suggestion")).where("n = 1 and reduced is not null").drop("n")
    found = rows.withColumn("key", key).join(known(leads, "lead_count"), "key", "left").where("lead_count is null or lead_count > 1")
    return found.join(known(master, "master_count"), "key", "left").withColumn("reduced", reduced_name(F.col("company_name"))) \
        .join(alike, "reduced", "left").select(
            "source_table", "seq", "company_name", F.when(F.col("lead_count") > 1, "ambiguous").when(F.col("master_count") > 0, "reserve")
            .otherwise("unknown").alias("reason"), "suggestion")


# ---------------------------------------------------------------------------
# Hiring
# ---------------------------------------------------------------------------


def job_filter(jobs: DataFrame, as_of: _dt.date = config.AS_OF,
               days: int = config.JOB_WINDOW_DAYS) -> DataFrame:
    """Postings of the last `days` days (future ones stay) with a target title."""
    posted = F.try_to_date(F.substring("postedDate", 1, 10), "yyyy-MM-dd")
    low = F.lower("title")
    since = as_of - _dt.timedelta(days=days)
    return (jobs.select("seq", F.col("companyUrl").alias("company_url"), "title",
                        posted.alias("posted_date"), "url",
                        F.coalesce(contains_any(low, config.JOB_CORE_TITLES), F.lit(False)).alias("is_core"),
                        F.coalesce(contains_any(low, config.JOB_TARGET_TITLES), F.lit(False)).alias("_target"))
            .where(F.col("posted_date").isNotNull() & (F.col("posted_date") >= F.lit(since))
                   & F.col("_target")).drop("_target"))


def company_pages(sheet: DataFrame, master: DataFrame, feed_a: DataFrame, rules: SuffixRules) -> DataFrame:
    """Each lead company's page URL: its first people-search row's company
    page, else its master source row's page, with the normalised slug."""
    leads = sheet.select("domain").distinct()
    first_feed = (feed_a.select(registrable_domain("domain", rules).alias("domain"), "seq",
                                "company_linkedin_url")
                  .where(F.col("domain").isNotNull()).groupBy("domain")
                  .agg(F.min_by("company_linkedin_url", F.col("seq")).alias("_fa")))
    m = master.select("domain", "position", F.col("linkedin_url").alias("_ml"))
    j = leads.join(first_feed, "domain", "left").join(m, "domain", "left")
    page = F.coalesce("_fa", "_ml")
    return j.select("domain", "position", page.alias("page_url"), company_slug(page).alias("slug"))


def jobs_match(filtered: DataFrame, pages: DataFrame) -> DataFrame:
    """Postings tied to lead companies by company slug; the company with the
    highest position owns a shared slug. Names are never used."""
    owners = (pages.where(F.col("slug").isNotNull()).groupBy("slug")
              .agg(F.max_by("domain", F.col("position")).alias("domain")))
    j = filtered.withColumn("slug", company_slug("company_url")).join(owners, "slug", "inner")
    return j.select("seq", "domain", "title", "posted_date", "url", "is_core")


def best_job(matched: DataFrame) -> DataFrame:
    """Per company: a core role first, then the latest date, then lowest seq."""
    order = F.struct((~F.col("is_core")).alias("a"), (-F.unix_date("posted_date")).alias("b"),
                     F.col("seq").alias("c"))
    b = matched.groupBy("domain").agg(
        F.min_by(F.struct("seq", "title", "posted_date", "url"), order).alias("j"))
    return b.select("domain", "j.*")


def hiring_signal(leads: DataFrame, notes_matched: DataFrame, best: DataFrame) -> DataFrame:
    """Researched hiring evidence, else an allow-listed job-board posting, else No."""
    web = (notes_matched.where(F.col("kind") == "hiring").groupBy("domain")
           .agg(F.max_by(F.struct("role", "url", "source"), F.col("seq")).alias("h")))
    allow = (notes_matched.where(F.col("kind") == "hiring_allow").select("domain")
             .distinct().withColumn("_allow", F.lit(True)))
    bj = best.select("domain", F.col("title").alias("_bt"), F.col("url").alias("_bu"),
                     F.col("posted_date").alias("_bd"))
    j = leads.join(web, "domain", "left").join(allow, "domain", "left").join(bj, "domain", "left")
    has_web, has_allow = F.col("h").isNotNull(), F.col("_allow").isNotNull()
    yes = has_web | has_allow
    return j.select(
        *leads.columns,
        F.when(yes, F.lit(YES)).otherwise(F.lit(NO)).alias("hiring_signal"),
        F.when(has_web, F.col("h.role")).when(has_allow, F.col("_bt")).alias("hiring_job_title"),
        F.when(has_web, F.col("h.url")).when(has_allow, F.col("_bu")).alias("hiring_job_url"),
        F.when(has_web, F.col("h.source")).when(has_allow, F.lit("linkedin")).alias("hiring_source"),
        F.when(yes, F.col("_bd")).alias("hiring_date"))


# ---------------------------------------------------------------------------
# Tech stack and funding
# ---------------------------------------------------------------------------


def tech_tier(tools: str) -> Column:
    """HIGH for a list with a sequencer, MED for one with a CRM, else NULL."""
    names = F.transform(F.split(F.coalesce(tools, F.lit("")), ","), lambda t: F.lower(utrim(t)))
    return (F.when(F.arrays_overlap(names, F.array(*[F.lit(x) for x in config.TECH_HIGH_TOOLS])), F.lit("HIGH"))
            .when(F.arrays_overlap(names, F.array(*[F.lit(x) for x in config.TECH_MED_TOOLS])), F.lit("MED")))


def hire_tier(months: Column) -> Column:
    return F.when(months <= config.NEW_HIRE_HIGH_MONTHS, F.lit("HIGH")).when(months.isNotNull(), F.lit("MED"))


def tech_stack_signal(leads: DataFrame, notes_matched: DataFrame) -> DataFrame:
    """The company's last tech note: tools and a tier (sequencer HIGH, CRM MED)."""
    last = (notes_matched.where(F.col("kind") == "tech").groupBy("domain")
            .agg(F.max_by(F.col("tools"), F.col("seq")).alias("_tools"), F.lit(True).alias("_has")))
    tier = tech_tier("_tools")
    j = leads.join(last, "domain", "left")
    has = F.col("_has").isNotNull()
    return j.select(*leads.columns, F.when(has, F.lit(YES)).otherwise(F.lit(NO)).alias("tech_stack_signal"),
                    F.when(has, utrim("_tools")).alias("tech_stack_tools"),
                    F.when(has, tier).alias("tech_stack_tier"))


def funding_signal(master: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Months since the source row's last funding date and a HIGH / MED tier."""
    d = parse_loose_date("last_funding_date", FUNDING_DATE_FORMATS)
    months = months_since(F.year(d), F.month(d), as_of)
    out = master.select("domain", months.alias("funding_recency_months"))
    m = F.col("funding_recency_months")
    return out.withColumn("funding_intent", F.when(m <= config.FUNDING_HIGH_MONTHS, F.lit("HIGH"))
                          .when(m <= config.FUNDING_MED_MONTHS, F.lit("MED")))


# ---------------------------------------------------------------------------
# Social posts
# ---------------------------------------------------------------------------

_GO_TO_MARKET = r"go[ \-]to[ \-]market"


def post_tier(content: Column) -> Column:
    """HIGH for cold-email pain, MED for outbound intent, else NULL."""
    low = F.lower(content)
    high = contains_any(low, config.POST_HIGH_PHRASES)
    med = contains_any(low, config.POST_MED_PHRASES, config.POST_MED_WORDS) | low.rlike(_GO_TO_MARKET)
    return (F.when(F.coalesce(high, F.lit(False)), F.lit("HIGH"))
            .when(F.coalesce(med, F.lit(False)), F.lit("MED")))


def one_line(c: Column | str, n: int) -> Column:
    return F.translate(F.substring(c, 1, n), "\n", " ")


def post_classify(posts: DataFrame) -> DataFrame:
    """Posts about cold-email pain (HIGH) or outbound intent (MED); others drop.

    One combined test keeps the topical posts first, so the tier is only
    worked out for them (a filter on the tier itself would be pushed below
    the projection and run every phrase test twice)."""
    low = F.lower("content")
    topical = F.coalesce(contains_any(low, config.POST_HIGH_PHRASES + config.POST_MED_PHRASES,
                                      config.POST_MED_WORDS) | low.rlike(_GO_TO_MARKET), F.lit(False))
    return (posts.where(topical).select(
        "seq", F.col("query.targetUrl").alias("target_url"), post_tier(F.col("content")).alias("tier"),
        F.substring("postedAt.date", 1, 10).alias("post_date"),
        F.coalesce("linkedinUrl", "shareLinkedinUrl").alias("post_url"),
        one_line("content", config.POST_SNIPPET_CHARS).alias("snippet")))


def best_post(classified: DataFrame, owners: DataFrame) -> DataFrame:
    """Per company: HIGH before MED, then the latest day, then the latest arrival."""
    j = classified.withColumn("slug", person_slug("target_url")).join(owners, "slug", "inner")
    order = F.struct((F.col("tier") == "HIGH").alias("a"), F.col("post_date").alias("b"),
                     F.col("seq").alias("c"))
    b = j.groupBy("domain").agg(F.max_by(F.struct(
        "seq", "tier", "post_date", "post_url",
        F.substring("snippet", 1, config.BEST_POST_SNIPPET_CHARS).alias("snippet")), order).alias("p"))
    return b.select("domain", "p.*")


def post_signal(leads: DataFrame, best: DataFrame) -> DataFrame:
    j = leads.join(best, "domain", "left")
    has = F.col("seq").isNotNull()
    return j.select(*leads.columns, F.when(has, F.lit(YES)).otherwise(F.lit(NO)).alias("linkedin_post_signal"),
                    F.col("tier").alias("linkedin_post_topic"), F.col("post_date").alias("linkedin_post_date"),
                    F.col("post_url").alias("linkedin_post_url"), F.col("snippet").alias("linkedin_post_snippet"))


# ---------------------------------------------------------------------------
# New sales hire
# ---------------------------------------------------------------------------


def profile_slug() -> Column:
    """The slug of the person that a profile look-up was for."""
    return F.coalesce(person_slug("originalQuery.url"), F.lower(blank_null("originalQuery.publicIdentifier")), person_slug("linkedinUrl"))


def role_tenure(profiles: DataFrame, as_of: _dt.date = config.AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Months in the current role per looked-up profile (leader position first).

    Columns named in `keep` are passed on."""
    pos = F.col("currentPosition")
    leader = F.filter(pos, lambda p: T.is_leader_title(p["position"]))
    chosen = F.coalesce(F.get(leader, 0), F.get(pos, 0))
    df = profiles.where(F.size(pos) > 0).select(
        "seq", chosen.alias("p"), profile_slug().alias("profile_slug"), *keep)
    dur = F.coalesce(F.col("p.duration"), F.lit(""))
    yrs = F.regexp_extract(dur, r"(?i)([0-9]+)\s*yr", 1)
    mos = F.regexp_extract(dur, r"(?i)([0-9]+)\s*mo", 1)
    has_dur = (yrs != "") | (mos != "")
    from_dur = (F.coalesce(yrs.try_cast("int"), F.lit(0)) * 12
                + F.coalesce(mos.try_cast("int"), F.lit(0)))
    year = F.col("p.startDate.year")
    month = F.coalesce(month_number("p.startDate.month"), F.lit(1))
    from_year = months_since(year, month, as_of)
    d = parse_loose_date("p.startDate.text", START_TEXT_FORMATS)
    from_text = months_since(F.year(d), F.month(d), as_of)
    months = F.when(has_dur, from_dur).when(year.isNotNull(), from_year).otherwise(from_text)
    return df.select("seq", "profile_slug", F.col("p.position").alias("position"),
                     months.cast("int").alias("months"), F.col("p.startDate.text").alias("start_text"), *keep)


def best_new_hire(tenure: DataFrame, owners: DataFrame,
                  max_months: int = config.NEW_HIRE_MAX_MONTHS) -> DataFrame:
    """Per company: the shortest tenure within `max_months`, then lowest seq."""
    j = (tenure.where(F.col("months").isNotNull() & (F.col("months") <= max_months))
         .join(owners, tenure["profile_slug"] == owners["slug"], "inner"))
    b = j.groupBy("domain").agg(F.min_by(
        F.struct("seq", "months", F.col("position").alias("role"), F.col("start_text").alias("start")),
        F.struct("months", "seq")).alias("h"))
    return b.select("domain", "h.seq", "h.months",
                    F.when(F.col("h.months") <= config.NEW_HIRE_HIGH_MONTHS, F.lit("HIGH"))
                    .otherwise(F.lit("MED")).alias("tier"), "h.role", "h.start")


def new_hire_signal(leads: DataFrame, best: DataFrame) -> DataFrame:
    j = leads.join(best, "domain", "left")
    has = F.col("seq").isNotNull()
    return j.select(*leads.columns, F.when(has, F.lit(YES)).otherwise(F.lit(NO)).alias("new_sales_hire_signal"),
                    F.col("tier").alias("new_sales_hire_tier"), F.col("role").alias("new_sales_hire_role"),
                    F.col("start").alias("new_sales_hire_start"),
                    F.col("months").cast("int").alias("new_sales_hire_months"))


# ---------------------------------------------------------------------------
# Reserve companies
# ---------------------------------------------------------------------------


def reserve_ranking(reserve: DataFrame, notes: DataFrame, jobs: DataFrame, pages: DataFrame, funding: DataFrame, searched: DataFrame,
                    w: config.ScoreWeights = config.ScoreWeights()) -> DataFrame:
    """Companies that are no leads yet, ranked by the points that their signals would give a lead.

    `pages` gives each company's `slug`; companies that share one all count as hiring. `searched` holds the domains with people."""
    posted = pages.join(jobs.select(company_slug("company_url").alias("slug")).distinct(), "slug").select("domain")
    hiring = notes.where(F.col("kind").isin("hiring", "hiring_allow")).select("domain").unionByName(posted).distinct()
    tech = notes.where(F.col("kind") == "tech").groupBy("domain").agg(F.max_by(F.struct("tools"), F.col("seq")).alias("last")) \
        .select("domain", tech_tier("last.tools").alias("tech_stack_tier"))
    j = reserve.join(hiring.withColumn("_hiring", F.lit(True)), "domain", "left").join(tech, "domain", "left") \
        .join(funding.select("domain", "funding_intent"), "domain", "left") \
        .join(searched.select("domain").distinct().withColumn("_searched", F.lit(True)), "domain", "left")
    level = lambda c, high, med: F.when(F.col(c) == "HIGH", high).when(F.col(c) == "MED", med).otherwise(0)
    intent = F.when(F.col("_hiring"), w.hiring).otherwise(0) + level("tech_stack_tier", w.tech_high, w.tech_med) \
        + level("funding_intent", w.funding_high, w.funding_med)
    ranked = global_rank(j.withColumn("intent", intent.cast("int")).drop("position"),
                         [F.desc("intent"), F.desc("priority_score"), F.asc("domain")], out="position")
    return ranked.select(F.col("position").cast("long"), "domain", "company_name", "intent", F.coalesce("_hiring", F.lit(False)).alias("hiring"),
                         "tech_stack_tier", "funding_intent", "priority_score", F.coalesce("_searched", F.lit(False)).alias("searched"))


# ---------------------------------------------------------------------------
# All signals
# ---------------------------------------------------------------------------


def signal_evidence(jobs: DataFrame, notes: DataFrame, posts: DataFrame, hires: DataFrame, master: DataFrame, funding: DataFrame,
                    leads: DataFrame) -> DataFrame:
    """Everything that speaks for a lead company's signals, one row for each piece: which table and `seq` it comes from, its
    `level`, date, text and link. `kind`, `core`, `months`, `started` and `origin` are what `signals_from_evidence` chooses by.

    `posts` and `hires` already have the `domain` they count for, as `jobs` and `notes` do.
    """
    none = F.lit(None).cast("string")

    def rows(df: DataFrame, signal, table, level=none, date=none, detail=none, url=none, kind=none, core=None, months=None, started=none, origin=none):
        columns = {"signal": signal, "source_table": table, "level": level, "evidence_date": date, "detail": detail, "url": url, "kind": kind,
                   "core": F.lit(None).cast("boolean") if core is None else core, "months": F.lit(None).cast("int") if months is None else months,
                   "started": started, "origin": origin}
        return df.select("domain", "seq", *[(F.lit(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])

    c = F.col
    found = [
        rows(jobs, "hiring", "job_postings", date=F.date_format("posted_date", "yyyy-MM-dd"), detail=c("title"), url=c("url"), core=c("is_core")),
        rows(notes.where(c("kind").isin("hiring", "hiring_allow")), "hiring", "research_notes", detail=c("role"), url=c("url"), kind=c("kind"), origin=c("source")),
        rows(notes.where(c("kind") == "tech"), "tech_stack", "research_notes", level=tech_tier("tools"), detail=c("tools")),
        rows(posts, "post", "social_posts", level=c("tier"), date=c("post_date"), detail=c("snippet"), url=c("post_url")),
        rows(hires.where(c("months") <= config.NEW_HIRE_MAX_MONTHS), "new_hire", "member_profiles", level=hire_tier(c("months")), detail=c("position"),
             months=c("months"), started=c("start_text")),
        rows(master.select("domain", "source", "seq", "last_funding_type").join(funding, "domain").join(leads.select("domain"), "domain", "left_semi"),
             "funding", F.concat("source", F.lit("_raw")), level=c("funding_intent"), detail=c("last_funding_type"), months=c("funding_recency_months")),
    ]
    every = found[0]
    for one in found[1:]:
        every = every.unionByName(one)
    return every


def evidence_report(evidence: DataFrame) -> DataFrame:
    """The evidence that counts, with trimmed texts."""
    return evidence.where((F.col("signal") != "funding") | F.col("level").isNotNull()).select(
        "domain", "signal", "source_table", "seq", "level", *[blank_null(c).alias(c) for c in ("evidence_date", "detail", "url")])


def signals_from_evidence(leads: DataFrame, evidence: DataFrame) -> DataFrame:
    """All five signals of each lead company, chosen as the functions above choose them, in one aggregation over the evidence."""
    best = evidence.groupBy("domain").agg(
        F.expr("max_by(struct(detail, url, origin), seq) filter (where kind = 'hiring')").alias("web"),
        F.expr("count_if(kind = 'hiring_allow') > 0").alias("allowed"),
        F.expr("min_by(struct(detail, url, to_date(evidence_date) as day), struct(not core, -unix_date(to_date(evidence_date)), seq)) "
               "filter (where source_table = 'job_postings')").alias("job"),
        F.expr("max_by(struct(detail, level), seq) filter (where signal = 'tech_stack')").alias("tech"),
        F.expr("min_by(struct(months, detail, started, level), struct(months, seq)) filter (where signal = 'new_hire')").alias("hire"),
        F.expr("max_by(struct(level, evidence_date, url, detail), struct(level = 'HIGH', evidence_date, seq)) filter (where signal = 'post')").alias("post"),
        F.expr("any_value(struct(months, level)) filter (where signal = 'funding')").alias("funding"))
    j = leads.join(best, "domain", "left")
    web, allowed = F.col("web").isNotNull(), F.coalesce("allowed", F.lit(False))
    said = lambda c: F.when(F.col(c).isNotNull(), F.lit(YES)).otherwise(F.lit(NO))
    return j.select(
        *leads.columns, F.when(web | allowed, F.lit(YES)).otherwise(F.lit(NO)).alias("hiring_signal"),
        F.when(web, F.col("web.detail")).when(allowed, F.col("job.detail")).alias("hiring_job_title"),
        F.when(web, F.col("web.url")).when(allowed, F.col("job.url")).alias("hiring_job_url"),
        F.when(web, F.col("web.origin")).when(allowed, F.lit("linkedin")).alias("hiring_source"),
        F.when(web | allowed, F.col("job.day")).alias("hiring_date"),
        said("tech").alias("tech_stack_signal"), utrim("tech.detail").alias("tech_stack_tools"), F.col("tech.level").alias("tech_stack_tier"),
        said("hire").alias("new_sales_hire_signal"), F.col("hire.level").alias("new_sales_hire_tier"),
        F.col("hire.detail").alias("new_sales_hire_role"), F.col("hire.started").alias("new_sales_hire_start"),
        F.col("hire.months").alias("new_sales_hire_months"),
        said("post").alias("linkedin_post_signal"), F.col("post.level").alias("linkedin_post_topic"),
        F.col("post.evidence_date").alias("linkedin_post_date"), F.col("post.url").alias("linkedin_post_url"),
        F.substring("post.detail", 1, config.BEST_POST_SNIPPET_CHARS).alias("linkedin_post_snippet"),
        F.col("funding.months").alias("funding_recency_months"), F.col("funding.level").alias("funding_intent"))


def company_signals(signals: DataFrame) -> DataFrame:
    """One row per lead company with every signal and how many are strong."""
    strong = [F.col("hiring_signal") == YES, F.col("tech_stack_tier") == "HIGH",
              F.col("new_sales_hire_signal") == YES, F.col("funding_intent") == "HIGH",
              F.col("linkedin_post_signal") == YES]
    count = sum(F.when(c, 1).otherwise(0) for c in strong)
    return signals.withColumn("signal_count", count.cast("int"))
