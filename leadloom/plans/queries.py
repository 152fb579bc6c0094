"""Runnable jobs: each function takes (spark, input folder) and returns the
job's result as a DataFrame with a fixed set of columns.

They all build on `LeadBuild`, so a job reads only the input tables its
chain needs and Catalyst plans the chain as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.domains import registrable_domain
from ..functions.geo import country_code
from ..functions.sizes import headcount_bounds
from ..functions.urls import company_slug, person_slug, resolve_redirect
from ..operators import companies as co
from ..operators import emails as em
from ..operators import listings
from ..operators import people as pe
from ..operators import scoring as sc
from ..operators import signals as sg
from ..sources import exports as ex
from ..sources.tables import input_state
from .build import LeadBuild


_BUILDS: dict[tuple[str, str], tuple[tuple, LeadBuild]] = {}


def _b(spark: SparkSession, folder: str) -> LeadBuild:
    """The session's build over `folder`: jobs over the same inputs share its
    stage tables, as one pipeline run serves all deliverables. A file that was
    added, removed or replaced since starts a new build."""
    key, state = (spark.sparkContext.applicationId, folder), input_state(spark, folder)
    if key not in _BUILDS or _BUILDS[key][0] != state:
        _BUILDS[key] = (state, LeadBuild(spark, folder))
    return _BUILDS[key][1]


def reset_builds() -> None:
    """Forget shared builds, so the next job recomputes every stage from the inputs."""
    _BUILDS.clear()


# ---------------------------------------------------------------------------
# Keys, domains and parsing
# ---------------------------------------------------------------------------


def website_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Registrable domain of every distinct non-blank registry website text."""
    b = _b(spark, folder)
    sites = (b.table("registry_raw").select("website")
             .where(F.col("website").isNotNull() & (F.regexp_replace("website", r"(?U)[\s\p{Z}]", "") != ""))
             .distinct())
    return sites.select("website", registrable_domain("website", b.suffix_rules).alias("domain"))


def email_domains(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return em.email_domains(b.table("email_directory"), b.suffix_rules)


def country_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Country code of every distinct raw headquarters country text."""
    b = _b(spark, folder)
    texts = (b.table("registry_raw").select("hq_country")
             .unionByName(b.table("directory_raw").select("hq_country"))
             .where(F.col("hq_country").isNotNull()).distinct())
    return texts.select("hq_country", country_code("hq_country").alias("country"))


def headcount_bands(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    texts = (b.table("registry_raw").select(F.col("employee_range").alias("bucket"))
             .unionByName(b.table("directory_raw").select(F.col("team_size").alias("bucket")))
             .where(F.col("bucket").isNotNull()).distinct())
    lo, hi = headcount_bounds("bucket")
    return texts.select("bucket", lo.alias("headcount_min"), hi.alias("headcount_max"))


def website_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Off-site website and its domain for every directory listing."""
    b = _b(spark, folder)
    d = b.table("directory_raw").select("seq", resolve_redirect("website").alias("website"))
    return d.select("seq", "website", registrable_domain("website", b.suffix_rules).alias("domain"))


def profile_keys(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    urls = b.table("job_postings").select(F.col("companyUrl").alias("company_url")).where(
        F.col("company_url").isNotNull()).distinct()
    return urls.select("company_url", company_slug("company_url").alias("company_slug"))


# ---------------------------------------------------------------------------
# Companies
# ---------------------------------------------------------------------------


def company_priority(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).conformed.select("source", "seq", "priority_score")


def icp_filter(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).conformed.select("source", "seq", "domain", "country", "headcount_min",
                                              "headcount_max", "kept", "drop_reason")


def company_master(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return co.with_notes(b.master, b.folded).select(*co.MASTER_COLUMNS)


def company_notes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw row behind a master company's duplicate notes, in order of arrival."""
    b = _b(spark, folder)
    return b.folded.join(b.master.select("domain", "company_id"), "domain").select(
        "company_id", "domain", "position", "note", "source", "seq", "scraped_at")


def company_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One full profile per master company, with gaps filled from the rows folded into it."""
    b = _b(spark, folder)
    return co.company_profiles(b.raw("registry_raw"), b.raw("directory_raw"), b.master, b.suffix_rules)


def drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return co.drop_audit(b.conformed, b.master)


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return co.top_companies(_b(spark, folder).master)


def full_info_filter(spark: SparkSession, folder: str) -> DataFrame:
    return co.full_info_filter(_b(spark, folder).master)


def crosstab_margins(spark: SparkSession, folder: str) -> DataFrame:
    return co.crosstab_margins(_b(spark, folder).master)


def funding_signal(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).funding.select("domain", "funding_recency_months", "funding_intent")


# ---------------------------------------------------------------------------
# People
# ---------------------------------------------------------------------------


def people_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).flat_a


def people_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).flat_b


def title_rank(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pe.title_rank(pe.distinct_titles(b.flat_a, b.flat_b))


def contact_flags(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pe.contact_flags(pe.distinct_titles(b.flat_a, b.flat_b))


def people_union(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).people_union.select("domain", "full_name", "title", "person_linkedin_url",
                                                 "source", "seq")


def people_attach(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).attached.select("domain", "full_name", "company_id", "company_name",
                                             "title", "source")


def people_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).discovery.select(*pe.DISCOVERY_COLUMNS)


def qualified_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).contacts.select(*pe.QUALIFIED_COLUMNS)


def company_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).flags


def lost_companies(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pe.lost_companies(b.flags, b.master)


def qualification_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pe.qualification_summary(b.discovery, b.contacts, b.flags)


def people_per_company_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people per company domain from a HyperLogLog++ sketch (mergeable,
    so the count partially aggregates before the shuffle at any scale)."""
    b = _b(spark, folder)
    ppl = (b.flat_a.select("domain", "person_linkedin_url")
           .unionByName(b.flat_b.select("domain", "person_linkedin_url"))
           .select("domain", person_slug("person_linkedin_url").alias("slug"))
           .where(F.col("domain").isNotNull() & F.col("slug").isNotNull()))
    return ppl.groupBy("domain").agg(
        F.greatest(F.lit(1.0), F.approx_count_distinct("slug", 0.01).cast("double")).alias("people_approx"))


# ---------------------------------------------------------------------------
# Emails and the lead sheet
# ---------------------------------------------------------------------------


def email_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).lookup.select("domain", "full_name", "match", "candidate_seq",
                                           "candidate_email", "candidate_status")


def email_domain_guard(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return em.email_domain_guard(b.table("email_directory"), b.aliases, b.suffix_rules)


def email_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).enriched.select("domain", "full_name", "email", "email_status", "email_source")


def primary_contact(spark: SparkSession, folder: str) -> DataFrame:
    s = _b(spark, folder).sheet
    return s.select("domain", F.col("contact_name").alias("full_name"),
                    (F.col("is_primary_contact") == "Yes").alias("is_primary"))


def lead_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).sheet.select(*em.LEAD_SHEET_COLUMNS)


def waterfall_round_one(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).round_one[0].select("domain", "contact_name", "email", "email_status",
                                                 "email_source", "is_primary_contact")


def best_waterfall_contact(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).winners


def waterfall_round_two(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).final_sheet.select(
        "domain", "contact_name", "contact_title", "contact_seniority", "email", "email_status",
        "email_source", "is_primary_contact", "dm_source")


def email_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return em.email_coverage(_b(spark, folder).final_sheet)


def moved_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts whose known email sits at another company."""
    b = _b(spark, folder)
    return em.moved_contacts(b.enriched, b.aliases, b.master, b.sheet)


def email_guesses(spark: SparkSession, folder: str) -> DataFrame:
    """Likely addresses of contacts without an email, to be verified before a paid look-up."""
    b = _b(spark, folder)
    return em.email_guesses(b.final_sheet, b.enriched, b.table("email_directory"), b.suffix_rules)


def repeat_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts who are the same person or share a mailbox, so that nobody gets two messages."""
    return em.repeat_recipients(_b(spark, folder).scored)


def stale_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts who left their company by their latest profile look-up, and who could replace them."""
    b = _b(spark, folder)
    pages = sg.company_pages(b.final_sheet, b.master, b.table("people_feed_a"), b.suffix_rules)
    return em.stale_contacts(b.final_sheet, pages, b.table("profile_employers"))


def email_gap_list(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    gaps = em.gap_domains(b.sheet)
    prim = b.sheet.where(F.col("is_primary_contact") == "Yes").join(gaps, "domain")
    pr = b.master.select("domain", "priority_score")
    return prim.join(pr, "domain", "left").select(
        "domain", "company_name", "contact_name", "contact_title", "contact_linkedin_url", "priority_score")


def gap_alternates(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    s1 = b.round_one[0]
    gaps = em.gap_domains(s1)
    alts = s1.join(gaps, "domain").where(F.col("is_primary_contact") == "No")
    with_alt = alts.select("domain", "contact_name", "contact_title", F.lit(True).alias("has_alternate"))
    none = gaps.join(alts.select("domain").distinct(), "domain", "left_anti").select(
        "domain", F.lit(None).cast("string").alias("contact_name"),
        F.lit(None).cast("string").alias("contact_title"), F.lit(False).alias("has_alternate"))
    return with_alt.unionByName(none)


def gap_companies(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    one = (b.round_one[1].where(F.col("outcome").isin(em.REJECTED, em.NOT_FOUND))
           .select(F.lit("round_one").alias("stage"), "domain").distinct())
    two = em.gap_domains(b.final_sheet).select(F.lit("round_two").alias("stage"), "domain")
    return one.unionByName(two)


# ---------------------------------------------------------------------------
# Signals
# ---------------------------------------------------------------------------


def signal_targets(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).targets.select("kind", "target", "domain")


def pending_work(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return sg.pending_work(sg.people_targets(b.master), b.table("people_feed_a"), b.suffix_rules)


def job_filter(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).jobs


def jobs_match(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).jobs_matched


def best_job(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).best_job


def hiring_signal(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).hiring


def tech_stack_signal(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).tech


def post_classify(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).posts


def best_post(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).best_post


def post_signal(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).post


def role_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).tenure


def best_new_hire(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).best_new_hire


def new_hire_signal(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).new_hire


def signal_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """All evidence behind the lead companies' signals, with dates and links."""
    return sg.evidence_report(_b(spark, folder).evidence)


def unmatched_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence that counts for no lead company, with the reason and the likely company."""
    b = _b(spark, folder)
    return sg.unmatched_evidence(b.table("research_notes"), b.table("waterfall_results"), b.leads, b.master, b.suffix_rules)


def company_signals(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).signals.select(
        "domain", "hiring_signal", "hiring_job_title", "tech_stack_tier", "tech_stack_tools",
        "new_sales_hire_tier", "new_sales_hire_role", "funding_intent", "funding_recency_months",
        "linkedin_post_topic", "signal_count")


def signal_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sc.signal_summary(_b(spark, folder).signals)


def expansion_founders(spark: SparkSession, folder: str) -> DataFrame:
    """Reserve companies (master minus leads) with their last researched founder."""
    b = _b(spark, folder)
    reserve = b.master.select("domain", "company_id", "company_name").join(
        b.leads.select("domain"), "domain", "left_anti")
    matched, _ = sg.notes_to_companies(b.table("research_notes"),
                                       b.master.select("domain", "company_name"), b.suffix_rules,
                                       kind="founder")
    last = matched.groupBy("domain").agg(F.max_by(
        F.struct("full_name", "title", "person_linkedin_url", "contact_status"), F.col("seq")).alias("f"))
    j = reserve.join(last, "domain", "left")
    return j.select("domain", "company_id", "f.full_name", "f.title", "f.person_linkedin_url",
                    F.when(F.col("f").isNull(), F.lit("no-match")).otherwise(F.col("f.contact_status"))
                    .alias("contact_status"))


def reserve_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Reserve companies by the buying signals that they already show."""
    b = _b(spark, folder)
    reserve = b.master.select("domain", "company_name", "priority_score").join(b.leads.select("domain"), "domain", "left_anti")
    notes, _ = sg.notes_to_companies(b.table("research_notes"), b.master.select("domain", "company_name"), b.suffix_rules)
    pages = sg.company_pages(reserve, b.master, b.table("people_feed_a"), b.suffix_rules)
    return sg.reserve_ranking(reserve, notes, b.jobs, pages, b.funding, b.discovery)


# ---------------------------------------------------------------------------
# Scores and deliverables
# ---------------------------------------------------------------------------


def lead_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).scored.select("domain", "contact_name", "is_primary_contact",
                                           "contact_seniority", "email", "lead_score",
                                           "qualification_notes")


def consolidated_export(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).consolidated


def lead_changes(spark: SparkSession, folder: str, since: dt.date = config.COMPARED_WITH) -> DataFrame:
    """What changed in the ranked lead list since the day `since`, whose list is made from what was known then."""
    then = LeadBuild(spark, folder, as_of=since, as_known_then=True)
    return sc.lead_changes(then.consolidated, _b(spark, folder).consolidated)


def final_export(spark: SparkSession, folder: str) -> DataFrame:
    return sc.final_export(_b(spark, folder).scored)


def full_export(spark: SparkSession, folder: str) -> DataFrame:
    return sc.full_export(_b(spark, folder).scored)


def top_leads(spark: SparkSession, folder: str) -> DataFrame:
    return sc.top_leads(_b(spark, folder).scored)


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return sc.score_summary(b.scored, b.consolidated)


def score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sc.score_quantiles(_b(spark, folder).scored)


# ---------------------------------------------------------------------------
# Work lists and multi-round jobs
# ---------------------------------------------------------------------------


def lookup_batches(spark: SparkSession, folder: str, size: int = 4) -> DataFrame:
    """Tenure targets in company order cut into batches of `size`; batches
    whose targets were all looked up already are dropped."""
    from ..operators.ranking import global_rank
    b = _b(spark, folder)
    t = (b.targets.where(F.col("kind") == "tenure").select("target", "domain")
         .join(b.master.select("domain", F.col("position").alias("_cpos")), "domain", "left"))
    ranked = global_rank(t, [F.col("_cpos").asc_nulls_last(), F.col("target").asc()], out="position")
    looked = (b.table("member_profiles")
              .select(sg.profile_slug().alias("_slug"))
              .where(F.col("_slug").isNotNull()).distinct().withColumn("_seen", F.lit(True)))
    r = (ranked.withColumn("batch", (F.floor((F.col("position") - 1) / size) + 1).cast("int"))
         .withColumn("_slug", person_slug("target"))
         .join(looked, "_slug", "left")
         .withColumn("covered", F.coalesce("_seen", F.lit(False))))
    open_batches = r.groupBy("batch").agg(F.bool_and("covered").alias("_all")).where(~F.col("_all"))
    return r.join(open_batches.select("batch"), "batch").select("target", "position", "batch", "covered")


def email_waterfall_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Run the waterfall rounds in order over the lead sheet; each round serves only
    companies still without any email, and the loop stops early once none is
    left. A found email without a person goes to the company's primary contact. Each
    round's sheet is written as a stage table, so lineage stays short. Rounds without results change nothing, but count."""
    from ..functions.text import is_blank, utrim
    from ..session import cut_lineage
    b = _b(spark, folder)
    results = b.table("waterfall_results")
    rounds = sorted(r["round"] for r in results.where("round >= 1").select("round").distinct().collect())
    sheet = b.sheet
    used = 0
    for r in rounds:
        gaps = em.gap_domains(sheet)
        if gaps.isEmpty():
            break
        rows = results.where(F.col("round") == r).withColumn(
            "_rd", registrable_domain("domain", b.suffix_rules)).withColumn("_name", utrim("company_name"))
        named = em.company_names(sheet).select(F.col("company_name").alias("_name"), F.col("domain").alias("_nd"))
        rows = rows.join(named, "_name", "left").withColumn("_for", F.coalesce("_rd", "_nd")) \
            .join(gaps.select(F.col("domain").alias("_for")), "_for", "left_semi")
        winners = em.best_waterfall_contact(rows, b.aliases, b.suffix_rules, domain_col=F.col("_for"))
        nobody = is_blank("contact_name") & is_blank("contact_linkedin_url")
        sheet = em.email_to_primary(sheet, winners.where(nobody).select("domain", utrim("work_email").alias("_new")))
        sheet = cut_lineage(em.waterfall_round_two(sheet, winners.where(~nobody))[0], f"waterfall_round{r}")
        used = r
    return sheet.select("domain", "contact_name", "email", "email_status", "is_primary_contact",
                        F.lit(used).cast("int").alias("rounds_used"))


# ---------------------------------------------------------------------------
# Directory listings and the raw feed profile
# ---------------------------------------------------------------------------


def quota_allocate(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.listings import quota_allocate as allocate
    return allocate(_b(spark, folder).table("directory_raw"))


def quota_sample(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.listings import quota_allocate as allocate
    from ..operators.listings import quota_sample as sample
    d = _b(spark, folder).table("directory_raw")
    return sample(d, allocate(d))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.listings import column_profile as profile
    return profile(_b(spark, folder).table("registry_raw"))


# ---------------------------------------------------------------------------
# Stored pages
# ---------------------------------------------------------------------------


def page_triage(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.pages import page_triage as triage
    return triage(_b(spark, folder).page_parts)


def grid_page_extract(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.pages import grid_page_extract as grid
    return grid(_b(spark, folder).page_parts)


def listing_page_extract(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.pages import listing_page_extract as listings
    return listings(_b(spark, folder).page_parts)


def highlight_pivot(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.pages import highlight_pivot as pivot
    from ..operators.pages import listing_page_extract as listings
    return pivot(listings(_b(spark, folder).page_parts))


def listing_classify(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.pages import listing_classify as classify
    return classify(_b(spark, folder).table("crawl_pages"))


def profile_page_enrich(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.pages import profile_page_enrich as enrich
    from ..operators.pages import profile_page_fields
    b = _b(spark, folder)
    return enrich(b.table("directory_raw"),
                  profile_page_fields(b.table("crawl_pages"), _b(spark, folder).page_parts))


def pending_listings(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Directory listings without any profile field yet; all of them with `force`."""
    from ..operators import pages as pg
    b = _b(spark, folder)
    return pg.pending_listings(b.table("directory_raw"), pg.listing_page_extract(b.page_parts), b.table("crawl_pages"),
                               pg.profile_page_fields(b.table("crawl_pages"), b.page_parts), force)


def crawl_vs_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Company fields read from stored pages next to those of the raw feeds."""
    from ..operators import pages as pg
    b = _b(spark, folder)
    return pg.crawl_vs_raw(b.page_parts, b.table("registry_raw"), b.table("directory_raw"), b.suffix_rules)


def crawl_company_records(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.pages import crawl_company_records as records
    return records(_b(spark, folder).table("crawl_pages"), _b(spark, folder).page_parts)


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def _run_folder(spark: SparkSession, name: str) -> str:
    import os
    import uuid

    from ..session import checkpoint_dir
    return os.path.join(checkpoint_dir(spark), "leadloom-streams", f"{name}-{uuid.uuid4().hex}")


def incremental_company_ingest(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    from ..streaming import jobs
    run = run or _run_folder(spark, "companies")
    jobs.ingest_companies(spark, folder, run)
    return jobs.read_companies(spark, run)


def people_incremental_ingest(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    from ..streaming import jobs
    run = run or _run_folder(spark, "people")
    b = _b(spark, folder)
    jobs.ingest_people(spark, folder, run, b.suffix_rules)
    return jobs.read_people(spark, run)


def post_stream_ingest(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    from ..streaming import jobs
    run = run or _run_folder(spark, "posts")
    jobs.ingest_posts(spark, folder, run)
    return jobs.read_posts(spark, run)


def new_hire_accumulate(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    from ..streaming import jobs
    run = run or _run_folder(spark, "new_hire")
    b = _b(spark, folder)
    owners = sg.slug_owners(b.targets, "tenure", last=False)
    jobs.accumulate_new_hires(spark, folder, run, owners)
    return jobs.read_new_hire_state(spark, run, b.leads.select("domain"))


# ---------------------------------------------------------------------------
# Registry exports and collection planning
# ---------------------------------------------------------------------------


def registry_export_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """All registry exports in the columns of the raw registry feed; `newest` marks the latest one."""
    return ex.registry_rows(_b(spark, folder).export_records)


def export_history(spark: SparkSession, folder: str) -> DataFrame:
    """The first and last export that lists each registry company."""
    b = _b(spark, folder)
    return ex.export_history(b.export_records, b.table("registry_exports"))


def registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New funding rounds, headcount moves and closures between exports."""
    return ex.registry_changes(_b(spark, folder).export_records)


def quota_top_up(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that the next collection round may add, per category and country."""
    return listings.quota_top_up(_b(spark, folder).table("directory_raw"))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each value occurs in the columns that collection and cleaning are watched by."""
    b = _b(spark, folder)
    watched = {"directory": (b.table("directory_raw"), ["category", "hq_country", "team_size"]),
               "master": (b.master, ["priority_score"])}
    counts = [listings.value_counts(df, columns).select(F.lit(name).alias("dataset"), "*")
              for name, (df, columns) in watched.items()]
    return counts[0].unionByName(counts[1])


def top_accounts(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """The `n` best companies by their best contact, with the signals behind the score."""
    b = _b(spark, folder)
    best = b.scored.groupBy("domain").agg(F.max("lead_score").alias("lead_score")) \
        .orderBy(F.desc("lead_score"), "domain").limit(n)
    # At most `n` rows are numbered.
    ranked = best.withColumn("position", F.expr("row_number() over (order by lead_score desc, domain)"))
    return ranked.join(b.master.select("domain", "company_name"), "domain", "left").join(b.signals, "domain", "left").select(
        "position", "domain", "company_name", "lead_score", "hiring_signal", "tech_stack_tier", "funding_intent",
        "new_sales_hire_tier", "linkedin_post_topic")


def lead_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many companies of each source reach each step, from raw rows to ready hot leads."""
    b = _b(spark, folder)
    source = b.master.select("domain", "source")
    by_domain = {
        "searched": b.discovery,
        "qualified": b.discovery.where("company_qualified"),
        "contacts": b.sheet,
        "emailed": b.final_sheet.where("email is not null"),
        "ready": b.consolidated.where((F.col("tier") == config.TIER_HOT) & F.col("email").isNotNull()),
    }
    rows = {
        "raw": b.table("registry_raw").select("source").unionByName(b.table("directory_raw").select("source")),
        "fitting": b.conformed.where("kept").select("source"),
        "master": source.select("source"),
    } | {stage: source.join(df.select("domain").distinct(), "domain").select("source") for stage, df in by_domain.items()}
    counts = None
    for stage, df in rows.items():
        n = df.groupBy("source").agg(F.count("*").alias("companies")).withColumn("stage", F.lit(stage))
        counts = n if counts is None else counts.unionByName(n)
    steps = spark.createDataFrame([(s, k, stage) for s in (co.REGISTRY, co.DIRECTORY) for k, stage in enumerate(rows, 1)],
                                  "source string, step int, stage string")
    found = steps.join(counts, ["source", "stage"], "left").fillna(0, ["companies"])
    raw = F.expr("max(if(step = 1, companies, 0)) over (partition by source)")
    return found.select("source", "step", "stage", "companies", F.when(raw > 0, F.col("companies") / raw).otherwise(0.0).alias("share"))


def agency_records(spark: SparkSession, folder: str) -> DataFrame:
    """Full agency records from directory pages without the usual card element."""
    from ..operators.pages import agency_records as records
    from ..sources.pages import agency_parts
    pages = _b(spark, folder).table("directory_pages")
    return records(pages, agency_parts(pages))
