"""Every job on one small made-up market of five companies, with the expected rows worked out by hand.

Acme (rich in signals) and Delta become leads. Beta has only a VP of sales, so it keeps no contact. Core's search found nobody, and
Echo has nobody in sales.
"""

import datetime as dt
import os

import pytest

from leadloom.plans import queries as Q

L = "https://linkd.example"
NOW = dt.datetime(2026, 9, 1, 12)
#: When all rows were collected that say nothing else.
EARLY = dt.datetime(2026, 7, 20)


def person(name, title, slug, page):
    return {"full_name": name, "linkedin_url": f"{L}/in/{slug}", "experiences": [{"company_linkedin_url": page, "job_title": title}]}


def role(page, company, end=None):
    return {"company_name": company, "company_linkedin_url": f"{L}/company/{page}", "end_date": end}


def registry(seq, name, website, country, size, **more):
    return {"seq": seq, "source": "registry", "company_name": name, "website": website, "hq_country": country, "employee_range": size} | more


def directory(seq, name, slug, website, category, country, size, **more):
    return {"seq": seq, "source": "directory", "company_name": name, "directory_url": f"https://agencydir.example/profile/{slug}", "website": website,
            "category": category, "hq_country": country, "team_size": size, "listing_country": "us"} | more


def page(page_id, slug, html, status=200):
    return {"page_id": page_id, "url": f"https://agencydir.example/profile/{slug}", "status_code": status, "fetched_at": NOW, "html": f"<html>{html}</html>"}


TABLES = {
    "public_suffixes": [{"suffix": s, "kind": "normal"} for s in ("com", "io", "uk", "co.uk")],
    "registry_raw": [
        registry(1, "Acme", "https://www.acme.io/x", "United States", "11-50", revenue_range="$1M to $10M", last_funding_type="Seed",
                 last_funding_date="2026-05-01", linkedin_url=f"{L}/company/acme-inc", founded_year="2014.0"),
        registry(2, "Beta", "beta.com", "Canada", "51-100", last_funding_type="Seed", last_funding_date="2025-03-10", linkedin_url=f"{L}/company/beta"),
        registry(3, "Acme again", "acme.io", "usa", "11-50"),
        registry(4, "Gone", " ", "usa", "11-50"), registry(5, "Far", "far.com", "France", "11-50"), registry(6, "Huge", "huge.com", "usa", "10001+"),
        registry(7, "Core", "core.com", "UK", "101-250", linkedin_url=f"{L}/company/core", founded_year="Founded 2001")],
    "directory_raw": [
        directory(1, "Delta Agency", "delta", "delta.co.uk", "lead-generation", "UK", "10 - 49", review_count="14", founded_year="Founded 1999"),
        directory(2, "Acme", "acme", "acme.io", "digital-marketing", "usa", "10 - 49"),
        directory(3, "Echo", "echo", "echo.io", "sales-consulting", "Australia", "50 - 249", review_count="3")],
    "people_feed_a": [
        {"seq": 1, "domain": "acme.io", "company_linkedin_url": f"{L}/company/acme-inc", "results": [
            person("Ann Lee", "Head of Sales", "ann", f"{L}/company/acme-inc"), person("Bob Ray", "CEO", "bob", f"{L}/company/acme-inc"),
            person("Cy Fox", "Engineer", "cy", f"{L}/company/acme-inc")]},
        {"seq": 2, "domain": "beta.com", "company_linkedin_url": f"{L}/company/beta", "results": [person("Dan Fox", "VP of Sales", "dan", f"{L}/company/beta")]},
        {"seq": 3, "domain": "core.com", "company_linkedin_url": f"{L}/company/core", "results": []},
        {"seq": 4, "domain": "delta.co.uk", "company_linkedin_url": f"{L}/company/delta", "results": [person("Gil Roe", "Founder", "gil", f"{L}/company/delta")]}],
    "people_feed_b": [
        {"seq": 1, "search_domain": "delta.co.uk", "item": f'{{"fullName": "Hal Moe", "title": "SDR", "linkedinUrl": "{L}/in/hal"}}'},
        {"seq": 2, "search_domain": "acme.io", "item": '{"name": "Ann Lee", "title": "Cook"}'},
        {"seq": 3, "search_domain": "nowhere.com", "item": '{"name": "Zed", "title": "CEO"}'},
        {"seq": 4, "search_domain": "echo.io", "item": '{"name": "Ida Low", "title": "Founder"}'}],
    "email_directory": [
        {"seq": 1, "first_name": "Bob", "last_name": "Ray", "email_address": "bob@acme.io", "email_status": "VALID", "person_linkedin_url": f"{L}/in/bob", "org_domain": "acme.io"},
        {"seq": 2, "first_name": "Hal", "last_name": "Moe", "email_address": "hal@acme.io", "email_status": "valid", "person_linkedin_url": f"{L}/in/hal", "org_domain": "acme.io"},
        {"seq": 3, "first_name": "Gil", "last_name": "Roe", "email_address": "gil@delta-mail.com", "person_linkedin_url": f"{L}/in/gil", "org_domain": "delta.co.uk"}],
    "waterfall_results": [
        {"seq": 1, "round": 1, "company_name": "Delta Agency"}, {"seq": 2, "round": 1, "company_name": "Delta Agency", "work_email": "x@other.com"},
        {"seq": 4, "round": 2, "company_name": "Delta", "domain": "delta.co.uk", "contact_name": "Gil Roe", "contact_title": "Founder",
         "contact_linkedin_url": f"{L}/in/GIL", "work_email": "gil@delta-mail.com"},
        {"seq": 5, "round": 2, "company_name": "Delta", "domain": "delta.co.uk", "contact_name": "Jo Kay", "contact_title": "Head of Sales", "work_email": "jo@delta.co.uk"},
        {"seq": 6, "round": 2, "company_name": "Acme", "domain": "acme.io", "contact_name": "Kim Poe", "contact_title": "Advisor",
         "contact_linkedin_url": f"{L}/in/kim", "work_email": "kim@acme.io"}],
    "research_notes": [
        {"seq": 1, "kind": "tech", "company_name": "x", "domain": "acme.io", "tools": "Apollo, HubSpot"},
        {"seq": 2, "kind": "tech", "company_name": " Delta Agency ", "domain": " ", "tools": "Gong"},
        {"seq": 3, "kind": "hiring", "company_name": "x", "domain": "delta.co.uk", "role": "SDR", "url": "u", "source": "web"},
        {"seq": 4, "kind": "hiring_allow", "company_name": "x", "domain": "acme.io"},
        {"seq": 5, "kind": "alias", "company_name": "x", "domain": "delta.co.uk", "email_domain": "delta-mail.com"},
        {"seq": 6, "kind": "founder", "company_name": "x", "domain": "beta.com", "full_name": "Old Name", "contact_status": "ok"},
        {"seq": 7, "kind": "founder", "company_name": "x", "domain": "beta.com", "full_name": "Dan Fox", "title": "Founder", "contact_status": "review-left"},
        {"seq": 8, "kind": "founder", "company_name": "Echo", "full_name": "Ida Low", "title": "Founder", "contact_status": "no-linkedin"},
        {"seq": 9, "kind": "tech", "company_name": "Nobody", "tools": "Apollo"},
        {"seq": 10, "kind": "tech", "company_name": " ACME, Inc. ", "domain": "www.beta.com", "tools": "Apollo"},
        {"seq": 11, "kind": "hiring", "company_name": "Echo"}],
    "job_postings": [
        {"seq": 1, "companyUrl": f"{L}/company/Acme/jobs", "title": "SDR", "postedDate": "2026-09-01", "url": "j1", "fetched_at": NOW},
        {"seq": 2, "companyUrl": f"{L}/company/acme-inc", "title": "Growth Manager", "postedDate": "2026-09-05", "url": "j2"},
        {"seq": 3, "companyUrl": f"{L}/company/acme", "title": "SDR", "postedDate": "2026-07-01", "url": "j3"},
        {"seq": 4, "companyUrl": f"{L}/company/acme-staffing", "title": "SDR", "postedDate": "2026-09-01", "url": "j4"},
        {"seq": 5, "companyUrl": f"{L}/company/Core-Inc/", "title": "SDR", "postedDate": "2026-09-02", "url": "j5"}],
    "social_posts": [
        {"seq": 1, "query": {"targetUrl": f"{L}/in/bob/"}, "content": "cold email is hard", "postedAt": {"date": "2026-08-01 10:00:00"}, "linkedinUrl": "p1"},
        {"seq": 2, "query": {"targetUrl": f"{L}/in/gil"}, "content": "cold email is hard", "postedAt": {"date": "2026-08-01 10:00:00"}, "linkedinUrl": "p2"}],
    "member_profiles": [
        {"seq": 1, "originalQuery": {"url": f"{L}/in/ann"}, "fetched_at": NOW, "currentPosition": [{"position": "Head of Sales", "duration": "4 mos"}]}],
    "profile_employers": [
        {"seq": 1, "profile_url": f"{L}/in/ann", "fetched_at": EARLY, "positions": [role("acme", "Acme")]},
        {"seq": 2, "profile_url": f"{L}/in/Ann/", "fetched_at": NOW, "positions": [role("acme-inc", "Acme", "2026-08"), role("nova", "Nova", " ")]},
        {"seq": 3, "profile_url": f"{L}/in/gil", "fetched_at": NOW, "positions": [role("delta", "Delta", "2020-01"), role("delta", "Delta"), role("nova", "Nova")]},
        {"seq": 4, "profile_url": f"{L}/in/hal", "fetched_at": NOW, "positions": []}],
    "crawl_pages": [
        page(1, "acme", "<head><title>Just a moment...</title></head><body>wait</body>", 403),
        page(2, "echo", '<body>Founded 2005 <a href="https://www.fbook.example/echo">f</a></body>'),
        page(3, "delta", '<body>Founded 1888 <a href="https://www.fbook.example/delta">f</a></body>')],
}

ACME, BETA, CORE, DELTA, ECHO = "acme.io", "beta.com", "core.com", "delta.co.uk", "echo.io"

EXPECTED = {
    Q.company_master: ("company_id domain seq priority_score notes", [
        ("c0001", ACME, 1, 4, "dup:registry; dup:directory(digital-marketing)"), ("c0002", BETA, 2, 3, None), ("c0003", DELTA, 1, 2, None),
        ("c0004", ECHO, 3, 1, None), ("c0005", CORE, 7, 1, None)]),
    Q.company_notes_audit: ("domain position note source seq", [
        (ACME, 1, "dup:registry", "registry", 3), (ACME, 2, "dup:directory(digital-marketing)", "directory", 2)]),
    Q.company_profiles: ("domain linkedin_url industries founded_year last_funding_type review_count borrowed", [
        (ACME, f"{L}/company/acme-inc", "digital-marketing", 2014, "Seed", None, ["industries"]), (BETA, f"{L}/company/beta", None, None, "Seed", None, []),
        (DELTA, None, "lead-generation", 1999, None, "14", []), (ECHO, None, "sales-consulting", None, None, "3", []),
        (CORE, f"{L}/company/core", None, 2001, None, None, [])]),
    Q.icp_filter: ("source seq drop_reason", [
        *(("registry", s, None) for s in (1, 2, 3, 7)), ("registry", 4, "no_domain"), ("registry", 5, "country"), ("registry", 6, "headcount"),
        *(("directory", s, None) for s in (1, 2, 3))]),
    Q.drop_audit: ("source rows_in no_domain country headcount duplicate rows_out", [("registry", 7, 1, 1, 1, 1, 3), ("directory", 3, 0, 0, 0, 1, 2)]),
    Q.top_companies: ("position domain", [(1, ACME), (2, BETA), (3, DELTA), (4, ECHO), (5, CORE)]),
    Q.full_info_filter: ("domain founded_year", [(ACME, 2014), (CORE, 2001)]),
    Q.crosstab_margins: ("company_type country companies", [
        ("B2B SaaS", "US", 1), ("B2B SaaS", "CA", 1), ("B2B SaaS", "UK", 1), ("B2B SaaS", "All", 3), ("Lead Generation Agency", "UK", 1),
        ("Lead Generation Agency", "All", 1), ("Sales Consulting", "AU", 1), ("Sales Consulting", "All", 1),
        ("All", "US", 1), ("All", "CA", 1), ("All", "UK", 2), ("All", "AU", 1), ("All", "All", 5)]),
    Q.funding_signal: ("domain funding_recency_months funding_intent", [
        (ACME, 4, "HIGH"), (BETA, 18, "MED"), (CORE, None, None), (DELTA, None, None), (ECHO, None, None)]),
    Q.people_union: ("domain full_name title source", [
        (ACME, "Ann Lee", "Head of Sales", "feed_a"), (ACME, "Bob Ray", "CEO", "feed_a"), (ACME, "Cy Fox", "Engineer", "feed_a"),
        (BETA, "Dan Fox", "VP of Sales", "feed_a"), (DELTA, "Gil Roe", "Founder", "feed_a"), (DELTA, "Hal Moe", "SDR", "feed_b"),
        ("nowhere.com", "Zed", "CEO", "feed_b"), (ECHO, "Ida Low", "Founder", "feed_b")]),
    Q.people_attach: ("full_name company_id company_name", [
        ("Ann Lee", "c0001", "Acme"), ("Bob Ray", "c0001", "Acme"), ("Cy Fox", "c0001", "Acme"), ("Dan Fox", "c0002", "Beta"),
        ("Gil Roe", "c0003", "Delta Agency"), ("Hal Moe", "c0003", "Delta Agency"), ("Ida Low", "c0004", "Echo")]),
    Q.people_discovery: ("full_name seniority_rank is_sales excluded_vp_sales is_contact company_qualified", [
        ("Ann Lee", 1, True, False, True, True), ("Bob Ray", 3, False, False, True, True), ("Cy Fox", 4, False, False, False, True),
        ("Dan Fox", 1, True, True, False, True), ("Gil Roe", 3, False, False, True, True), ("Hal Moe", 2, True, False, True, True),
        ("Ida Low", 3, False, False, True, False)]),
    Q.qualified_contacts: ("full_name", [("Ann Lee",), ("Bob Ray",), ("Gil Roe",), ("Hal Moe",)]),
    Q.company_flags: ("domain has_sales_role has_sales_leader contacts", [
        (ACME, True, True, 2), (BETA, True, False, 0), (DELTA, True, False, 2), (ECHO, False, False, 0)]),
    Q.lost_companies: ("domain company_id", [(BETA, "c0002")]),
    Q.qualification_summary: (
        "companies_searched companies_qualified companies_disqualified companies_lost people_in contacts_kept people_dropped rank1 rank2 rank3 rank4",
        [(4, 3, 1, 1, 7, 4, 3, 1, 1, 2, 0)]),
    Q.lead_sheet: ("domain contact_name contact_seniority email email_status is_primary_contact has_sales_leader dm_source", [
        (ACME, "Ann Lee", "Sales Leader", None, None, "No", "Yes", "feed_a"), (ACME, "Bob Ray", "Founder/CEO", "bob@acme.io", "VALID", "Yes", "Yes", "feed_a"),
        (DELTA, "Gil Roe", "Founder/CEO", None, None, "No", "No", "feed_a"), (DELTA, "Hal Moe", "Sales/Growth", None, None, "Yes", "No", "feed_b")]),
    Q.moved_contacts: ("domain full_name new_domain new_company_id new_is_lead replacements", [(DELTA, "Hal Moe", ACME, "c0001", True, 0)]),
    Q.email_gap_list: ("domain contact_name priority_score", [(DELTA, "Hal Moe", 2)]),
    Q.gap_alternates: ("domain contact_name contact_title has_alternate", [(DELTA, "Gil Roe", "Founder", True)]),
    Q.gap_companies: ("stage domain", [("round_one", DELTA)]),
    Q.best_waterfall_contact: ("domain seq contact_class", [(ACME, 6, "Other"), (DELTA, 4, "Founder/CEO")]),
    Q.waterfall_round_two: ("contact_name email email_status is_primary_contact dm_source", [
        ("Ann Lee", None, None, "No", "feed_a"), ("Bob Ray", "bob@acme.io", "VALID", "No", "feed_a"),
        ("Kim Poe", "kim@acme.io", "VALID (clay-waterfall)", "Yes", "web+clay"), ("Gil Roe", "gil@delta-mail.com", "VALID (clay-waterfall)", "Yes", "feed_a"),
        ("Hal Moe", None, None, "No", "feed_b")]),
    Q.email_guesses: ("domain contact_name guess pattern support taken", [(ACME, "Ann Lee", "ann@acme.io", "first", 2, False)]),
    Q.stale_contacts: ("contact_name is_primary_contact seen_at new_employer replacement", [("Ann Lee", "No", NOW, "Nova", "Bob Ray")]),
    Q.repeat_recipients: ("recipient", []),
    Q.reserve_ranking: ("position domain intent hiring tech_stack_tier funding_intent searched", [
        (1, BETA, 16, False, "HIGH", "MED", True), (2, CORE, 15, True, None, None, False), (3, ECHO, 15, True, None, None, True)]),
    Q.lead_changes: ("domain change old_rank new_rank gained lost", [(ACME, "same", 1, 1, ["new_hire"], []), (DELTA, "same", 2, 2, [], [])]),
    Q.email_coverage: ("contacts emailed_contacts valid_emails companies covered_companies gap_companies", [(5, 3, 3, 2, 2, 0)]),
    Q.signal_targets: ("kind target domain", [
        ("people", f"{L}/company/acme-inc", ACME), ("people", f"{L}/company/beta", BETA), ("people", f"{L}/company/core", CORE),
        ("posts", f"{L}/in/bob", ACME), ("posts", f"{L}/in/hal", DELTA), ("tenure", f"{L}/in/ann", ACME)]),
    Q.pending_work: ("domain", [(CORE,)]),
    Q.lookup_batches: ("target", []),
    Q.jobs_match: ("seq domain is_core", [(1, ACME, True), (2, ACME, False)]),
    Q.hiring_signal: ("domain hiring_signal hiring_job_title hiring_job_url hiring_source hiring_date", [
        (ACME, "Yes", "SDR", "j1", "linkedin", dt.date(2026, 9, 1)), (DELTA, "Yes", "SDR", "u", "web", None)]),
    Q.tech_stack_signal: ("domain tech_stack_tools tech_stack_tier", [(ACME, "Apollo, HubSpot", "HIGH"), (DELTA, "Gong", "MED")]),
    Q.best_new_hire: ("domain seq months tier role", [(ACME, 1, 4, "HIGH", "Head of Sales")]),
    Q.new_hire_signal: ("domain new_sales_hire_signal new_sales_hire_months", [(ACME, "Yes", 4), (DELTA, "No", None)]),
    Q.post_signal: ("domain linkedin_post_signal linkedin_post_topic linkedin_post_url", [(ACME, "Yes", "HIGH", "p1"), (DELTA, "No", None, None)]),
    Q.company_signals: ("domain hiring_signal tech_stack_tier new_sales_hire_tier funding_intent linkedin_post_topic signal_count", [
        (ACME, "Yes", "HIGH", "HIGH", "HIGH", "HIGH", 5), (DELTA, "Yes", "MED", None, None, None, 1)]),
    Q.signal_evidence: ("domain signal source_table seq level evidence_date detail url", [
        (ACME, "hiring", "job_postings", 1, None, "2026-09-01", "SDR", "j1"), (ACME, "hiring", "job_postings", 2, None, "2026-09-05", "Growth Manager", "j2"),
        (ACME, "hiring", "research_notes", 4, None, None, None, None), (ACME, "tech_stack", "research_notes", 1, "HIGH", None, "Apollo, HubSpot", None),
        (ACME, "post", "social_posts", 1, "HIGH", "2026-08-01", "cold email is hard", "p1"),
        (ACME, "new_hire", "member_profiles", 1, "HIGH", None, "Head of Sales", None), (ACME, "funding", "registry_raw", 1, "HIGH", None, "Seed", None),
        (DELTA, "hiring", "research_notes", 3, None, None, "SDR", "u"), (DELTA, "tech_stack", "research_notes", 2, "MED", None, "Gong", None)]),
    Q.unmatched_evidence: ("source_table seq company_name reason suggestion", [
        ("research_notes", 9, "Nobody", "unknown", None), ("research_notes", 10, "ACME, Inc.", "reserve", ACME), ("research_notes", 11, "Echo", "reserve", None)]),
    Q.signal_summary: ("signal level companies", [
        ("hiring", "Yes", 2), ("tech_stack", "HIGH", 1), ("tech_stack", "MED", 1), ("funding", "HIGH", 1), ("funding", "MED", 0),
        ("new_hire", "HIGH", 1), ("new_hire", "MED", 0), ("post", "HIGH", 1), ("post", "MED", 0), ("any", "Yes", 2)]),
    Q.expansion_founders: ("domain full_name title contact_status", [
        (BETA, "Dan Fox", "Founder", "review-left"), (CORE, None, None, "no-match"), (ECHO, "Ida Low", "Founder", "no-linkedin")]),
    Q.lead_scoring: ("contact_name lead_score qualification_notes", [
        *((name, score, "Hiring:SDR | Uses outbound tool:Apollo, HubSpot | New sales leader<=6mo:Head of Sales | Funded<=12mo:Seed"
           " | Posts on cold-email/deliverability(HIGH)" + mail) for name, score, mail in (
               ("Ann Lee", 85, ""), ("Bob Ray", 95, " | Verified email"), ("Kim Poe", 85, " | Verified email"))),
        ("Gil Roe", 49, "Hiring:SDR | CRM:Gong | Verified email"), ("Hal Moe", 34, "Hiring:SDR | CRM:Gong")]),
    Q.consolidated_export: ("rank lead_score tier domain contact_name", [
        (1, 100, "Tier 1 (Hot)", ACME, "Kim Poe"), (2, 70, "Tier 3 (Qualified)", DELTA, "Gil Roe")]),
    Q.final_export: ("rank priority_score lead_score lead_score_tier contact_name", [(1, 100, 85, "A+", "Kim Poe"), (2, 70, 49, "C", "Gil Roe")]),
    Q.full_export: ("priority_score lead_score_tier contact_name", [
        (95, "A+", "Ann Lee"), (100, "A+", "Bob Ray"), (95, "A+", "Kim Poe"), (77, "B", "Gil Roe"), (70, "C", "Hal Moe")]),
    Q.top_leads: ("position contact_name", [(1, "Bob Ray"), (2, "Ann Lee"), (3, "Kim Poe"), (4, "Gil Roe"), (5, "Hal Moe")]),
    Q.top_accounts: ("position domain lead_score tech_stack_tier", [(1, ACME, 95, "HIGH"), (2, DELTA, 49, "MED")]),
    Q.score_summary: ("contacts score_70 score_50 score_30 emailed_50 min_score max_score hot warm qualified", [(5, 3, 3, 5, 2, 34, 95, 1, 0, 1)]),
    Q.pending_listings: ("slug retry", [("acme", True)]),
    Q.profile_page_enrich: ("seq founded_year facebook_url", [
        (1, 1999, "https://www.fbook.example/delta"), (3, 2005, "https://www.fbook.example/echo")]),
}


@pytest.fixture(scope="module")
def world(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("world"))
    for name, rows in TABLES.items():
        schema = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).schema
        rows = [{c: EARLY for c in ("fetched_at", "scraped_at") if c in schema.names} | row for row in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job(spark, world, job):
    columns, want = EXPECTED[job]
    got = job(spark, world).select(*columns.split()).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
