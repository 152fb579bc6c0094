"""Default rule sets, thresholds and weights.

Every rule a job applies lives here as plain data so that a team can review
and change it in one place. Operators take these values as arguments with
these defaults; nothing else in the package hard-codes a keyword list.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# The reference date of all recency rules ("today").
AS_OF = _dt.date(2026, 9, 11)

# The day whose lead list today's is compared with.
COMPARED_WITH = _dt.date(2026, 8, 11)

# Country names and abbreviations, compared trimmed and lower-cased, in the
# order they are tried. First match wins.
COUNTRY_ALIASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("US", ("united states", "usa", "us", "u.s.", "u.s.a.", "america")),
    ("UK", ("united kingdom", "uk", "u.k.", "great britain", "britain", "england",
            "scotland", "wales", "northern ireland")),
    ("CA", ("canada", "ca")),
    ("AU", ("australia", "au", "aus")),
)

# The 50 US state codes and DC, compared case-sensitively.
US_STATE_CODES = (
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO "
    "MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC"
).split()

# Country names at the end of directory locations, where `CA` is California.
LOCATION_COUNTRIES = {
    "england": "UK", "scotland": "UK", "wales": "UK", "northern ireland": "UK", "united kingdom": "UK", "uk": "UK",
    "united states": "US", "usa": "US", "canada": "CA", "australia": "AU",
}

# The 13 Canadian province and territory codes, compared case-sensitively.
CA_PROVINCE_CODES = "AB BC MB NB NL NS NT NU ON PE QC SK YT".split()

# Countries accepted by the ideal customer profile.
ICP_COUNTRIES = ("US", "UK", "CA", "AU")

# Target headcount band of the ideal customer profile (inclusive).
ICP_HEADCOUNT = (11, 200)

# Revenue window that earns a priority point (inclusive, dollars).
ICP_REVENUE = (500_000, 20_000_000)

# Upper bound used for open-ended headcount buckets such as `10,000+`.
OPEN_HEADCOUNT_MAX = 999_999

# What a company's full profile holds.
PROFILE_COLUMNS = (
    "linkedin_url", "facebook_url", "twitter_url", "instagram_url", "hq_city", "hq_region", "hq_full_address", "industries",
    "description", "founded_year", "founders", "last_funding_type", "hourly_rate", "min_project_size", "rating", "review_count",
)

# Columns of the raw registry feed besides arrival order and time.
REGISTRY_COLUMNS = (
    "source", "company_name", "registry_url", "website", "linkedin_url", "facebook_url", "hq_city", "hq_region",
    "hq_country", "hq_regions", "employee_range", "revenue_range", "industries", "primary_industry", "description",
    "founded_year", "company_type", "last_funding_type", "last_funding_amount", "last_funding_date", "founders",
    "num_founders", "registry_rank", "growth_confidence", "growth_score_tier", "operating_status",
)

# Where the registry's company pages stand.
REGISTRY_PAGES = "https://www.fundreg.example/organization/"

# Registry revenue buckets: exact trimmed text -> (min, max) dollars.
REVENUE_BUCKETS: dict[str, tuple[int, int]] = {
    "Less than $1M": (0, 1_000_000),
    "$1M to $10M": (1_000_000, 10_000_000),
    "$10M to $50M": (10_000_000, 50_000_000),
    "$50M to $100M": (50_000_000, 100_000_000),
}

# Directory categories and the company type each one implies.
DIRECTORY_CATEGORY_TYPES: dict[str, str] = {
    "digital-marketing": "Digital Marketing Agency",
    "lead-generation": "Lead Generation Agency",
    "sales-consulting": "Sales Consulting",
}

# Company type of every registry row.
REGISTRY_COMPANY_TYPE = "B2B SaaS"

# Number of master companies that form the working account list.
TOP_COMPANIES = 180

# ---------------------------------------------------------------------------
# Title rules. Phrases are matched as lower-case substrings unless listed
# under a whole-word key. Tiers are tried in order; the first match wins.
# ---------------------------------------------------------------------------

DISCOVERY_TIER1 = ("vp sales", "vp of sales", "head of sales", "sales director",
                   "director of sales", "chief revenue", "cro")
DISCOVERY_TIERS: tuple[tuple[int, tuple[str, ...]], ...] = (
    (1, DISCOVERY_TIER1),
    (2, ("growth", "revops", "revenue operations", "revenue ops")),
    (3, ("founder", "ceo", "chief executive", "owner")),
)

QUALIFY_TIERS: tuple[tuple[int, tuple[str, ...]], ...] = (
    (1, DISCOVERY_TIER1 + ("chief sales", "head of revenue", "vp revenue", "vp of revenue")),
    (2, ("revops", "revenue operations", "sales manager", "business development",
         "account executive", "sdr", "bdr", "sales development", "head of growth",
         "vp growth", "vp of growth")),
    (3, ("founder", "ceo", "chief executive", "owner", "president")),
)

# Recovery classes: (label, substrings, whole words).
RECOVERY_CLASSES: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("Founder/CEO", ("founder", "ceo", "chief executive", "president"), ()),
    ("Sales Leader", ("chief revenue", "vp", "vice president", "head of sales",
                      "head of revenue", "head of growth", "head of business",
                      "director of sales"), ("cro",)),
    ("Sales/Growth", ("sales", "growth", "business development", "revenue"), ("bdr", "sdr")),
)
RECOVERY_OTHER = "Other"
# Preference of recovery classes when choosing a waterfall contact (best first).
RECOVERY_PREFERENCE = ("Founder/CEO", "Sales Leader", "Sales/Growth", "Other")

# Seniority labels by qualify rank; any other rank is "Other".
SENIORITY_LABELS = {1: "Sales Leader", 2: "Sales/Growth", 3: "Founder/CEO"}

# Contact rules.
SALES_WORDS = ("sales", "cro", "bdr", "sdr")
SALES_SUBSTRINGS = ("revenue", "business development")
NON_CONTACT_SUBSTRINGS = ("assistant", "board member", "board of advisor", "product owner")
NON_CONTACT_WORDS = ("advisor", "investor", "coach")
EXECUTIVE_WORDS = ("ceo", "owner")

# Job postings: target titles and core sales-development titles (substrings).
JOB_TARGET_TITLES = ("sales development representative", "sdr",
                     "business development representative", "bdr", "outbound",
                     "growth", "gtm", "go to market")
JOB_CORE_TITLES = ("sdr", "bdr", "sales development", "business development representative",
                   "outbound")
JOB_WINDOW_DAYS = 30

# Corporate endings stripped, repeatedly, from company-page slugs.
SLUG_SUFFIXES = ("inc", "llc", "ltd", "limited", "co", "corp", "company", "group", "hq", "the")

# Social post topics. HIGH: cold-email pain (substrings). MED: outbound intent.
POST_HIGH_PHRASES = ("cold email", "cold outreach", "deliverabilit", "email warm",
                     "inbox placement", "spam folder", "sender reputation",
                     "domain reputation", "bounce rate", "open rate", "reply rate",
                     "email sequenc", "cold call", "email warmup", "land in the inbox",
                     "primary inbox")
POST_MED_PHRASES = ("prospect", "pipeline generation", "sales engagement", "scaling sales",
                    "scaling outbound", "book meetings", "booking meetings",
                    "book more meetings", "booking more meetings", "sales development",
                    "lead generation", "sales cadence", "outreach sequence")
POST_MED_WORDS = ("outbound", "sdr", "bdr", "gtm")
POST_SNIPPET_CHARS = 200
BEST_POST_SNIPPET_CHARS = 160

# Sales tools named in research notes.
TECH_HIGH_TOOLS = ("outreach", "salesloft", "apollo", "smartlead", "instantly", "lemlist")
TECH_MED_TOOLS = ("hubspot", "salesforce", "gong", "clay")

# Recency tiers, in months.
FUNDING_HIGH_MONTHS = 12
FUNDING_MED_MONTHS = 24
NEW_HIRE_MAX_MONTHS = 12
NEW_HIRE_HIGH_MONTHS = 6

# Email outcomes.
DEFAULT_EMAIL_STATUS = "VALID"
WATERFALL_STATUS = "VALID (clay-waterfall)"
WATERFALL_SOURCE = "clay-waterfall"
WATERFALL_INSERT_SOURCE = "web+clay"
DIRECTORY_EMAIL_SOURCE = "email_directory"

# How companies form the local part of an address, in the order they are tried. `f` is the first name's initial.
EMAIL_PATTERNS = ("first.last", "firstlast", "flast", "f.last", "first", "last")

# Page triage phrases.
BLOCKED_TITLE_PHRASES = ("just a moment", "attention required", "checking your browser")
BLOCKED_BODY_PHRASES = ("checking your browser", "verify you are human",
                        "needs to review the security")
TRIAGE_BODY_CHARS = 600

# Directory listing categories (searched in page URLs, in this order) and the
# country slugs of listing pages.
LISTING_CATEGORIES = ("digital-marketing", "lead-generation", "sales-consulting")
LISTING_COUNTRY_SLUGS: dict[str, str] = {
    "us": "US", "united-states": "US",
    "uk": "UK", "united-kingdom": "UK", "gb": "UK",
    "canada": "CA", "ca": "CA",
    "australia": "AU", "au": "AU",
}
DIRECTORY_HOST_MARK = "agencydir"

# Directory listing quotas per category; other categories share the total.
CATEGORY_TARGETS: dict[str, int] = {
    "digital-marketing": 1600,
    "lead-generation": 1600,
    "sales-consulting": 800,
}
QUOTA_TOTAL = 4000
# Most listings that one country may add to a category.
COUNTRY_CAPS: dict[str, int] = {"digital-marketing": 400, "lead-generation": 400, "sales-consulting": 200}

# Team-size buckets a directory card shows.
TEAM_SIZE_BUCKETS = ("2 - 9", "10 - 49", "50 - 249", "250 - 999", "1,000+", "freelancer")

# Social hosts read from profile pages (configuration, not logic).
SOCIAL_HOSTS = {
    "linkedin_url": "linkd.example/company/",
    "facebook_url": "fbook.example/",
    "twitter_url": ("x.example/", "twitter.example/"),
    "instagram_url": "instagr.example/",
}

# Tier names of the consolidated deliverable and grades of the full export.
TIER_HOT, TIER_WARM, TIER_QUALIFIED = "Tier 1 (Hot)", "Tier 2 (Warm)", "Tier 3 (Qualified)"


@dataclass(frozen=True)
class ScoreWeights:
    """Points of each lead-score component (the total is capped at 100)."""

    hiring: int = 15
    tech_high: int = 12
    tech_med: int = 4
    new_hire_high: int = 10
    new_hire_med: int = 6
    funding_high: int = 8
    funding_med: int = 4
    post_high: int = 10
    post_med: int = 3
    email: int = 15
    sales_leader: int = 20
    founder_or_growth: int = 15
    other_seniority: int = 5
    has_sales_leader: int = 10
    cap: int = 100
    hiring_title_chars: int = 40


@dataclass(frozen=True)
class Rescale:
    """Min-max rescale window of deliverable scores."""

    lo: float = 70.0
    hi: float = 100.0


@dataclass(frozen=True)
class Icp:
    """Ideal customer profile used by the company filter and priority."""

    countries: tuple[str, ...] = ICP_COUNTRIES
    headcount: tuple[int, int] = ICP_HEADCOUNT
    revenue: tuple[int, int] = ICP_REVENUE
