"""Company master: conform both company sources, filter, deduplicate, score, number.

Plan shape: two narrow projections (one per source) are unioned, the filter
and priority are per-row expressions, deduplication is one aggregation
shuffled on `domain` with partial aggregation, and numbering is a range
shuffle (see `ranking.global_rank`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.domains import SuffixRules, registrable_domain
from ..functions.geo import country_code
from ..functions.sizes import headcount_bounds, lenient_int, revenue_bounds
from ..functions.text import blank_null, is_blank
from ..functions.urls import resolve_redirect
from .ranking import global_rank, rank_within

REGISTRY, DIRECTORY = "registry", "directory"


def conform_registry(registry: DataFrame, rules: SuffixRules, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Registry rows in the conformed company shape, with the columns `keep` behind."""
    hmin, hmax = headcount_bounds("employee_range")
    rmin, rmax = revenue_bounds("revenue_range")
    return registry.select(
        F.lit(REGISTRY).alias("source"), F.lit(0).alias("source_rank"), "seq",
        blank_null("company_name").alias("company_name"),
        F.col("website").alias("website_raw"),
        F.col("website").alias("website"),
        registrable_domain("website", rules).alias("domain"),
        country_code("hq_country").alias("country"),
        F.col("employee_range").alias("headcount_text"),
        hmin.alias("headcount_min"), hmax.alias("headcount_max"),
        rmin.alias("revenue_min"), rmax.alias("revenue_max"),
        (~is_blank("last_funding_type")).alias("has_funding_type"),
        "last_funding_type", "last_funding_date",
        F.lit(None).cast("long").alias("review_num"),
        F.lit(None).cast("string").alias("category"),
        "linkedin_url", "facebook_url",
        F.lit(None).cast("string").alias("twitter_url"),
        F.lit(None).cast("string").alias("instagram_url"),
        "founded_year",
        F.lit(config.REGISTRY_COMPANY_TYPE).alias("company_type"), "scraped_at", *keep,
    )


def conform_directory(directory: DataFrame, rules: SuffixRules, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Directory rows in the conformed company shape, with the columns `keep` behind;
    websites are unwrapped from directory redirect links first."""
    hmin, hmax = headcount_bounds("team_size")
    site = resolve_redirect("website")
    cat = F.col("category")
    ctype = None
    for k, v in config.DIRECTORY_CATEGORY_TYPES.items():
        ctype = F.when(cat == k, F.lit(v)) if ctype is None else ctype.when(cat == k, F.lit(v))
    return directory.select(
        F.lit(DIRECTORY).alias("source"), F.lit(1).alias("source_rank"), "seq",
        blank_null("company_name").alias("company_name"),
        F.col("website").alias("website_raw"),
        site.alias("website"),
        registrable_domain(site, rules).alias("domain"),
        country_code("hq_country").alias("country"),
        F.col("team_size").alias("headcount_text"),
        hmin.alias("headcount_min"), hmax.alias("headcount_max"),
        F.lit(None).cast("long").alias("revenue_min"), F.lit(None).cast("long").alias("revenue_max"),
        F.lit(False).alias("has_funding_type"),
        F.lit(None).cast("string").alias("last_funding_type"),
        F.lit(None).cast("string").alias("last_funding_date"),
        lenient_int("review_count").alias("review_num"),
        "category",
        "linkedin_url", "facebook_url", "twitter_url", "instagram_url",
        "founded_year",
        ctype.alias("company_type"), "scraped_at", *keep,
    )


def conform_companies(registry: DataFrame, directory: DataFrame, rules: SuffixRules) -> DataFrame:
    """Bag union of both sources (registry first), one row per (source, seq)."""
    return conform_registry(registry, rules).unionByName(conform_directory(directory, rules))


def with_priority(companies: DataFrame, icp: config.Icp = config.Icp()) -> DataFrame:
    """Add `priority_score` 0-4: size fit (2 inside the band, 1 overlapping),
    revenue inside the window, registry funding evidence, 5+ directory reviews."""
    lo, hi = icp.headcount
    rlo, rhi = icp.revenue
    hmin, hmax = F.col("headcount_min"), F.col("headcount_max")
    size = (F.when((hmin >= lo) & (hmax <= hi), 2)
            .when((hmax >= lo) & (hmin <= hi), 1).otherwise(0))
    revenue = F.when((F.col("revenue_min") >= rlo) & (F.col("revenue_max") <= rhi), 1).otherwise(0)
    funding = F.when((F.col("source") == REGISTRY) & F.col("has_funding_type"), 1).otherwise(0)
    reviews = F.when((F.col("source") == DIRECTORY) & (F.col("review_num") >= 5), 1).otherwise(0)
    return companies.withColumn("priority_score", (size + revenue + funding + reviews).cast("int"))


def with_icp_filter(companies: DataFrame, icp: config.Icp = config.Icp()) -> DataFrame:
    """Add `drop_reason` (first failed rule: no_domain, country, headcount) and `kept`."""
    lo, hi = icp.headcount
    hmin, hmax = F.col("headcount_min"), F.col("headcount_max")
    reason = (F.when(F.col("domain").isNull(), F.lit("no_domain"))
              .when(~F.coalesce(F.col("country").isin(*icp.countries), F.lit(False)), F.lit("country"))
              .when(hmin.isNull() | hmax.isNull() | ~((hmax >= lo) & (hmin <= hi)), F.lit("headcount")))
    return companies.withColumn("drop_reason", reason).withColumn("kept", reason.isNull())


def _dup_note() -> F.Column:
    cat = blank_null("category")
    return (F.when(F.col("source") == REGISTRY, F.lit("dup:registry"))
            .when(cat.isNull(), F.lit("dup:directory"))
            .otherwise(F.concat(F.lit("dup:directory("), cat, F.lit(")"))))


def company_master(filtered: DataFrame) -> DataFrame:
    """One row per domain among kept rows, numbered `c0001`...

    The earliest registry row wins, else the earliest directory row. Rows
    delivered twice (same source and seq) count once, so the input need not
    be de-duplicated first.
    Numbering orders by priority desc, reviews desc (registry and non-numeric
    counts 0), then arrival.
    """
    kept = filtered.where("kept")
    fields = [c for c in kept.columns if c not in ("domain",)]
    master = kept.groupBy("domain").agg(F.min_by(F.struct(*fields), F.struct("source_rank", "seq")).alias("w")).select("domain", "w.*")
    reviews = F.when(F.col("source") == DIRECTORY, F.coalesce("review_num", F.lit(0))).otherwise(0)
    ranked = global_rank(
        master.withColumn("_reviews", reviews),
        [F.col("priority_score").desc(), F.col("_reviews").desc(),
         F.col("source_rank").asc(), F.col("seq").asc()],
        out="position")
    return ranked.drop("_reviews").withColumn(
        "company_id", F.format_string("c%04d", F.col("position")))


def folded_rows(filtered: DataFrame, master: DataFrame) -> DataFrame:
    """The kept rows that stand behind another row of their domain: `position` in the domain by arrival, and the `note` on each.

    Rows delivered twice count once."""
    rest = filtered.where("kept").dropDuplicates(["source", "seq"]).join(master.select("source", "seq"), ["source", "seq"], "left_anti")
    return rank_within(rest.select("domain", "source", "source_rank", "seq", "scraped_at", _dup_note().alias("note")),
                       "domain", ["source_rank", "seq"])


def with_notes(master: DataFrame, folded: DataFrame) -> DataFrame:
    """The master with `notes`: those of each company's folded rows in order of arrival; NULL without any."""
    notes = folded.groupBy("domain").agg(F.array_sort(F.collect_list(F.struct("position", "note"))).alias("_n")).select(
        "domain", F.array_join("_n.note", "; ").alias("notes"))
    return master.join(notes, "domain", "left")


def _profile(df: DataFrame, renamed: dict[str, str]) -> Column:
    """The profile columns of a source row as one struct, trimmed; NULL where blank or where the source lacks them."""
    def value(name: str) -> Column:
        source = renamed.get(name, name)
        text = F.nullif(blank_null(source), F.lit("N/A")) if source in df.columns else F.lit(None).cast("string")
        return F.nullif(F.regexp_extract(text, r"(?:19|20)[0-9]{2}", 0), F.lit("")) if name == "founded_year" else text
    return F.struct(*[value(c).alias(c) for c in config.PROFILE_COLUMNS]).alias("profile")


def company_profiles(registry: DataFrame, directory: DataFrame, master: DataFrame, rules: SuffixRules) -> DataFrame:
    """One full profile per master company: each column has the chosen row's value or, where that is blank, the first
    that a folded row has, by arrival. `borrowed` names the columns filled from folded rows.

    All columns come from one aggregation, in which a domain with very many rows is combined before the shuffle."""
    rows = conform_registry(registry, rules, (_profile(registry, {}),)).unionByName(
        conform_directory(directory, rules, (_profile(directory, {"description": "tagline", "industries": "category"}),)))
    row = F.struct("source_rank", "seq")
    first = [F.min(F.when(F.col("profile")[c].isNotNull(), F.struct(row.alias("row"), F.col("profile")[c].alias("value")))).alias(c)
             for c in config.PROFILE_COLUMNS]
    found = with_icp_filter(rows).where("kept").groupBy("domain").agg(F.min(row).alias("chosen"), *first)
    borrowed = F.array_compact(F.array(*[F.when(F.col(c)["row"] != F.col("chosen"), F.lit(c)) for c in sorted(config.PROFILE_COLUMNS)]))
    return found.join(master.select("domain", "company_id", "company_name"), "domain").select(
        "domain", "company_id", "company_name",
        *[F.col(c)["value"].cast("int" if c == "founded_year" else "string").alias(c) for c in config.PROFILE_COLUMNS],
        borrowed.alias("borrowed"))


MASTER_COLUMNS = ["company_id", "domain", "source", "seq", "company_name", "country",
                  "headcount_min", "headcount_max", "revenue_min", "revenue_max",
                  "priority_score", "notes"]


def drop_audit(filtered: DataFrame, master: DataFrame) -> DataFrame:
    """Per source: rows in, drops by rule, duplicates and rows out (they add up)."""
    chosen = master.select("source", "seq", F.lit(True).alias("_chosen"))
    j = filtered.join(chosen, ["source", "seq"], "left")
    out = j.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("drop_reason") == "no_domain").alias("no_domain"),
        F.count_if(F.col("drop_reason") == "country").alias("country"),
        F.count_if(F.col("drop_reason") == "headcount").alias("headcount"),
        F.count_if(F.col("kept") & F.col("_chosen").isNull()).alias("duplicate"),
        F.count_if(F.col("_chosen").isNotNull()).alias("rows_out"))
    sources = filtered.sparkSession.createDataFrame([(REGISTRY,), (DIRECTORY,)], "source string")
    return sources.join(out, "source", "left").select(
        "source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                    ("rows_in", "no_domain", "country", "headcount", "duplicate", "rows_out")])


def top_companies(master: DataFrame, n: int = config.TOP_COMPANIES) -> DataFrame:
    """The first `n` master companies in company_id order."""
    return master.where(F.col("position") <= n).select(
        "position", "company_id", "domain", "company_name", "priority_score")


def full_info_filter(master: DataFrame) -> DataFrame:
    """Master companies whose chosen source row has a complete profile."""
    year = F.regexp_extract(F.coalesce("founded_year", F.lit("")), r"(?:19|20)[0-9]{2}", 0)
    social = None
    for c in ("linkedin_url", "facebook_url", "twitter_url", "instagram_url"):
        cond = ~is_blank(c)
        social = cond if social is None else (social | cond)
    keep = (social & ~is_blank("website_raw") & F.col("headcount_min").isNotNull()
            & F.col("headcount_max").isNotNull() & (year != "") & F.col("country").isNotNull()
            & F.col("company_type").isNotNull())
    return master.where(keep).select("company_id", "domain", year.cast("int").alias("founded_year"))


def crosstab_margins(master: DataFrame) -> DataFrame:
    """Companies by company type and country with `All` margins; a cube
    aggregates both keys in one pass (typing puts untyped rows in `(blank)`)."""
    typed = master.select(F.coalesce("company_type", F.lit("(blank)")).alias("company_type"),
                          "country")
    cube = typed.cube("company_type", "country").agg(
        F.count(F.lit(1)).alias("companies"),
        F.grouping("company_type").alias("_gt"), F.grouping("country").alias("_gc"))
    return cube.select(
        F.when(F.col("_gt") == 1, F.lit("All")).otherwise(F.col("company_type")).alias("company_type"),
        F.when(F.col("_gc") == 1, F.lit("All")).otherwise(F.col("country")).alias("country"),
        F.col("companies").cast("long"))
