"""Company records from stored pages: triage, registry grids, directory
listing cards, highlights, listing URLs and profile pages.

`leadloom.sources.pages.page_parts` cuts each page into raw pieces;
everything here is Spark column logic on those pieces, exploded with
`posexplode` (narrow, no shuffle). The only shuffles are the first-per-slug
choices, which aggregate with `min_by` / `max_by`.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.domains import SuffixRules, host_of, registrable_domain
from ..functions.geo import country_code, location_country, split_location
from ..functions.text import blank_null, collapse_ws, contains_any, is_blank, let, utrim
from ..functions.urls import resolve_redirect

PROFILE_PATH = r"^[a-z][a-z0-9+.\-]*://[^/?#]*/profile/([^/?#]+)/?(?:[?#].*)?$"


def url_path_profile_slug(url: Column | str) -> Column:
    """Slug when the URL path is exactly `/profile/<slug>`; NULL otherwise."""
    return F.nullif(F.regexp_extract(F.lower(utrim(url)), PROFILE_PATH, 1), F.lit(""))


def listing_slug(url: Column | str) -> Column:
    """Slug of a directory listing's URL: the lower-cased segment after `/profile/`."""
    return F.nullif(F.lower(F.regexp_extract(url, "/profile/([^/?#]+)", 1)), F.lit(""))


def cell_text(c: Column) -> Column:
    """Collapsed cell text; NULL when it has no ASCII letter or digit."""
    return let(collapse_ws(c), lambda t: F.when(t.rlike("[A-Za-z0-9]"), t))


def strip_query(c: Column) -> Column:
    """A link without its query; a fragment stays."""
    return F.nullif(F.regexp_replace(utrim(c), r"^([^?#]*)\?[^#]*", "$1"), F.lit(""))


def is_blocked() -> Column:
    """A bot-challenge page: a challenge phrase in the title or the first body text."""
    title = F.lower(F.coalesce("title", F.lit("")))
    body = F.lower(F.substring(F.coalesce("body", F.lit("")), 1, config.TRIAGE_BODY_CHARS))
    return (F.coalesce(contains_any(title, config.BLOCKED_TITLE_PHRASES), F.lit(False))
            | F.coalesce(contains_any(body, config.BLOCKED_BODY_PHRASES), F.lit(False)))


def page_triage(parts: DataFrame) -> DataFrame:
    """blocked (challenge page), empty (no records) or ok, with record counts."""
    blocked = is_blocked()
    named_rows = F.size(F.filter("grid", lambda r: cell_text(r["cells"]["identifier"]).isNotNull()))
    cards = F.size(F.filter("cards", lambda c: c["profile_href"].isNotNull()))
    profile = F.when(url_path_profile_slug("url").isNotNull(), 1).otherwise(0)
    records = (named_rows + cards + profile).cast("long")
    return parts.select(
        "page_id", F.when(blocked, F.lit("blocked")).when(records == 0, F.lit("empty"))
        .otherwise(F.lit("ok")).alias("status"),
        F.when(blocked, F.lit(0).cast("long")).otherwise(records).alias("records"))


def _not_blocked(parts: DataFrame) -> DataFrame:
    return parts.where(~is_blocked())


def grid_page_extract(parts: DataFrame) -> DataFrame:
    """One registry record per named grid row, numbered within its page."""
    with_name = F.filter("grid", lambda r: cell_text(r["cells"]["identifier"]).isNotNull())
    named = _not_blocked(parts).select("page_id", F.posexplode(with_name).alias("_i", "r"))
    cells, links = F.col("r.cells"), F.col("r.links")
    city, region, country = split_location(cell_text(cells["location_identifiers"]))
    return named.select(
        "page_id", (F.col("_i") + 1).alias("row"), cell_text(cells["identifier"]).alias("company_name"),
        strip_query(links["identifier"]).alias("registry_url"),
        strip_query(links["website"]).alias("website"),
        city.alias("hq_city"), region.alias("hq_region"), country.alias("hq_country"),
        cell_text(cells["num_employees_enum"]).alias("employee_range"),
        cell_text(cells["short_description"]).alias("description"),
        cell_text(cells["last_funding_type"]).alias("last_funding_type"),
        F.regexp_replace(strip_query(links["linkedin"]), "/$", "").alias("linkedin_url"))


def listing_classify(pages: DataFrame) -> DataFrame:
    """Category and country of each directory page from its URL."""
    url = F.col("url")
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://([^/?#]*)", 1)
    cat = None
    for c in config.LISTING_CATEGORIES:
        cond = url.contains(c)
        cat = F.when(cond, F.lit(c)) if cat is None else cat.when(cond, F.lit(c))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    segs = F.filter(F.split(F.lower(path), "/"), lambda s: s.isin(*config.LISTING_COUNTRY_SLUGS))
    first = F.get(segs, 0)
    country = None
    for slug, code in config.LISTING_COUNTRY_SLUGS.items():
        country = F.when(first == slug, F.lit(code)) if country is None else country.when(first == slug, F.lit(code))
    return pages.where(host.contains(config.DIRECTORY_HOST_MARK)).select(
        "page_id", cat.alias("category"), country.alias("country"))


_RATED = r"(?i)(?<![0-9.])([0-5](?:\.[0-9])?)\s+([0-9]+)\s+reviews?(?![A-Za-z])"
_REVIEWS = r"(?i)(?<![0-9.])([0-9]+)\s+reviews?(?![A-Za-z])"


def listing_page_extract(parts: DataFrame) -> DataFrame:
    """One listing per profile slug, from its first card by (page, position)."""
    cls = listing_classify(parts.select("page_id", "url"))
    cards = (_not_blocked(parts).select("page_id", F.posexplode("cards").alias("_pos", "c"))
             .withColumn("slug", F.nullif(F.lower(F.regexp_extract("c.profile_href", "/profile/([^/?#]+)", 1)),
                                          F.lit(""))).where(F.col("slug").isNotNull()))
    first = cards.groupBy("slug").agg(F.min_by(F.struct("page_id", "c"), F.struct("page_id", "_pos")).alias("f"))
    text = collapse_ws(F.col("f.c.text"))
    rated = F.regexp_extract(text, _RATED, 0) != ""
    rating = F.when(rated, F.regexp_extract(text, _RATED, 1).cast("double"))
    reviews = F.when(rated, F.regexp_extract(text, _RATED, 2)).otherwise(
        F.nullif(F.regexp_extract(text, _REVIEWS, 1), F.lit("")))
    out = first.select(
        "slug", F.col("f.page_id").alias("page_id"), collapse_ws("f.c.title").alias("company_name"),
        rating.alias("rating"), reviews.try_cast("int").alias("review_count"),
        F.substring(collapse_ws("f.c.tagline"), 1, 300).alias("tagline"),
        F.transform("f.c.highlights", lambda h: collapse_ws(h)).alias("highlights"),
        resolve_redirect(F.col("f.c.visit_href")).alias("website"))
    return out.join(cls, "page_id", "left")


_TEAM = r"(?i)^(?:" + "|".join(b.replace("+", r"\+") for b in config.TEAM_SIZE_BUCKETS) + \
    r"|[0-9][0-9,]*\s*-\s*[0-9][0-9,]*)$"


def highlight_class(h: Column) -> Column:
    compact = F.regexp_replace(h, r"\s", "")
    return (F.when(h.rlike(r"(?i)/\s*hr(?![A-Za-z0-9_])"), F.lit("hourly_rate"))
            .when(compact.rlike(r"^\$[0-9,]+\+?$"), F.lit("min_project_size"))
            .when(h.rlike(_TEAM), F.lit("team_size"))
            .when(h.contains(","), F.lit("location")))


def highlight_pivot(listings: DataFrame) -> DataFrame:
    """First highlight of each class per listing (hourly rate, minimum project,
    team size, location); array functions keep it one row per listing."""
    tagged = F.transform("highlights", lambda h: F.struct(
        collapse_ws(h).alias("v"), highlight_class(collapse_ws(h)).alias("k")))
    df = listings.select("slug", tagged.alias("_h"))

    def first_of(kind: str) -> Column:
        return F.get(F.filter("_h", lambda x: x["k"] == kind), 0)["v"]

    mp = first_of("min_project_size")
    loc = first_of("location")
    parts = F.split(loc, ",")
    return df.select(
        "slug", first_of("hourly_rate").alias("hourly_rate"),
        F.regexp_replace(mp, r"\s", "").alias("min_project_size"),
        first_of("team_size").alias("team_size"), loc.alias("location"),
        blank_null(F.get(parts, 0)).alias("hq_city"),
        F.when(F.size(parts) >= 2, blank_null(F.get(parts, 1))).alias("hq_region"))


def _social(html: Column, host_regex: str, handle: str) -> Column:
    found = F.regexp_extract_all(html, F.lit(rf"(?<![A-Za-z0-9_\-]){host_regex}{handle}"), 0)
    ok = F.filter(found, lambda m: ~F.lower(m).contains(config.DIRECTORY_HOST_MARK))
    return F.when(F.size(ok) > 0, F.concat(F.lit("https://www."), F.get(ok, 0)))


def profile_page_fields(pages: DataFrame, parts: DataFrame) -> DataFrame:
    """Social links, founding year, address and website of the latest profile page per slug.

    The fields are read from each page's markup before anything is shuffled, so
    only they, not the pages, move to find the latest."""
    h = F.col("html")
    wide = r"[A-Za-z0-9_\-%.]+"
    narrow = r"[A-Za-z0-9_]+"
    addr = utrim(F.regexp_extract(h, r"Headquarters ([^<]*)", 1))
    fields = pages.withColumn("slug", url_path_profile_slug("url")).where(F.col("slug").isNotNull()).select(
        "page_id", "slug", "fetched_at",
        _social(h, r"linkd\.example/company/", wide).alias("linkedin_url"),
        _social(h, r"fbook\.example/", wide).alias("facebook_url"),
        _social(h, r"(?:x|twitter)\.example/", narrow).alias("twitter_url"),
        _social(h, r"instagr\.example/", wide).alias("instagram_url"),
        F.regexp_extract(h, r"Founded ([0-9]+)", 1).try_cast("int").alias("founded_year"),
        F.when((F.length(addr) >= 8) & (F.length(addr) <= 120) & addr.contains(","), addr)
        .alias("hq_full_address"))
    site = off_site(resolve_redirect(F.col("visit_href")))
    ok = _not_blocked(parts).select("page_id", site.alias("website"))
    names = ["linkedin_url", "facebook_url", "twitter_url", "instagram_url", "founded_year", "hq_full_address", "website"]
    return fields.join(ok, "page_id").groupBy("slug").agg(
        F.max_by(F.struct(*names), F.struct("fetched_at", "page_id")).alias("f")).select("slug", "f.*")


def off_site(link: Column) -> Column:
    """`link` if it leads away from the directory, else NULL."""
    host = host_of(link)
    return F.when((host != "") & ~host.contains(config.DIRECTORY_HOST_MARK), link)


def profile_page_enrich(directory: DataFrame, fields: DataFrame) -> DataFrame:
    """Fill each listing's blank profile fields from its profile page."""
    d = directory.withColumn("slug", listing_slug("directory_url"))
    f = fields.select("slug", *[F.col(c).alias("_p_" + c) for c in fields.columns if c != "slug"])
    j = d.join(f, "slug", "inner")

    def fill(c: str, mine: Column | None = None) -> Column:
        return F.coalesce(blank_null(c) if mine is None else mine, F.col("_p_" + c)).alias(c)

    # Listings write the year in several ways, such as `1988.0` and `Founded 1993`.
    year = F.regexp_extract(F.coalesce("founded_year", F.lit("")), "(?:19|20)[0-9]{2}", 0).try_cast("int")
    return j.select("seq", fill("linkedin_url"), fill("facebook_url"), fill("twitter_url"),
                    fill("instagram_url"), fill("founded_year", year), fill("hq_full_address"))


PROFILE_FIELDS = ("linkedin_url", "facebook_url", "twitter_url", "instagram_url", "founded_year", "hq_full_address")


def pending_listings(directory: DataFrame, listings: DataFrame, pages: DataFrame, fields: DataFrame, force: bool = False) -> DataFrame:
    """Listings, from the feed or from stored pages, of which no profile field is known from the feed or a profile page.

    `retry` says that a profile page was stored, but gave nothing. With `force` every listing counts as pending."""
    fed = directory.select(listing_slug("directory_url").alias("slug"), reduce(or_, [~is_blank(c) for c in PROFILE_FIELDS]).alias("known"))
    read = fields.select("slug", reduce(or_, [F.col(c).isNotNull() for c in PROFILE_FIELDS]).alias("known"))
    listed = fed.withColumn("listed", F.lit(True)).unionByName(listings.select("slug", F.lit(False).alias("known"), F.lit(True).alias("listed"))) \
        .unionByName(read.withColumn("listed", F.lit(False)))
    fetched = pages.select(url_path_profile_slug("url").alias("slug")).where("slug is not null").distinct().withColumn("retry", F.lit(True))
    pending = listed.where("slug is not null").groupBy("slug").agg(F.bool_or("listed").alias("listed"), F.bool_or("known").alias("known")) \
        .where("listed" if force else "listed and not known")
    return pending.join(fetched, "slug", "left").select("slug", F.coalesce("retry", F.lit(False)).alias("retry"))


def compare_fields(left: DataFrame, right: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One row for each row of `left` and each of `fields`: its value there and in the row of `right` with the same keys, and how they
    compare, ignoring case. Keys are unique on both sides."""
    other = right.select(*keys, F.struct(*[blank_null(f).alias(f) for f in fields]).alias("_r"))
    pairs = [F.struct(F.lit(f).alias("field"), blank_null(f).alias("left_value"), F.col("_r")[f].alias("right_value")) for f in fields]
    a, b = F.col("left_value"), F.col("right_value")
    return left.join(other, keys, "left").select(*keys, F.inline(F.array(*pairs))).withColumn(
        "outcome", F.when(F.lower(a) == F.lower(b), "match").when(a.isNotNull() & b.isNotNull(), "differ")
        .when(a.isNotNull(), "left_only").when(b.isNotNull(), "right_only").otherwise("neither"))


def crawl_vs_raw(parts: DataFrame, registry: DataFrame, directory: DataFrame, rules: SuffixRules) -> DataFrame:
    """Company fields read from stored pages next to the raw feeds' values for the same registry or directory page."""
    organisation = lambda c: F.nullif(F.lower(utrim(F.regexp_extract(c, "/organization/([^/?#]*)", 1))), F.lit(""))

    def side(df: DataFrame, source: str, key: Column, order: Column, country: Column, size: str) -> DataFrame:
        fields = {"company_name": F.col("company_name"), "domain": registrable_domain("site", rules), "hq_city": F.col("hq_city"),
                  "country": country, "size": F.col(size)}
        named = df.select(F.lit(source).alias("source"), key.alias("company_key"), order.alias("o"), F.struct(*[c.alias(n) for n, c in fields.items()]).alias("f"))
        return named.where("company_key is not null").groupBy("source", "company_key").agg(F.min_by("f", "o").alias("f")).select("source", "company_key", "f.*")

    listings = listing_page_extract(parts)
    cards = listings.join(highlight_pivot(listings).select("slug", "hq_city", "team_size"), "slug", "left")
    code = country_code("hq_country")
    read = side(grid_page_extract(parts).withColumn("site", F.col("website")), "registry", organisation("registry_url"), F.struct("page_id", "row"), code, "employee_range") \
        .unionByName(side(cards.withColumn("site", F.col("website")), "directory", F.col("slug"), F.col("page_id"), F.col("country"), "team_size"))
    fed = side(registry.withColumn("site", F.col("website")), "registry", organisation("registry_url"), F.col("seq"), code, "employee_range") \
        .unionByName(side(directory.withColumn("site", resolve_redirect("website")), "directory", listing_slug("directory_url"), F.col("seq"), code, "team_size"))
    compared = compare_fields(read, fed, ["source", "company_key"], ["company_name", "domain", "hq_city", "country", "size"])
    names = {"left_only": "page_only", "right_only": "raw_only"}
    return compared.select("source", "company_key", "field", F.col("left_value").alias("page_value"), F.col("right_value").alias("raw_value"),
                           F.coalesce(*[F.when(F.col("outcome") == k, v) for k, v in names.items()], "outcome").alias("outcome"))


def crawl_company_records(pages: DataFrame, parts: DataFrame) -> DataFrame:
    """Registry and directory company rows rebuilt from pages: grid rows, and
    listing cards combined with their highlights and profile pages."""
    grid = grid_page_extract(parts).select(
        F.lit("registry").alias("source"), F.col("registry_url").alias("record_key"), "company_name",
        "website", "hq_city", "hq_region", "hq_country", F.col("employee_range").alias("headcount_text"),
        "description", "last_funding_type", "linkedin_url")
    listings = listing_page_extract(parts)
    prof = profile_page_fields(pages, parts).withColumnRenamed("website", "profile_website")
    d = listings.join(highlight_pivot(listings), "slug", "left").join(prof, "slug", "left").select(
        F.lit("directory").alias("source"), F.col("slug").alias("record_key"), "company_name",
        F.coalesce(off_site(F.col("website")), "profile_website").alias("website"),
        "hq_city", "hq_region", F.coalesce(location_country("location"), "country").alias("hq_country"),
        F.col("team_size").alias("headcount_text"), F.col("tagline").alias("description"),
        "linkedin_url", "facebook_url", "twitter_url", "instagram_url", "founded_year", "hq_full_address", "category",
        F.col("country").alias("listing_country"), "rating", "review_count", "hourly_rate", "min_project_size")
    return grid.unionByName(d, allowMissingColumns=True)


def agency_records(pages: DataFrame, parts: DataFrame) -> DataFrame:
    """One record per agency that listing pages name: its first mention's name and
    place, and its website from the card or else from its latest profile page.

    `parts` comes from `agency_parts` over the same pages."""
    about = pages.select("page_id", "fetched_at", url_path_profile_slug("url").alias("own_slug"))
    known = _not_blocked(parts).join(about, "page_id")
    named = known.where("own_slug is null").select("page_id", F.posexplode("agencies").alias("at", "a")).withColumn(
        "slug", F.nullif(F.lower(F.regexp_extract("a.profile_href", "/profile/([^/?#]+)", 1)), F.lit(""))).where("slug is not null")
    first = named.groupBy("slug").agg(F.min_by(F.struct("page_id", "a"), F.struct("page_id", "at")).alias("f")).select(
        "slug", "f.page_id", F.col("f.a.name").alias("company_name"), F.col("f.a.highlights").alias("highlights"),
        off_site(resolve_redirect(F.col("f.a.visit_href"))).alias("card_website"))
    profiles = known.where("own_slug is not null").groupBy(F.col("own_slug").alias("slug")).agg(
        F.max_by(F.struct("visit_href"), F.struct("fetched_at", "page_id")).alias("p"))
    place = highlight_pivot(first).select("slug", "location", "hq_city", "hq_region")
    return first.join(place, "slug").join(profiles, "slug", "left").join(
        listing_classify(pages).select("page_id", "country"), "page_id", "left").select(
        "slug", "page_id", "company_name", "hq_city", "hq_region",
        F.coalesce("country", location_country("location")).alias("country"),
        F.coalesce("card_website", off_site(resolve_redirect(F.col("p.visit_href")))).alias("website"))
