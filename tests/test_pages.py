"""Generated pages give back the rows they were made from."""

from leadloom.operators import pages as P
from leadloom.sources.pages import agency_parts, page_parts, parse_html

# Made-up companies rendered into a registry grid page, a directory listing
# page, a challenge page and a profile page for this test.
GRID = ("<html><head><title>Search</title></head><body><grid-body>"
        "<grid-row><grid-cell class='column-id-identifier'><a href='/organization/acme-hq?tab=1'>Acme &amp; Co</a>"
        "</grid-cell><grid-cell class='column-id-website'><a href='https://acme.io/?src=g'>acme.io</a></grid-cell>"
        "<grid-cell class='column-id-location_identifiers'>Leeds, West Yorkshire, United Kingdom</grid-cell>"
        "<grid-cell class='column-id-num_employees_enum'>11-50</grid-cell>"
        "<grid-cell class='column-id-linkedin'><a href='https://linkd.example/company/acme/?trk=1'>in</a></grid-cell>"
        "</grid-row><grid-row><grid-cell class='column-id-identifier'><a href='/organization/'>&nbsp;</a>"
        "</grid-cell></grid-row>"
        "<grid-row><grid-cell class='column-id-identifier'><a href='/organization/beta'>Beta</a></grid-cell>"
        "<grid-cell class='column-id-location_identifiers'>Austin, USA</grid-cell></grid-row>"
        "</grid-body></body></html>")
LIST = ("<html><head><title>Top</title></head><body><ul>"
        "<li class='provider-list-item'><h3 class='provider__title'><a href='/profile/Gamma-Labs'>Gamma  Labs</a></h3>"
        "<span>4.5</span><a>12 reviews</a><p class='provider__tagline'>We sell.</p>"
        "<div class='provider__highlights-item'>$100 - $149 / hr</div>"
        "<div class='provider__highlights-item'>Denver, CO</div>"
        "<div class='provider__highlights-item'>$1,000+</div>"
        "<div class='provider__highlights-item'>10 - 49</div>"
        "<a class='website-link__item' href='https://r.agencydir.example/redirect?u=https%3A%2F%2Fgamma.io'>Visit Website</a>"
        "</li><li class='provider-list-item'><h3 class='provider__title'>No link</h3></li></ul></body></html>")
BLOCKED = "<html><head><title>Just a moment...</title></head><body>Checking your browser</body></html>"
PROFILE = ("<html><body><div>Founded 1999</div><div>Headquarters 1 Main St, Denver, CO</div>"
           "<a href='https://www.fbook.example/agencydir'>dir</a><a href='https://fbook.example/gamma'>fb</a>"
           "<a href='https://x.example/gamma_io'>x</a></body></html>")


def _pages(spark):
    rows = [(1, "https://www.fundreg.example/discover?page=1", GRID),
            (2, "https://agencydir.example/us/agencies/lead-generation", LIST),
            (3, "https://agencydir.example/uk/agencies/x", BLOCKED),
            (4, "https://agencydir.example/profile/gamma-labs", PROFILE)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumn("fetched_at", df.page_id.cast("timestamp")).withColumn("status_code", df.page_id.cast("int"))


def test_triage_grid_cards_and_profile(spark):
    parts = page_parts(_pages(spark))
    tri = {r.page_id: (r.status, r.records) for r in P.page_triage(parts).collect()}
    assert tri == {1: ("ok", 2), 2: ("ok", 1), 3: ("blocked", 0), 4: ("ok", 1)}
    grid = sorted(P.grid_page_extract(parts).collect(), key=lambda r: r.row)
    assert [(g.row, g.company_name) for g in grid] == [(1, "Acme & Co"), (2, "Beta")]
    g = grid[0]
    assert (g.registry_url, g.website, g.linkedin_url) == (
        "/organization/acme-hq", "https://acme.io/", "https://linkd.example/company/acme")
    assert (g.hq_city, g.hq_region, g.hq_country) == ("Leeds", "West Yorkshire", "United Kingdom")
    assert (grid[1].hq_city, grid[1].hq_region, grid[1].hq_country) == ("Austin", None, "USA")
    cards = P.listing_page_extract(parts).collect()
    assert len(cards) == 1
    c = cards[0]
    assert (c.slug, c.company_name, c.rating, c.review_count, c.website, c.category, c.country) == (
        "gamma-labs", "Gamma Labs", 4.5, 12, "https://gamma.io", "lead-generation", "US")
    h = P.highlight_pivot(P.listing_page_extract(parts)).first()
    assert (h.hourly_rate, h.min_project_size, h.team_size, h.location, h.hq_city, h.hq_region) == (
        "$100 - $149 / hr", "$1,000+", "10 - 49", "Denver, CO", "Denver", "CO")
    prof = P.profile_page_fields(_pages(spark), parts).first()
    assert (prof.slug, prof.facebook_url, prof.twitter_url, prof.founded_year, prof.hq_full_address) == (
        "gamma-labs", "https://www.fbook.example/gamma", "https://www.x.example/gamma_io", 1999,
        "1 Main St, Denver, CO")


def test_malformed_pages_do_not_fail(spark):
    # Made-up broken pages: unclosed tags, stray end tags, an empty page and NULL html.
    rows = [(10, "https://www.fundreg.example/q", "<html><body><grid-row><grid-cell class='column-id-identifier'>"
             "<a href='/organization/x'>Xco</grid-row></div></span>"),
            (11, "https://agencydir.example/us/agencies/sales-consulting",
             "<li class='provider-list-item'><a href='/profile/Yco'>Y<p class='provider__tagline'>unclosed"),
            (12, "https://agencydir.example/profile/", ""),
            (13, "https://agencydir.example/profile/zco", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    df = df.withColumn("fetched_at", df.page_id.cast("timestamp")).withColumn("status_code", df.page_id.cast("int"))
    parts = page_parts(df)
    tri = {r.page_id: (r.status, r.records) for r in P.page_triage(parts).collect()}
    assert tri[10] == ("ok", 1) and tri[11] == ("ok", 1) and tri[12] == ("empty", 0) and tri[13] == ("ok", 1)
    assert [r.company_name for r in P.grid_page_extract(parts).collect()] == ["Xco"]
    assert [r.slug for r in P.listing_page_extract(parts).collect()] == ["yco"]


def test_deep_and_unclosed_markup(spark):
    # Made-up broken pages: thousands of unclosed tags, and cards without their end tags.
    deep = "<p>" * 5000 + "<b>" * 5000 + "end"
    assert parse_html(deep).text() == "end"
    cards = "".join(f"<li class='provider-list-item'><a href='/profile/c{i}'>C{i}</a>"
                    f"<div class='provider__highlights-item'>{i} - 9{i}</div>" for i in (1, 2))
    df = spark.createDataFrame(
        [(1, "https://agencydir.example/x", deep), (2, "https://agencydir.example/uk/agencies", f"<ul>{cards}</ul>")],
        "page_id long, url string, html string")
    df = df.withColumn("fetched_at", df.page_id.cast("timestamp")).withColumn("status_code", df.page_id.cast("int"))
    parts = page_parts(df)
    assert {r.page_id: r.status for r in P.page_triage(parts).collect()} == {1: "empty", 2: "ok"}
    assert {r.slug: r.highlights for r in P.listing_page_extract(parts).collect()} == {"c1": ["1 - 91"], "c2": ["2 - 92"]}


def test_company_records_of_each_kind(spark):
    parts = page_parts(_pages(spark))
    rows = {(r.source, r.record_key): r for r in P.crawl_company_records(_pages(spark), parts).collect()}
    r = rows["registry", "/organization/acme-hq"]
    assert (r.company_name, r.website, r.hq_country, r.headcount_text, r.linkedin_url) == (
        "Acme & Co", "https://acme.io/", "United Kingdom", "11-50", "https://linkd.example/company/acme")
    r = rows["directory", "gamma-labs"]
    assert (r.company_name, r.website, r.hq_city, r.hq_region, r.hq_country, r.headcount_text, r.founded_year) == (
        "Gamma Labs", "https://gamma.io", "Denver", "CO", "US", "10 - 49", 1999)
    assert (r.facebook_url, r.twitter_url, r.hq_full_address, r.rating, r.review_count) == (
        "https://www.fbook.example/gamma", "https://www.x.example/gamma_io", "1 Main St, Denver, CO", 4.5, 12)


def test_agencies_without_card_elements(spark):
    # Made-up tiles: a logo link without text, a redirect to the site, a link back into the directory, no country in the URL.
    tile = ("<div><a href='/profile/{0}'><img></a><h3><a href='/profile/{0}?x=1'>{1}</a></h3><p>{2}</p>"
            "<i class='provider__highlights-item'>{3}</i><p>4.8 58 reviews</p>{4}</div>")
    about = "We help growing companies to find their next customers."
    page = "<body>" + tile.format("Acme", "Acme  Ltd", about, "Leeds, England", "<a href='/go?u=https%3A%2F%2Facme.io'>Visit Website</a>") + tile.format(
        "beta", "Beta", about, "San Diego, CA", "<a href='https://agencydir.example/x'>Visit Website</a>") + "</body>"
    rows = [(1, "https://agencydir.example/agencies", page), (2, "https://agencydir.example/uk/agencies", page),
            (3, "https://agencydir.example/profile/Beta", "<a href='beta.com'>Visit Website</a>"), (4, "https://agencydir.example/profile/beta", BLOCKED)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    df = df.withColumn("fetched_at", df.page_id.cast("timestamp"))
    got = {tuple(r) for r in P.agency_records(df, agency_parts(df)).collect()}
    assert got == {("acme", 1, "Acme Ltd", "Leeds", "England", "UK", "https://acme.io"), ("beta", 1, "Beta", "San Diego", "CA", "US", "beta.com")}
