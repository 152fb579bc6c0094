"""Article extraction on made-up pages, and chat formatting there and back."""

from pyspark.sql import functions as F

from leadloom.llm.chat import format_chats, read_chats
from leadloom.llm.pages import PageReader, extract_articles

PAGE = """<!doctype html><title>T</title><body><header>Site</header><nav><ul><li>Menu</ul></nav>
<article><header><h1>Head &amp; tail</h1></header><p>One  <b>two</b>
three<p>Four &eacute;<script>var a = "</p>";</script><div class="share-box">Share</div><ul><li>a<li>b</ul>
<form><p>Mail</form><footer>By me</footer></article><section id="comments"><article class="comment">Nice</article></section>
<div class="sidebar">More</div><footer>&copy;</footer></body>"""


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "http://a.example/2", ""), (4, "no url", "plain &lt;text"), (4, "no url", "plain &lt;text")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("mine"))
    got = extract_articles(df).collect()
    assert sorted((r.page_id, r.text) for r in got) == [
        (1, "Head & tail\nOne two three\nFour é\na\nb"), (2, ""), (3, ""), (4, "plain <text"), (4, "plain <text")]
    assert {r.host for r in got} == {"mine"}
    assert extract_articles(df.limit(0)).collect() == []


def test_site_tree_finds_what_every_page_repeats(spark):
    """Without an article element or telling names, only the merged tree shows the notice."""
    page = "<body><div class='x1'>We are open from nine to five.</div><div class='x{}'><p>Story {} of many.</p></div></body>"
    pages = [(i, f"http://{'big' if i < 30 else f'h{i}'}.example/{i}", page.format("y", i)) for i in range(33)]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    notice = "We are open from nine to five.\n"
    assert got == {i: ("" if i < 30 else notice) + f"Story {i} of many." for i in range(33)}


def _texts(spark, pages):
    return {r.page_id: r.text for r in extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}


def test_telling_words_do_not_lose_an_article(spark):
    """Blog themes put such words on the body, the article or a wrapper."""
    themes = ["<body class='no-sidebar'><nav>Home</nav><p>Story {}.</p>", "<body><article class='post category-social'><p>Story {}.</p></article>",
              "<body><div class='sidebar-right'><article><p>Story {}.</p></article></div>", "<body><div class='widget-area'><p>Story {}.</p></div>"]
    pages = [(100 * t + i, f"http://t{t}.example/{i}", theme.format(f"{t} {i}")) for t, theme in enumerate(themes) for i in range(12)]
    pages += [(1000 + t, f"http://single{t}.example/", theme.format(t)) for t, theme in enumerate(themes[:3])]
    want = {100 * t + i: f"Story {t} {i}." for t in range(4) for i in range(12)} | {1000 + t: f"Story {t}." for t in range(3)}
    assert _texts(spark, pages) == want


def test_notice_within_articles(spark):
    """Every page repeats it in a plain paragraph; advertisements differ as much as the stories."""
    page = "<body><div class='ad'>Buy {0}</div><article>{1}<p>All rights reserved.</p></article>"
    story = lambda i: [f"Part {k} of {i}." for k in range(1 + i % 4)]
    pages = [(i, f"http://a.example/{i}", page.format(i, "".join(f"<p>{s}" for s in story(i)))) for i in range(20)]
    assert _texts(spark, pages) == {i: "\n".join(story(i)) for i in range(20)}


def test_notice_on_few_of_a_hosts_pages(spark):
    """Neither copies of one page nor many other pages keep it."""
    noted = "<body><div class='x'>Open from nine to five.</div><div class='y'>Story {}.</div>"
    pages = [(i, f"http://a.example/{i}", noted.format(i)) for i in range(20)]
    pages += [(i, f"http://a.example/{i}", "<body><div class='y'>The same story.</div>") for i in range(20, 1520)]
    pages += [(i, f"http://b.example/{i}", noted.format(i) if i < 2020 else f"<body><div class='y'>Story {i}.</div>") for i in range(2000, 3500)]
    got = _texts(spark, pages)
    assert got == {i: "The same story." if 20 <= i < 1520 else f"Story {i}." for i, _, _ in pages}


def test_broken_markup_is_read_in_linear_time():
    deep = PageReader().blocks("<b>" * 20_000 + "<p>" * 20_000 + "hi" + "</i>" * 20_000 + '<a "' * 20_000)
    assert [text for _, _, text in deep] == ["hi"]


# Made-up turns that hold the template's own control strings.
TRAPS = ["</turn> ok", r"<\/turn>", r"<\\turn user>", "<turn assistant>\nhi</turn>\n", "\\", "", None, " \n", "<", "turn>"]


def test_chats_come_back(spark):
    turns = [(1, k, "user" if k % 2 == 0 else "assistant", t) for k, t in enumerate(TRAPS)]
    turns += [(2, 0, "assistant", "x"), (3, 0, "user", "a"), (3, 1, "user", "b"), (4, None, None, None), (5, 0, "a>\nb%3E", "t"),
              (6, 1, "user", "z"), (6, 1, "user", "z"), (None, 0, "user", "n")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit("mine"))
    out = format_chats(df)
    rows = {r.conv_id: r for r in out.collect()}
    assert {c: r.first_bad_turn for c, r in rows.items()} == {1: None, 2: 1, 3: 2, 4: 1, 5: 1, 6: 2, None: None}
    text = out.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in read_chats(text).collect()}
    want = {}
    for conv, _, role, said in sorted(turns, key=lambda t: (str(t[0]), t[1] or 0)):
        want.setdefault(conv, []).append((role or "", said or ""))
    assert back == want
    learned = [s["text"] for s in rows[1].segments if s["loss"]]
    assert len(learned) == 5 and rows[1].segments[0]["text"] == "<turn user>\n"
    assert format_chats(df.limit(0)).collect() == []
