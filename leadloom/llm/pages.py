"""Main text of web pages by a site style tree.

The element trees of all pages of a host are merged by style: a node is the chain of
tags and classes from the root. A node matters by its presentation (what its tags and
classes say, and the entropy of the child styles around it over the host's pages) and by its
content (the entropy of its texts: a notice that every page repeats has none). What has
a low importance is removed from each page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.text import map_texts
from leadloom.session import cut_lineage

NOISE_TAGS = frozenset("nav header footer aside form menu dialog button select template svg iframe".split())
#: Their content is not markup and never text of the page.
RAW_TAGS = frozenset("script style title textarea noscript xmp noembed noframes".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var".split())
#: Words in a class, id or role that speak against a part of a page. On the page's frame they tell of its layout or topics.
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu menubar breadcrumb breadcrumbs header masthead topbar footer sidebar aside complementary contentinfo widget "
    "cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup login search form share "
    "sharing social related recommended comment comments respond disqus replies pagination pager copyright legal "
    "disclaimer skip hidden".split())
FRAME_TAGS = frozenset("html body main article".split())
#: An open element of the left kind ends where one of the right kinds starts.
ENDED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
#: Implied ends do not reach beyond these.
SCOPES = frozenset("ul ol dl table select article section div main body".split())

_OPENS = re.compile(r"<(?=/?[a-zA-Z]|[!?])")
#: A quote counts only after an equals sign, and a tag without its `>` runs to the page's end.
_TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)"
    r"((?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z))", re.S)
_MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

#: Presentation by tags and classes alone. `NOISE` is navigation, hidden text and the like. Advertisements differ from
#: page to page as articles do, so that no content could speak for it.
NOISE, OUTSIDE, WORDED, PLAIN, ARTICLE = 0.0, 0.1, 0.5, 0.8, 1.0


@dataclass(frozen=True)
class Node:
    """An open element: its tag, the merged node it belongs to and that node's parent, what speaks against it
    (3 its tag, 2 a word above its container, 1 another word, 0 nothing), and the container it stands in
    (2 article, 1 main, 0 none)."""

    tag: str
    style: int = 0
    within: int = 0
    noise: int = 0
    zone: int = 0
    marked: bool = False  # a class or id between the container and here


def child(parent: Node, tag: str, attributes: str) -> Node:
    """The node of an element with these attributes below `parent`."""
    marks = sorted({w.lower() for m in _MARK.finditer(attributes) for w in re.split(r"\s+", m[1] or m[2] or m[3] or "") if w})
    plain = [re.sub(r"\d+", "", w) for w in marks]
    worded = any(part in NOISE_WORDS for w in plain for part in re.split(r"[-_:]+", w))
    container = {"article": 2, "main": 1}.get(tag, 1 if "main" in marks and "role" in attributes.lower() else 0)
    opens = container > parent.zone
    # An article within an article is a comment or a teaser.
    framed = opens or (tag in FRAME_TAGS and not container)
    noise = 2 if opens and parent.noise == 1 else max(parent.noise, int(worded and not framed))
    # An article's own header holds its title.
    if _HIDDEN.search(attributes) or (tag in NOISE_TAGS and not (tag == "header" and parent.zone == 2)):
        noise = 3
    if tag in INLINE_TAGS and not marks:
        style, within = parent.style, parent.within
    else:
        style, within = xxhash.xxh64_intdigest(f"{parent.style}/{tag}.{'.'.join(plain)}") >> 1, parent.style
    return Node(tag, style, within, noise, max(parent.zone, container),
                worded if opens else parent.marked or (bool(marks) and not container))


def presentation(node: Node, main: int) -> float:
    """What tags and classes say of a node on a page whose text stands in containers of the kind `main`."""
    if node.noise == 3 or (node.noise and node.zone < main) or (node.noise == 2 and main):
        return NOISE
    if node.zone < main:
        return OUTSIDE
    if node.noise:
        return WORDED
    return PLAIN if node.marked or not main else ARTICLE


@dataclass
class PageReader:
    """Cuts pages into blocks of text with their nodes. Unclosed and stray tags are legal."""

    known: dict[tuple, Node] = field(default_factory=dict)

    def _child(self, parent: Node, tag: str, attributes: str) -> Node:
        key = (parent, tag, attributes)
        if key not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[key] = child(parent, tag, attributes)
        return self.known[key]

    def _texts(self, page: str) -> Iterator[tuple[Node, str | None]]:
        """(node, text) in page order; a None text ends a block."""
        root, at = Node("", 0), 0
        stack, opened = [root], Counter()
        while True:
            opens = _OPENS.search(page, at)
            if text := page[at:opens.start() if opens else len(page)]:
                yield stack[-1], text
            if not opens:
                return
            tag = _TAG.match(page, opens.start())
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if name not in INLINE_TAGS:
                yield stack[-1], None
            if tag[1]:
                if opened[name]:
                    while (gone := stack.pop().tag) != name:
                        opened[gone] -= 1
                    opened[name] -= 1
                continue
            if name in RAW_TAGS:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            if name in VOID_TAGS:
                continue
            if name not in INLINE_TAGS:
                # A paragraph ends at the next block; list items and cells at their like.
                for depth in range(len(stack) - 1, max(0, len(stack) - 64), -1):
                    tag_here = stack[depth].tag
                    if tag_here == "p" or name in ENDED_BY.get(tag_here, ()):
                        for node in stack[depth:]:
                            opened[node.tag] -= 1
                        del stack[depth:]
                        break
                    if tag_here in SCOPES:
                        break
            stack.append(self._child(stack[-1], name, tag[3]))
            opened[name] += 1

    def blocks(self, page: str) -> list[tuple[Node, float, str]]:
        """(node, presentation, text) of each block; white space is one blank."""
        found, parts, owner = [], [], None
        for node, text in [*self._texts(page), (None, None)]:
            if text is not None:
                # A differently judged inline part, such as a hidden one, is a block of its own.
                if owner is None or node.noise == owner.noise:
                    owner = owner or node
                    parts.append(text)
                    continue
                found.append((owner, parts))
                owner, parts = node, [text]
            elif parts:
                found.append((owner, parts))
                owner, parts = None, []
        clean = [(node, " ".join(html.unescape("".join(parts)).split())) for node, parts in found]
        clean = [(node, text) for node, text in clean if text]
        main = max((node.zone for node, _ in clean if not node.noise), default=0)
        found = [(node, presentation(node, main), text) for node, text in clean]
        if all(shown < PLAIN for _, shown, _ in found):
            # Where words speak against every container, they tell nothing.
            found = [(node, PLAIN if shown == WORDED and node.zone else shown, text) for node, shown, text in found]
        return found


def _hash(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, parts))) >> 1


def _start_articles() -> object:
    """Per page: its blocks without noise, with the keys of their merged nodes and of their texts there."""
    reader = PageReader()
    kind = pa.list_(pa.struct([("node", pa.int64()), ("said", pa.int64()), ("shown", pa.float64()), ("text", pa.string())]))

    def parse(pages: list[bytes | None]) -> list[pa.Array]:
        found = []
        for page in pages:
            blocks = reader.blocks(page.decode("utf-8", "replace")) if page else []
            found.append([{"node": (key := _hash(node.style, shown)), "said": _hash(key, text), "shown": shown, "text": text}
                          for node, shown, text in blocks if shown])
        return [pa.array(found, kind)]
    return parse


def _start_trees() -> object:
    """Per page: a key of its text, and what it adds to its host's tree: each node (`value` null) and
    the texts in it, and for each parent (`shown` null) the sequence of styles below it."""
    reader = PageReader()
    kind = pa.list_(pa.struct([("node", pa.int64()), ("within", pa.int64()), ("shown", pa.float64()), ("value", pa.int64())]))

    def parse(pages: list[bytes | None]) -> list[pa.Array]:
        copies, trees = [], []
        for page in pages:
            blocks = [b for b in reader.blocks(page.decode("utf-8", "replace")) if b[1]] if page else []
            copies.append(_hash(*[text for _, shown, text in blocks if shown >= PLAIN] or [text for _, _, text in blocks]))
            below, tree = defaultdict(list), set()
            for node, shown, text in blocks:
                key = _hash(node.style, shown)
                below[node.within].append(node.style)
                tree |= {(key, node.within, shown, None), (key, node.within, shown, _hash(key, text))}
            tree |= {(parent, None, None, _hash(*styles)) for parent, styles in below.items()}
            trees.append([dict(zip(("node", "within", "shown", "value"), t, strict=True)) for t in tree])
        return [pa.array(copies, pa.int64()), pa.array(trees, kind)]
    return parse


def _site_trees(source: DataFrame, content_weight: float, min_importance: float) -> DataFrame:
    """`host` and `key` of the nodes that matter although their tags and classes speak against
    them, and of the texts that do not matter although their nodes do."""
    # A text stored many times counts once.
    seen = cut_lineage(
        map_texts(source, "copy bigint, tree array<struct<node: bigint, within: bigint, shown: double, value: bigint>>",
                  _start_trees, ["host"])
        .select("row.host", "copy", F.inline("tree")).distinct()
        .groupBy("host", "node", "within", "shown", "value").agg(F.count("*").alias("n")), "style-tree")
    n = F.sum("n")
    entropy = F.when(n > 1, (F.log(n) - F.sum(F.col("n") * F.log("n")) / n) / F.log(n)).otherwise(0.0)
    said = seen.where("shown is not null and value is not null").select("host", "node", "value", "n")
    nodes = seen.where("shown is not null and value is null").select("host", "node", "within", "shown", F.col("n").alias("pages")) \
        .join(said.groupBy("host", "node").agg(entropy.alias("content")), ["host", "node"]) \
        .join(seen.where("shown is null").groupBy("host", F.col("node").alias("within")).agg(entropy.alias("form")), ["host", "within"])

    def importance(content: Column) -> Column:
        # As if two more pages had been as the tags and classes say.
        settled = lambda c: (c * F.col("pages") + F.col("shown") * 2) / (F.col("pages") + 2)
        alone = lambda c: settled(F.when(F.col("pages") > 1, c).otherwise(F.col("shown")))
        return content_weight * alone(content) + (1 - content_weight) * F.col("shown") * (1 + alone(F.col("form"))) / 2

    nodes = cut_lineage(nodes.withColumn("high", importance(F.col("content")) > min_importance)
                        .where((F.col("shown") >= PLAIN) | F.col("high")), "style-nodes")
    # A text on a thousand pages is a notice on a host of any size.
    rare = F.greatest(F.lit(0.0), 1 - F.log("n") / F.log(F.least("pages", F.lit(1000))))
    low = said.where("n > 2").join(nodes, ["host", "node"]).where(importance(rare) <= min_importance)
    return nodes.where(F.col("shown") < PLAIN).select("host", F.col("node").alias("key")) \
        .unionByName(low.select("host", F.col("value").alias("key"))).distinct()


def extract_articles(pages: DataFrame, columns: list[str] | None = None, content_weight: float = 0.6,
                     min_importance: float = 0.62) -> DataFrame:
    """The given columns of `pages` (all but `html` by default) and `text`: the blocks of
    the article in page order, joined by line feeds.

    A text's importance is its presentation weighted with its content. Presentation is what the tags and classes say
    (1 for plain text in the article, less for what classes speak against or what stands outside), lowered by up to half
    where all pages of the host have the same styles around it. Content is 0 if all pages with the node say the same and
    1 if each says something else. So a notice that the pages repeat goes, also from within their articles, and a
    branch with an unlucky class stays if each page says something else there. Navigation, footers and hidden
    parts always go, and so do parts outside the article whose classes speak against them.

    Pages with the same text count once, so an article stays even where a host stores it many times; texts on one or two
    different pages are never held against them. Pages that differ in a few words count as different.

    Each page looks up its own nodes and texts, so that a host may hold any share of the pages. A null or empty page has an empty text; a null `url`
    is a host of its own; repeated pages all stay; a column `text` in the input is replaced; an empty table gives an empty table.
    """
    names = [c for c in columns or pages.columns if c not in ("html", "text")]
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    source = pages.select(F.struct(*[pages[c] for c in names]).alias("page"), host.alias("host"), F.col("html").alias("text"))
    trees = cut_lineage(_site_trees(source.select("host", "text"), content_weight, min_importance), "style-trees")
    parsed = cut_lineage(
        map_texts(source, "blocks array<struct<node: bigint, said: bigint, shown: double, text: string>>", _start_articles, ["page", "host"])
        .select("row.page", "row.host", "blocks", F.monotonically_increasing_id().alias("place")), "style-blocks")
    keys = parsed.select("place", "host", F.explode(F.array_distinct(F.concat("blocks.node", "blocks.said"))).alias("key"))
    # Few pages have marks. Written out, their size is known, and texts are only shuffled where the marks are too many to send.
    marked = cut_lineage(keys.join(trees, ["host", "key"]).groupBy("place").agg(F.collect_set("key").alias("marked")), "style-marks")
    judged = parsed.join(marked, "place", "left").withColumn("marked", F.coalesce("marked", F.array().cast("array<bigint>")))
    kept = F.filter("blocks", lambda b: ((b["shown"] >= PLAIN) | F.array_contains("marked", b["node"])) & ~F.array_contains("marked", b["said"]))
    return judged.select("page", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text")).select(
        *[F.col("page")[c].alias(c) for c in names], "text")


def article_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and that text's length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
