"""Stored HTML pages to raw parts, on the executors.

Spark has no HTML parser (`xpath` rejects ordinary HTML), so each page is
parsed once with the standard library's `html.parser` inside `mapInArrow`:
Arrow batches in, Arrow batches out, one pass per page, no per-row UDF
calls. The parser only cuts pages into raw text pieces (page title, body
text, grid cells, listing cards); every field rule that turns those pieces
into values is a Spark column expression in `leadloom.operators.pages`.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
_SKIP_TEXT = {"script", "style"}
_PASSED = ("url", "status_code", "fetched_us")

PARTS_SCHEMA = (
    "page_id long, url string, status_code int, fetched_us long, title string, body string, "
    "grid array<struct<cells: map<string,string>, links: map<string,string>>>, "
    "cards array<struct<profile_href: string, title: string, text: string, tagline: string, "
    "highlights: array<string>, visit_href: string>>, visit_href string")

_ARROW_TYPE = pa.struct([
    ("page_id", pa.int64()), ("url", pa.string()), ("status_code", pa.int32()),
    ("fetched_us", pa.int64()), ("title", pa.string()), ("body", pa.string()),
    ("grid", pa.list_(pa.struct([("cells", pa.map_(pa.string(), pa.string())),
                                 ("links", pa.map_(pa.string(), pa.string()))]))),
    ("cards", pa.list_(pa.struct([("profile_href", pa.string()), ("title", pa.string()),
                                  ("text", pa.string()), ("tagline", pa.string()),
                                  ("highlights", pa.list_(pa.string())),
                                  ("visit_href", pa.string())]))),
    ("visit_href", pa.string()),
])


#: Elements that end where one of these starts, unless a `_SCOPE` lies between.
_ENDED_BY = {
    "li": {"li"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
    "p": {"p", "div", "ul", "ol", "li", "table", "tr", "td", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article"},
}
_SCOPE = {"ul", "ol", "table", "select", "body", "div", "section", "article", "grid-row", "grid-cell"}


class Node:
    """An element of a page: its place in the page's flat list of elements and texts, up to `end`."""

    __slots__ = ("page", "tag", "attrs", "start", "end", "parent")

    def __init__(self, page: list, tag: str, attrs: dict, parent: "Node | None"):
        self.page, self.tag, self.attrs, self.parent = page, tag, attrs, parent
        self.start = self.end = len(page) + 1

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def walk(self) -> list["Node"]:
        """The elements below this one, in page order."""
        return [x for x in self.page[self.start:self.end] if not isinstance(x, str)]

    def text(self, sep: str = "") -> str:
        """The text below this element, with `sep` at tags; scripts and styles are left out."""
        out, at = [], self.start
        while at < self.end:
            x = self.page[at]
            if isinstance(x, str):
                out.append(x)
            elif x.tag in _SKIP_TEXT:
                at = max(at, x.end - 1)
            else:
                out.append(sep)
            at += 1
        return sep.join(out) if sep else "".join(out)


class _TreeBuilder(HTMLParser):
    """Lists a page's elements and texts in order. Unclosed and stray tags are legal."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page: list = []
        self.root = self.cur = Node(self.page, "#root", {}, None)
        self.root.start = 0
        self.open: Counter = Counter()

    def _close(self, node: Node) -> None:
        """End the open elements from the current one up to `node`."""
        while True:
            gone, self.cur = self.cur, self.cur.parent
            gone.end = len(self.page)
            self.open[gone.tag] -= 1
            if gone is node:
                return

    def handle_starttag(self, tag, attrs):
        # A list item, cell or paragraph ends at its like; formatting inside it ends with it.
        n, steps = self.cur, 0
        while n is not self.root and n.tag not in _SCOPE and steps < 32:
            if tag in _ENDED_BY.get(n.tag, ()):
                self._close(n)
                break
            n, steps = n.parent, steps + 1
        self.handle_startendtag(tag, attrs)
        if tag not in _VOID:
            self.cur = self.page[-1]
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.page.append(Node(self.page, tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        if self.open[tag] > 0:
            n = self.cur
            while n.tag != tag:
                n = n.parent
            self._close(n)

    def handle_data(self, data):
        self.page.append(data)

    def finish(self) -> Node:
        self.close()
        if self.cur is not self.root:
            n = self.cur
            while n.parent is not self.root:
                n = n.parent
            self._close(n)
        self.root.end = len(self.page)
        return self.root


def parse_html(html: str | None) -> Node:
    """The root of a page's elements."""
    b = _TreeBuilder()
    b.feed(html or "")
    return b.finish()


def _first(nodes):
    return next(iter(nodes), None)


def _visit_link(nodes: list[Node]) -> str | None:
    """Target of the first link to a company's own website."""
    link = _first(n for n in nodes if n.tag == "a" and (
        "visit website" in n.text().lower() or any("website-link" in c for c in n.classes())))
    return None if link is None else link.attrs.get("href")


def parse_page(page_id: int, html: str) -> dict:
    """Raw parts of one page: title, body text, grid rows and listing cards."""
    nodes = parse_html(html).walk()
    title = _first(n for n in nodes if n.tag == "title")
    body = _first(n for n in nodes if n.tag == "body")
    grid = []
    for row in (n for n in nodes if n.tag == "grid-row"):
        cells, links = {}, {}
        for cell in (n for n in row.walk() if n.tag == "grid-cell"):
            field = _first(c[len("column-id-"):] for c in cell.classes() if c.startswith("column-id-"))
            if field is None or field in cells:
                continue
            cells[field] = cell.text()
            a = _first(n for n in cell.walk() if n.tag == "a" and "href" in n.attrs)
            if a is not None:
                links[field] = a.attrs["href"]
        grid.append({"cells": list(cells.items()), "links": list(links.items())})
    cards = []
    for card in (n for n in nodes if n.tag == "li" and "provider-list-item" in n.classes()):
        inner = card.walk()
        prof = _first(n for n in inner if n.tag == "a" and "/profile/" in n.attrs.get("href", ""))
        ttl = _first(n for n in inner if "provider__title" in n.classes())
        tag = _first(n for n in inner if "provider__tagline" in n.classes())
        cards.append({
            "profile_href": prof.attrs["href"] if prof is not None else None,
            "title": ttl.text() if ttl is not None else None,
            "text": card.text(" "),
            "tagline": tag.text() if tag is not None else None,
            "highlights": [n.text() for n in inner if "provider__highlights-item" in n.classes()],
            "visit_href": _visit_link(inner),
        })
    return {"page_id": page_id, "title": title.text() if title is not None else None,
            "body": body.text() if body is not None else None, "grid": grid, "cards": cards,
            "visit_href": _visit_link(nodes)}


def _parse_batches(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 20):
            rows = batch.slice(at, 20).to_pylist()
            yield pa.RecordBatch.from_struct_array(pa.array(
                [parse_page(r["page_id"], r["html"]) | {c: r[c] for c in _PASSED} for r in rows], type=_ARROW_TYPE))


def page_parts(pages: DataFrame) -> DataFrame:
    """One row per page with its raw parts (see `PARTS_SCHEMA`).

    The small page columns ride along through the Arrow step, so the large
    `html` column is read once and no join back to the page table is needed.
    """
    cols = pages.select("page_id", "url", F.col("status_code").cast("int").alias("status_code"),
                        F.unix_micros("fetched_at").alias("fetched_us"), "html")
    return cols.mapInArrow(_parse_batches, PARTS_SCHEMA).withColumn(
        "fetched_at", F.timestamp_micros("fetched_us")).drop("fetched_us")


#: Texts of which an agency's card on a listing page holds at least one.
_CARD_MARKS = ("Visit Website", "reviews", "/ hr", "Min. project")
_AGENCIES = ("page_id bigint, title string, body string, visit_href string, "
             "agencies array<struct<profile_href: string, name: string, highlights: array<string>, visit_href: string>>")
_AGENCIES_ARROW = pa.schema([
    ("page_id", pa.int64()), ("title", pa.string()), ("body", pa.string()), ("visit_href", pa.string()),
    ("agencies", pa.list_(pa.struct([("profile_href", pa.string()), ("name", pa.string()),
                                     ("highlights", pa.list_(pa.string())), ("visit_href", pa.string())])))])


def _card_of(link: Node) -> Node:
    """The nearest element around a profile link that looks like an agency's card, else the link's parent."""
    around = link.parent
    for _ in range(6):
        if around is None or around.tag == "#root":
            break
        text = " ".join(around.text(" ").split())
        if len(text) > 60 and any(mark in text for mark in _CARD_MARKS):
            return around
        around = around.parent
    return link.parent


def _agencies(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 20):
            rows = []
            for page_id, html in zip(*(c.to_pylist() for c in batch.slice(at, 20).columns), strict=True):
                nodes, found = parse_html(html).walk(), []
                for link in nodes:
                    name = " ".join(link.text().split()) if link.tag == "a" and "/profile/" in link.attrs.get("href", "") else ""
                    if name:
                        card = _card_of(link).walk()
                        found.append({"profile_href": link.attrs["href"], "name": name, "visit_href": _visit_link(card),
                                      "highlights": [n.text() for n in card if "provider__highlights-item" in n.classes()]})
                first = {n.tag: n.text() for n in reversed(nodes) if n.tag in ("title", "body")}
                rows.append({"page_id": page_id, "title": first.get("title"), "body": first.get("body"),
                             "visit_href": _visit_link(nodes), "agencies": found})
            yield pa.RecordBatch.from_pylist(rows, _AGENCIES_ARROW)


def agency_parts(pages: DataFrame) -> DataFrame:
    """Per directory page: title, body text, the first website link, and every
    agency that it names with a profile link, whatever elements its card is made of."""
    return pages.select("page_id", "html").mapInArrow(_agencies, _AGENCIES)
