"""Main text of web pages, found by how much text each line of a page holds for its tags.

The standard library's HTML parser reports tags and text one after the other.
Every block of a page becomes a line with its text and the number of tags in it.
Running text has long lines with few tags, menus and lists of links the reverse,
so the ratio of text to tags, smoothed over neighbouring lines, falls into a high
and a low cluster. The part of the page that holds the high cluster is its main
text, short headings and paragraphs included. Parts that the markup itself calls
menus, adverts, comments and the like are left out before that.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Width of the smoothing, in lines.
SPREAD = 1.0

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that belong to the line they stand in.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rb rp rt ruby s samp"
    " small span strike strong sub sup time tt u var".split()
)
#: Inline elements that authors often leave open; they end with the block they stand in.
STYLING = frozenset("b big em font i s small strike strong tt u".split())
#: Elements that never hold main text.
ASIDE = frozenset(
    "head script style template noscript iframe object svg canvas audio video map"
    " nav footer aside menu dialog form button input select textarea datalist".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Open elements that a start tag of the same row ends.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
}

#: Words that name such parts in the class, id or role of an element.
ASIDE_NAMES = re.compile(
    "(ads?|advert|advertisement|advertising|adverts|banner|sponsor|sponsored|promo|promotion|nav|navbar|navigation|menu|menubar"
    "|breadcrumb|breadcrumbs|sidebar|complementary|footer|contentinfo|cookie|cookies|consent|gdpr|notice|notices|alert|popup|modal"
    "|overlay|newsletter|subscribe|subscription|signup|login|search|share|sharing|social|related|recommended|recommendations"
    "|comment|comments|disqus|respond|toolbar|pagination|pager|skip)"
)
HEADER_NAMES = re.compile("(header|masthead|topbar)")
#: Classes of a whole page or article that only tell what else it has, such as has-sidebar.
ABOUT = re.compile("(has|with|no|without|hide|show)[-_]")


@lru_cache(100_000)
def named(names: str) -> str:
    """Whether class names mark a part to leave out ("aside"), a page header ("header") or neither ("")."""
    parts = {p for name in names.split() if not ABOUT.match(name.lower())
             for spelling in (name, re.sub("([a-z])([A-Z])", r"\1-\2", name)) for p in re.split("[^a-z]+", spelling.lower())}
    if any(map(ASIDE_NAMES.fullmatch, parts)):
        return "aside"
    return "header" if any(map(HEADER_NAMES.fullmatch, parts)) else ""


class Line(NamedTuple):
    text: str
    tags: int
    linked: int
    """Characters of the text that belong to links."""
    part: int
    """Number of the block that the line stands in."""


class Open(NamedTuple):
    tag: str
    aside: int
    """How many of this and the elements around it are left out."""
    header: bool
    links: int
    part: int


class PageLines(HTMLParser):
    """Collects the lines of a page that the markup does not rule out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.outer = [0]
        """For each block by its number, the one around it. The whole page is block 0."""
        self.articles: dict[str, list[int]] = {"article": [], "main": []}
        self.stack = [Open("", 0, False, 0, 0)]
        self.open = Counter()
        self.text: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.tags, min(self.linked, len(text)), self.stack[-1].part))
        self.text, self.tags, self.linked = [], 0, 0

    def pop(self) -> None:
        self.open[self.stack.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag not in INLINE
        if tag == "br":
            self.text.append(" ")
        elif block and tag not in VOID:
            self.end_line()
            while self.stack[-1].tag in STYLING:
                self.pop()
            while self.stack[-1].tag == "p" or self.stack[-1].tag in ENDS.get(tag, ()):
                self.pop()
        self.tags += 1
        if tag in VOID:
            return
        around = self.stack[-1]
        found = {k: v or "" for k, v in attrs}
        names = "" if tag in ("html", "body", "main") else named(" ".join(found.get(k, "") for k in ("class", "id", "role")))
        header = around.header or tag == "header" or names == "header"
        # The heading of an article may stand in a header of its own.
        spared = tag in HEADINGS and (self.open["article"] or self.open["main"])
        aside = around.aside + (tag in ASIDE or names == "aside")
        part = around.part
        if block:
            part = len(self.outer)
            self.outer.append(around.part)
            if tag in self.articles:
                self.articles[tag].append(part)
        self.stack.append(Open(tag, aside, header and not spared, around.links + (tag == "a"), part))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.open["svg"] and tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        while self.stack[-1].tag != tag:
            self.pop()
        self.pop()

    def finish(self) -> None:
        """End the page. As in a browser, a tag or comment that never ends is dropped with all that follows it."""
        if self.rawdata == "<" or not self.rawdata.startswith("<"):
            self.handle_data(unescape(self.rawdata))
        self.end_line()

    def handle_data(self, data: str) -> None:
        now = self.stack[-1]
        if not now.aside and not now.header:
            self.text.append(data)
            self.linked += len(data) * bool(now.links)


def smoothed(ratio: np.ndarray, spread: float) -> np.ndarray:
    """Means of neighbouring values, weighted by a bell curve."""
    reach = int(np.ceil(3 * spread))
    weight = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    middle = slice(reach, reach + len(ratio))
    return np.convolve(ratio, weight)[middle] / np.convolve(np.ones(len(ratio)), weight)[middle]


def split_at(values: np.ndarray) -> float:
    """The threshold between two clusters: halfway between the means of what lies on its two sides."""
    at = (values.min() + values.max()) / 2
    while True:
        high = values >= at
        moved = (values[high].mean() + values[~high].mean()) / 2 if not high.all() else at
        if abs(moved - at) <= 1e-9 * abs(at):
            return at
        at = moved


def main_lines(page: PageLines, spread: float = SPREAD) -> Iterator[Line]:
    """The lines of the part of a page that has its running text."""
    lines = page.lines
    if not lines:
        return
    ratio = smoothed(np.array([len(x.text) / (1 + x.tags) for x in lines]), spread)
    links = np.array([2 * x.linked > len(x.text) for x in lines])
    running = (ratio >= split_at(ratio)) & ~links
    if not running.any():
        running = ~links if not links.all() else np.ones(len(lines), bool)

    # How many characters each block holds, by kind of line. Inner blocks have greater numbers.
    size = np.zeros((len(page.outer), 2), np.int64)
    text = np.zeros(len(size), np.int64)
    for line, is_link, is_running in zip(lines, links, running, strict=True):
        size[line.part, int(is_link)] += len(line.text)
        text[line.part] += len(line.text) * bool(is_running)
    for inner in range(len(page.outer) - 1, 0, -1):
        size[page.outer[inner]] += size[inner]
        text[page.outer[inner]] += text[inner]

    # The article with most of the running text. Without one, the smallest block with all of it,
    # widened as long as that doesn't add more links than text.
    region = next((i for i in page.articles["article"] + page.articles["main"] if 2 * text[i] > text[0]), 0)
    if not region:
        region = next(i for i in range(len(size) - 1, -1, -1) if text[i] == text[0])
        while region:
            plain, linked = size[page.outer[region]] - size[region]
            if linked > plain:
                break
            region = page.outer[region]
    inside = np.zeros(len(size), bool)
    inside[region] = True
    for inner in range(region + 1, len(size)):
        inside[inner] = inside[page.outer[inner]]
    menu = _menus(links)
    for k, line in enumerate(lines):
        if inside[line.part] and not menu[k]:
            yield line


def _menus(links: np.ndarray, least: int = 3) -> np.ndarray:
    """Lines in runs of at least ``least`` lines of links."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], links.view(np.int8), [0]])))
    menu = np.zeros(len(links), bool)
    for low, high in edge.reshape(-1, 2):
        menu[low:high] = high - low >= least
    return menu


def main_text(html: str | None) -> str:
    """The main text of one page. White space becomes single spaces; null, empty and textless pages give ''."""
    page = PageLines()
    page.feed(html or "")
    page.finish()
    return " ".join(line.text for line in main_lines(page))


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of its ``html``, in place of ``html``.

    Other columns pass through, save for one already called ``text``. Every row
    gives one row, equal rows the same text.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 100):
                part = batch.slice(low, 100)
                text = [main_text(html.as_py()) for html in part["html"]]
                yield pa.record_batch([*(part[c] for c in kept), pa.array(text, pa.string())], [*kept, "text"])

    schema = pages.select(*kept, F.lit("").alias("text")).schema
    return pages.select(*kept, "html").mapInArrow(extracted, schema)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in ``folder``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
