"""Main text of web pages, by the ratio of text to tags.

Every page is read once, as the events of the standard library's HTML parser, and
becomes a list of lines: one per block of text, such as a heading or a paragraph.

1. A line's ratio is its length over the number of tags in it; text in links counts
   as none.  Lines inside menus, adverts and the like, known by their element or by
   words in its class, id or role, have no ratio and are never part of the result.
2. Ratios are smoothed along the page with a Gaussian, so a short paragraph among long
   ones counts with them, and lines above a threshold form the content clusters.
3. The content region is the smallest element that holds nearly all clustered text.  All
   lines of an ``article`` belong to it; where a page marks none, the region
   reaches from the first clustered line to the last, with the heading before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small
                      span strike strong sub sup time tt u var wbr br img""".split())
#: Elements that never hold the main text.
ASIDE = frozenset("""nav header footer aside form script style noscript template iframe object svg button select
                     textarea dialog menu head title canvas audio video""".split())
#: Words in a class, id or role that mark such elements.
MARKS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|
                       newsletter|subscribe|sidebar|side|menu|nav\w*|breadcrumbs?|masthead|header|footer|
                       comments?|disqus|replies|share|sharing|social|related|recommended|widget|pagination|
                       search|login|contentinfo|complementary)(?:$|[\s_-])""", re.I | re.X)
#: Elements that end when another one of the same group starts.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that an unfinished paragraph or list entry can't reach beyond.
SCOPES = frozenset("html body div article main section table ul ol dl blockquote td th".split())
PIECE = 1 << 16
SIGMA = 1.0


class _Lines(HTMLParser):
    """Collects a page's lines: text, ratio and the elements that each one stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # element, its number, whether it is set aside
        self.elements = 0
        self.parent: dict[int, tuple[int, str]] = {}
        self.text: list[str] = []
        self.tags = self.linked = 0
        self.lines: list[tuple[str, float, int, str]] = []

    def end_line(self) -> None:
        words = " ".join("".join(self.text).split())
        if words and not (self.open and self.open[-1][2]):
            element = next((number for name, number, _ in reversed(self.open) if name not in INLINE), 0)
            kind = next((name for name, _, _ in reversed(self.open) if name not in INLINE), "")
            self.lines.append((words, max(len(words) - self.linked, 0) / max(self.tags, 1), element, kind))
        self.text, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            self.tags += 1
            return
        if tag not in INLINE:
            self.end_line()
            ends = CLOSES.get(tag, {"p"})
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if name in ends:
                    del self.open[i:]
                    break
                if name in SCOPES:
                    break
        marked = tag in ASIDE or tag not in ("html", "body", "article", "main") and any(
            value and MARKS.search(value) for name, value in attrs if name in ("class", "id", "role"))
        if marked and tag in INLINE:
            self.end_line()
        self.elements += 1
        up = self.open[-1] if self.open else ("", 0, False)
        self.parent[self.elements] = (up[1], tag)
        self.open.append((tag, self.elements, up[2] or marked))
        self.tags += 1

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is None:
            return
        inside = at and self.open[at - 1][2]
        if tag not in INLINE or self.open[at][2] != bool(inside):
            self.end_line()
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if any(name == "a" for name, _, _ in self.open[-3:]):
            self.linked += len(data.strip())


def _clustered(ratios: np.ndarray) -> np.ndarray:
    """Which lines lie above the threshold once ratios are smoothed: half their mean, by length of text."""
    reach = int(np.ceil(3 * SIGMA))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    return smooth >= 0.5 * smooth.mean()


def main_text(html: str | None) -> str:
    """The page's main text, its blocks parted by an empty line; empty if there is none."""
    page = _Lines()
    for at in range(0, len(html or ""), PIECE):
        page.feed(html[at:at + PIECE])
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratios = np.array([ratio for _, ratio, _, _ in page.lines])
    chosen = _clustered(ratios)
    held: dict[int, int] = {}
    for (words, _, element, _), taken in zip(page.lines, chosen):
        while taken and element:
            held[element] = held.get(element, 0) + len(words)
            element = page.parent[element][0]
    total = sum(len(line[0]) for line, taken in zip(page.lines, chosen) if taken)
    articles = [e for e in held if page.parent[e][1] == "article" and held[e] * 2 > total]
    if articles:
        region = min(articles)
        return "\n\n".join(words for words, _, element, _ in page.lines if _inside(page, element, region))
    kept = np.flatnonzero(chosen)
    first, last = int(kept[0]), int(kept[-1])
    while first and page.lines[first - 1][3] in ("h1", "h2"):
        first -= 1
    return "\n\n".join(words for words, ratio, _, _ in page.lines[first:last + 1] if ratio > 0)


def _inside(page: _Lines, element: int, region: int) -> bool:
    while element > region:
        element = page.parent[element][0]
    return element == region


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page.

    A null or empty page, or one with nothing but menus and the like, has an empty text.
    Markup may be cut off or nested wrongly.  Repeated rows each give a row, and
    other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(html) for html in batch["html"]])

    columns = pages.select("page_id", "url", "html")
    kinds = dict(columns.dtypes)
    return columns.mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
