"""From fetched portal pages to a manifest of spreadsheets to land.

Pages are parsed where they are stored: ``mapInPandas`` runs Python's
``html.parser`` over each Arrow batch of pages and emits one row per dataset
card or resource block.  Everything after that (dates, fiscal years, title
classification, routing, de-duplication) is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    brackets_fiscal_year,
    danda_fiscal_year,
    landing_path,
    portal_date,
    unwrap_viewer_url,
)
from ledgerlake.operators.similarity import similar_pairs
from ledgerlake.sources.tables import as_instant

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
             "source", "track", "wbr"}

# Tags whose end may be left out before another one of their kind.
CLOSED_BY_NEXT = {"li", "p", "tr", "td", "th", "option", "dt", "dd"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def walk(self) -> Iterator[Node | str]:
        """Everything below this node in page order, however deep it is nested."""
        rest = self.children[::-1]
        while rest:
            item = rest.pop()
            yield item
            if isinstance(item, Node):
                rest.extend(reversed(item.children))

    def text(self) -> str:
        return "".join(item for item in self.walk() if isinstance(item, str))

    def find_all(self, tag: str, pred=None) -> Iterator[Node]:
        return (n for n in self.walk() if isinstance(n, Node) and n.tag == tag and (pred is None or pred(n)))

    def find(self, tag: str, pred=None) -> Node | None:
        return next(self.find_all(tag, pred), None)


class _TreeBuilder(HTMLParser):
    """A forgiving DOM builder: unclosed tags close with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        if tag in CLOSED_BY_NEXT and self.cur.tag == tag:
            self.cur = self.cur.parent
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def _class_has(fragment: str):
    return lambda n: fragment in n.attrs.get("class", "")


CARD_SCHEMA = "page_id long, pos int, href string, title string, modified_text string"
BLOCK_SCHEMA = ("page_id long, pos int, spreadsheet boolean, title string, src string, api_url string, "
                "portal string, page_url string, fetched_at timestamp")


def _cards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        out = []
        for page_id, html in zip(pages["page_id"], pages["html"]):
            root = parse_html(html)
            for pos, card in enumerate(root.find_all("div", _class_has("datasetCard")), start=1):
                link = card.find("a")
                stamped = [p.text() for p in card.find_all("p") if "Last Modified" in p.text()]
                out.append((int(page_id), pos,
                            None if link is None else link.attrs.get("href"),
                            None if link is None else link.text().strip(),
                            stamped[-1] if stamped else None))
        yield pd.DataFrame(out, columns=["page_id", "pos", "href", "title", "modified_text"])


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        out = []
        for page_id, html, *page in zip(*[pages[c] for c in ("page_id", "html", "portal", "url", "fetched_at")]):
            root = parse_html(html)
            for pos, block in enumerate(root.find_all("div", _class_has("Resource_files")), start=1):
                icon = block.find("svg", lambda n: n.attrs.get("fill") == "purple")
                h4 = block.find("h4")
                frame = block.find("iframe")
                api = block.find("a", lambda n: "api-link" in n.attrs.get("class", "").split())
                out.append((int(page_id), pos, icon is not None,
                            None if h4 is None else h4.text(),
                            None if frame is None else frame.attrs.get("src"),
                            None if api is None else api.attrs.get("href"), *page))
        yield pd.DataFrame(out, columns=["page_id", "pos", "spreadsheet", "title", "src", "api_url", "portal",
                                         "page_url", "fetched_at"])


def extract_dataset_cards(pages: DataFrame) -> DataFrame:
    """Dataset cards of listing pages: URL, title and last-modified date.

    A card without a readable date gets null; dates are never borrowed from
    another card.
    """
    listing = pages.where(F.col("url").contains("/datasets"))
    cards = listing.select("page_id", "html").mapInPandas(_cards, CARD_SCHEMA)
    meta = listing.select("page_id", "portal", as_instant("fetched_at").alias("fetched_at"))
    return cards.join(meta, "page_id").select(
        "page_id", "pos", "portal", "href", F.concat("portal", "href").alias("dataset_url"), "title",
        portal_date("modified_text").alias("modified"), "fetched_at",
    )


def resource_blocks(pages: DataFrame) -> DataFrame:
    """Every resource block of dataset pages, in page order."""
    dataset_pages = pages.where(F.col("url").contains("/dataset/"))
    return dataset_pages.select("page_id", "html", "portal", "url", as_instant("fetched_at").alias("fetched_at")
                                ).mapInPandas(_blocks, BLOCK_SCHEMA)


def extract_api_links(pages: DataFrame) -> DataFrame:
    """API link of every resource block, whatever its icon."""
    return resource_blocks(pages).select("page_id", "pos", "title", "api_url")


def extract_resource_links(pages: DataFrame) -> DataFrame:
    """Spreadsheet resources: heading and file URL unwrapped from the preview viewer.

    Within a page a repeated heading keeps its last block.
    """
    blocks = resource_blocks(pages).where(F.col("spreadsheet"))
    counted = blocks.withColumn(
        "pos", F.row_number().over(Window.partitionBy("page_id").orderBy("pos")).cast("int")
    )
    last = counted.groupBy("page_id", "portal", "page_url", "fetched_at", "title").agg(
        F.max_by("src", "pos").alias("src"), F.max("pos").alias("pos"))
    return last.select("page_id", "portal", "page_url", "title", unwrap_viewer_url("src").alias("url"), "pos",
                       "fetched_at")


def fiscal_year_from_titles(titles: DataFrame) -> DataFrame:
    """Fiscal year written inside each distinct title, in both notations."""
    distinct = titles.select("title").where(F.col("title").isNotNull()).distinct()
    return distinct.select("title", danda_fiscal_year("title").alias("danda_year"),
                           brackets_fiscal_year("title").alias("brackets_year"))


def classify_resource_titles(titles: DataFrame, templates: DataFrame) -> DataFrame:
    """Topic of the first template (by ordinal) whose Jaro similarity to a title exceeds 0.9.

    Candidate (title, template) pairs come from the exact prefix filter, so
    no cross product is formed; the first template wins, not the best.
    """
    t = titles.select("title").where(F.col("title").isNotNull()).distinct().withColumn("_g", F.lit(1))
    tp = templates.select(F.col("title"), "ordinal", "topic").withColumn("_g", F.lit(1))
    pairs = similar_pairs(t.select("_g", "title"), tp.select("_g", "title").distinct(), ["_g"], "title",
                          self_join=False)
    scored = pairs.join(tp.select(F.col("title").alias("text_r"), "ordinal", "topic"), "text_r")
    return scored.groupBy(F.col("text_l").alias("title")).agg(
        F.min(F.struct("ordinal", "topic", "score")).alias("_first")
    ).select("title", F.col("_first.topic").alias("topic"), F.col("_first.ordinal").alias("ordinal"),
             F.col("_first.score").alias("score"))


def route_resources(links: DataFrame, classified: DataFrame, templates: DataFrame,
                    municipalities: DataFrame) -> DataFrame:
    """City, topic, fiscal year and landing path of every spreadsheet link, or a skip reason."""
    cities = municipalities.where(F.col("portal_url").isNotNull()).groupBy("portal_url").agg(
        F.min("city").alias("city"))
    rules = templates.select("ordinal", "period_rule")
    years = fiscal_year_from_titles(links)
    r = (links.join(cities, links["portal"] == cities["portal_url"], "left").drop("portal_url")
         .join(classified.select("title", "topic", "ordinal"), "title", "left")
         .join(rules, "ordinal", "left")
         .join(years, "title", "left"))
    fiscal_year = F.when(F.col("period_rule") == "danda", F.col("danda_year")) \
        .when(F.col("period_rule") == "brackets", F.col("brackets_year"))
    r = r.withColumn("fiscal_year", F.when(F.col("topic").isNotNull(), fiscal_year))
    skip = (F.when(F.col("city").isNull(), F.lit("no_city"))
            .when(F.col("topic").isNull(), F.lit("no_topic"))
            .when(F.col("fiscal_year").isNull(), F.lit("no_year")))
    r = r.withColumn("skip_reason", skip)
    target = F.when(F.col("skip_reason").isNull(),
                    landing_path("city", "topic", "fiscal_year", F.concat(F.col("title"), F.lit(".xlsx"))))
    return r.select("page_id", "title", "url", "city", "topic", "fiscal_year", target.alias("target_path"),
                    "skip_reason", "portal", "fetched_at")


def harvest_manifest(routed: DataFrame) -> DataFrame:
    """One file to fetch per landing path: the newest crawl wins, with how often it was seen."""
    ok = routed.where(F.col("skip_reason").isNull())
    return ok.groupBy("target_path").agg(
        F.max(F.struct("fetched_at", "page_id", "url", "city", "topic", "fiscal_year")).alias("_w"),
        F.count("*").alias("n_seen"),
    ).select("target_path", "_w.url", "_w.city", "_w.topic", "_w.fiscal_year", "_w.fetched_at", "n_seen")


def harvest_skip_report(routed: DataFrame) -> DataFrame:
    """Skipped links per portal and reason."""
    return routed.where(F.col("skip_reason").isNotNull()).groupBy("portal", "skip_reason").agg(
        F.count("*").alias("n_links"), F.countDistinct("title").alias("n_titles"))


def recently_modified_datasets(cards: DataFrame, titles: DataFrame, cutoff: str) -> DataFrame:
    """Wanted datasets changed after ``cutoff``; an unknown date never qualifies."""
    wanted = titles.select("title").distinct()
    return cards.where(F.col("modified") > F.to_date(F.lit(cutoff))).join(wanted, "title", "left_semi").select(
        "page_id", "pos", "dataset_url", "title", "modified")


def portal_freshness(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Per portal: datasets listed by its latest listing crawl and how recently they changed."""
    listing = pages.where(F.col("url").contains("/datasets")).select(
        "portal", "page_id", as_instant("fetched_at").alias("fetched_at"))
    latest = listing.groupBy("portal").agg(F.max(F.struct("fetched_at", "page_id")).alias("_l")).select(
        "portal", F.col("_l.fetched_at").alias("last_fetched"), F.col("_l.page_id").alias("page_id"))
    on_latest = latest.join(cards.select("page_id", "pos", "href", "modified"), "page_id", "left")
    return on_latest.groupBy("portal", "last_fetched").agg(
        F.countDistinct("href").alias("n_datasets"),
        F.max("modified").alias("newest_modified"),
        F.count_if(F.col("pos").isNotNull() & F.col("modified").isNull()).alias("n_undated"),
    )
