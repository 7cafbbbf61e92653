"""Main text of pages made up for the test."""

import re
from html import unescape

import pytest

from ledgerlake.llm.html_text import PIECE, extract_text, main_text

LONG = "These words make up a long paragraph of the article, with a comma. " * 4


def page(*blocks, before="", after=""):
    return f"<html><head><title>T</title><style>p {{}}</style></head><body>{before}{''.join(blocks)}{after}</body></html>"


def test_an_article_is_kept_whole_and_nothing_else_is():
    html = page(
        "<article><h1>Title &amp; more</h1><p>Yes.</p>", f"<p>{LONG}<br>a\n <b>bold</b>&nbsp;word",
        "<p><a href='x'>A link alone</a></p>", "<aside>More to read</aside><div class='ad-box'>Buy</div>",
        f"<p class=notice>{LONG}</p><ul><li>one<li>two</ul></article>",
        before=f"<nav><ul><li>Home</ul></nav><header>{LONG}</header><script>var t='</p>';</script>",
        after=f"<section id=comments><p>{LONG}</p></section><form><p>{LONG}</p></form><footer>&copy; us</footer>")
    assert main_text(html).split("\n\n") == [
        "Title & more", "Yes.", LONG + "a bold word", "A link alone", "one", "two"]


def test_without_an_article_clusters_of_text_are_kept():
    html = page(f"<h1>Title</h1><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>",
                before="<div><a href=1>Home</a> <a href=2>News</a> <a href=3>About</a></div>",
                after="".join(f"<div><a href={i}>Link {i}</a></div>" for i in range(9)))
    assert main_text(html).split("\n\n") == ["Title", LONG.strip(), "Short.", LONG.strip()]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), (" \n", ""), ("<nav>Home</nav>", ""), ("<script>x", ""), ("no markup", "no markup"),
    ("<article><p>cut <b>off", "cut off"), ("</p></div>a</b>", "a"), ("<p>a &lt;b&gt; &#233;</p>", "a <b> é")])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_very_long_pages_are_read_in_pieces():
    paragraphs = [f"Paragraph {i} &amp; its words, again &amp; again" for i in range(PIECE // 8)]
    html = page("<article>", *[f"<p class='c{i}'>{p}</p>" for i, p in enumerate(paragraphs)], "</article>")
    assert len(html) > 4 * PIECE
    assert main_text(html).split("\n\n") == [unescape(p) for p in paragraphs]


def test_table(spark, sf001):
    """On real markup the result equals the text between the article's block tags."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    odd = spark.createDataFrame([(None, None, None), (7, "u", "<p>a"), (7, "u", "<p>a")], "page_id long, url string, html string")
    found = extract_text(odd.selectExpr("*", "1 as text", "2 as n_chars")).collect()
    assert sorted((r.page_id or 0, r.text) for r in found) == [(0, ""), (7, "a"), (7, "a")]
    assert extract_text(odd.limit(0)).count() == 0
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    for r in pages.collect():
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]+>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert texts[r.page_id] == "\n\n".join(b for b in blocks if b)
