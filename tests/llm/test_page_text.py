"""Main text of made-up pages."""

from __future__ import annotations

import numpy as np
import pytest

from barwise.llm.page_nodes import NodeTable, PageTrees
from barwise.llm.page_text import fit_forest, main_text

ARTICLE = "<h1>A title</h1><p>First&nbsp;words &amp; <b>more</b>\n  of them, enough to fill a line of text.</p>" \
          "<p>Second paragraph with 2 &lt; 3, and it also goes on for a while, as paragraphs do.</p>"
TEXT = "A title First words & more of them, enough to fill a line of text. " \
       "Second paragraph with 2 < 3, and it also goes on for a while, as paragraphs do."
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">About</a></li></ul></nav>'
FOOTER = "<footer><p>Copyright, all rights reserved</p></footer>"


@pytest.fixture(scope="module")
def forest(spark):
    return fit_forest(spark, pages=600)


def texts(spark, forest, pages):
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    return [r["text"] for r in sorted(main_text(table, forest).collect(), key=lambda r: r["page_id"])]


def test_the_article_stays_and_its_surroundings_go(spark, forest):
    comments = '<section class="comments"><div class="comment"><p>Nice text, thank you for it!</p></div></section>'
    advert = '<div class="ad">Buy this thing now, it is cheap</div>'
    pages = [
        f"<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body>{MENU}<article>{ARTICLE}</article>{FOOTER}</body></html>",
        f"<body><div class=wrapper>{MENU}<main>{ARTICLE}</main>{comments}{FOOTER}</div></body>",
        f"<body><header><a href=/>Site</a></header><article>{ARTICLE.replace('<p>Second', advert + '<p>Second')}</article></body>",
        f"<body><!-- <p>hidden</p> -->{MENU.upper()}<ARTICLE>{ARTICLE}</ARTICLE><form>Search <input></form></body>",
    ]
    assert texts(spark, forest, pages) == [TEXT] * 4


def test_odd_pages(spark, forest):
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    found = texts(spark, forest, [None, "", "   ", "<", "<p", "</div></p>", deep, MENU, "<script>never closed"])
    assert found[:3] == ["", "", ""] and found[8] == "" and all(t is not None for t in found)


def test_nothing_below_a_rejected_node_is_kept():
    trees = PageTrees()
    trees.add("<div><p>a</p><p>b</p></div><div><p>c</p></div>")
    table = NodeTable(trees)
    odds = np.random.default_rng(13).normal(size=(200, len(table.parent)))
    for row in odds:
        chosen = table.decode(row)
        inner = table.parent >= 0
        assert not (chosen[inner] & ~chosen[table.parent[inner]]).any()
        # No other choice that keeps to the rule is likelier.
        best = max(row[list(pick)].sum() if pick else 0.0 for pick in rooted_choices(table.parent))
        assert row[chosen].sum() == pytest.approx(best)


def rooted_choices(parent: np.ndarray):
    """All sets of nodes that hold the parents of their members."""
    found = [()]
    for node, above in enumerate(parent):
        found += [(*own, node) for own in found if above < 0 or above in own]
    return found
