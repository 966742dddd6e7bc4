"""Main text of pages with different layouts, all made up for the test, and of the stored pages."""

from __future__ import annotations

import html
import re
import time

import pytest

from rivulet import tables
from rivulet.llm.main_text import extract_main_text, extracted_pages, main_text

LONG = "This paragraph tells the story at length, with commas, and goes on for a while so that it reads as prose."

PAGES = {
    "article among menus": (
        f"<body><nav><a href=/a>Home</a></nav><header>Site</header><article><h1>Title</h1><p>{LONG}<p>Short &amp; sweet&nbsp;end.</article><aside>{LONG}</aside><footer>{LONG}</footer>",
        f"Title {LONG} Short & sweet end.",
    ),
    "divisions only": (
        f'<div class="menu"><ul><li><a href=x>{LONG}</a></ul></div><div id=main><h2>T</h2><div><p>{LONG}</p>\n<p>{LONG}\n  more</p></div></div><div class="comments"><p>{LONG}</p></div>',
        f"T {LONG} {LONG} more",
    ),
    "comments, adverts and forms inside": (
        f"<article><p>{LONG}</p><div class='ad'>Buy</div><form>Name <input></form><script>if (a<b) x('</p>')</script><style>p{{}}</style><p>{LONG}</p><!-- <p>no</p> --><section id='comments'>{LONG}</section></article>",
        f"{LONG} {LONG}",
    ),
    "inline markup, lists and tables": (f"<main><p>{LONG} <b>bo</b>ld<br>line</p><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></main>", f"{LONG} bold line one two a b"),
    "sections of an article": (
        f"<div><nav>Menu</nav><article><header><h1>Title</h1></header><p>Intro</p><div><div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div></div><section>Short.</section><ul><li>one</ul></article></div>",
        f"Title Intro {LONG} {LONG} {LONG} Short. one",
    ),
    "sections without an article": (
        f"<div><ul><li><a href=a>Home</a><li><a href=b>News</a></ul><div><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div><div>Short.</div></div></div>",
        f"Title {LONG} {LONG} Short.",
    ),
    "wrapper named after its sidebar": (f'<div class="content has-sidebar"><p>{LONG}</p><div class="sidebar">Side</div></div>', LONG),
    "form around the page": (f'<form id=f><div class="site-header">Site</div><article><p>{LONG}</p></article><div class="related-posts">{LONG} {LONG}</div></form>', LONG),
    "marked wrapper": (f'<div class="widget"><p>{LONG}</p><p>{LONG}</p></div><div>Left over</div>', f"{LONG} {LONG} Left over"),
    "comments longer than the article": (f'<div><p>{LONG}</p></div><div id="comments"><article>{LONG} {LONG} {LONG}</article></div>', LONG),
    "hidden as a word": (f'<article><p title="a hidden gem">{LONG}</p><div class="flex hidden lg:block">{LONG}</div></article>', f"{LONG} {LONG}"),
    "hidden as an attribute": (f'<article><p>{LONG}</p><p hidden>No</p><p aria-hidden="true">No</p><p style="display: none">No</p></article>', LONG),
    "headings named like surroundings": (
        f'<article><h1 class="page-header">One</h1><h1 class="header">Two</h1><h2 id="search">Three</h2><p>{LONG}</p></article>', f"One Two Three {LONG}"),
    "apostrophe in an unquoted address": (f"<article><p>{LONG} <a href=/bob's-blog>see</a> here</p><p>It's {LONG}</p></article>", f"{LONG} see here It's {LONG}"),
    "no markup": ("Just  text\n&lt;here&gt;", "Just text <here>"),
    "only links and menus": ("<nav>Menu</nav><script>x</script>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_endless_unclosed_tags_stay_cheap():
    start = time.time()
    assert main_text("<b><div>" * 50_000 + LONG) == LONG
    assert main_text("<form><div class=widget>" * 50_000 + LONG) == LONG
    assert main_text("<a </b>< <" + "<p" * 20_000) is not None
    assert time.time() - start < 20


def test_stored_pages(spark, sf001):
    """The article element of each stored page, its tags taken out block by block, is the expected text."""
    got = {r.page_id: (r.text, r.n_chars) for r in extracted_pages(spark, sf001).collect()}
    for page in tables.read(spark, sf001, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        parts = [html.unescape(re.sub("<[^>]*>", "", b)) for b in re.split(r"</?(?:h1|p|br)\b[^>]*>", article)]
        text = " ".join(x for x in (re.sub(r"\s+", " ", b).strip() for b in parts) if x)
        assert got[page.page_id] == (text, len(text))


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>a</p>", "y"), (None, "u", "", "z")], "page_id int, url string, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == sorted([(1, None, "", 0), (1, "u", "a", 1), (None, "u", "", 0)], key=str)
    assert extract_main_text(pages.limit(0)).collect() == []
