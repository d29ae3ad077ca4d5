"""Page texts that are easily taken for other parts of a page (all pages made up)."""

from __future__ import annotations

import time

import pytest

from qrmart.llm.wrappers import extract_main_text, main_text, text_places

HEADINGS = "<body><nav>Menu</nav><article><h2 id='related-work'>Related {0}</h2><p id=social>story {0}</p><h3 id='social-history'>History</h3></article>"
PAGES = {
    "ids made from headings": (HEADINGS, "Related {0}\nstory {0}\nHistory"),
    "a form around the page": ("<body><form id=f><header>Site</header><div class=post><p>story {0}</p></div><div><form>Find</form></div></form>", "story {0}"),
    "a form around the article": ("<body><form><article><p>story {0}</p><form><p>Name</p></form></article></form>", "story {0}"),
    "a form beside the text": ("<body><form><p>Name {0}</p></form><div class=post><p>story {0}</p></div>", "story {0}"),
}


def texts(spark, pages):
    rows = [(n, url, html) for n, (url, html) in enumerate(pages)]
    return [r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_article_text_is_kept(spark):
    pages = [(f"http://{host}.com/", html.format(n)) for host, (html, _) in enumerate(PAGES.values()) for n in range(4)]
    assert texts(spark, pages) == [want.format(n) for _, want in PAGES.values() for n in range(4)]


@pytest.mark.parametrize("copies", [2, 3, 50])
def test_equal_pages_keep_their_text(spark, copies):
    """Alone on their host, and beside pages of another template."""
    page = "<body><div class=menu>Menu</div><div class=post><p>the story</p></div>"
    others = [("http://b.com/", f"<body><section><p>other {n}</p></section>") for n in range(4)]
    pages = [("http://a.com/", page)] * copies + [("http://b.com/", page)] * copies + others
    assert texts(spark, pages) == ["the story"] * (2 * copies) + [f"other {n}" for n in range(4)]


@pytest.mark.parametrize("html", ["<div class=x>" * 100_000 + "deep", "<div><p>" * 50_000 + "deep", "<div>" * 50_000 + "</p></span>" * 50_000 + "deep"])
def test_deeply_nested_pages_take_seconds(html):
    start = time.process_time()
    places = sorted({place for place, _, _ in text_places(html)})
    assert main_text(html, [[], [], [], places, []]) == "deep"
    assert time.process_time() - start < 10
