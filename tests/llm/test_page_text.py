"""Main text of pages without article elements, with odd markup and with repeated rows."""

from __future__ import annotations

import time

import pytest

from regionflow.llm import page_text

PAGES = "page_id long, url string, html string"


def _texts(spark, pages):
    rows = [(i, f"https://site.example.com/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in page_text.main_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


@pytest.mark.parametrize("block, text", [
    ('<p>one <img src="x.png"> two <label>three</label> <svg><text>icon</text></svg>four</p>', "one two three four"),
    ('<p><a title="a > b" href="x">the link</a></p>', "the link"),
    ("<p title=don't>it's a link</p><p>and more</p>", "it's a link\nand more"),
    ('<div class="share-price">12 euro</div><div class="related-work">Others</div><div class="share-buttons">Send</div>',
     "12 euro\nOthers"),
    ('<p data-id="menu">kept</p><p class=lead href=/nav>as well</p>', "kept\nas well"),
    ('<p>a<span class="ad">x<span>y</span>z</span>b</p>', "ab")])
def test_blocks_of_an_article(block, text):
    assert page_text.slot_text(f"<article>{block}</article>", set()) == text


def test_host_with_two_layouts(spark):
    news = "<div><div>Front</div><div>Sport</div><div>Weather</div></div><div><p>News story {0}.</p></div>"
    blog = "<table><tr><td>About me</td><td>Archive</td><td>Write</td></tr></table><div><p>Blog entry {0}.</p></div>"
    found = _texts(spark, [(blog if i % 2 else news).format(i) for i in range(20)])
    assert found == [f"Blog entry {i}." if i % 2 else f"News story {i}." for i in range(20)]


def test_copies_of_one_page_keep_their_story(spark):
    page = "<div>Front page</div><div>A story</div><div>that goes on.</div>"
    assert _texts(spark, [page] * 6) == ["Front page\nA story\nthat goes on."] * 6
    others = [f"{page}<div>{i}</div>".replace("A story", f"Story {i}") for i in range(6)]
    assert "Story 3" in _texts(spark, others)[3]


def test_repeated_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, None, "<p>x")] * 2 + [(None, "u", "")], PAGES)
    assert sorted(r.text for r in page_text.main_text(rows).collect()) == ["", "x", "x"]
    assert page_text.main_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a b='", "<a b=\"x' ", "<div class=", "<p x==", "<!--", "<span class=ad>"])
def test_broken_markup_takes_linear_time(piece):
    start = time.process_time()
    page_text.slot_text(piece * 4000, set())
    assert time.process_time() - start < 5
