"""Main text of web pages that are put together from known parts, made up for the tests."""

import pytest
from pyspark.sql import functions as F

from reelstats.llm import page_text

STORY = [
    "A quiet harbour &amp; its boats",
    "The  boats came back before noon,\n with <b>less</b> fish than the day bef<i>ore</i>, and nobody spoke about it.",
    "Short one.",
    "In the evening the harbour master counted the nets, the crates and the ropes again, and <a href='/x'>wrote them down</a>.",
    "Nothing was missing, which troubled everybody more than a loss would have done.",
]
WANT = (
    "A quiet harbour & its boats The boats came back before noon, with less fish than the day before, and nobody spoke about it."
    " Short one. In the evening the harbour master counted the nets, the crates and the ropes again, and wrote them down."
    " Nothing was missing, which troubled everybody more than a loss would have done."
)
HEAD = "<!DOCTYPE html><html><head><title>Title</title><style>p > b {}</style><script>var t = '</p><p>no';</script></head>"
MENU = "".join(f"<li><a href='/{k}'>Section {k}</a></li>" for k in range(6))
BODY = f"<h1>{STORY[0]}</h1>" + "".join(f"<p>{x}</p>" for x in STORY[1:])

PAGES = {
    "article": f"{HEAD}<body><nav><ul>{MENU}</ul></nav><article>{BODY}</article><footer>&copy; A long line about who owns this page.</footer>",
    "left open": f"{HEAD}<body><div class=ad>Buy one.</div><article><h1>{STORY[0]}</h1>" + "".join(f"<p><b>{x}<br>" for x in STORY[1:]) + "</article>",
    "named blocks": f"""{HEAD}<body class="has-sidebar"><div id="site-header">The Daily Harbour, a paper for everybody</div>
        <div class="cookie-notice">We use cookies, and this sentence about them is as long as any paragraph of the story.</div>
        <div class="layout"><div class="post">{BODY}<form><label>Your mail address</label><input></form></div>
        <div class="sideBar"><p>Another story that is told at some length, with many words and no link in it at all.</p></div>
        <section id="comments"><p>What a story, I read it twice and then once more to my neighbour, who slept.</p></section></div></body></html>""",
    "bare menu": f"{HEAD}<body><table><tr><td><ul>{MENU}</ul><td>{BODY}</table></body></html>",
    "heading in its own header": f"{HEAD}<body><header>Paper</header><main><article><header><h1>{STORY[0]}</h1><span>By a reporter</span></header>"
    + "".join(f"<p>{x}</p>" for x in STORY[1:]) + "</article></main>",
    "teasers": f"{HEAD}<body><main><article>{BODY}</article></main><div><article><p>A teaser.</p></article></div>",
}


@pytest.mark.parametrize("name", PAGES)
def test_story_is_found(name):
    assert page_text.main_text(PAGES[name]) == WANT


@pytest.mark.parametrize("html", [None, "", " \n ", "<p></p>", "<script>if (a < b) x()", "<!-- never closed <p>text</p>", "<nav><a>Menu</a></nav>"])
def test_pages_without_text(html):
    assert page_text.main_text(html) == ""


def test_broken_and_long_pages_take_linear_time():
    for part in ("<a ", "<!--", "<b>", "</i>", "<div>", "&", "<"):
        page_text.main_text(part * 200_000)
    text = "word " * 400_000
    assert page_text.main_text(f"<p>{text}</p>") == text.strip()


def test_table_of_pages(spark):
    odd = [(1, "u", PAGES["article"], "x"), (1, "u", PAGES["article"], "x"), (None, None, None, None), (2, "v", "plain text", "y")]
    pages = spark.createDataFrame(odd, "page_id long, url string, html string, text string")
    got = page_text.extract(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(1, "u", WANT), (1, "u", WANT), (None, None, ""), (2, "v", "plain text")], key=repr)
    assert page_text.extract(pages.filter(F.lit(False))).count() == 0


def test_registered_columns(spark, sf001):
    pages = page_text.extract_pages(spark, sf001)
    assert pages.dtypes == [("page_id", "bigint"), ("url", "string"), ("text", "string"), ("n_chars", "bigint")]
    assert pages.filter("n_chars <> length(text) OR text <> trim(text)").count() == 0
