import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordtide.llm import html_text
from wordtide.llm.html_text import extract_main_text, is_wary, main_text

# A made-up page with everything around its article that should not be in the text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>if (a < b) { x = "</p>"; }</script></head>
<body><header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">We use cookies, as everyone does. Agree.</div>
<div id="content" class="main-column"><h1>The &amp; title</h1><p>First   paragraph, with <b>bo</b>ld words.<br>And a line.
<p>Second one &#8211; longer, with more to say; it goes on.</p><ul><li>Point one</li><li>Point two</li></ul><!-- <p>no</p> -->
<form><p>Search here, please.</p></form><p>Last words.</p></div>
<aside><p>Also interesting, surely: another story.</p></aside>
<section class="comments"><p>Great article, thanks! I liked it, really.</p></section><footer>&copy; Nobody</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == ("The & title First paragraph, with bold words. And a line. Second one – longer, with more to say; it goes on. "
                               "Point one Point two Last words.")


def test_linked_parts_of_an_article_stay():
    story = "<p>Something happened, and it was told at length; then more followed, as ever.</p>" * 3
    text = main_text(f"""<nav><a href="/">Home</a></nav><article><h1><a href="/1">The linked title</a></h1>{story}
        <ul><li><a href="/2">A linked point</a></li></ul><p class="more"><a href="/3">A linked paragraph</a></p>
        <section class="share-price"><p>It rose.</p></section><section class="related-work"><p>Others, too.</p></section>
        <div class="related-posts"><p>Another story</p></div><section id="user-comments"><p>I liked it, really; so did they all, I think.</p></section></article>""")
    assert text.startswith("The linked title Something") and text.endswith("A linked point A linked paragraph It rose. Others, too.")


@pytest.mark.parametrize(("names", "expected"), [
    ("ad", True), ("cookie-notice top", True), ("relatedPosts", True), ("comment-123", True), ("share-price", False), ("related-work", False),
    ("main-content", False), ("", False), ("adverbs", False), ("story x-ad-y", False)])
def test_wary_names(names, expected):
    assert is_wary(names) is expected


def test_scores_choose_between_parts_without_telling_names(monkeypatch):
    """Only text and punctuation tell the story from the lists around it."""
    lists = "<div class='{}'>" + "<div>Word list</div>" * 5 + "</div>"
    page = f"<body>{lists.format('x')}<div class='y'>" + "<p>A story, told in full sentences; it goes on, and on.</p>" * 4 + f"</div>{lists.format('z')}"
    text = main_text(page)
    assert text.startswith("A story") and "list" not in text
    monkeypatch.setattr(html_text, "path_scores", lambda p: (np.arange(len(p.blocks)) >= len(p.blocks) - 5).astype(float))
    assert "story" not in main_text(page)


def test_deep_and_unclosed_pages_take_no_longer_than_their_size():
    for page in ("<div>" * 20_000 + "<p>x, y.", "<p><b>x" * 20_000 + "</i>" * 20_000, "<div><h2><b>" * 10_000 + "x" + "</div>" * 10_000):
        start = time.process_time()
        assert main_text(page)
        assert time.process_time() - start < 2


def test_text_in_several_elements_without_an_article():
    first = "".join(f"<p>Point {i} of the first part, which is told at some length; it has commas, too.</p>" for i in range(6))
    second = "".join(f"<p>Point {i} of the second part, which is nearly as long; it has commas, too.</p>" for i in range(4))
    text = main_text(f"""<body><div class="links"><a href="/">Home</a></div><h1>The title</h1><div class="one">{first}</div>
        <h2>Second part</h2><section class="two">{second}</section><h3>Elsewhere</h3><div class="more"><a href="/b">Another page</a></div>""")
    assert text.startswith("The title Point 0 of the first") and " Second part Point 0 of the second" in text
    assert text.endswith("Point 3 of the second part, which is nearly as long; it has commas, too.")


def test_broken_and_empty_pages(spark):
    assert main_text("<article><p>Cut off, in the mid") == "Cut off, in the mid"
    assert main_text("no markup < at all") == "no markup < at all"
    assert main_text('<p title="never closed>text') == '<p title="never closed>text'
    deep = "<div>" * 3000 + "<p>Deep, but there.</p>"
    pages = spark.createDataFrame([(None,), ("",), ("<p></p>",), (deep,)], "html string")
    assert [r.t for r in pages.select(extract_main_text(F.col("html")).alias("t")).collect()] == ["", "", "", "Deep, but there."]
