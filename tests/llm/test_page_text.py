"""Main text of small pages; all of them are made up."""

import pytest

from matchform.llm import page_text

SCHEMA = "page_id long, url string, html string, text string"


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>a < b &lt; c <a title='x > y'>link</a> &copy</p>", "a < b < c link ©"),
        ("<article><h1>T</h1><p>A<b>B</b><br>c\n\t d<p>e<ul><li>f<li>g</ul></article>tail", "T AB c d e f g"),
        ("<nav>n</nav><main><h1>A</h1><aside>b</aside><p class='cookie notice'>n<p>c</main>d", "A c"),
        ("<article>a<script>if (1 < 2) '</p>';</script><style>p{}</style><!-- <p>no</p> -->b</article>", "ab"),
        ("<div class=has-sidebar><article>a<header><h2>h</h2><p>by</p></header></article><div id=comments><article>no</article></div></div>", "a h"),
        ("<article>a<form>f<button>b</button></form><div class='ad'>x<div>y</div></div>z</article><footer>f</footer>", "a z"),
        ("<article>never closed <p>one<p>two", "never closed one two"),
        ("<article>" + "<p>x" * 20_000, " ".join("x" * 20_000)),
        ("</div>" * 1000 + "<div>" * 1000 + "deep", "deep"),
    ],
)
def test_article_text(page, text):
    assert page_text.main_text(page, set()) == text


def test_texts_of_the_template_are_left_out(spark):
    """Pages without telling names: what stands on every page of a host is no text of its own."""
    page = "<div id=x1>Daily</div><div id=x2><p>Story {0}</p>{1}<p>Copied words</p></div><div id=x3>All rights</div>"
    rows = [(i, "https://News.example/%d" % i, page.format(i, "<ul>" + "<li><i>Reply</i> to %d</li><li class=z>Flag</li>" % i * (i % 3 + 1) + "</ul>"), "own") for i in range(12)]
    rows[3] = (3, rows[3][1], rows[3][2].replace("Copied words", "Other words"), "own")
    few = [(20 + i, "https://few.example/", "<div>Same</div>", "own") for i in range(8)]
    odd = [(40, None, "<p>no host", "own"), (41, "news.example", None, "own"), few[0]]
    found = page_text.extract_text(spark.createDataFrame(rows + few + odd, SCHEMA)).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 23 and all(r.n_chars == len(r.text) for r in found)
    assert texts[1] == "Story 1 Reply to 1 Reply to 1 Copied words"
    assert texts[3] == "Story 3 Reply to 3 Other words"
    assert texts[20] == "Same" and texts[40] == "no host" and texts[41] == ""


def test_empty_table(spark):
    assert page_text.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
