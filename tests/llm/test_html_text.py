"""Page texts, and line alignment against a plain dynamic programme.  All pages are made up for the tests."""

import random

import pytest

from shelfwise.llm.html_text import extract_text, main_text, shared_lines, text_lines

ARTICLE = """<html><head><title>No</title><script>var a="<p>no</p>";</script></head><body class="with-sidebar"><header>Site</header>
<nav><a href=/>Home</a></nav><div class="top-ad">Buy &amp; save</div><article><header><h1>Big &lt;news&gt;</h1></header>
<p><b>One&nbsp;&eacute;<br>two<p>three   <i>fo</i>ur</b> &#x41;</p><aside>More</aside><form><p>Your mail</p></form>
<ul><li>x<li>y</ul><section id="comments"><p>First!</p></section></article><footer>&copy; 2024"""


def longest(a, b):
    rows = [[0] * (len(b) + 1)]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(rows[-1][j] + 1 if x == y else max(row[j], rows[-1][j + 1]))
        rows.append(row)
    return rows[-1][-1]


def test_alignment_is_longest():
    rng = random.Random(4)
    for _ in range(300):
        a, b = (rng.choices("abcde", k=rng.randrange(12)) for _ in "ab")
        found = sorted(shared_lines(a, b))
        rest = iter(b)
        assert all(a[i] in rest for i in found)  # in order in b, too
        assert len(found) == longest(a, b)
    assert len(shared_lines(["x"] * 3000, ["x"] * 2500)) == 2500


def test_pages(spark):
    plain = "<body><div>Menu of the day</div><div>{}</div><p>Call us</p>"
    rows = [(1, "http://a.test/x/1", ARTICLE), (2, "http://a.test/x/2", ARTICLE), (3, "http://b.test/p/1", plain.format("Soup is <em>hot</em>")), (4, "http://b.test/p/2", plain.format("Bread<br>is warm")),
            (5, None, None), (6, "", ""), (7, "http://c.test/", "<p>" + "word " * 50_000), (8, "http://d.test", "just < text"), (8, "http://d.test", "just < text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text", "'y' as host").coalesce(1)
    out = extract_text(pages).collect()
    texts = {r.page_id: r.text for r in out}
    assert len(out) == len(rows) and all(r.n_chars == len(r.text) for r in out)
    assert texts[1] == texts[2] == "Big <news>\nOne é two\nthree four A\nx\ny"
    assert (texts[3], texts[4]) == ("Soup is hot", "Bread is warm")
    assert (texts[5], texts[6], texts[8]) == ("", "", "just < text") and len(texts[7]) == 249_999
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", ["div class='content-sidebar-wrap'", "div class='has-navigation'", "div class=sidebar", "form", "main><form"])
def test_article_in_a_wrapper(wrapper):
    page = f"<body><{wrapper}><nav>Home</nav><article><p>Story</p><div class='x share'>Share</div></article>"
    assert main_text(text_lines(page), []) == "Story"


def test_comments_made_of_articles():
    page = "<main><p>Story</p><section id=comments><article>First!</article></section></main><aside><article>More</article></aside>"
    assert main_text(text_lines(page), []) == "Story"


def test_unclosed_markup():
    assert [x.text for x in text_lines("<div><p>a<div>b</p>c</span></div>d<!-- e -->f")] == ["a", "b", "c", "df"]
