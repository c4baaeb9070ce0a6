"""The main text of web pages, by comparing each page with its nearest neighbour.

Pages are sorted by host and URL path, so pages made from one template stand
next to each other.  A page's text lines are aligned with those of the
neighbour whose path is most alike, by their longest common subsequence.  Lines
that both share outside an article are template text and go.  What is left of
menus, adverts and the like, where their text changes from page to page, is
known by its markup.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.url_filter import host_of, path_of

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
UNSEEN = frozenset("head script style noscript template svg math iframe object canvas audio video".split())
ASIDE = frozenset("nav footer aside form button select textarea dialog menu".split())
CONTENT = frozenset(("article", "main"))
#: Classes, ids and roles that mark an element as something beside the text.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "discussion disqus footer form gdpr menu modal nav navbar navigation newsletter notice popup promo promotion related replies search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())


class Line(NamedTuple):
    text: str
    in_article: bool
    aside: bool
    wrapped: bool  # the article as a whole stands in something beside the text


class _Lines(HTMLParser):
    """Collects the text of each block, with where it stands."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.open: list[tuple[str, bool, bool, bool, bool]] = []  # tag, unseen, in an article, aside, wrapped

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            _, _, *where = self.open[-1] if self.open else ("", False, False, False, False)
            self.lines.append(Line(text, *where))

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_line()
            if any(t[0] == "p" for t in self.open):
                self._close("p")
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, unseen, in_article, aside, wrapped = self.open[-1] if self.open else ("", False, False, False, False)
        if tag in CONTENT and not any(t[0] == "article" for t in self.open):
            aside, wrapped = False, wrapped or aside
        elif tag not in CONTENT and tag not in ("html", "body"):
            values = dict(attrs)
            words = " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower().split()
            aside = aside or tag in ASIDE or (tag == "header" and not in_article) or not ASIDE_WORDS.isdisjoint(words) or "hidden" in values
        self.open.append((tag, unseen or tag in UNSEEN, in_article or tag in CONTENT, aside, wrapped))

    def _close(self, tag) -> None:
        while self.open.pop()[0] != tag:
            pass

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_line()
        if any(t[0] == tag for t in self.open):
            self._close(tag)

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def text_lines(html: str | None) -> list[Line]:
    """The text of every block in page order, white space as single spaces, without scripts, styles and the head."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    return parser.lines


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Positions in ``page`` of a longest common subsequence with ``other``.

    One bitmap over ``other`` per line of ``page`` records where the common
    length grows, so long pages take little time and space.
    """
    common = set(page) & set(other)
    mine, theirs = [i for i, t in enumerate(page) if t in common], [t for t in other if t in common]
    places: dict[str, int] = {}
    for i, text in enumerate(theirs):
        places[text] = places.get(text, 0) | 1 << i
    everywhere = flat = (1 << len(theirs)) - 1
    history = []
    for i in mine:
        met = flat & places[page[i]]
        flat = (flat + met | flat - met) & everywhere
        history.append(flat)
    found, row, column = set(), len(mine), len(theirs)
    while row and column:
        if history[row - 1] >> column - 1 & 1:
            column -= 1
            continue
        row -= 1
        if not row or history[row - 1] >> column - 1 & 1:
            column -= 1
            found.add(mine[row])
    return found


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """The page's own text: its article if it has one, else all that is neither shared nor beside the text.

    An article inside a form, side bar or the like counts only if there is no other.
    """
    template = shared_lines([x.text for x in lines], [x.text for x in neighbour])
    left = [x for i, x in enumerate(lines) if (x.in_article or i not in template) and not x.aside]
    article = [x for x in left if x.in_article]
    return "\n".join(x.text for x in [x for x in article if not x.wrapped] or article or left)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text, n_chars`` for every row; ``text`` is empty where a page has none or is null.

    A page is compared with the page before or after it among those of its
    host in the same sorted partition.  Identical pages, and a page
    without neighbours, keep what their markup shows to be text.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    order = ["host", "path", "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read():
            for batch in batches:
                for row in zip(*(batch.column(i) for i in range(5))):
                    row_id, url, html, host, path = (x.as_py() for x in row)
                    yield row_id, url, text_lines(html), host, path
            yield None

        before, page, out = None, None, []
        for after in read():
            if page:
                near = [p for p in (before, after) if p and p[3] == page[3] and p[2] != page[2]]
                best = max(near, key=lambda p: len(os.path.commonprefix([p[4], page[4]])), default=None)
                text = main_text(page[2], best[2] if best else [])
                out.append((page[0], page[1], text, len(text)))
            if out and (len(out) == 500 or after is None):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], [id_col, url_col, "text", "n_chars"])
                out = []
            before, page = page, after

    kinds = [{"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind], pa.string(), pa.string(), pa.int64()]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")
