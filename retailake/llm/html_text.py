"""Main text of web pages by the share of text to tags.

The page is read as a stream of parser events and cut into lines at block
elements.  Each line's density is its number of characters over its number of
tags.  The densities are smoothed with a Gaussian kernel, and lines above a
threshold form the content region; the short lines between them, such as
headings, belong to it.  Elements that never hold the article (navigation,
scripts, forms ...) are left out first.  Names that suggest adverts, notices or
comments lower the density of the lines inside, so such lines stay only where
they are as dense as the article.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from retailake.llm.columns import add_columns

#: Elements whose content is not part of an article.
LEFT_OUT = frozenset("""nav header footer aside form script style noscript template iframe svg canvas
    button select textarea head title menu dialog object audio video""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    s samp small span strike strong sub sup time tt u var wbr""".split())
#: Words in class, id or role that mark menus, adverts, notices and comments.
MARKS = frozenset("""ad ads advert advertisement advertising banner sponsor sponsored promo nav navbar navigation
    menu breadcrumb breadcrumbs sidebar aside footer header masthead cookie cookies consent notice popup modal
    newsletter subscribe signup comment comments disqus respond related recommended share sharing social widget
    pagination pager complementary contentinfo search toolbar""".split())
#: Elements around the article, whose marks say nothing about their lines.
AROUND = frozenset(("main", "body", "html"))
#: What is left of the density below a name that is a mark ("sidebar") or has one in it ("has-sidebar").
MARKED, PARTLY_MARKED = 0.1, 0.5
#: Marked blocks outside articles are left out if shorter than this and mostly links.
SHORT = 100
#: An open paragraph ends where one of these begins.
CLOSED_BY = {"p": frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6
    header hr main nav ol p pre section table ul""".split()),
             "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
             "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr"))}


class _Lines(HTMLParser):
    """Collects (text, number of tags) per block; skips what is left out."""

    def __init__(self, heed_hidden: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.article: list[int] = []  # number of the article that a line is in, or 0
        self.weight: list[float] = []  # what the marks around a line leave of its density
        self._heed_hidden = heed_hidden
        self._weights = [1.0]
        self._links = 0
        self._linked = 0
        self._number = 0
        self._parts: list[str] = []
        self._tags = 0
        self._open: list[tuple[str, bool]] = []  # element, whether it is left out
        self._skipping = 0
        self._articles = 0

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        weight = self._weights[-1]
        links = weight < 1 and not self._articles and len(text) < SHORT and 2 * self._linked > len(text)
        if text and not links:
            self.lines.append((text, self._tags))
            self.article.append(self._number if self._articles else 0)
            self.weight.append(weight)
        self._parts, self._tags, self._linked = [], 0, 0

    def _pop(self) -> None:
        tag, skipped = self._open.pop()
        self._skipping -= skipped
        self._articles -= tag == "article"
        self._links -= tag == "a"
        self._weights.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_line()
        if self._open and tag in CLOSED_BY.get(self._open[-1][0], ()):
            self._pop()
        elif tag in CLOSED_BY["p"]:
            # Inline elements left open do not keep a paragraph open.
            at = len(self._open) - 1
            while at >= 0 and self._open[at][0] in INLINE:
                at -= 1
            if at >= 0 and self._open[at][0] == "p":
                while len(self._open) > at:
                    self._pop()
        if tag == "br":
            self._parts.append(" ")
        self._tags += 1
        if tag in VOID:
            return
        given = dict(attrs)
        skipped = tag in LEFT_OUT and not (tag == "header" and self._articles) or (
            self._heed_hidden and tag not in AROUND and "hidden" in given)
        self._open.append((tag, skipped))
        self._skipping += skipped
        self._links += tag == "a"
        names = " ".join(given.get(name) or "" for name in ("class", "id", "role")).lower()
        weight = 1.0
        if tag not in AROUND and names.strip():
            if MARKS & set(names.split()):
                weight = MARKED
            elif MARKS & set(re.split(r"[^a-z]+", names)):
                weight = PARTLY_MARKED
        self._weights.append(min(weight, self._weights[-1]))
        if tag == "article":
            self._number += not self._articles
            self._articles += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self._tags += 1
        at = len(self._open) - 1
        while at >= 0 and self._open[at][0] != tag:
            # An end tag of an inline element does not close blocks around it.
            if tag in INLINE and self._open[at][0] not in INLINE:
                return
            at -= 1
        if at >= 0:
            while len(self._open) > at:
                self._pop()

    def handle_data(self, data: str) -> None:
        if not self._skipping:
            self._parts.append(data)
            if self._links:
                self._linked += len(data.strip())


def smooth(values: list[float], sigma: float = 1.0) -> list[float]:
    """Gaussian-weighted mean of each value and its neighbours."""
    reach = max(1, math.ceil(3 * sigma))
    weights = [math.exp(-(k * k) / (2 * sigma * sigma)) for k in range(reach + 1)]
    out = []
    for i in range(len(values)):
        near = range(max(0, i - reach), min(len(values), i + reach + 1))
        total = sum(weights[abs(i - j)] for j in near)
        out.append(sum(values[j] * weights[abs(i - j)] for j in near) / total)
    return out


def main_text(html: str | None, share: float = 0.2) -> str:
    """The article of a page, its blocks joined by blank lines.

    The region spans the lines whose smoothed density reaches ``share`` of the
    mean density of unmarked lines, so that many comments don't lower the bar.  If most of its text lies in ``article`` elements, the region
    is all of these elements that hold such a line.  Marked lines of the region
    must reach the density themselves, unless the marks are around all of it.
    Empty if the page has no text.
    """
    for heed_hidden in (True, False):  # an outer element may be hidden until scripts run
        page = _Lines(heed_hidden)
        page.feed(html or "")
        page.close()
        page.end_line()
        if page.lines:
            break
    else:
        return ""
    texts = [text for text, _ in page.lines]
    density = smooth([len(text) / max(1, tags) for text, tags in page.lines])
    density = [d * weight for d, weight in zip(density, page.weight)]
    plain = [i for i, weight in enumerate(page.weight) if weight == max(page.weight)]
    if 2 * max(len(texts[i]) for i in plain) < max(map(len, texts)):  # the marks are around all real text
        plain = range(len(texts))
    limit = share * sum(density[i] for i in plain) / len(plain)
    chosen = [i for i, d in enumerate(density) if d >= limit]
    weight = {i: len(texts[i]) * page.weight[i] for i in chosen}
    if 2 * sum(w for i, w in weight.items() if page.article[i]) >= sum(weight.values()):
        articles = {page.article[i] for i in chosen} - {0}
        region = [i for i, number in enumerate(page.article) if number in articles]
    else:
        region = list(range(chosen[0], chosen[-1] + 1))
    usual = max(page.weight[i] for i in region)
    return "\n\n".join(texts[i] for i in region if page.weight[i] == usual or density[i] >= limit)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``; NULL and empty pages give ''.

    Character references are decoded and white space inside a block becomes
    one space.  An existing column ``text`` is replaced.
    """
    def compute(pages_: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(page.as_py()) for page in pages_], pa.string())]
    return add_columns(pages, "html", {"text": "string"}, compute)
