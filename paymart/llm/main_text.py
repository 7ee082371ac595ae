"""Main text of web pages: the article without what surrounds it.

A page is read as parser events into lines, one for each block of text, in page
order.  Blocks inside elements that are known by tag, role or class to hold
something else (menus, adverts, forms, reader comments and so on) are passed
over.  The others are told apart by their text-to-tag ratio: ratios are
smoothed along the page, a threshold splits them into two clusters, and the
region of the page that holds the high ones is the article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not end a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements whose end tags are often left out.
UNCLOSED = frozenset("p li dt dd td th tr option".split())
# Elements that are no regions of a page.
PLAIN = UNCLOSED | INLINE
# Elements that never hold an article's text.
OTHER = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noframes noscript object script select style svg "
    "template textarea title video".split()
)
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Parts of class names and ids that say the same of any element.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies "
    "disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted recommended "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# An article beside a longer one is part of the text when it has this share of its length.
BESIDE = 0.25
# A part of a page without article elements is its article when it holds this share of the text with high ratios.
NEARLY_ALL = 0.9
_NAME_PARTS = re.compile(r"[a-z]+")


class _Lines(HTMLParser):
    """The text blocks of one page: texts, their ratios and the element that each is in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts, self.ratios, self.homes, self.headings = [], [], [], []
        self.parents, self.articles = [-1], [None]  # by element: the one around it, and the outermost article it is in
        self.open = [("", 0, False)]  # tag, element, whether its text is passed over
        self.opened = {}  # how many elements of a tag are open
        self.parts, self.tags, self.block = [], 0, ""

    def end_line(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.texts.append(text)
            self.ratios.append(len(text) / max(1, self.tags))
            self.homes.append(self.open[-1][1])
            self.headings.append(self.block in HEADINGS)
        self.parts.clear()
        self.tags = 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
            self.block = tag
        self.tags += 1
        if tag in VOID:
            return
        if tag == "body":
            self._close("head")
        last, home, passed = self.open[-1]
        if last in UNCLOSED and (last == tag or (last == "p" and tag not in INLINE)):
            self._close(last)
            _, home, passed = self.open[-1]
        other = passed or self._is_other(tag, attrs, self.articles[home] is not None)
        if other == passed and tag in PLAIN:
            return
        if tag in INLINE:
            self.end_line()
        if not other:
            self.parents.append(home)
            home = len(self.parents) - 1
            around = self.articles[self.parents[home]]
            self.articles.append(home if around is None and tag in ARTICLES else around)
        self.open.append((tag, home, other))
        self.opened[tag] = self.opened.get(tag, 0) + 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        self._close(tag)

    def _close(self, tag):
        if not self.opened.get(tag):
            return
        self.end_line()
        while True:
            last = self.open.pop()[0]
            self.opened[last] -= 1
            if last == tag:
                return

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.parts.append(data)

    # A page is fed whole, so a tag, comment or declaration without an end reaches to the end of the page.

    def _to_end(self, end):
        return len(self.rawdata) if end < 0 else end

    def parse_starttag(self, i):
        return self._to_end(super().parse_starttag(i))

    def parse_endtag(self, i):
        return self._to_end(super().parse_endtag(i))

    def parse_pi(self, i):
        return self._to_end(super().parse_pi(i))

    def parse_comment(self, i, report=True):
        return self._to_end(super().parse_comment(i, report))

    def parse_html_declaration(self, i):
        if self.rawdata.startswith("<!--", i):
            return self.parse_comment(i)
        return self._to_end(self.parse_bogus_comment(i))

    @staticmethod
    def _is_other(tag, attrs, in_article):
        if tag in OTHER or (tag == "header" and not in_article):
            return True
        if tag in ("html", "body", "main"):
            return False
        for name, value in attrs:
            if name == "hidden":
                return True
            if name == "role" and (value or "").lower() in OTHER_ROLES:
                return True
            if name in ("class", "id") and value:
                names = value.lower().split()
                if tag != "article":
                    names = [part for n in names for part in _NAME_PARTS.findall(n)]
                if not OTHER_NAMES.isdisjoint(names):
                    return True
        return False


def smoothed(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    """The ratios averaged with their neighbours' under a Gaussian of the given deviation."""
    reach = max(1, int(3 * width))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    total = np.convolve(ratios, weights)[reach : reach + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), weights)[reach : reach + len(ratios)]


def cluster_threshold(values: np.ndarray) -> float:
    """The value halfway between the means of the values below and from it on."""
    threshold = values.mean()
    for _ in range(100):
        high = values >= threshold
        if high.all():
            return values.min()
        moved = (values[high].mean() + values[~high].mean()) / 2
        if moved == threshold:
            break
        threshold = moved
    return threshold


def _region(page: _Lines, high: np.ndarray) -> np.ndarray:
    """Which lines belong to the article of a page without article elements.

    From the whole page, goes into the one element that holds nearly all text
    with high ratios, as long as there is one; the lines from its first to its
    last with a high ratio are the article, headings before them included.
    """
    held = np.where(high, [len(t) for t in page.texts], 0)
    weights = np.bincount(page.homes, held, len(page.parents))
    for element in range(len(page.parents) - 1, 0, -1):  # elements inside another come after it
        weights[page.parents[element]] += weights[element]
    region, inside = 0, np.zeros(len(page.parents), bool)
    inside[0] = True
    for element in range(1, len(page.parents)):
        if page.parents[element] == region and weights[element] >= NEARLY_ALL * weights[0]:
            region = element
            inside[:] = False
            inside[element] = True
        else:
            inside[element] = inside[page.parents[element]]
    mine = inside[page.homes]
    found = np.flatnonzero(mine & high)
    first = found[0]
    while first and page.headings[first - 1]:
        first -= 1
    mine[:first] = False
    mine[found[-1] + 1 :] = False
    return mine


def article_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by one space."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.texts:
        return ""
    articles = np.array([-1 if (a := page.articles[home]) is None else a for home in page.homes])
    if (articles >= 0).any():
        lengths = np.bincount(articles[articles >= 0], [len(t) for t, a in zip(page.texts, articles) if a >= 0])
        chosen = (articles >= 0) & (lengths[articles] >= BESIDE * lengths.max())
    else:
        ratios = smoothed(np.array(page.ratios))
        chosen = _region(page, ratios >= cluster_threshold(ratios))
    return " ".join(t for t, keep in zip(page.texts, chosen) if keep)


@arrow_udf(StringType())
def _article_texts(html: pa.Array) -> pa.Array:
    return pa.array((article_text(page.as_py()) for page in html), pa.string())


def main_text(html: Column) -> Column:
    """The article text of a column of pages.

    A null or empty page and one without any article text give empty text.
    White space (also no-break) inside a block is one space.  Within an article
    element every block stays that is not in an element of another kind.
    """
    return _article_texts(html)
