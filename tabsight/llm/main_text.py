"""Main text of raw web pages.

A page becomes a tree of containers.  Every paragraph gives points for its
length and commas to the containers above it, fewer with each level; links
cost a container points.  The best container is the article; its siblings stay
when they look like part of it.  Menus, headers, footers, side bars, notices,
adverts, forms and reader comments are left out wherever they stand.  They are
known by their elements and by whole class names, ids and roles; names never
leave out the page's article or what holds it.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose whole content is no text of the page.
_RAW = "script|style|noscript|template|textarea|select|svg|math|iframe|object|title|head"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW})(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*+>|(?=<body[\s>])|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/][^>]*+(?:>|\Z)|<[a-z][^<>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)

_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre li dt dd td th caption figcaption".split())
_ASIDE_TAGS = frozenset("nav header footer aside form button dialog menu".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent cookie cookies disqus footer form header masthead menu modal nav "
    "navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
# Usual compounds of these names.  Those that also tell how a page is laid out,
# like no-sidebar or right-sidebar, are not among them.
_ASIDE_NAMES |= {f"{a}-{b}" for a, ends in {
    "ad ads advert banner promo sponsor": "area banner block box container slot unit wrapper",
    "comment comments": "area form list section thread wrapper",
    "cookie cookies consent": "banner bar box consent message modal notice overlay popup",
    "footer header": "area bottom inner links menu nav top widgets wrapper",
    "main primary secondary site top mobile": "menu nav navbar navigation",
    "site page main global": "footer header",
    "menu nav navigation": "bar links list menu wrapper",
    "post posts": "navigation pagination",
    "related": "articles content links posts stories",
    "newsletter subscribe signup search": "box form signup widget",
    "share sharing social": "bar buttons icons links media share sharing",
    "sidebar widget": "area inner primary secondary widget widgets",
}.items() for a in a.split() for b in ends.split()}

# Open elements that a new one closes without an end tag.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}}


def _is_named_aside(rest: str) -> bool:
    return bool(rest) and any(
        not _ASIDE_NAMES.isdisjoint(m[1].strip("\"'").lower().replace("_", "-").split())
        for m in _NAMES.finditer(rest))


class _Page:
    """Containers and blocks of text of one page."""

    def __init__(self, source: str):
        self.tags, self.parents, self.named = ["body"], [-1], [False]
        self.blocks: list[tuple[int, str, int]] = []    # container, text, characters in links
        self.open, self.parts, self.linked, self.links = [("body", 0)], [], 0, 0
        at = 0
        for m in _TOKEN.finditer(source):
            if m.start() > at:
                self._text(source[at:m.start()])
            at = m.end()
            if m["tag"]:
                (self._end if m["end"] else self._start)(m["tag"].lower(), m["rest"])
        self._text(source[at:])
        self._flush()
        self.aside = self._asides()

    def _text(self, raw: str) -> None:
        text = html.unescape(raw) if "&" in raw else raw
        self.parts.append(text)
        if self.links:
            self.linked += len(text)

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1], text, self.linked))
        self.parts, self.linked = [], 0

    def _start(self, tag: str, rest: str) -> None:
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.parts.append(" ")
            return
        if tag in _INLINE:
            self.links += tag == "a"
            return
        if tag in ("html", "body"):
            return
        self._flush()
        self.links = 0
        if self.open[-1][0] == "p":
            self.open.pop()
        closes = _CLOSES.get(tag)
        if closes:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in closes:
                    del self.open[depth:]
                    break
                if self.open[depth][0] in ("ul", "ol", "dl", "table"):
                    break
        above = self.open[-1][1]
        self.tags.append(tag)
        self.parents.append(above)
        self.named.append(_is_named_aside(rest))
        self.open.append((tag, len(self.tags) - 1))

    def _end(self, tag: str, rest: str) -> None:
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._flush()
                self.links = 0
                del self.open[depth:]
                return

    def _asides(self) -> list[bool]:
        """Which containers are, or are inside, something beside the article."""
        n = len(self.tags)
        by_tag, within, named = [False] * n, [False] * n, self.named
        for node in range(1, n):
            above = self.parents[node]
            by_tag[node] = by_tag[above] or self.tags[node] in _ASIDE_TAGS
            within[node] = within[above] or self.tags[above] == "article"
            # Articles inside an article can be comments; others are never
            # left out for their own names.
            if self.tags[node] == "main" or self.tags[node] == "article" and not within[node]:
                named[node] = False
        # The article or main with the most text that isn't in a named aside
        # of its own is the page's; it and all around it stay.
        size = [0] * n
        for node, text, _ in self.blocks:
            size[node] += 0 if by_tag[node] else len(text)
        for node in range(n - 1, 0, -1):
            size[self.parents[node]] += 0 if named[node] else size[node]
        node = max((i for i in range(n) if self.tags[i] in ("article", "main")),
                   key=lambda i: (size[i], -i), default=0)
        while node > 0:
            named[node] = False
            node = self.parents[node]
        aside = by_tag
        for node in range(1, n):
            aside[node] = aside[node] or named[node] or aside[self.parents[node]]
        return aside

    def _scores(self) -> list[float]:
        """Points of every container, less for a large share of link text."""
        n = len(self.tags)
        score, size, linked = [0.0] * n, [0] * n, [0] * n
        for node, text, links in self.blocks:
            if self.aside[node]:
                continue
            size[node] += len(text)
            linked[node] += links
            level = 1
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            at = self.parents[node] if self.tags[node] in _PARAGRAPHS else node
            while at >= 0 and level < 8:
                score[at] += points / level
                at, level = self.parents[at], level * 2
        for node in range(n - 1, 0, -1):
            size[self.parents[node]] += size[node]
            linked[self.parents[node]] += linked[node]
        return [s * (1 - min(1.0, k / z)) if z else 0.0 for s, k, z in zip(score, linked, size)]

    def main_text(self) -> str:
        score = self._scores()
        best = max(range(len(score)), key=lambda i: (score[i], -i))
        if not score[best]:
            return ""
        article = best
        while article > 0 and self.tags[article] not in ("article", "main"):
            article = self.parents[article]
        if article > 0:
            best = article
        # Siblings with a fair share of the points, and paragraphs and headings
        # beside the best container, belong to the article.
        kept = [False] * len(score)
        for node in range(len(score)):
            above = self.parents[node]
            kept[node] = node == best or above >= 0 and (kept[above] or (
                node > 0 and above == self.parents[best] and self.tags[best] != "article"
                and (score[node] >= 0.2 * score[best] or self.tags[node] in _PARAGRAPHS)))
        return "\n".join(text for node, text, _ in self.blocks
                         if kept[node] and not self.aside[node])


def page_text(source: str | None) -> str:
    """The article's blocks in page order, one per line; empty if there is none."""
    return _Page(source).main_text() if source else ""


@F.arrow_udf(T.StringType())
def _page_texts(pages: pa.Array) -> pa.Array:
    return pa.array([page_text(p.as_py()) for p in pages], pa.string())


def extract_main_text(pages: DataFrame, html_column: str = "html",
                      into: str = "text") -> DataFrame:
    """Add the main text of every whole page in column ``into``.

    Character references are decoded, white space inside a block becomes one
    space, blocks are joined by line breaks.  NULL and empty pages, and pages
    without running text, give an empty text; cut-off or unclosed markup is
    read as far as it goes.  An existing column ``into`` is replaced.
    """
    return pages.withColumn(into, _page_texts.asNondeterministic()(F.col(html_column)))
