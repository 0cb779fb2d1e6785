"""Main text of web pages.

Parser events are turned into lines, one for each block of text, with the
number of tags met on the way.  Articles have much text and few tags, so the
ratio of text outside links to tags is taken per line, smoothed over
neighbouring lines with a Gaussian and split in two clusters, for the whole
page.  The smallest part of the page that holds most of the upper cluster is the
article's.  There, regions with text of the upper cluster are content, and so is
all that stands between the first and the last of them, short lines and tables
too, but no lists of links.

What the page says about its elements is evidence beside that.  Text in an
article or main element counts more.  An element marked as menu, advert, form,
comment and the like is left out, unless it holds the article's heading or
most of the page's text.  Inside an article, marks that are also ordinary words,
such as "related" or "share", count only where there is no prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without text to read.
LEFT_OUT = frozenset("""head title script style noscript template iframe object svg math canvas audio video map
    button select textarea input""".split())
#: Elements that are seldom part of the article.
ASIDE = frozenset("nav footer aside form dialog menu".split())
#: Words in an element's class, id or role that mark it as something else than the article.
MARKS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo masthead header
    cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup login search
    comment comments disqus respond replies reply discussion share sharing social related recommended
    widget toolbar pagination pager""".split())
REMARKS = frozenset("comment comments disqus respond replies reply discussion".split())
#: Marks that may as well name a part of the article.
ORDINARY = frozenset("""banner header notice notices alert search share sharing social related recommended
    discussion reply replies respond menu navigation promotion""".split())
#: Elements that a page's head may hold; any other ends it.
HEAD = frozenset("title meta link script style base noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr img""".split())
SPACING = frozenset("br td th".split())
BLOCKS = frozenset("article main div section table ul ol dl".split())
SIGMA = 1.0
#: Clusters whose means differ by a smaller factor are one.
APART = 1.5
#: Ratios that differ by less are equal.
SAME = 1e-6
#: How many times the text of article and main elements counts.
HINT = 2.0
#: Share of the page's content that the article's part of the page holds.
MOST = 0.7


class Line(NamedTuple):
    text: str
    tags: int
    region: int
    block: int  # the innermost element of BLOCKS
    mark: int  # the innermost marked element
    linked: int  # characters in links
    heading: bool


class Element(NamedTuple):
    tag: str
    out: bool
    region: int
    block: int
    mark: int
    linked: bool


class PageLines(HTMLParser):
    """Collects a ``Line`` for each block of text of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.articles: set[int] = set()
        self.outer: list[int] = [0]  # for each marked element, the one around it
        self.parent: list[int] = [0]  # for each region, the one around it
        self.doubtful: set[int] = set()  # marked elements in an article that may be a part of it
        self.beside: set[int] = set()  # those that stand beside an article, however much text they have
        self.open: list[Element] = [Element("", False, 0, 0, 0, False)]
        self.text: list[str] = []
        self.tags = self.regions = self.blocks = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            at = self.open[-1]
            heading = any(x.tag == "h1" for x in self.open[-4:])
            self.lines.append(Line(text, self.tags, at.region, at.block, at.mark, min(self.linked, len(text)), heading))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in SPACING:
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag not in HEAD and any(x.tag == "head" for x in self.open[1:3]) and tag != "head":
            self.open = [x for x in self.open if x.tag in ("", "html")]
        if tag == "body" or tag == "p" and self.open[-1].tag == "p":
            self.open = [x for x in self.open if x.tag not in ("head", "p")]
        _, out, region, block, mark, linked = self.open[-1]
        given = {k: v or "" for k, v in attrs}
        marks = set(re.findall(r"[a-z]+", " ".join(given.get(k, "") for k in ("class", "id", "role")).lower())) & MARKS
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
        inside = region in self.articles
        out = out or tag in LEFT_OUT or hidden
        if marks or tag in ASIDE or tag == "header" and not inside:
            self.outer.append(mark)
            mark = len(self.outer) - 1
            if inside and marks <= ORDINARY and tag not in ASIDE:
                self.doubtful.add(mark)
            elif marks & REMARKS or tag in ("nav", "footer", "aside"):
                self.beside.add(mark)
        if tag in BLOCKS:
            self.blocks += 1
            block = self.blocks
        if tag in ("article", "main") or tag in ("div", "section", "table") and not inside:
            self.regions += 1
            self.parent.append(region)
            region = self.regions
            if tag in ("article", "main"):
                self.articles.add(region)
        self.open.append(Element(tag, out, region, block, mark, linked or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in SPACING:
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if self.open[i].tag not in INLINE and tag in INLINE:
                break  # an inline end tag doesn't close blocks

    def handle_data(self, data: str) -> None:
        if not self.open[-1].out:
            self.text.append(data)
            self.linked += len(data.strip()) * self.open[-1].linked


def upper_cluster(ratios: np.ndarray) -> np.ndarray:
    """Smooth over neighbours and part into two clusters (2-means): which are
    in the upper one."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(ratios, kernel)[3:-3] / np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    cut = smooth.mean()
    for _ in range(20):
        high = smooth >= cut - SAME
        if high.all():
            break
        new = (smooth[high].mean() + smooth[~high].mean()) / 2
        if new == cut:
            break
        cut = new
    high = smooth >= cut - SAME
    if not high.all() and smooth[high].mean() < APART * smooth[~high].mean():
        high[:] = True  # one cluster
    return high


def believed_marks(page: PageLines, prose: np.ndarray, weight: np.ndarray, heading: int | None) -> np.ndarray:
    """Which marked elements are to be left out, by number.  Those around the
    heading are not, nor those with more than twice the prose that stands
    outside of marked elements, unless they are comments, footers or the like.
    Doubtful marks aren't believed where prose is at least half of the text."""
    outer, mark = page.outer, np.array([x.mark for x in page.lines])
    own = np.bincount(mark, prose, minlength=len(outer))
    held = own.copy()
    for m in range(len(outer) - 1, 0, -1):
        held[outer[m]] += held[m]
    believed = np.ones(len(outer), bool)
    believed[0], free = False, own[0]
    for m in page.doubtful:
        believed[m] = 2 * own[m] < np.dot(mark == m, weight)
    m = page.lines[heading].mark if heading is not None else 0
    while m:
        believed[m] = False
        free += own[m]
        m = outer[m]
    for m in np.argsort(-held, kind="stable"):  # outer elements come before those in them
        if believed[m] and not believed[outer[m]] and m not in page.beside and held[m] > 2 * free:
            believed[m] = False
            free += own[m]
    for m in range(1, len(outer)):
        believed[m] |= believed[outer[m]]
    return believed


def article_part(page: PageLines, content: np.ndarray) -> np.ndarray:
    """Regions in the smallest one that holds ``MOST`` of the content."""
    held = content.copy()
    for r in range(len(held) - 1, 0, -1):
        held[page.parent[r]] += held[r]
    top = max(np.flatnonzero(held >= MOST * held[0]))  # inner regions come after those around them
    inside = np.arange(len(held)) == top
    for r in range(top + 1, len(held)):
        inside[r] = inside[page.parent[r]]
    return inside


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by line feeds."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines
    if not lines:
        return ""
    sizes, linked = np.array([len(x.text) for x in lines]), np.array([x.linked for x in lines])
    regions, blocks = np.array([x.region for x in lines]), np.array([x.block for x in lines])
    hinted = np.array([x.region in page.articles for x in lines])
    tags = np.maximum([x.tags for x in lines], 1)
    weight = (sizes - linked) * np.where(hinted, HINT, 1)
    high = upper_cluster(weight / tags)
    headings = [i for i, x in enumerate(lines) if x.heading]
    heading = next((i for i in headings if hinted[i]), headings[-1] if headings else None)
    left = ~believed_marks(page, weight * high, sizes, heading)[[x.mark for x in lines]]
    left &= (2 * np.bincount(blocks, linked) <= np.bincount(blocks, sizes))[blocks]
    if not left.any():
        left[:] = True
    content = weight * high * left
    inner = article_part(page, np.bincount(regions, content, minlength=page.regions + 1))[regions]
    some = np.bincount(regions, content) > 0
    keep = some[regions] & left & inner
    if keep.any():
        first, last = np.flatnonzero(keep)[[0, -1]]
        keep[first:last + 1] |= (left & inner)[first:last + 1]
    if heading is not None:
        keep[heading] = True
    return "\n".join(x.text for x, k in zip(lines, keep) if k)


def page_texts(pages: DataFrame, html: str = "html", carry: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``carry`` and ``text`` of every row.  A null, empty or textless page
    has an empty text."""
    slim = pages.select(*carry, F.col(html).alias("html_"))
    kind = slim.drop("html_").schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(len(carry))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*carry, "text"])

    return slim.mapInArrow(run, kind)
