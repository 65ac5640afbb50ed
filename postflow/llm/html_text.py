"""Main text of web pages by text density.

The standard library's streaming parser turns a page into lines, one for each block
element, with the number of characters and tags in each. The ratio of text to
tags per line is smoothed with a Gaussian and split into two clusters; runs of dense
lines are the page's content regions. The article element around the region with most
text is the article. Without one, it is the innermost part of the page that holds nearly all
dense text, with the sections beside it and the title above it. All blocks of that part are its
text, short ones too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import replacing
from postflow.session import ship_library

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split())
#: Elements whose text is not part of an article.
LEFT_OUT = frozenset("""aside button canvas datalist dialog footer head header iframe input label menu nav
    noscript object option script select style svg template textarea title""".split())
#: Words in a class, id or role that mark such parts, unless the part holds the article.
LEFT_OUT_WORDS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary contentinfo cookie cookies disclaimer disqus footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo promoted related replies search share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split())
#: Those among them that mark what readers wrote.
READER_WORDS = frozenset("comment comments disqus replies".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can hold an article as a whole. A form is left out unless it does.
PARTS = frozenset("article body div form main section td".split())
ARTICLES = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text.
PROSE = HEADINGS | {"p", "blockquote", "pre"}
#: Elements within a line of text.
PHRASES = frozenset("""a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub
    sup time u var""".split())
SPREAD = 1.0
NEARLY_ALL = 0.9

_PIECES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Open(NamedTuple):
    """An element whose end tag has not come yet."""

    name: str
    left_out: bool
    part: int
    block: str  # the innermost block element, itself included
    in_heading: bool


class Part(NamedTuple):
    """An element that can hold an article, or that is marked as none."""

    outer: int
    name: str
    marked: bool
    by_readers: bool  # itself or a part around it


class Line(NamedTuple):
    """The text of one block, the tags since the line before, and where it stands."""

    text: str
    tags: int
    part: int
    block: str


class PageLines(HTMLParser):
    """Collects the lines of one page and the parts around them, in time linear in its length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Open("", False, 0, "", False)]
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each name stands
        self.walls = [0]  # where in ``open`` parts stand
        self.parts = [Part(-1, "", False, False)]
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append(Line(text, self.tags, self.open[-1].part, self.open[-1].block))
            self.tags = 0
        self.text = []

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            name = self.open.pop().name
            self.places[name].pop()
            if name in PARTS:
                self.walls.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        words = marks(tag, " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        marked = bool(words) or tag == "form"
        if tag in BLOCKS or (marked and tag not in PHRASES and tag not in VOID):
            self.end_line()
            if self.open[-1].name == tag == "p":
                self.close_from(len(self.open) - 1)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, out, part, block, in_heading = self.open[-1]
        out = out or tag in LEFT_OUT
        if marked and tag in PHRASES:
            out = out or not in_heading
        elif marked or tag in PARTS:
            by_readers = self.parts[part].by_readers or not words.isdisjoint(READER_WORDS)
            self.parts.append(Part(part, tag, marked, by_readers))
            part = len(self.parts) - 1
        self.places[tag].append(len(self.open))
        if tag in PARTS:
            self.walls.append(len(self.open))
        self.open.append(Open(tag, out, part, tag if tag in BLOCKS else block, in_heading or tag in HEADINGS))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS or (self.open[-1].name == tag == self.parts[self.open[-1].part].name):
            self.end_line()
        # A stray end tag doesn't close the part around it.
        if (places := self.places[tag]) and (tag in PARTS or tag in LEFT_OUT or places[-1] > self.walls[-1]):
            self.close_from(places[-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1].left_out:
            self.text.append(data)


def marks(tag: str, names: str) -> set[str]:
    """The words in an element's names that mark it as no part of an article.

    In running text only the last word of a name counts: a share price is no share button.
    """
    if not names or tag in ("html", "body") or tag in HEADINGS:
        return set()
    first = -1 if tag in PROSE or tag in PHRASES else 0
    return {w.lower() for name in names.split() for w in _PIECES.findall(name)[first:]} & LEFT_OUT_WORDS


def dense(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the denser of two clusters of smoothed ratios."""
    width = int(3 * SPREAD)
    kernel = np.exp(-0.5 * (np.arange(-width, width + 1) / SPREAD) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[width:-width]
    smooth = np.convolve(ratios, kernel)[width:-width] / weight
    limit = smooth.mean()
    for _ in range(50):
        above = smooth >= limit
        if above.all():
            break
        moved = (smooth[above].mean() + smooth[~above].mean()) / 2
        if abs(moved - limit) < 1e-9:
            break
        limit = moved
    return smooth >= limit


def content(lines: list[Line]) -> tuple[np.ndarray, np.ndarray]:
    """The length of each line and whether it is dense."""
    sizes = np.array([len(line.text) for line in lines], float)
    return sizes, dense(sizes / np.maximum(1, [line.tags for line in lines]))


def held_by_parts(page: PageLines, lines: list[Line], weights: np.ndarray) -> np.ndarray:
    """The sum of the lines' weights in each part, with the parts inside it."""
    held = np.zeros(len(page.parts))
    for line, weight in zip(lines, weights, strict=True):
        held[line.part] += weight
    for part in range(len(page.parts) - 1, 0, -1):  # an enclosing part has a smaller number
        held[page.parts[part].outer] += held[part]
    return held


def around_article(page: PageLines, sizes: np.ndarray) -> set[int]:
    """The page's main article element and all parts around it; empty if there is none.

    It is the element with most text that readers did not write, or the one inside it that holds over half of that.
    """
    ours = [not page.parts[line.part].by_readers for line in page.lines]
    text = held_by_parts(page, page.lines, sizes * ours)
    articles = [i for i, p in enumerate(page.parts) if p.name in ARTICLES and not p.marked and text[i]]
    if not articles:
        return set()
    most = max(text[i] for i in articles)
    main = next(i for i in articles if text[i] == most)
    end = next((i for i in range(main + 1, len(page.parts)) if page.parts[i].outer < main), len(page.parts))
    part = max(i for i in articles if main <= i < end and text[i] > most / 2)
    around = set()
    while part > 0:
        around.add(part)
        part = page.parts[part].outer
    return around


def without_marked(page: PageLines) -> list[Line]:
    """The page's lines outside marked parts; a marked part that holds the article stays."""
    if not any(p.marked for p in page.parts):
        return page.lines
    sizes, is_dense = content(page.lines)
    around = around_article(page, sizes)
    held = held_by_parts(page, page.lines, sizes * is_dense)
    gone = [False] * len(page.parts)
    for i, part in enumerate(page.parts):
        holds = i in around or (not around and held[i] > held[0] / 2)
        gone[i] = (part.outer >= 0 and gone[part.outer]) or (part.marked and not holds)
    lines, tags = [], 0
    for line in page.lines:
        tags += line.tags
        if not gone[line.part]:
            lines.append(line._replace(tags=tags))
            tags = 0
    return lines


def densest(page: PageLines, lines: list[Line], weights: np.ndarray) -> tuple[set[int], int | None]:
    """The parts that make up the text of a page without article element, and the line of its title outside them."""
    held = held_by_parts(page, lines, weights)
    part = int(np.flatnonzero(held >= NEARLY_ALL * held[0])[-1])
    outer, name = page.parts[part][:2]
    chosen = {part}
    if name == "section":
        chosen |= {i for i, p in enumerate(page.parts) if p.outer == outer and p.name == name}
    first = next(i for i, weight in enumerate(weights) if weight and lines[i].part >= part)
    titles = [i for i, line in enumerate(lines[:first]) if line.block == "h1" and line.part == outer]
    return chosen, titles[-1] if titles else None


def main_text(html: str | None) -> str:
    """The blocks of the article joined by blank lines; empty for a page without text."""
    page = PageLines()
    text = html or ""
    for at in range(0, len(text), 1 << 16):
        page.feed(text[at:at + (1 << 16)])
    page.close()
    page.end_line()
    lines = without_marked(page) if page.lines else []
    if not lines:
        return ""
    sizes, is_dense = content(lines)

    # The article element around the best region, or the parts with nearly all dense text.
    edges = np.flatnonzero(np.diff(is_dense, prepend=False, append=False))
    first, last = max(zip(edges[::2], edges[1::2], strict=True), key=lambda r: sizes[r[0]:r[1]].sum())
    best = np.zeros(len(lines))
    best[first:last] = sizes[first:last]
    held = held_by_parts(page, lines, best)
    around = int(np.flatnonzero(held >= NEARLY_ALL * held[0])[-1])
    while around > 0 and page.parts[around].name not in ARTICLES:
        around = page.parts[around].outer
    chosen, title = ({around}, None) if around else densest(page, lines, sizes * is_dense)
    inside = [False] * len(page.parts)
    for i, part in enumerate(page.parts):
        inside[i] = i in chosen or (part.outer >= 0 and inside[part.outer])
    return "\n\n".join(line.text for i, line in enumerate(lines) if inside[line.part] or i == title)


def with_main_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the column ``text`` with each page's main text; a column of that name is replaced.

    Null and empty pages, and pages without text outside menus and the like, give the empty text.
    """
    ship_library(df.sparkSession)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return df.select(*replacing(df, text), extracted(F.col(f"`{html}`")).alias(text))
