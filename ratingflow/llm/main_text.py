"""Main text of web pages by tag-path ratios.

Text that belongs to an article tends to share one path of tags from the root, with much
text and punctuation per node; menus and notices have paths of their own with little of
either.  Each path's ratios are fused and smoothed along the page, paths over a threshold
give the content nodes, and the article is the part of the page that holds these.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from ratingflow.llm.common import map_columns, whole_text

# Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text; all others part blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold an article's text.
DROPPED = frozenset("head footer aside menu dialog".split())
# The same, but these may stand inside a line of text, which goes on after them.
SILENT = frozenset(
    "script style noscript template button select textarea iframe object svg canvas audio video".split()
)
# Elements that speak against their text, unless they hold most of the page: some pages are one large form.
DOUBTFUL = frozenset({"nav", "form"})
# Words of class, id or role that speak against an element: its text needs better ratios to count as content.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion related replies search share sharing sidebar social sponsor "
    "sponsored subscribe teaser toolbar topbar widget".split()
)
# An element's start ends an open element of these kinds, unless one of the limits is opened in between.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
ARTICLE = ("article", "main")
# Elements that these words say nothing about: they name a page's layout, or a heading's topic.
UNMARKED = frozenset("html body main article h1 h2 h3 h4 h5 h6 p".split())
CONTAINERS = frozenset("article main section div td body html".split())
NAME = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،]")

SMOOTHING = np.array([0.06, 0.24, 0.4, 0.24, 0.06])
THRESHOLD = 0.5  # of the standard deviation of the smoothed scores
PENALTY = 0.02  # what is left of a score under a marked element


@dataclass(eq=False)
class Element:
    """An element: its tag, parent, the number of its path, and the page's blocks ``first`` to ``end`` that it holds."""

    tag: str
    parent: Element | None
    beside: bool
    path: int = 0
    first: int = 0
    end: int = 0


@dataclass
class Block:
    """A run of text without a block element's start or end in it."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class PageParser(HTMLParser):
    """Collects the blocks of a page outside elements that never hold an article's text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None, False)]
        self.n_open = Counter()
        self.paths: dict[tuple[int, str], int] = {}
        self.marked: list[Element] = []
        self.blocks: list[Block] = []
        self.block: Block | None = None

    def _end_block(self) -> None:
        if self.block:
            self.block.text = " ".join("".join(self.block.parts).split())
            if self.block.text:
                self.blocks.append(self.block)
            self.block = None

    def _close(self, at: int) -> None:
        for element in self.open[at:]:
            self.n_open[element.tag] -= 1
            element.end = len(self.blocks)
        del self.open[at:]

    def _close_nearest(self, tags: set[str], limits: set[str]) -> None:
        if not any(self.n_open[tag] for tag in tags):
            return None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                return self._close(at)
            if self.open[at].tag in limits:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        parent = self.open[-1]
        if tag in INLINE:
            if tag == "br" and self.block and not parent.beside:
                self.block.parts.append(" ")
        elif tag not in SILENT and not self._silent():
            self._end_block()
            self._close_nearest({"p"}, {"td", "th", "button", "object", "table"})
            if tag in SIBLINGS:
                self._close_nearest(*SIBLINGS[tag])
            if tag == "body":
                self._close_nearest({"head"}, set())
        if tag in VOID:
            return
        parent = self.open[-1]
        beside, names = parent.beside or tag in DROPPED or tag in SILENT, []
        if attrs and not beside:
            given = dict(attrs)
            names = NAME.findall(" ".join(given.get(k) or "" for k in ("class", "id", "role")).lower())
            beside = "hidden" in given
        if tag == "header" and not beside:
            beside = not any(self.n_open[t] for t in ARTICLE)
        path = parent.path
        if tag not in INLINE:
            path = self.paths.setdefault((path, ".".join([tag, *names[:1]])), len(self.paths) + 1)
        element = Element(tag, parent, beside, path, len(self.blocks))
        self.open.append(element)
        self.n_open[tag] += 1
        if tag in DOUBTFUL or not (tag in INLINE or tag in UNMARKED or BESIDE.isdisjoint(names)):
            self.marked.append(element)

    def _silent(self) -> bool:
        return any(self.n_open[tag] for tag in SILENT)

    def handle_endtag(self, tag):
        if not self.n_open[tag] and tag != "p":
            return None
        if tag not in INLINE and not self._silent():
            self._end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                return self._close(at)
            if tag in INLINE and self.open[at].tag not in INLINE:
                return None
        return None

    def handle_data(self, data):
        if self.open[-1].beside:
            return
        if not self.block:
            element = self.open[-1]
            while element.tag in INLINE and element.parent:
                element = element.parent
            self.block = Block(element)
        self.block.parts.append(data)
        self.block.linked += len(data) if self.n_open["a"] else 0

    def close(self):
        super().close()
        self._end_block()
        self._close(0)


def marked_blocks(blocks: list[Block], elements: list[Element]) -> np.ndarray:
    """Per block, whether it stands in one of the marked ``elements``; one with several blocks and most of the text doesn't count."""
    before = np.cumsum([0, *(len(b.text) for b in blocks)])
    depth = np.zeros(len(blocks) + 1, np.int64)
    for e in elements:
        if e.end - e.first == 1 or before[e.end] - before[e.first] <= before[-1] / 2:
            depth[e.first] += 1
            depth[e.end] -= 1
    return np.cumsum(depth[:-1]) > 0


def path_scores(blocks: list[Block], marked: np.ndarray) -> np.ndarray:
    """Per block, the score of its path: text per node times punctuation per node."""
    totals: dict[int, list[int]] = {}
    for b in blocks:
        total = totals.setdefault(b.element.path, [0, 0, 0])
        total[0] += 1
        total[1] += max(0, len(b.text) - b.linked)
        total[2] += len(PUNCTUATION.findall(b.text))
    fused = {p: (length / n) * (1 + signs / n) for p, (n, length, signs) in totals.items()}
    return np.array([fused[b.element.path] for b in blocks]) * np.where(marked, PENALTY, 1)


def article_root(first: Block, last: int) -> Element:
    """The element that holds all content nodes, from ``first`` to block ``last``: an article or main part if there is one."""
    shared, element = [], first.element
    while element:
        if last < element.end:
            shared.append(element)
        element = element.parent
    for tag in ARTICLE:
        if found := [e for e in shared if e.tag == tag]:
            return found[-1]
    return next((e for e in shared if e.tag in CONTAINERS), shared[-1])


def link_paths(blocks: list[Block]) -> set[int]:
    """Paths with more than half of their text in links, such as those of menus."""
    plain: dict[int, int] = {}
    for b in blocks:
        plain[b.element.path] = plain.get(b.element.path, 0) + len(b.text) - 2 * b.linked
    return {path for path, n in plain.items() if n < 0}


def extract(html: str) -> str:
    """The article's text: blocks in page order, one per line; empty if the page has none."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    if not blocks:
        return ""
    marked = marked_blocks(blocks, parser.marked)
    own = path_scores(blocks, marked)
    smooth = np.convolve(np.pad(own, 2, mode="edge"), SMOOTHING, mode="valid")
    least = np.where(marked, max(own.mean(), THRESHOLD * smooth.std()), THRESHOLD * smooth.std())
    # A block's neighbours can't make it a content node, only keep it from being one.
    content = np.flatnonzero((own >= least) & (smooth >= least))
    if not content.size:
        content = np.array([own.argmax()])
    root = article_root(blocks[content[0]], content[-1])
    links = set() if root.tag in ARTICLE else link_paths(blocks)
    return "\n".join(
        b.text
        for i, b in enumerate(blocks)
        if root.first <= i < root.end
        and (own[i] >= least[i] or not marked[i])
        and (content[0] < i < content[-1] or b.element.path not in links)
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` and its length ``n_chars`` in code points.

    A null or empty html, or a page without an article, has an empty text.  Rows with null
    or repeated ids are extracted like all others; other columns are left out.
    """

    def apply(ids, urls, pages_html):
        texts = [extract(h) for h in pages_html]
        return ids, urls, texts, [len(t) for t in texts]

    return map_columns(
        pages.select("page_id", "url", whole_text("html").alias("html")),
        lambda: apply,
        "page_id long, url string, text string, n_chars long",
    )
