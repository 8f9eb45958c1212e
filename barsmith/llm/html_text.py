"""Main text of web pages from text-to-tag ratios.

A streaming parser turns a page into lines, one per block element.  Each line's
ratio of text to tags is smoothed with a Gaussian kernel, and the lines above a
threshold form the core of the page.  The region selected is the article or the
innermost element that holds this core; menus, adverts, forms and other parts that the markup names as
such count as lines without text.  A form or named part that wraps the main text
is opened, and only the parts inside it are left out.  An article keeps all its
blocks, also those that are links.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that hold running text, however short it is.
TEXT_BLOCKS = HEADINGS | frozenset("blockquote dd dt figcaption li p pre td th".split())
#: Elements that never hold main text.
SKIPPED = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script search select style svg "
    "template textarea".split()
)
#: An open element that these start tags close, and the elements that keep it open.
IMPLIED_END = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",)}
#: Names that page authors give to parts around the main text.
_PART_NAME = (
    r"(?:(?:site|page|top|bottom|left|right|main|global|post|article|user|reader|cookie|privacy|social|primary|secondary)[-_]?)?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banners?|cookies?|consent|gdpr|notices?|alerts?|pop-?up|modal|overlay|newsletter|"
    r"subscri\w+|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|pagination|share|sharing|related|recommended|comments?|"
    r"commentlist|respond|disqus\w*|footer|login|signup|search|complementary|contentinfo|toolbar|widgets?)"
)
#: Classes and roles of such parts.
SKIPPED_NAME = re.compile(_PART_NAME + r"(?:[-_]\w+)*", re.IGNORECASE)
#: Their ids.  Sections of a text often have their heading as id, such as "related-work", so only words for parts may follow.
SKIPPED_ID = re.compile(
    _PART_NAME + r"(?:[-_]?(?:section|area|box|bar|block|wrap\w*|container|content|inner|list|form|posts?|articles?|stories|links?|"
    r"banner|panel|slot|unit|signup|thread|left|right|top|bottom|\d+))*",
    re.IGNORECASE,
)
#: Inside an article, ids name its sections; only these are known to be something else.
COMMENTS_ID = re.compile(r"(?:reader|user)?[-_]?(?:comments?(?:[-_]?(?:section|area|list|thread|form))?|respond|disqus\w*)", re.IGNORECASE)
#: Names of parts that don't wrap the main text even if they are longer.
APART_NAME = re.compile(
    r"(?:.*[-_])?(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|related|recommended|comments?|commentlist|respond|"
    r"disqus\w*)(?:[-_].*)?",
    re.IGNORECASE,
)
#: A line belongs to the core if its smoothed ratio reaches this many standard deviations.
THRESHOLD = 1.0
#: Widths of the smoothing kernel, in lines.
RADIUS, SIGMA = 2, 1.0
_KERNEL = np.exp(-0.5 * (np.arange(-RADIUS, RADIUS + 1) / SIGMA) ** 2)
_KERNEL /= _KERNEL.sum()


@dataclass
class _Part:
    """A form, named part or article, with the text inside it that can be read."""

    depth: int
    place: tuple[int, int]
    is_article: bool
    apart: bool
    size: int
    article: int = 0  # size of the longest article inside
    main: bool = False


class _Lines(HTMLParser):
    """Collects ``(text, tags, link characters, block)`` for each block outside skipped parts.

    Blocks are numbered as they open, so those inside block ``i`` are ``i + 1`` to
    before ``ends[i]``; -1 stands for the page.  Forms and named parts that start
    at the places in ``opened`` aren't skipped.
    """

    def __init__(self, opened: frozenset[tuple[int, int]] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self._opened = opened
        self._parts: list[_Part] = []
        self._closed: list[_Part] = []
        self._size = self._outside = 0  # characters that can be read: all, and those outside skipped parts
        self._unread = 0  # depth of the stack at the outermost element that never holds main text
        self.lines: list[tuple[str, int, int, int]] = []
        self._open: list[tuple[str, int]] = []  # blocks, and everything inside skipped parts with the block around them
        self._block = -1  # the innermost open one
        self.kinds: list[str] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.articles: list[int] = []  # the outermost article around each block or itself, or -1
        self._skipped = 0  # depth of the stack at the outermost skipped element
        self._text: list[str] = []
        self._tags = self._links = self._in_link = 0
        self._link_depth = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text or self._tags:
            self.lines.append((text, self._tags, self._links, self._block))
        self._text, self._tags, self._links = [], 0, 0

    def _pop_to(self, depth: int) -> None:
        for _, block in self._open[depth : self._skipped - 1 if self._skipped else None]:
            self.ends[block] = len(self.kinds)
        del self._open[depth:]
        self._block = self._open[-1][1] if self._open else -1
        if self._skipped > depth:
            self._skipped = 0
            self._in_link = 0
        if self._unread > depth:
            self._unread = 0
        if self._link_depth > depth:
            self._in_link = 0  # a link ends with its block
        self._close_parts(depth)

    def _close_parts(self, depth: int) -> None:
        while self._parts and self._parts[-1].depth > depth:
            part = self._parts.pop()
            part.size = self._size - part.size
            if not part.is_article:
                self._closed.append(part)
            if self._parts:
                above = self._parts[-1]
                above.article = max(above.article, part.size if part.is_article else part.article)
                above.main |= part.main

    def wrappers(self) -> frozenset[tuple[int, int]]:
        """Places of the forms and named parts that hold the main text."""
        marked = "article" in self.kinds or "main" in self.kinds  # outside all of them
        most = lambda part: part.article > self._outside or not marked and 2 * part.size > self._size
        holds = lambda part: part.main or not part.apart and most(part)
        return frozenset(part.place for part in self._closed if holds(part))

    def _close(self, tag: str, kept_open_by: tuple[str, ...] = ()) -> None:
        for depth in range(len(self._open) - 1, -1, -1):
            name = self._open[depth][0]
            if name == tag:
                return self._pop_to(depth)
            if name in kept_open_by:
                return None
        return None

    def _is_unread(self, tag: str, given: dict[str, str | None]) -> bool:
        if tag in SKIPPED:
            return True
        if tag in ("html", "body", "main", "article"):
            return False
        if tag == "header":
            return not self._in_article()
        return "hidden" in given or given.get("aria-hidden") == "true"

    def _in_article(self) -> bool:
        return self._block >= 0 and self.articles[self._block] >= 0

    def _is_named(self, tag: str, names: list[str], ids: list[str]) -> bool:
        if tag in ("html", "body", "main", "article", "header") or tag in HEADINGS:
            return False
        known_id = COMMENTS_ID if self._in_article() else SKIPPED_ID
        return tag == "form" or any(map(SKIPPED_NAME.fullmatch, names)) or any(map(known_id.fullmatch, ids))

    def _enter(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        """Note what starts here; tells whether it is skipped."""
        given = dict(attributes)
        depth = len(self._open) + 1
        if self._is_unread(tag, given):
            self._unread = depth
            return True
        names, ids = f"{given.get('class') or ''} {given.get('role') or ''}".split(), (given.get("id") or "").split()
        named = self._is_named(tag, names, ids)
        if named or (tag == "article" and self._parts):
            apart = any(map(APART_NAME.fullmatch, names + ids))
            self._parts.append(_Part(depth, self.getpos(), not named, apart, self._size))
        elif tag == "main" and self._parts:
            self._parts[-1].main = True
        return named and self.getpos() not in self._opened

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            if not self._skipped:
                self._end_line()
            if self._open:
                if self._open[-1][0] == "p":
                    self._close("p")
                elif tag in IMPLIED_END:
                    self._close(tag, IMPLIED_END[tag])
        if tag == "br" and not self._skipped:
            self._text.append(" ")
        self._tags += not self._skipped
        if tag in VOID:
            return
        if self._skipped:
            if not self._unread:
                self._enter(tag, attributes)
            self._open.append((tag, self._block))
        elif self._enter(tag, attributes):
            self._open.append((tag, self._block))
            self._skipped = len(self._open)
        elif tag in BLOCKS:
            block = len(self.kinds)
            around = self.articles[self._block] if self._block >= 0 else -1
            self.articles.append(block if around < 0 and tag in ("article", "main") else around)
            self.kinds.append(tag)
            self.parents.append(self._block)
            self.ends.append(sys.maxsize)
            self._open.append((tag, block))
            self._block = block
        elif tag == "a":
            self._in_link = int(any(name == "href" for name, _ in attributes))
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" and not self._skipped:
            self._in_link = 0
        if tag in BLOCKS or self._skipped:
            if not self._skipped:
                self._end_line()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._unread:
            size = len(data.strip())
            self._size += size
            self._outside += size * (not self._skipped)
        if not self._skipped:
            self._text.append(data)
            self._links += self._in_link * len(data)

    def close(self) -> None:
        super().close()
        if not self._skipped:
            self._end_line()
        self._close_parts(0)


def main_text(html: str) -> str:
    """The page's main text: its blocks in page order, joined by one space; empty if there is none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    if opened := parser.wrappers():
        parser = _Lines(opened)
        parser.feed(html)
        parser.close()
    lines = parser.lines
    if not any(text for text, *_ in lines):
        return ""
    ratios = np.array([max(0, len(text) - links) / max(1, tags) for text, tags, links, _ in lines])
    smoothed = np.convolve(np.pad(ratios, RADIUS, mode="edge"), _KERNEL, "valid")
    limit = THRESHOLD * smoothed.std()
    core = np.flatnonzero((smoothed >= limit) & (ratios > 0)).tolist()
    if not core:
        return ""
    in_text = lambda i: lines[i][3] >= 0 and parser.kinds[lines[i][3]] in TEXT_BLOCKS
    # Smoothing also lifts what stands next to long text, such as a line of labels.
    core = [i for i in core if ratios[i] >= limit or in_text(i)] or core
    region = _region(parser, [lines[i][3] for i in core], [len(lines[i][0]) for i in core])
    inside = [i for i, line in enumerate(lines) if line[0] and (region < 0 or region <= line[3] < parser.ends[region])]
    if region < 0 or parser.kinds[region] not in ("article", "main"):
        # Without an article, only short paragraphs and headings around the core belong to it, and no lists of links.
        is_menu = lambda text, _, links, block: 2 * links > len(text) + 1 and parser.kinds[block] not in HEADINGS
        inside = [i for i in inside if core[0] <= i <= core[-1] or in_text(i) and not is_menu(*lines[i])]
    return " ".join(lines[i][0] for i in inside)


def _region(parser: _Lines, blocks: list[int], weights: list[int]) -> int:
    """The article that holds most of the core, or else the innermost block around all of it."""
    inside: dict[int, int] = {}
    for block, weight in zip(blocks, weights):
        if block >= 0 and (article := parser.articles[block]) >= 0:
            inside[article] = inside.get(article, 0) + weight
    if inside and 2 * max(inside.values()) >= sum(weights):
        return max(inside, key=inside.__getitem__)
    region, last = min(blocks), max(blocks)
    if region == last >= 0:
        region = parser.parents[region]
    while region >= 0 and parser.ends[region] <= last:
        region = parser.parents[region]
    return region


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars`` (code points).

    The whole html is read.  A null or empty page, or one without main text,
    has an empty text.  Repeated rows and null ids stay; other columns are
    left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
