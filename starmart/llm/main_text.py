"""The main text of web pages, by scoring the tree of the page.

Each paragraph earns points for its length and its commas and passes them to the
elements around it: all to its parent, half to the next, a third to the one after.
A container's score is discounted by its link density, the share of its text that
lies in links.  The best container holds the article; if it lies in an article or
main element, all of that element does.  Siblings that score nearly as well or read
like paragraphs are taken too.

Elements that are never part of an article (menus, scripts and the like) are left out
before scoring: by element name, or by role, class or id unless they hold most of the
page's paragraph text.  Forms are judged like the latter, as some pages are one form.  Of
an article's own header, the headings stay.

Sums over the tree are kept by element and passed up once, so a page takes time in
proportion to its size, however deep its elements lie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import text_slices

# Elements whose content is never shown as text of the article.
SKIPPED = frozenset(
    "script style noscript template head title nav footer header aside button select option textarea "
    "input label fieldset dialog menu iframe object svg canvas math audio video map".split()
)
# Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that flow within a block of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
# An element of the first list is closed by the next one that opens inside the same container.
CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 "
        "h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option", "optgroup"]),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Names in a class, id or role that mark what surrounds an article, perhaps with its place before and its
# kind of box after it.  Only whole names count: "no-menu" and "widget-text-editor" say something else.
_PLACE = r"(?:site|page|main|post|article|entry|blog|left|right|top|bottom|primary|secondary|global)[_-]+"
_BOX = (
    r"[_-]+(?:area|articles|bar|block|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|menu|"
    r"posts?|primary|right|secondary|section|slot|thread|top|unit|widget|wrap|wrapper|\d+)"
)
AROUND = re.compile(
    rf"(?<!\S)(?:{_PLACE})?(?:banner|complementary|contentinfo|footer|masthead|menu|modal|nav[a-z]*|notices?|popup|"
    rf"search|share|toolbar|widget)\d*(?:{_BOX})*(?!\S)|(?<!\S)(?:site|global|blog)[_-]+header(?!\S)",
    re.IGNORECASE,
)
# Words that mark it wherever they stand in a name, such as "google-ads", "relatedStories" or "cookie-notice".
AROUND_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert adverts advertisement advertising breadcrumb breadcrumbs consent cookie cookies "
    "newsletter outbrain promo promotion related sharing sidebar signup social sponsor sponsored subscribe taboola".split()
)
# The same for what readers wrote, which may well be longer than the article.
DISCUSSION_WORDS = frozenset("comment comments commentlist discussion disqus replies reply respond".split())
# Names with one of these words speak of the page's settings or topics, not of what the element holds.
SETTINGS = frozenset("category closed disabled enabled has hide no open tag topic with without".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DISCUSSION, SURROUNDING = 1, 2


def surroundings(names: str) -> int:
    """What the names in a class, id or role say: DISCUSSION, SURROUNDING, or 0 for neither."""
    found = SURROUNDING if AROUND.search(names) else 0
    for name in names.split():
        words = {w.lower() for w in WORD.findall(name)}
        if not words & SETTINGS:
            if words & DISCUSSION_WORDS:
                return DISCUSSION
            if words & AROUND_WORDS:
                found = SURROUNDING
    return found


ARTICLE_POINTS = 25  # what an article or main element earns by its name
SIBLING_SHARE = 0.2  # of the best score, from which a sibling belongs to the article


class _Element:
    __slots__ = (
        "name", "parent", "block", "depth", "out", "headings", "article", "link",
        "points", "chars", "link_chars", "around", "read_chars", "left_out", "kept",
    )

    def __init__(self, name: str, parent: _Element | None):
        self.name, self.parent = name, parent
        self.block: _Element = parent.block if parent and name in INLINE else self  # the nearest one that is a block
        self.depth = parent.depth + 1 if parent else 0
        self.out = parent is not None and parent.out  # whether its text is skipped
        self.headings = parent is not None and parent.headings  # whether headings are not
        self.article = name in ("article", "main") or (parent is not None and parent.article)  # whether it lies in one
        self.link = name == "a" or (parent is not None and parent.link)
        self.points = float(ARTICLE_POINTS if name in ("article", "main") else 0)
        self.chars = self.link_chars = 0
        self.around = 0  # whether its names mark it as no part of an article
        self.read_chars = 0  # characters of paragraph text
        self.left_out = self.kept = False

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0

    def with_parents(self) -> Iterator[_Element]:
        up: _Element | None = self
        while up:
            yield up
            up = up.parent

    def earn(self, text: str) -> None:
        """Pass the points of a block that this element holds to the elements around it."""
        points = min(len(text) / 100, 3) + text.count(",") + text.count("，") + (len(text) >= 25)
        # A paragraph scores for what is around it, other text for the element that holds it.
        first = self.parent if self.name in ("p", "pre", "li", "td", "h1", "h2", "h3") and self.parent else self
        for share, up in zip((1, 2, 3), first.with_parents()):
            up.points += points / share


class _Page(HTMLParser):
    """Reads a page into blocks of text, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("", None)
        self.elements = [self.root]  # parents before their children
        self.depth = {"": 1}  # open elements by name
        self.blocks: list[tuple[_Element, str, int]] = []  # with the characters in links
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            linked = min(self.linked, len(text))
            self.blocks.append((self.at.block, text, linked))
            if len(text) >= 25:
                self.at.block.read_chars += len(text) - linked
        self.pieces, self.linked = [], 0

    def leave(self, element: str) -> None:
        """Close open elements up to the nearest one of this name."""
        while self.at.parent:
            name = self.at.name
            self.depth[name] -= 1
            self.at = self.at.parent
            if name == element:
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as ``<![if ...]>`` of any kind."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, name: str, attrs: list[tuple[str, str | None]]) -> None:
        if name not in INLINE:
            self.end_block()
        for open_name, closers in CLOSED_BY.items():
            if name in closers and self.depth.get(open_name):
                up = self.at.block
                while up.name in ("thead", "tbody") or (open_name == "tr" and up.name in ("td", "th")):
                    up = up.parent.block
                if up.name == open_name:
                    self.leave(open_name)
        if name in VOID:
            return
        element = _Element(name, self.at)
        if name not in ("html", "body", "article", "main"):
            said = {surroundings(value) for key, value in attrs if key in ("class", "id", "role") and value}
            element.around = DISCUSSION if DISCUSSION in said else max(said, default=0)
        if name == "form":
            element.around = element.around or SURROUNDING
        skipped = name in SKIPPED or any(key == "hidden" for key, _ in attrs)
        if skipped:
            element.headings = name == "header" and self.at.article and not self.at.out
        # What flows within a block cannot be judged by the text it holds.
        element.out = element.out and not (name in HEADINGS and element.headings) or skipped or bool(element.around and name in INLINE)
        self.at = element
        self.elements.append(element)
        self.depth[name] = self.depth.get(name, 0) + 1

    def handle_startendtag(self, name: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(name, attrs)

    def handle_endtag(self, name: str) -> None:
        if name not in INLINE:
            self.end_block()
        if self.depth.get(name):
            self.leave(name)

    def handle_data(self, data: str) -> None:
        if not self.at.out:
            self.pieces.append(data)
            if self.at.link:
                self.linked += len(data)


def _surrounds(element: _Element, page_chars: int) -> bool:
    """Whether the element's names mark it as no part of an article, and its share of the paragraph text agrees."""
    if element.around == DISCUSSION:
        return element.read_chars < page_chars or not page_chars
    return element.around == SURROUNDING and 2 * element.read_chars <= page_chars


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, white space collapsed, joined by one space."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    inner = page.elements[1:]
    for e in reversed(inner):
        e.parent.read_chars += e.read_chars
    for e in inner:
        e.left_out = e.parent.left_out or _surrounds(e, page.root.read_chars)
    blocks = [b for b in page.blocks if not b[0].left_out]
    if not blocks:
        return ""
    for holder, text, linked in blocks:
        holder.chars += len(text)
        holder.link_chars += linked
        holder.earn(text)
    for e in reversed(inner):
        e.parent.chars += e.chars
        e.parent.link_chars += e.link_chars
    scored = [e for e in page.elements if e.chars]
    best = max(scored, key=lambda e: (e.score, e.depth))
    least = max(10, SIBLING_SHARE * best.score)
    # The outermost article around the best container, or else the main element.
    outwards = [*best.with_parents()]
    best = next((e for name in ("article", "main") for e in reversed(outwards) if e.name == name), best)
    best.kept = True
    for element in scored:
        if element is not best and element.parent is best.parent and best.parent:
            density = element.link_chars / element.chars
            reads = element.name == "p" and density < 0.25 and element.chars >= 80
            element.kept = reads or element.score >= least
    for e in inner:
        e.kept = e.kept or e.parent.kept
    return " ".join(text for holder, text, _ in blocks if holder.kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` has ``page_id`` (bigint), ``url`` and ``html``; other columns are
    ignored.  Returns one row per input row: ``page_id``, ``url``, ``text`` and
    ``n_chars`` (characters of the text).  A null or empty page, or one without an
    article, gives an empty text.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )
