"""Split an HTML page into text blocks, dropping elements that the markup identifies as boilerplate.

The parser is lenient: unclosed elements end with their parent, and unmatched end tags are ignored. A second pass
runs if the main content is inside a wrapper misclassified as boilerplate by its name, such as "sidebar-right".
"""

import re
from bisect import bisect_left
from collections.abc import Container
from dataclasses import dataclass, replace
from html import unescape
from itertools import accumulate
from typing import NamedTuple

BLOCK_TYPE = """struct<
    text string, link_chars long, heading int, zone int, path int, position int, container_start int, container_stop int
>"""

# Content zones, from weakest to strongest signal: unmarked, in the page's main section, in the same section as the
# headline, or in the article.
UNMARKED, MAIN, HEADLINED, ARTICLE = range(4)

# The headline section is the headline's smallest ancestor with more than this fraction of the non-link text.
_HEADLINE_SECTION_SHARE = 1 / 3

# A wrapper contains a headline, and its non-link, non-heading text exceeds this fraction of the page and this length.
_WRAPPED_SHARE, _WRAPPED_CHARS = 1 / 2, 200

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = ("script", "style", "textarea", "title")
_RAW_TAG_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TAGS
}
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    ["p", *_HEADINGS], set(_HEADINGS)
)

# Reasons for excluding an element's text, weakest first. Nested content can override them: a headline overrides
# _HEADER, an article up to _FRAME, and the main section up to _FURNITURE.
_SHOWN, _HEADER, _FRAME, _FURNITURE, _HIDDEN = range(5)
_TAG_BOILERPLATE_REASONS = {"header": _HEADER, "form": _FRAME, "nav": _FRAME}
_TAG_BOILERPLATE_REASONS |= dict.fromkeys(
    "aside button dialog footer label menu select".split(), _FURNITURE
)
_TAG_BOILERPLATE_REASONS |= dict.fromkeys(
    "audio canvas iframe noscript object svg template video".split(), _HIDDEN
)
# Keywords matched against class names, ids and roles.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer
    gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# A name containing one of these, such as "has-sidebar", describes the page rather than the element.
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?][^>]*>?
    | <(/?) ([a-zA-Z][^\s/>]*) ((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


class _ScanCounters(NamedTuple):
    """Counts of the elements, headlines and plain-text characters scanned so far, including boilerplate."""

    elements: int = 0
    headlines: int = 0
    chars: int = 0


@dataclass
class _Element:
    """An HTML element, with the state its children inherit and the range of block positions it spans."""

    tag: str = ""
    outer_block: "_Element | None" = None
    reason: int = _SHOWN
    zone: int = UNMARKED
    heading: int = 0
    linked: bool = False
    path: int = 0
    start: int = 0
    stop: int = 0
    opened: _ScanCounters = _ScanCounters()

    @property
    def block(self) -> "_Element":
        return (
            self
            if self.tag in _BLOCK_TAGS or self.outer_block is None
            else self.outer_block
        )

    def child(
        self, tag: str, attributes: dict[str, str], is_wrapper: bool
    ) -> "_Element":
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ).split()
        word_sets = [
            {word.lower() for word in _NAME_WORD.findall(name)}
            for name in names
            if tag not in ("html", "body")
        ]
        words = set().union(
            *(word_set for word_set in word_sets if not word_set & _MODIFIER_WORDS)
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        is_headline = tag == "h1" and self.zone > UNMARKED

        override_level = (
            _FURNITURE
            if is_main
            else _FRAME if is_article else _HEADER if is_headline else _SHOWN
        )
        reasons = [
            (self.reason, self.reason > override_level),
            (
                _TAG_BOILERPLATE_REASONS.get(tag, _SHOWN),
                not (is_wrapper and tag == "form"),
            ),
            (_HEADER, "header" in words and tag not in _HEADINGS and not is_wrapper),
            (_FURNITURE, words & _BOILERPLATE_WORDS and not is_main and not is_wrapper),
            (
                _HIDDEN,
                "hidden" in attributes
                or _HIDDEN_STYLE.search(attributes.get("style", "")),
            ),
        ]
        return replace(
            self,
            tag=tag,
            outer_block=self.block,
            reason=max(
                (reason for reason, applies in reasons if applies), default=_SHOWN
            ),
            zone=max(
                self.zone,
                ARTICLE * is_article,
                MAIN * bool(is_main or words & _CONTENT_WORDS),
            ),
            heading=_HEADINGS.get(tag, self.heading),
            linked=self.linked or (tag == "a" and "href" in attributes),
        )


class _Block(NamedTuple):
    text: str
    link_chars: int
    position: int
    element: _Element


class _PageState:
    """Parser state for one page: open elements and completed blocks. Wrappers are identified by element index."""

    def __init__(self, wrappers: Container[int]):
        self.wrappers = wrappers
        self.elements = self.headlines = self.chars = 0
        self.chars_around_headline: dict[int, int] = {}
        self.open = [_Element()]
        self.depths: dict[str, list[int]] = {}
        self.paths: dict[tuple, int] = {}
        self.parts: list[str] = []
        self.link_chars = self.position = 0
        self.has_text = False
        self.blocks: list[_Block] = []

    def add_text(self, raw_text: str) -> None:
        element = self.open[-1]
        length = len(raw_text.strip())
        self.has_text = self.has_text or length > 0
        if element.reason < _HIDDEN and not element.linked and not element.heading:
            self.chars += length
        if raw_text and element.reason == _SHOWN:
            self.parts.append(
                unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw_text))
            )
            self.link_chars += (
                len(" ".join(self.parts[-1].split())) if element.linked else 0
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(
                _Block(text, self.link_chars, self.position, self.open[-1].block)
            )
        self.position += self.has_text
        self.parts, self.link_chars, self.has_text = [], 0, False

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self.open[-1].block.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.end_tag(open_tag)
        elif tag == "br":
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or raw_attributes == "/"
            or raw_attributes.endswith((" /", '"/', "'/"))
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        element = self.open[-1].child(tag, attributes, self.elements in self.wrappers)
        element.opened = _ScanCounters(self.elements, self.headlines, self.chars)
        self.elements += 1
        self.headlines += tag == "h1"
        css_class = attributes.get("class") if tag == "div" else None
        element.path = self.paths.setdefault(
            (element.outer_block.path, tag, css_class), len(self.paths) + 1
        )
        element.start = self.position
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(element)

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self.depths.get(tag):
            self.close_from(self.depths[tag][-1])

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            if self.open[-1].block is self.open[-1]:
                self.end_block()
            closed = self.open.pop()
            closed.stop = self.position
            if closed.reason != _SHOWN and self.headlines > closed.opened.headlines:
                self.chars_around_headline[closed.opened.elements] = (
                    self.chars - closed.opened.chars
                )
            if closed.tag:
                self.depths[closed.tag].pop()

    def missed_wrappers(self) -> set[int]:
        """Return indices of excluded elements that wrap the content. Empty if a headline or marked content was kept."""
        if any(
            block.element.heading == 1 or block.element.zone > UNMARKED
            for block in self.blocks
        ):
            return set()
        char_threshold = max(_WRAPPED_SHARE * self.chars, _WRAPPED_CHARS)
        return {
            index
            for index, chars in self.chars_around_headline.items()
            if chars > char_threshold
        }


def _scan_html(html: str, wrappers: Container[int] = ()) -> _PageState:
    page, offset = _PageState(wrappers), 0
    while markup := _MARKUP.search(html, offset):
        page.add_text(html[offset : markup.start()])
        closing = markup[1]
        tag = (markup[2] or "").lower()
        offset = markup.end()
        if closing:
            page.end_tag(tag)
        elif tag in _RAW_TAG_ENDS and not markup[3].endswith("/"):
            offset = _RAW_TAG_ENDS[tag].search(html, offset).end()
        elif tag:
            page.start_tag(tag, markup[3])
    page.add_text(html[offset:])
    page.close_from(0)
    return page


def extract_blocks(html: str) -> list[tuple]:
    """Return a page's text blocks in document order, as tuples matching `BLOCK_TYPE`.

    ``heading`` is the heading level, or 0. Blocks with the same ``path`` share a DOM path. The container is the
    smallest element that also holds another block, as a range of positions; it is empty if it is the whole page.
    """
    page = _scan_html(html)
    if wrappers := page.missed_wrappers():
        page = _scan_html(html, wrappers)

    blocks = []
    for block, in_headline_section in zip(
        page.blocks, _flag_headline_section(page.blocks), strict=True
    ):
        element = container = block.element
        while container.stop - container.start < 2 and container.outer_block:
            container = container.outer_block
        span = (
            (container.start, container.stop)
            if container.stop - container.start < page.position
            else (0, 0)
        )
        zone = max(element.zone, HEADLINED * in_headline_section)
        blocks.append(
            (
                block.text,
                block.link_chars,
                element.heading,
                zone,
                element.path,
                block.position,
                *span,
            )
        )
    return blocks


def _flag_headline_section(blocks: list[_Block]) -> list[bool]:
    """Flag the blocks in the headline section, and later blocks that share a DOM path with one of them.

    Nothing is flagged unless the page has exactly one headline and its section excludes at least one block.
    """
    headlines = [block.element for block in blocks if block.element.heading == 1]
    positions = [block.position for block in blocks]
    cum_chars = [
        0,
        *accumulate(
            (len(block.text) - block.link_chars) * (not block.element.heading)
            for block in blocks
        ),
    ]
    section = headlines[0] if len(headlines) == 1 else None
    while section:
        start, stop = bisect_left(positions, section.start), bisect_left(
            positions, section.stop
        )
        if cum_chars[stop] - cum_chars[start] > _HEADLINE_SECTION_SHARE * cum_chars[
            -1
        ] and stop - start < len(blocks):
            paths = {block.element.path for block in blocks[start:stop]}
            return [
                block.element.path in paths and block.position >= section.start
                for block in blocks
            ]
        section = section.outer_block
    return [False] * len(blocks)
