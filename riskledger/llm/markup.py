"""Extract text blocks from an HTML page and classify each one by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple
from zlib import crc32

# Standard HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Roles and class/id keywords that sites use to mark boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply search share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# In a class name, words after these modifiers describe content or layout, not the element's role.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Zone(IntEnum):
    """Page region of a block, ordered from least to most likely to be main content."""

    UNSEEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    text: str
    zone: Zone
    slot: int  # DOM path hash: the tags and classes of the enclosing block elements


class _Element(NamedTuple):
    tag: str
    zone: Zone
    slot: int
    block_tag: str


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    if parent_zone == Zone.UNSEEN or tag in _IGNORED_TAGS or is_hidden:
        return Zone.UNSEEN
    if tag in ("html", "body"):
        return parent_zone
    if "main" in (tag, attributes.get("role")):
        return max(parent_zone, Zone.MAIN)

    keywords = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = map(str.lower, _NAME_WORD.findall(name))
        keywords.update(takewhile(lambda word: word not in _MODIFIER_WORDS, words))
    is_page_header = parent_zone != Zone.ARTICLE and (
        tag == "header" or "header" in keywords
    )
    if parent_zone == Zone.FURNITURE or tag in _BOILERPLATE_TAGS or is_page_header:
        return Zone.FURNITURE
    if keywords & _BOILERPLATE_NAMES:
        return Zone.FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return Zone.ARTICLE
    return parent_zone


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element("", Zone.UNMARKED, 0, "")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._owner: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        _, zone, path_hash, block_tag = self._open[-1]
        if tag in _BLOCK_TAGS:
            class_words = " ".join(_NAME_WORD.findall(attributes.get("class", "")))
            path_hash = crc32(f"{tag} {class_words}".encode(), path_hash)
            block_tag = tag
        self._open.append(
            _Element(tag, _classify_zone(tag, attributes, zone), path_hash, block_tag)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        is_inline_boilerplate = (
            element.zone == Zone.FURNITURE and element.tag not in _BLOCK_TAGS
        )
        if element.zone == Zone.UNSEEN or is_inline_boilerplate:
            return
        self._pieces.append(data)
        self._owner = element
        if self._open_tags["a"]:
            self._linked += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        # Browsers read "<![" as the start of a comment; the base class raises on most of these.
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._owner and (text := " ".join("".join(self._pieces).split())):
            is_menu = self._owner.zone == Zone.UNMARKED and 2 * self._linked > len(text)
            self.blocks.append(
                Block(
                    text,
                    Zone.FURNITURE if is_menu else self._owner.zone,
                    self._owner.slot,
                )
            )
        self._pieces, self._linked, self._owner = [], 0, None


def extract_text_blocks(html: str | None) -> list[Block]:
    """Return the visible text blocks in document order.

    Character references are decoded and whitespace, including line breaks, collapses to a single
    space. Missing end tags are inferred and unmatched ones are ignored.
    """
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks
