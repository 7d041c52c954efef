"""Parse HTML into a sequence of text blocks, each annotated with its position in the page structure.

The parser accepts any string and runs in linear time. Unclosed elements are closed with their parent, and
unmatched end tags are ignored.
"""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

import xxhash

# HTML elements grouped by their role in text extraction.
_BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in a class, id or role attribute that identify the page chrome around an article.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination masthead header footer contentinfo
    sidebar complementary related share sharing social
    notice cookie cookies consent newsletter subscribe signup popup modal
    comment comments replies""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}

# Classes such as `has-sidebar` or `tag-social` describe an element's context or topic, not its role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")

# Used to truncate numeric references to 8 digits. No valid code point is that long, and Python raises an error
# when parsing integers with thousands of digits.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Zone(IntEnum):
    """Page region type inferred from markup. `FURNITURE` is page chrome; `UNSEEN` is hidden or non-text content."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3
    UNSEEN = 4


class Block(NamedTuple):
    """Text between two block-level tags. `tags` holds the preceding tags; `slot` hashes the enclosing elements."""

    tags: str
    text: str
    zone: Zone
    slot: int


class _Element(NamedTuple):
    name: str
    zone: Zone
    slot: int
    block_depth: int


def parse_blocks(html: str) -> list[Block]:
    """Parse `html` into blocks in page order, decoding character references and collapsing whitespace.

    The last block contains only the trailing tags.
    """
    parser, position = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        name = (markup["name"] or "").lower()
        if markup["slash"]:
            parser.close(name)
        elif name in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[name].search(html, position).start()
        elif name:
            parser.open(name, markup["attributes"])
    parser.add_text(html[position:])
    return parser.finish()


class _BlockParser:
    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._stack = [_Element("", Zone.UNMARKED, 0, 0)]
        self._open: Counter[str] = Counter()
        self._tags: list[str] = []
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and self._stack[-1].zone != Zone.UNSEEN:
            text = (
                unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._link_chars += len(text.strip()) if self._open["a"] else 0

    def open(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCKS
        if is_block:
            self._end_block(f"<{name}>")
            enclosing_tag = self._stack[self._stack[-1].block_depth].name
            if enclosing_tag == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(name, ()):
                self._pop_to(enclosing_tag)
        if name == "br":
            self.add_text(" ")
        if name in _VOID_TAGS or (
            not is_block and name != "a" and attributes.endswith("/")
        ):
            return
        parent = self._stack[-1]
        parsed_attrs = {
            key.lower(): value.strip("\"'").lower()
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        zone = _classify_zone(name, parsed_attrs, parent.zone)
        if is_block:
            normalized_class = re.sub(r"\d+", "", parsed_attrs.get("class", ""))
            slot = (
                xxhash.xxh3_64_intdigest(
                    f"{name} {normalized_class}".encode(), parent.slot
                )
                >> 1
            )
            self._stack.append(_Element(name, zone, slot, len(self._stack)))
        else:
            # Inline page chrome cannot form its own block, so treat it as hidden.
            zone = Zone.UNSEEN if zone == Zone.FURNITURE != parent.zone else zone
            self._stack.append(_Element(name, zone, parent.slot, parent.block_depth))
        self._open[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCKS:
            self._end_block(f"</{name}>")
        if self._open[name]:
            self._pop_to(name)

    def finish(self) -> list[Block]:
        self._end_block("")
        return [*self._blocks, Block(" ".join(self._tags), "", Zone.UNSEEN, 0)]

    def _pop_to(self, name: str) -> None:
        while True:
            if self._stack[-1].name in _BLOCKS and self._parts:
                self._end_block("")
            closed_tag = self._stack.pop().name
            self._open[closed_tag] -= 1
            if closed_tag == name:
                return

    def _end_block(self, tag: str) -> None:
        if text := " ".join("".join(self._parts).split()):
            _, zone, slot, _ = self._stack[self._stack[-1].block_depth]
            is_menu = zone == Zone.UNMARKED and 3 * self._link_chars > 2 * len(text)
            self._blocks.append(
                Block(
                    " ".join(self._tags),
                    text,
                    Zone.FURNITURE if is_menu else zone,
                    slot,
                )
            )
            self._tags = []
        self._tags.append(tag)
        self._parts, self._link_chars = [], 0


def _classify_zone(name: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if parent_zone == Zone.UNSEEN or name in _NON_TEXT_TAGS or is_hidden:
        return Zone.UNSEEN
    if name == "main" or attributes.get("role") == "main":
        return Zone.ARTICLE if parent_zone == Zone.ARTICLE else Zone.MAIN
    boilerplate_markers = {name} & _BOILERPLATE_TAGS
    if attributes and name not in ("html", "body"):
        labels = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
        boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(
            re.findall("[a-z]+", _DESCRIPTIVE_CLASS_PATTERN.sub("", labels))
        )
    if parent_zone == Zone.ARTICLE:
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate_markers -= {"header"}
    if boilerplate_markers or parent_zone == Zone.FURNITURE:
        return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if name == "article" or attributes.get("role") == "article"
        else parent_zone
    )
