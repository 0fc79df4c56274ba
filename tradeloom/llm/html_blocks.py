"""Parse HTML pages into blocks of visible text, annotated with metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

import pyarrow as pa
import xxhash

_BLOCK_FIELDS = {
    "text": pa.string(),
    "tag": pa.string(),
    "zone": pa.int8(),
    "container": pa.int32(),
    "kinship": pa.int32(),
    "layout": pa.int64(),
}
BLOCKS_SCHEMA = "array<struct<text:string, tag:string, zone:tinyint, container:int, kinship:int, layout:bigint>>"

# HTML elements grouped by how they render.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
ITEM_TAGS = frozenset("dd dt li td th tr".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | ITEM_TAGS
    | frozenset(
        "address article aside body caption center details dialog div dl fieldset figcaption figure footer form "
        "header hgroup hr main menu nav ol section summary table ul".split()
    )
)
LAYOUT_TAGS = frozenset(
    "article aside div footer form header main nav section table".split()
)

# Tags, ARIA roles and class-name keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select textarea".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe topbar widget".split()
)
# Modifier classes such as "has-sidebar" describe an element rather than identify its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+")
_IDENTIFIER_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Zone(IntEnum):
    """Markup-based classification of a block, ordered from least to most likely to be main text."""

    UNSEEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


def page_blocks(pages: pa.Array) -> pa.ListArray:
    """Extract the text blocks of each page. Sibling blocks of the same kind share a ``container``.

    ``kinship`` is the number of ancestors a block shares with the previous block, counting siblings of the same
    kind as one element. ``layout`` is a hash of the page template: the kinds of elements around the article.
    """
    return pa.array(
        [_BlockParser().read(html) for html in pages.to_pylist()],
        pa.list_(pa.struct(_BLOCK_FIELDS)),
    )


@dataclass(slots=True)
class _Element:
    """An open element. ``block`` is the tag and index of the nearest block element, which may be this one."""

    tag: str
    zone: Zone
    block: tuple[str, int]
    container: int


class _BlockParser(HTMLParser):
    """Parser that tolerates unclosed and unmatched tags and runs in linear time regardless of nesting depth."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._open = [_Element("", Zone.UNMARKED, ("", 0), 0)]
        self._open_tags = Counter()
        self._containers: dict[tuple, int] = {}
        self._elements = 0
        self._kinship = 0
        self._parts: list[str] = []
        self._unlinked_text = False
        self._article_seen = False
        self._skeleton: set[str] = set()
        self._blocks: list[tuple] = []

    def read(self, html: str) -> list[tuple]:
        # HTMLParser rejects some marked sections that browsers treat as comments.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()
        layout_hash = (
            xxhash.xxh3_64_intdigest("\n".join(sorted(self._skeleton)).encode()) >> 1
        )
        return [(*block, layout_hash) for block in self._blocks]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
            unclosed_tag = self._open[-1].block[0]
            if unclosed_tag == "p" or (unclosed_tag == tag and tag in ITEM_TAGS):
                self.handle_endtag(unclosed_tag)
            if tag == "h1" and self._open_tags["article"] and not self._article_seen:
                self._claim_article()
        if tag in VOID_TAGS:
            self._parts.append(" " * (tag == "br"))
            return
        attributes, parent = dict(attrs), self._open[-1]
        element = _Element(
            tag,
            _classify_zone(tag, attributes, parent.zone),
            parent.block,
            parent.container,
        )
        if (
            tag in LAYOUT_TAGS
            and parent.zone != Zone.ARTICLE
            and not self._open_tags["article"]
        ):
            classes = _NUMERIC_SUFFIX_PATTERN.sub(
                "", _MODIFIER_CLASS_PATTERN.sub("", attributes.get("class") or "")
            )
            self._skeleton.add(" ".join([parent.tag, tag, *sorted(classes.split())]))
        if tag in BLOCK_TAGS:
            self._elements += 1
            kind = None if tag in PROSE_TAGS else (tag, attributes.get("class"))
            element.block = tag, self._elements
            element.container = self._containers.setdefault(
                (parent.block, kind), self._elements
            )
            if (
                kind
                and element.container != self._elements
                and self._kinship == len(self._open)
            ):
                self._kinship += 1
        elif element.zone not in (parent.zone, Zone.UNSEEN):
            self._end_block()
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS or self._open[-1].zone not in (
                self._open[-2].zone,
                Zone.UNSEEN,
            ):
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._kinship = min(self._kinship, len(self._open))
            if closed_tag == tag:
                break

    def handle_data(self, data):
        if self._open[-1].zone != Zone.UNSEEN:
            self._parts.append(data)
            self._unlinked_text |= not self._open_tags["a"] and not data.isspace()

    def _claim_article(self) -> None:
        """Classify the article containing the headline as article content, even inside a form or sidebar layout."""
        self._article_seen = True
        if self._open[-1].zone == Zone.FURNITURE:
            for element in reversed(self._open):
                element.zone = Zone.ARTICLE
                if element.tag == "article":
                    break

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open[-1]
            is_menu_item = not self._unlinked_text and element.zone != Zone.ARTICLE
            zone = Zone.FURNITURE if is_menu_item else element.zone
            self._blocks.append(
                (text, element.block[0], zone, element.container, self._kinship)
            )
            self._kinship = len(self._open)
            self._article_seen |= element.zone == Zone.ARTICLE
        self._parts, self._unlinked_text = [], False


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    role = attributes.get("role")
    keywords = set()
    is_hidden = False
    if attributes and tag not in ("html", "body"):
        identifiers = _MODIFIER_CLASS_PATTERN.sub(
            "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        )
        keywords = {
            word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(identifiers)
        }
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
    if parent_zone == Zone.UNSEEN or tag in NON_TEXT_TAGS or is_hidden:
        return Zone.UNSEEN
    if "main" in (tag, role):
        return max(parent_zone, Zone.MAIN)
    is_page_header = parent_zone < Zone.MAIN and (
        tag == "header" or "header" in keywords
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    if parent_zone == Zone.FURNITURE or is_boilerplate or is_page_header:
        return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        else parent_zone
    )
