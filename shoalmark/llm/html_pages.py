"""Parse an HTML page into a layout tree of block elements and the text blocks attached to that tree."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import compress
from typing import NamedTuple

import xxhash

# Elements whose content is not readable page text.
IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Elements that divide a page into regions.
REGION_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table td "
    "ul".split()
)
# Elements that divide running text into blocks. They count as regions only if they have a class or a role.
FLOW_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup legend li p pre summary th tr".split()
)
# Layout containers, for which the position among siblings with the same signature (tag, class, id and role) matters.
LAYOUT_TAGS = frozenset("div table td".split())
MAX_BARE_PARTS = 4
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, roles and class name keywords that mark a region as boilerplate rather than main content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer form header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe".split()
)
# Class names that describe a region's state or topic, such as "has-sidebar", or an article's own heading.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)[-_]\S*|(?:article|entry|post)[-_]+header)"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")


def stable_hash(*values: object) -> int:
    """Return a 63-bit hash of the values that is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(repr(values)) >> 1


class Node(NamedTuple):
    """A page region. Regions with the same ``key`` map to one node in the site's style tree."""

    key: int
    parent: int
    style: int
    tag: str
    is_furniture: bool
    has_title: bool


class Block(NamedTuple):
    """A text block, with the index of its enclosing region (``place``) and its number of link characters."""

    place: int
    text: str
    link_chars: int


@dataclass
class _Region:
    parent: int
    tag: str
    look: str
    is_furniture: bool = False
    has_title: bool = False
    is_bare: bool = True
    children: list[int] = field(default_factory=list)


class _PageParser(HTMLParser):
    """Tracks open block elements on a stack. Inline elements never end a block, so unclosed ones are harmless."""

    def __init__(self):
        super().__init__()
        self.regions = [_Region(-1, "body", "")]
        self.blocks = []
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._n_open = Counter()
        self._parts = []
        self._link_chars = 0
        self._link_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in REGION_TAGS or tag in FLOW_TAGS:
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
            self._push_block(tag, {name: value or "" for name, value in attrs})
        elif tag in IGNORED_TAGS:
            self._push(tag, self._open[-1][1], unread=True)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._n_open[tag]:
            while self._open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._link_chars += len(data) if self._link_depth else 0

    def end_block(self) -> None:
        """Flush the buffered text as a block."""
        _, region_idx, unread = self._open[-1]
        if self._parts and not unread:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(region_idx, text, min(self._link_chars, len(text)))
                )
                self.regions[region_idx].has_title |= self._n_open["h1"] > 0
            self._parts, self._link_chars = [], 0

    def read(self, html: str) -> None:
        """Parse a full page. As in a browser, "<![" opens a comment, and a truncated trailing tag is dropped."""
        self.feed(html.replace("<![", "<! [") + "<br>")
        while len(self._open) > 1:
            self._pop()
        self.end_block()

    def _push_block(self, tag: str, attrs: dict[str, str]) -> None:
        _, idx, unread = self._open[-1]
        self.regions[idx].is_bare = False
        unread = (
            unread
            or "hidden" in attrs
            or bool(_HIDING_STYLE.search(attrs.get("style", "")))
        )
        if not unread and (tag in REGION_TAGS or "class" in attrs or "role" in attrs):
            names = _DESCRIPTIVE_CLASS.sub(
                "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            )
            is_boilerplate = any(
                word.lower() in BOILERPLATE_KEYWORDS
                for word in [tag, *_NAME_WORD.findall(names)]
            )
            self.regions[idx].children.append(len(self.regions))
            self.regions.append(
                _Region(
                    idx,
                    tag,
                    " ".join([tag, *_DIGITS.sub("", names).split()]),
                    is_boilerplate,
                )
            )
            idx = len(self.regions) - 1
        self._push(tag, idx, unread)

    def _push(self, tag: str, region_idx: int, unread: bool) -> None:
        self._open.append((tag, region_idx, unread))
        self._n_open[tag] += 1

    def _pop(self) -> None:
        self.end_block()
        self._n_open[self._open.pop()[0]] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0


def _child_keys(parent_key: int, children: list[_Region]) -> Iterator[int]:
    """Yield the key of each child of a region.

    Siblings with the same signature (``look``) share a key, except for layout containers, which are also keyed by their
    position among such siblings and the sibling count. More than ``MAX_BARE_PARTS`` text-only siblings with the same
    signature are treated as paragraphs rather than layout containers.
    """
    n_text_only = Counter(child.look for child in children if child.is_bare)
    layout_mask = [
        c.tag in LAYOUT_TAGS
        and not (c.is_bare and n_text_only[c.look] > MAX_BARE_PARTS)
        for c in children
    ]
    totals = Counter(child.look for child in compress(children, layout_mask))
    seen = Counter()
    for child, is_layout in zip(children, layout_mask):
        seen[child.look] += is_layout
        yield stable_hash(
            parent_key, child.look, is_layout and (seen[child.look], totals[child.look])
        )


def parse_page(site: str, html: str) -> tuple[list[Node], list[Block]]:
    """Parse a page into its regions (parents first) and its text blocks (in document order).

    A region's key is a hash of its path from the site's root. Its style is a hash of its children's signatures in order.
    """
    parser = _PageParser()
    parser.read(html)
    keys, nodes = {0: stable_hash(site)}, []
    for region_idx, region in enumerate(parser.regions):
        children = [parser.regions[child] for child in region.children]
        keys.update(zip(region.children, _child_keys(keys[region_idx], children)))
        style = stable_hash([child.look for child in children])
        nodes.append(
            Node(
                keys[region_idx],
                region.parent,
                style,
                region.tag,
                region.is_furniture,
                region.has_title,
            )
        )
    return nodes, parser.blocks
