"""A lenient HTML parser that builds a tree of block-level elements and their text blocks."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose tags mark up authored content; layout tags structure the page template.
PROSE_TAGS = HEADING_TAGS | set(
    "p ul ol li dl dt dd pre blockquote figure figcaption table caption thead tbody tfoot".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "summary td th tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = (
    "script style title textarea noscript noframes iframe template svg select".split()
)
# For elements with optional end tags: (open tags that the start tag closes, tags that act as scope boundaries).
IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
}

# Tags, roles and class name tokens that mark an element as boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Generic container tokens to ignore. Any other extra token, as in "share-price", makes a boilerplate name ambiguous.
CONTAINER_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons container entry form global item items left links "
    "list main page panel post posts primary right secondary section site slot top unit wrap wrapper".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in HIDDEN_TAGS
}
# Truncating to eight significant digits is safe: any value that long is already outside the Unicode range.
_DECIMAL_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. ``key`` hashes its path from the root, so it is stable across pages that share a template.

    ``hints`` holds its boilerplate indicators. ``doubtful`` is set if an id, class or role only partially matches one.
    """

    tag: str
    label: str
    key: int
    parent: Element | None = None
    hints: frozenset[str] = frozenset()
    doubtful: bool = False
    hidden: bool = False
    children: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    labels_seen: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A run of text between two block boundaries; ``place`` is its index in document order."""

    place: int
    text: str
    link_share: float


def parse(markup: str) -> list[Element]:
    """Parse HTML into elements in document order, starting with the root. Malformed input is always accepted."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(markup, position):
        builder.add_text(markup[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in _END_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _END_TAGS[tag].search(markup, position).start()
    builder.add_text(markup[position:])
    builder.end_block()
    return builder.elements


class _TreeBuilder:
    """Build the element tree in constant time per tag, regardless of depth. Inline elements do not create nodes."""

    def __init__(self):
        self.elements = [Element("", "", 0)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: list[str] = []
        self._blocks = self._linked = 0
        self._in_link = False
        self._muted_by: list[str] = []

    def add_text(self, raw: str) -> None:
        if raw and not self._muted_by:
            text = (
                html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._runs.append(text)
            self._linked += len(text) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self.end_block()
            self._end_implied(tag)
            self._push(tag, *_describe(tag, attributes))
        elif tag in ("br", "hr"):
            self.end_block()
        elif self._muted_by:
            self._muted_by += [tag] * (tag == self._muted_by[0])
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            _, hints, _, hidden = _describe(tag, attributes)
            # Ignore boilerplate hints in <pre>, where syntax highlighters use the class "comment" on spans.
            if hidden or hints and self._open[-1].tag != "pre":
                self._muted_by = [tag]

    def end(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self.end_block()
            self._end_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())
        elif tag in self._muted_by[:1]:
            self._muted_by.pop()
        elif tag == "a":
            self._in_link = False

    def end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                self._open[-1].blocks.append(
                    Block(self._blocks, text, min(self._linked / len(text), 1.0))
                )
                self._blocks += 1
            self._runs, self._linked = [], 0

    def _close_from(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._depths[element.tag].pop()
        del self._open[depth:]
        self._in_link, self._muted_by = False, []

    def _end_implied(self, tag: str) -> None:
        if self._open[-1].tag == "p" or self._open[-1].tag in HEADING_TAGS:
            self._close_from(-1)
        if tag in IMPLICIT_CLOSE_RULES:
            self._end_nearest(*IMPLICIT_CLOSE_RULES[tag])

    def _end_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        def get_max_depth(tag_names: set[str]) -> int:
            return max(
                (self._depths[name][-1] for name in tag_names if self._depths[name]),
                default=0,
            )

        if self._open[-1].tag in tags:
            self._close_from(-1)
        elif (depth := get_max_depth(tags)) > get_max_depth(boundary_tags):
            self._close_from(depth)

    def _push(
        self, tag: str, label: str, hints: frozenset[str], ambiguous: bool, hidden: bool
    ) -> None:
        """Open a child element. Prose siblings with the same label share a key; layout siblings are keyed by order."""
        parent = self._open[-1]
        ordinal = parent.labels_seen[label] = (
            0 if tag in PROSE_TAGS else parent.labels_seen.get(label, 0) + 1
        )
        element = Element(
            tag,
            label,
            xxh64_intdigest(f"{label} {ordinal}", parent.key),
            parent,
            hints,
            ambiguous,
            hidden,
        )
        parent.children.append(element)
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)


@lru_cache(4096)
def _describe(tag: str, attributes: str) -> tuple[str, frozenset[str], bool, bool]:
    """Return an element's ``(label, hints, ambiguous, hidden)``. Digits in names are stripped as serial numbers."""
    parsed_attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(parsed_attrs.get(name, "") for name in ("id", "class", "role"))
    hints = BOILERPLATE_TAGS.intersection([tag])
    ambiguous = False
    for name in names.split():
        # Skip parts with letters after a digit: they are auto-generated and carry no meaning.
        readable = " ".join(
            part for part in re.split(r"[\W_]+", name) if not re.search(r"\d\D", part)
        )
        tokens = {
            token.lower() for token in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", readable)
        } - CONTAINER_NAMES
        if tokens <= BOILERPLATE_NAMES:
            hints |= tokens
        elif tokens & BOILERPLATE_NAMES:
            ambiguous = True
    hidden = "hidden" in parsed_attrs or re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", parsed_attrs.get("style", "")
    )
    return (
        " ".join([tag, *re.sub(r"\d+", "", names).split()]),
        hints,
        ambiguous,
        bool(hidden),
    )
