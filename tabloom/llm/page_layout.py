"""Extract a page's features for its host's style tree, and use that tree to find the subtrees that form the article.

Selection is based on importance scores. Markup hints can only scale a subtree's score. Ancestors of the page's main
text, and the body text within it, are never removed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from xxhash import xxh64_intdigest

from tabloom.llm import dom
from tabloom.llm.dom import Element

# A page has no article if its markup declares none, every block repeats often enough to fall to this importance, and
# even its best text scores at most this fraction of the host's most original node.
MIN_ARTICLE_IMPORTANCE = 0.1
# A sibling subtree is part of the article only if its typical amount of original text is this fraction of the body's.
MIN_BRANCH_SHARE = 0.25
ATTENUATION = 0.9
# Pseudocount added to a node's page count when scaling entropies, so two matching pages do not imply a template.
DOUBT_PAGES = 2
# Score multipliers for subtrees whose markup explicitly declares boilerplate, or only suggests it.
DECLARED, DOUBTFUL = 0.1, 0.7
# Sentinels used instead of a text length to mark a child-layout feature or a size feature (a length's bit length).
STYLE, SIZE = 0, -1

_MAIN_CONTENT_TAGS = ("article", "main")
_TABLE_TAGS = ("tr", "td", "th")
_ARTICLE_LABEL = re.compile(r"^main\b|\b(?:article|entry|post|story)\b")
_TIMESTAMP = re.compile(
    r"\d(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4}|\d?:\d\d(?::\d\d(?:\.\d+)?)?)"
)
_SEPARATOR = re.compile(" [·•|–—] ")
_NUMBER = re.compile(r"\d+")


class StyleNode(NamedTuple):
    """Statistics for one element across a host's pages. The defaults describe a node unique to one page.

    ``stock`` holds the hashes of the few boilerplate phrases found on too many of the node's pages to be article text.
    ``usual_chars`` is the geometric mean length of the node's own text per page.
    """

    pages: int = 1
    styles: int = 0
    presentation: float = 1.0
    content: float = 1.0
    usual_chars: float = 0.0
    stock: Sequence[int] = ()


class StyleTree(NamedTuple):
    nodes: Mapping[int, StyleNode]
    best_content: float


class Page:
    """A page's visible elements, each with a markup-based score multiplier (``factor``) and a cumulative ``trust``."""

    def __init__(self, markup: str, use_hints: bool):
        visible = {None: None}
        visible.update(
            (element, None)
            for element in dom.parse(markup)
            if element.parent in visible and not element.hidden
        )
        self.elements = list(visible)[1:]
        self.use_hints = use_hints
        self.chars = {
            element: sum(len(block.text) for block in element.blocks)
            for element in self.elements
        }
        self.factor = dict.fromkeys(visible, 1.0)
        self.trust = dict.fromkeys(visible, 1.0)
        self.article_headers: set[Element] = set()
        if use_hints:
            self._read_hints()

    def sightings(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(article, node, feature, chars)``, where ``article`` is a content hash shared by duplicate pages.

        The hash covers the body text if the page marks its article, otherwise all text outside declared boilerplate.
        """
        trusted = [
            element for element in self.elements if self.trust[element] > DECLARED
        ]
        prose = [element for element in trusted if element.tag in dom.PROSE_TAGS]
        if self.trust[None] < 1 and 2 * sum(map(self.chars.get, prose)) > sum(
            map(self.chars.get, trusted)
        ):
            trusted = prose
        phrases = {
            element: _extract_phrases(element, element.blocks)
            for element in self.elements
        }
        article_hash = xxh64_intdigest(
            _TIMESTAMP.sub(
                "", "\n".join(text for part in trusted for text in phrases[part])
            )
        )
        styles, sizes = {}, Counter()
        for element in self.elements:
            styles[element.key] = element.children
            sizes[element.key] += self.chars[element]
            yield from (
                (article_hash, element.key, xxh64_intdigest(text), len(text))
                for text in phrases[element]
            )
        for key, children in styles.items():
            yield article_hash, key, xxh64_intdigest(
                ">".join(child.label for child in children)
            ), STYLE
            if sizes[key]:
                yield article_hash, key, sizes[key].bit_length(), SIZE % 2**64

    def main_text(self, tree: StyleTree, min_importance: float) -> str:
        return _BranchScores(self, tree).main_text(min_importance)

    def _read_hints(self) -> None:
        """Apply markup hints, except on article headers and on elements that wrap the title and most of the text.

        If an ``<article>`` or ``<main>`` contains the title, everything outside it is treated as declared boilerplate.
        """
        subtree_chars = Counter(self.chars)
        in_article = set()
        for element in reversed(self.elements):
            subtree_chars[element.parent] += subtree_chars[element]
        title_ancestors = _with_ancestors(
            element for element in self.elements if element.tag == "h1"
        )
        wrappers = _with_ancestors(
            element for element in self.elements if element.tag in ("h1", "main")
        )
        containers = {
            element for element in title_ancestors if element.tag in _MAIN_CONTENT_TAGS
        }
        self.trust[None] = DECLARED if containers else 1.0
        for element in self.elements:
            if element.parent in in_article or _ARTICLE_LABEL.search(element.label):
                in_article.add(element)
            if (
                element.parent in self.article_headers
                or element.hints == {"header"}
                and element in in_article
            ):
                self.article_headers.add(element)
            hints = (
                element.hints - {"header"}
                if element in self.article_headers
                else element.hints
            )
            if (
                element not in wrappers
                or 2 * subtree_chars[element] <= subtree_chars[None]
                or "header" in hints
            ):
                self.factor[element] = (
                    DECLARED if hints else DOUBTFUL if element.doubtful else 1.0
                )
            self.trust[element] = (
                1.0
                if element in containers
                else self.trust[element.parent] * self.factor[element]
            )


class _BranchScores:
    """Subtree scores: ``chars``, ``worth`` (chars weighted by content importance) and ``mass`` (typical ``worth``)."""

    def __init__(self, page: Page, tree: StyleTree):
        self.page = page
        self.least_article = MIN_ARTICLE_IMPORTANCE * tree.best_content
        self.nodes = {
            element: tree.nodes.get(element.key, StyleNode())
            for element in page.elements
        }
        self.chars, self.worth, self.mass, self.prose_mass = (
            dict.fromkeys(page.trust, 0.0) for _ in range(4)
        )
        self.importance, self.node_chars = {}, Counter()
        for element in page.elements:
            self.node_chars[element.key] += page.chars[element]
        for element in reversed(page.elements):
            self._weigh(element)

    def _weigh(self, element: Element) -> None:
        """Compute composite importance. More styles shift weight from a node's subtree content to its presentation."""
        node, parent = self.nodes[element], element.parent
        if element.blocks:
            score = node.content * sum(
                len(block.text) * (1 - block.link_share) for block in element.blocks
            )
            # Shrink this page's text length towards the node's typical length, more strongly for nodes with more pages.
            scale = (node.usual_chars / self.node_chars[element.key] or 1) ** (
                node.pages / (node.pages + DOUBT_PAGES)
            )
            self.chars[element] += self.page.chars[element]
            self.worth[element] += score
            self.mass[element] += scale * score
            self.prose_mass[element] += scale * score
        content_weight = ATTENUATION ** max(node.styles - 1, 0)
        self.importance[element] = (
            1 - content_weight
        ) * node.presentation + content_weight * self._density(element)
        for totals in (self.chars, self.worth, self.mass):
            totals[parent] += totals[element]
        if element.tag in dom.PROSE_TAGS:
            self.prose_mass[parent] += (
                self.page.factor[element] * self.prose_mass[element]
            )
            self.prose_mass[element] = 0.0

    def main_text(self, min_importance: float) -> str:
        page = self.page
        body = max(
            page.elements,
            key=lambda element: self.prose_mass[element] * page.trust[element],
        )
        if not self.prose_mass[body] or self._is_all_template(body):
            return ""
        threshold = min_importance * self._density(body)
        body_path = _with_ancestors([body])
        article = self._article(body, threshold)
        # Without a clear article boundary, subtrees around the body must pass an additional check to be included.
        unbounded_ancestors = body_path - {body} if article.parent is None else set()
        sibling_keys = {
            (element.parent, element.label)
            for element in body_path
            if element.label != "div"
        }
        titles = self._titles("h1", threshold)

        def belongs_to_article(element: Element) -> bool:
            if (
                element.parent not in unbounded_ancestors
                or (element.parent, element.label) in sibling_keys
            ):
                return True
            return (
                self.mass[element] >= MIN_BRANCH_SHARE * self.mass[body]
                or element in titles
                and body not in titles
            )

        selected, body_elements = {article}, {body}
        for element in page.elements:
            if element.parent not in selected:
                continue
            if element in body_path:
                selected.add(element)
            elif element.parent in body_elements and _is_body_text(element):
                selected.add(element)
                body_elements.add(element)
            elif self._matters(element, threshold) and belongs_to_article(element):
                selected.add(element)
                if not element.blocks:
                    body_elements.add(element)
        text_elements = (
            element
            for element in selected
            if element in body_elements or self.nodes[element].content >= threshold
            if element is body
            or element.tag in dom.PROSE_TAGS
            or element not in page.article_headers
        )
        return "\n".join(
            block.text
            for block in sorted(
                block for element in text_elements for block in element.blocks
            )
        )

    def _density(self, element: Element) -> float:
        return self.worth[element] / max(self.chars[element], 1)

    def _matters(self, element: Element, threshold: float) -> bool:
        """Return whether a subtree's importance or text density, scaled by its markup factor, meets the threshold."""
        return (
            self.page.factor[element]
            * max(self.importance[element], self._density(element))
            >= threshold
        )

    def _titles(self, tag: str, threshold: float) -> set[Element]:
        """Return the subtrees that contain an original heading outside declared boilerplate."""
        headings = (
            element
            for element in self.page.elements
            if element.tag == tag and self.page.trust[element] > DECLARED
        )
        return _with_ancestors(
            heading for heading in headings if self._density(heading) >= threshold
        )

    def _article(self, body: Element, threshold: float) -> Element:
        """Return the smallest subtree containing the main text, its title and sibling sections, or the page root."""
        body_path = [body]
        while body_path[-1].parent:
            body_path.append(body_path[-1].parent)
        if not self.page.use_hints:
            return body_path[-1]
        containers = [
            element for element in body_path if element.tag in _MAIN_CONTENT_TAGS
        ]
        candidates = self._titles("h1", threshold) or (
            set(containers) or self._titles("h2", threshold)
        )
        for element in body_path[
            body_path.index(containers[0]) if containers else 0 : -1
        ]:
            if element in candidates and element.parent.labels_seen[element.label] == 1:
                return element
        return body_path[-1]

    def _is_all_template(self, body: Element) -> bool:
        """Return whether the page contains only boilerplate.

        Node importance is aggregated across the host, so ruling out an article requires checking the page's own blocks.
        A page also has no article if its best text is a childless element declared as boilerplate.
        """
        page = self.page
        if page.factor[body] == DECLARED and not body.children:
            return True
        if self._density(body) > self.least_article:
            return False
        if page.use_hints and any(
            element.tag in _MAIN_CONTENT_TAGS for element in _with_ancestors([body])
        ):
            return False
        return all(
            xxh64_intdigest(phrase) in (feature % 2**64 for feature in node.stock)
            for element, node in self.nodes.items()
            if page.trust[element] >= page.trust[body]
            for phrase in _extract_phrases(
                element, [block for block in element.blocks if block.link_share < 1]
            )
        )


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _is_body_text(element: Element) -> bool:
    """Return whether the element is a heading, a table row or cell, or a paragraph or list with no template label."""
    return (
        element.label in dom.PROSE_TAGS
        or element.tag in _TABLE_TAGS
        or element.tag in dom.HEADING_TAGS
    )


def _extract_phrases(element: Element, blocks: Sequence[dom.Block]) -> list[str]:
    """Extract content features from the blocks.

    Templates concatenate phrases and interpolate numbers, so text outside prose and tables is split on separators and
    has its numbers normalized.
    """
    if element.tag in dom.PROSE_TAGS or element.tag in _TABLE_TAGS:
        return [block.text for block in blocks]
    return [
        phrase
        for block in blocks
        for phrase in _SEPARATOR.split(_NUMBER.sub("0", block.text))
        if phrase
    ]
