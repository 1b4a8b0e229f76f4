"""Main content extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's density is its character
count per tag, penalized by the fraction of its text inside links. The main content is the subtree with the highest
sum of child densities. The minimum density on the path from that subtree to the body is the threshold for including
additional content.

Semantic markup is trusted: text marked up as boilerplate (menus, ads, comments, etc.) counts as link text and is never
returned, and density sums are boosted inside ``article`` or ``main`` elements and next to the page title.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tapewise.llm.batches import batch_by_bytes
from tapewise.llm.expressions import sanitize_text
from tapewise.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse_page,
)

_BATCH_BYTES = 2**20
_FORMATTING_TAGS = frozenset(
    "abbr b br cite code em i mark q small span strong sub sup u".split()
)
# Density is undefined for a page without links, so the page's link text ratio is clamped to this minimum.
_MIN_PAGE_LINK_SHARE = 0.05
_DECLARED_WEIGHT = 4.0
# Additional subtrees must reach this fraction of the maximum density sum to be included.
_MIN_PART_SHARE = 0.5
# A block with multiple links is treated as a menu if its link text ratio exceeds this value.
_MENU_LINK_SHARE = 0.8


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content blocks, in document order and separated by blank lines.

    Whitespace within a block is collapsed to a single space. Null, empty and boilerplate-only pages yield an empty
    string. Handles malformed markup and pages of any nesting depth or length. Ties in density sum go to the first
    subtree. Rows are processed independently, with no deduplication or shuffle. An existing ``text`` column is
    overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in batch_by_bytes(batch, _BATCH_BYTES):
                yield pa.array(
                    [_Page(page_html).article() for page_html in chunk.to_pylist()],
                    pa.string(),
                )

    return pages.withColumn("text", extract_text_udf(sanitize_text(html)))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalizes links, or 0 if there is no non-link text."""
    if chars <= link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_share * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(1 + chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


class _NodeStats:
    """Text, tag and link statistics for an element's subtree."""

    def __init__(self, element: Element) -> None:
        self.runs = [
            len(child.strip()) for child in element.children if isinstance(child, str)
        ]
        self.chars = sum(self.runs)
        self.tags = 0
        self.link_chars = 0
        self.link_tags = 0
        self.has_landmark = element.tag in ("h1", "main")
        self.is_furniture = self.is_declared = self.is_titled = False
        self.density = self.density_sum = 0.0
        self.densest = element


class _Page:
    def __init__(self, html: str) -> None:
        self._elements = parse_page(html)
        self._body = self._elements[0]
        self._nodes = {element: _NodeStats(element) for element in self._elements}
        self._count()
        self._apply_markup()
        self._sum_densities()

    def article(self) -> str:
        """Return the text of the subtrees selected as main content."""
        blocks = (" ".join(block.split()) for block in self._blocks(self._choose()))
        return "\n\n".join(filter(None, blocks))

    def _count(self) -> None:
        for element in reversed(self._elements[1:]):
            node = self._nodes[element]
            parent = self._nodes[element.parent]
            parent.chars += node.chars
            # Exclude inline formatting tags so they don't lower the text density.
            parent.tags += node.tags + (element.tag not in _FORMATTING_TAGS)
            parent.has_landmark |= node.has_landmark

    def _apply_markup(self) -> None:
        page_chars = self._nodes[self._body].chars
        title_parents = {
            element.parent for element in self._elements if element.tag == "h1"
        }
        for element in self._elements[1:]:
            node = self._nodes[element]
            parent = self._nodes[element.parent]
            # Page-level wrappers aren't boilerplate, even if they are forms or are named after a sidebar.
            wraps_page = (
                element.tag in CONTAINER_TAGS
                and node.has_landmark
                and 2 * node.chars > page_chars
            )
            node.is_furniture = parent.is_furniture or (
                element.is_furniture and not wraps_page
            )
            node.is_declared = parent.is_declared or element.tag in ("article", "main")
            node.is_titled = parent.is_titled or element in title_parents

    def _sum_densities(self) -> None:
        for element in reversed(self._elements[1:]):
            node, parent = self._nodes[element], self._nodes[element.parent]
            if node.is_furniture or element.is_link:
                node.link_chars = node.chars
            parent.link_chars += node.link_chars
            parent.link_tags += node.link_tags + element.is_link

        body = self._nodes[self._body]
        link_share = max(body.link_chars / max(body.chars, 1), _MIN_PAGE_LINK_SHARE)
        for element in reversed(self._elements):
            node = self._nodes[element]
            node.density = composite_density(
                node.chars, node.tags, node.link_chars, node.link_tags, link_share
            )
            if node.density:
                children = [self._nodes[child] for child in _child_elements(element)]
                direct_text_density = sum(
                    composite_density(chars, 0, 0, 0, link_share) for chars in node.runs
                )
                weight = _DECLARED_WEIGHT ** (node.is_declared + node.is_titled)
                node.density_sum = weight * (
                    direct_text_density + sum(child.density for child in children)
                )
                node.densest = max(
                    [*(child.densest for child in children), element], key=self._sum_of
                )

    def _sum_of(self, element: Element) -> float:
        return self._nodes[element].density_sum

    def _choose(self) -> set[Element]:
        """Select the container with the highest density sum and any other subtrees of the same article."""
        densest = self._nodes[self._body].densest
        if not self._sum_of(densest):
            return set()
        containers = [
            element
            for element in _iter_self_and_ancestors(densest)
            if element.tag in CONTAINER_TAGS
        ]
        if articles := [element for element in containers if element.tag == "article"]:
            return {articles[-1]}

        main = self._widened(containers)
        main_path = set(_iter_self_and_ancestors(main))
        threshold = min(self._nodes[element].density for element in main_path)
        selected, stack = {main}, [self._body]
        while stack:
            element = stack.pop()
            node = self._nodes[element]
            if element is not main and node.density >= threshold:
                stack.extend(_child_elements(element))
                if element not in main_path and self._sum_of(
                    node.densest
                ) >= _MIN_PART_SHARE * self._sum_of(densest):
                    selected.add(node.densest)
        return selected | self._continuations(main)

    def _widened(self, containers: list[Element]) -> Element:
        """Return the innermost container, or an enclosing one if it wraps just one of several paragraphs."""
        inner = self._nodes[containers[0]]
        outer = next(
            (
                element
                for element in containers[:-1]
                if self._nodes[element].chars > inner.chars
            ),
            None,
        )
        is_single_paragraph = inner.tags - inner.link_tags <= 1
        if (
            outer
            and is_single_paragraph
            and all(map(self._is_prose, _child_elements(outer)))
        ):
            return outer
        return containers[0]

    def _is_prose(self, element: Element) -> bool:
        node = self._nodes[element]
        return node.link_chars <= _MENU_LINK_SHARE * node.chars

    def _continuations(self, main: Element) -> set[Element]:
        """Return the container's title and matching siblings, which are included regardless of length."""
        preceding = self._elements[: self._elements.index(main)]
        titles = [
            element
            for element in preceding
            if element.tag == "h1" and self._nodes[element].density
        ]
        related = set() if self._nodes[main].has_landmark else set(titles[-1:])
        if main.parent and (main.classes or main.tag == "section"):
            siblings = _child_elements(main.parent)
            matching = [
                sibling
                for sibling in siblings
                if (sibling.tag, sibling.classes) == (main.tag, main.classes)
            ]
            if len(matching) > 1:
                related.update(
                    matching,
                    (
                        sibling
                        for sibling in siblings
                        if sibling.tag in HEADING_TAGS or sibling.tag == "p"
                    ),
                )
        return related

    def _blocks(self, selected: set[Element]) -> Iterator[str]:
        block: list[str] = []
        # None is the end-of-block sentinel.
        stack: list[tuple[Element | str | None, bool]] = [(self._body, False)]
        while stack:
            item, in_selection = stack.pop()
            if isinstance(item, str):
                if in_selection:
                    block.append(item)
                continue
            if item is None or item.tag in BLOCK_TAGS or item in selected:
                yield "".join(block)
                block.clear()
                if item is None:
                    continue
                stack.append((None, False))
            if item.tag == "br":
                block.append(" ")
            elif not (self._nodes[item].is_furniture or self._is_menu(item)):
                stack.extend(
                    (child, in_selection or item in selected)
                    for child in reversed(item.children)
                )

    def _is_menu(self, element: Element) -> bool:
        node = self._nodes[element]
        is_list = element.tag in ("div", "ol", "ul") and not node.has_landmark
        return is_list and node.link_tags > 1 and not self._is_prose(element)


def _child_elements(element: Element) -> list[Element]:
    return [child for child in element.children if not isinstance(child, str)]


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
