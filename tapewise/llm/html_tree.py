"""A lenient HTML parser that builds an element tree and flags links and boilerplate based on the markup."""

import re
from collections import Counter
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can contain an article, followed by all elements that start a text block.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr
        legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags, ARIA roles and class name words that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar""".split()
)
# Class names with these prefixes describe an article rather than boilerplate, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ol", "ul", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
# Python's int() rejects very long digit strings, and such numbers are not valid code points anyway.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """An HTML tree node whose children are elements and strings. ``is_furniture`` flags it as boilerplate."""

    def __init__(
        self,
        tag: str,
        parent: "Element | None",
        classes: str = "",
        is_boilerplate: bool = False,
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.classes = classes
        self.is_furniture = is_boilerplate
        self.is_link = False
        self.children: list[Element | str] = []


def parse_page(html: str) -> list[Element]:
    """Parse HTML and return the body and all visible elements in document order.

    Character references are decoded, and any input is accepted, including malformed markup.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    # Flush the remaining input unless the page was truncated inside a tag or comment.
    if not re.match("<[a-zA-Z/!?]", builder.rawdata):
        builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", None)]
        self._open = [self.elements[0]]
        self._open_tags: Counter[str] = Counter()
        self._hidden: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        self._end_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        element = Element(
            tag,
            self._open[-1],
            attributes.get("class", ""),
            self._is_furniture(tag, attributes),
        )
        element.is_link = tag == "a" and "href" in attributes
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if not (is_hidden or self._hidden):
            element.parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1
            if is_hidden and not self._hidden:
                self._hidden = element

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed is self._hidden:
                self._hidden = None

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i)

    def _end_implied(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not (
            self._hidden and self._hidden.tag in _IGNORED_TAGS
        ):
            self.handle_endtag("p")
        end_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in end_tags):
            nearest = next(
                elem.tag
                for elem in reversed(self._open)
                if elem.tag in end_tags or elem.tag in scope_tags
            )
            if nearest in end_tags:
                self.handle_endtag(nearest)

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if self._open_tags["pre"] or self._open_tags["code"]:
            return False
        markers = {tag} & _BOILERPLATE_TAGS
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            if _MODIFIER_WORDS.isdisjoint(words[:1]):
                markers |= _BOILERPLATE_WORDS.intersection(words)
        if self._open_tags["article"]:
            # A header inside an article contains its title, so it is not boilerplate.
            markers.discard("header")
        return bool(markers) or attributes.get("role") in _BOILERPLATE_ROLES
