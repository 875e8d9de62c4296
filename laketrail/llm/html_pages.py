"""Parse an HTML page into a tree of block elements and text blocks, with boilerplate hints from the markup.

Crawled pages are rarely well formed, so the parser tolerates missing and unmatched end tags.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from xxhash import xxh3_64_intdigest

# Standard HTML tags, grouped by how they affect text extraction.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote caption figcaption tr th".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu aside header footer form dialog search".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "div main article section ul ol dl table td figure fieldset address details summary center hgroup".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "button select option datalist svg canvas object video audio".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe"
_IMPLICIT_CLOSE_RULES = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr"),
    "tr": ("tr",),
}
_IMPLICIT_CLOSE_RULES |= {"th": _IMPLICIT_CLOSE_RULES["td"], "p": _BLOCK_TAGS}

# Keywords in classes, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo
    nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar masthead footer contentinfo
    sidebar aside complementary widget related share sharing social newsletter subscribe signup login search
    cookie cookies consent notice alert popup modal dialog comment comments reply replies""".split()
)

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
            | ({_RAW_TEXT_TAGS})(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_LETTERS_PATTERN = re.compile("[a-z]+")


class Element:
    """A block element. ``node`` is a hash of its DOM path and is stable across the pages of a site."""

    __slots__ = (
        "node",
        "parent",
        "tag",
        "label",
        "is_furniture",
        "in_article",
        "has_title",
        "chars",
        "link_chars",
        "style",
    )

    def __init__(
        self,
        node: int,
        parent: Element | None,
        tag: str,
        label: str,
        is_furniture: bool,
    ) -> None:
        self.node = node
        self.parent = parent
        self.tag = tag
        self.label = label
        self.is_furniture = is_furniture
        self.has_title = tag in ("h1", "main")
        self.in_article = tag == "article" or parent is not None and parent.in_article
        self.chars = self.link_chars = 0
        # Child count per label, in order of first appearance.
        self.style: dict[str, int] = {}


class Page:
    """A parsed page: ``elements`` in document order (root first) and ``blocks`` as ``(element, text)`` pairs."""

    def __init__(self, html: str, root: int) -> None:
        self.elements = [Element(root, None, "body", "body", is_furniture=False)]
        self.blocks: list[tuple[Element, str]] = []
        # Stack of all open tags: (tag, nearest block element, that element's depth, whether text is hidden).
        self._open = [("", self.elements[0], 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0

        parts = _MARKUP_PATTERN.split(html)
        for text, tag, attributes in zip(
            parts[::4], [*parts[2::4], None], [*parts[3::4], ""]
        ):
            if text and not self._open[-1][3]:
                self._add_text(unescape(text))
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()
        self._weigh()

    def _add_text(self, text: str) -> None:
        self._pieces.append(text)
        if self._depths["a"]:
            self._linked += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ([], False)
        )
        has_boilerplate_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICIT_CLOSE_RULES.get(self._open[-1][1].tag, ()):
                self._close_from(self._open[-1][2])
        elif attributes.endswith("/") and tag != "a":
            return

        _, element, depth, is_parent_hidden = self._open[-1]
        if tag in _BLOCK_TAGS:
            flagged_by_tag = tag in _BOILERPLATE_TAGS and not (
                tag == "header" and element.in_article
            )
            flagged_by_keyword = (
                has_boilerplate_keyword
                or "header" in keywords
                and not element.in_article
            )
            element = self._child(
                element, tag, keywords, flagged_by_tag or flagged_by_keyword
            )
            depth = len(self._open)
        else:
            # Within prose, a class such as "comment" or "search" is just inline styling, not boilerplate.
            is_hidden |= (
                tag in _IGNORED_TAGS
                or has_boilerplate_keyword
                and element.tag not in PROSE_TAGS
            )
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, depth, is_parent_hidden or is_hidden))

    def _child(
        self, parent: Element, tag: str, keywords: list[str], is_furniture: bool
    ) -> Element:
        label = " ".join([tag, *keywords])
        parent.style[label] = count = parent.style.get(label, 0) + 1
        # Prose siblings with the same label share a node id; containers are distinguished by sibling index.
        path_segment = label if tag in PROSE_TAGS else f"{label} {count}"
        node = xxh3_64_intdigest(path_segment.encode(), parent.node) >> 1
        self.elements.append(Element(node, parent, tag, label, is_furniture))
        return self.elements[-1]

    def _end(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and tag in _BLOCK_TAGS:
            self._end_block()
            self._close_from(depths[-1])
        elif depths and depths[-1] > self._open[-1][2]:
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._open[-1][1]
                self.blocks.append((element, text))
                element.chars += len(text)
                element.link_chars += self._linked
            self._pieces, self._linked = [], 0

    def _weigh(self) -> None:
        """Sum character counts per subtree, then adjust boilerplate flags by text share and link density."""
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.has_title |= element.has_title
        for element in self.elements[1:]:
            if (
                element.has_title
                and 2 * element.chars > self.elements[0].chars
                and element.tag != "header"
            ):
                element.is_furniture = False
            elif element.tag not in PROSE_TAGS and not element.has_title:
                element.is_furniture |= 3 * element.link_chars > 2 * element.chars


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in a tag's id, class and role, and whether the tag is hidden."""
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    names = " ".join(values[name] for name in ("id", "class", "role") if name in values)
    is_hidden = (
        "hidden" in values
        or "style" in values
        and bool(_HIDDEN_STYLE_PATTERN.search(values["style"]))
    )
    return (
        _LETTERS_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names)) if names else []
    ), is_hidden
