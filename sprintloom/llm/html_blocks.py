"""Parse HTML into visible text blocks, each with its enclosing element and root-to-leaf tag path."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)(?:>.*?(?:</\1\s*>|\Z)|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Void elements, elements that render no body text, and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist label object option select svg template video".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th
    tr ul""".split()
)
# Open elements that each start tag implicitly closes. Every block-level tag also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass(eq=False)
class Element:
    """A block-level element containing the text blocks `first` to `stop - 1`.

    `names` holds the tokens of its class, id and role attributes. `path` identifies the sequence of tags
    and names from the root to this element, and `shape` identifies the sequence of tags alone.
    """

    tag: str
    names: frozenset[str]
    parent: "Element | None"
    path: int
    shape: int
    first: int
    stop: int = 0


class TextBlock(NamedTuple):
    """A block of visible text, with the number of its characters that are inside links."""

    text: str
    link_chars: int
    element: Element


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    is_unseen: bool


class Page:
    """A parsed page, with its text blocks and block-level elements in document order. Tolerates malformed HTML."""

    def __init__(self, markup: str):
        self.blocks: list[TextBlock] = []
        self.elements = [Element("body", frozenset(), None, 0, 0, 0)]
        self._open = [_OpenElement("", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._paths = {}
        self._parts = []
        self._link_chars = 0
        self._after_break = False
        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "html").lower()
            if match["slash"]:
                self._close(tag)
            elif tag not in ("html", "head", "body"):
                self._start(tag, match["attributes"])
        self._add_text(markup[position:])
        self._end_block()
        for unclosed in self._open:
            unclosed.element.stop = len(self.blocks)

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_unseen:
            text = _unescape_html(raw_text)
            self._parts.append(text)
            self._link_chars += len(text.strip()) * self._open[-1].in_link
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(
                    text, min(self._link_chars, len(text)), self._open[-1].element
                )
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        while tag in _BLOCK_TAGS and self._open[-1].element.tag in {
            "p",
            *HEADING_TAGS,
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._close(self._open[-1].element.tag)
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith(("'/", '"/', " /"))
            or raw_attributes == "/"
        ):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        _, element, in_link, is_invisible = self._open[-1]
        if tag in _BLOCK_TAGS:
            raw_names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            names = frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(raw_names)))
            path = self._paths.setdefault(
                (element.path, tag, names), len(self._paths) + 1
            )
            shape = self._paths.setdefault((element.shape, tag), len(self._paths) + 1)
            element = Element(tag, names, element, path, shape, len(self.blocks))
            self.elements.append(element)
        has_hidden_attr = (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
        )
        is_invisible = (
            is_invisible
            or tag in _HIDDEN_TAGS
            or has_hidden_attr
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self._open.append(
            _OpenElement(
                tag,
                element,
                in_link or tag == "a" and "href" in attributes,
                is_invisible,
            )
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. Only link and hidden inline tags can close a block."""
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._may_end_inside(tag)
        ):
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
                self._open[-1].element.stop = len(self.blocks)
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _may_end_inside(self, tag: str) -> bool:
        return (
            self._open[-1].tag not in _BLOCK_TAGS or tag == "a" or tag in _HIDDEN_TAGS
        )


def _unescape_html(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's int parsing limit and the Unicode range.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", raw_text))
