"""Parse HTML into text blocks, each with its root-to-leaf path of block elements.

The parser makes a single linear pass and tolerates malformed HTML as browsers do: missing and unmatched
end tags, unquoted attributes, an unescaped ``<``, and truncated pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements that begin and end a block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Void elements and document-level wrappers, which are not pushed onto the stack.
_UNSTACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements whose content is not part of the readable text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label map object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?:[^<>]*/>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*) (?P<attributes>(?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """A block element. ``path`` is the ID of its tag and class path, and ``names`` holds its class, id and role."""

    tag: str
    names: str
    path: int
    parent: Element | None


@dataclass
class Block:
    """A run of text directly within one element, with whitespace collapsed."""

    element: Element
    text: str
    n_link_chars: int


@dataclass
class Page:
    """A parsed page: block elements (parents before children) and text blocks in document order."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", "", 0, None)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse HTML into blocks of visible text, decoding character references."""
    parser = _Parser()
    position = 0
    for match in _MARKUP.finditer(markup):
        parser.add_text(markup[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(markup[position:])
    parser.end_block()
    return parser.page


@dataclass
class _OpenElement:
    """A parser stack entry: an open tag of any kind, its nearest block element, and whether its text is hidden."""

    tag: str
    element: Element
    is_hidden: bool


class _Parser:
    def __init__(self) -> None:
        self.page = Page()
        self.stack = [_OpenElement("body", self.page.elements[0], False)]
        self.n_open: Counter[str] = Counter()
        self.paths: dict[tuple[int, str, str], int] = {}
        self.parts: list[str] = []
        self.n_link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self.stack[-1].is_hidden:
            self.parts.append(
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.n_link_chars += len(self.parts[-1].strip()) if self.n_open["a"] else 0

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.page.blocks.append(
                Block(self.stack[-1].element, text, min(self.n_link_chars, len(text)))
            )
        self.parts, self.n_link_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in ("br", "hr") and not self.stack[-1].is_hidden:
            self.end_block()
        if tag in _UNSTACKED_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attributes.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag == "a":
            self.close("a")
            if "href" not in attributes:
                return
        element = (
            self._open_block(tag, attributes)
            if tag in _BLOCK_TAGS
            else self.stack[-1].element
        )
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
        self.stack.append(
            _OpenElement(tag, element, is_hidden or self.stack[-1].is_hidden)
        )
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self.n_open[tag] and closed_tag != tag:
            if self.stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self.stack.pop().tag
            self.n_open[closed_tag] -= 1

    def _open_block(self, tag: str, attributes: dict[str, str]) -> Element:
        self.end_block()
        self.close("p")
        while (open_tag := self.stack[-1].element.tag) in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.close(open_tag)
        parent = self.stack[-1].element
        path_id = self.paths.setdefault(
            (parent.path, tag, attributes.get("class", "")), len(self.paths) + 1
        )
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        self.page.elements.append(Element(tag, names, path_id, parent))
        return self.page.elements[-1]
