"""Lenient HTML parser that builds a tree of layout elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Layout elements. Each one becomes a tree node.
CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup main menu nav ol section table ul".split()
)
# Elements that hold one text block. They become nodes only if they have a class, id or role.
PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary td th tr".split()
)
# Elements whose content is not markup (raw text) or not prose (ignored).
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
_BLOCK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMBER_PATTERN = re.compile(r"\d+")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*+(\d{0,8})\d*+")


@dataclass(slots=True)
class Element:
    """A tree node. ``names`` holds its class and id with digits removed, as they vary by page."""

    tag: str
    names: str = ""
    role: str = ""
    parent: int = -1
    layout: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False

    @property
    def style(self) -> str:
        """Signature used to match elements under the same parent across a site's pages."""
        return f"{self.tag} {self.names} {self.role}"


class Page:
    """A parsed HTML page.

    ``elements`` lists parents before children; ``blocks`` holds (element index, text) pairs.

    Scripts, styles, controls, hidden elements and comments produce no text. Character references
    are decoded and whitespace is collapsed. Unclosed elements are closed with their parent, and
    unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self.elements = [Element("body")]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : markup.start()])
            (closing, tag, attributes), pos = markup.groups(), markup.end()
            tag = tag and tag.lower()
            if closing:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._start(tag, attributes.lower())
        self._text(html[pos:])
        self._end_block()

    def _text(self, raw: str) -> None:
        _, element_idx, hidden = self._open[-1]
        if raw and not hidden:
            # Truncate long numeric references: Python refuses to parse integers with thousands of
            # digits, and eight digits already exceed the Unicode range.
            text = (
                unescape(_OVERSIZED_CHAR_REF_PATTERN.sub(r"&#0\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if self._open_tags["a"]:
                self.elements[element_idx].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element_idx = self._open[-1][1]
            self.elements[element_idx].texts.append(text)
            self.elements[element_idx].chars += len(text)
            self.blocks.append((element_idx, text))
        self._pieces.clear()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _BLOCK_TAGS and self._open_tags["p"]:
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        is_self_closing = (
            raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        )
        if tag in VOID_TAGS or is_self_closing or tag in ("html", "head", "body"):
            return
        attributes = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        if tag == "a" and "href" not in attributes:
            return
        _, element_idx, hidden = self._open[-1]
        hidden = (
            hidden
            or tag in IGNORED_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        if tag in _BLOCK_TAGS and not hidden:
            element_idx = self._add_element(tag, attributes, element_idx)
        self._open.append((tag, element_idx, hidden))
        self._open_tags[tag] += 1

    def _add_element(
        self, tag: str, attributes: dict[str, str], parent_idx: int
    ) -> int:
        """Add the element to its parent's layout and return the index of the node for its text."""
        names = _NUMBER_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        ).strip()
        element = Element(tag, names, attributes.get("role", ""), parent_idx)
        parent = self.elements[parent_idx]
        parent.layout.append(element.style)
        parent.has_title |= tag == "h1"
        if tag in PARAGRAPH_TAGS and not names and not element.role:
            return parent_idx
        self.elements.append(element)
        return len(self.elements) - 1

    def _end_sibling(self, tags: set[str], scope_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in tags):
            stop_tags = tags | scope_tags
            nearest = next(
                tag for tag, _, _ in reversed(self._open) if tag in stop_tags
            )
            if nearest in tags:
                self._end(nearest)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag not in IGNORED_TAGS and self._open[-1][0] in _BLOCK_TAGS:
            # An inline end tag cannot close an element outside the currently open block.
            return
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
