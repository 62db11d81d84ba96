"""Parse HTML into a tree of the content a browser would render, inserting implied tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import pairwise

from cardvigil.llm.html_markers import LIST_TYPES
from cardvigil.llm.html_styles import HIDDEN_STYLE_VALUES, Cascade, SelectorContext

# Element categories, as defined by the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
BLOCKS = (HEADINGS | LISTS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr li listing main nav p plaintext pre search section summary table xmp""".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_NON_RENDERED_TAGS = frozenset(
    """annotation annotation-xml audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script
    style template title video""".split()
)
_INPUTS_WITH_TEXT = frozenset(
    "button email number reset search submit tel text url".split()
)
_SCOPE_TAGS = CELLS | {"caption", "object", "table", "template"}

# Start tag -> (tags it closes, scope boundaries). The innermost match is closed unless a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), LISTS | _SCOPE_TAGS),
    "dd": (("dd", "dt"), _SCOPE_TAGS | {"dl"}),
    "dt": (("dd", "dt"), _SCOPE_TAGS | {"dl"}),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("optgroup",), ("select",)),
    "rp": (("rp", "rt"), ("ruby",)),
    "rt": (("rp", "rt"), ("ruby",)),
    "button": (("button",), _SCOPE_TAGS),
}

MAX_DEPTH = 128
"""Elements nested deeper than this are flattened into their ancestor, as in browsers. Their text is preserved."""

# Unclosed quotes, comments and tags run to the end of the page, as in browsers, which also keeps matching linear.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL | re.ASCII,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
_RAW_TEXT_END["plaintext"] = re.compile(r"\Z")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")
_SCRIPT_MARK = re.compile(r"<!(?=--)|-->|</?script(?=[\s/>])", re.IGNORECASE | re.ASCII)


class Element:
    """An HTML element with its ``children`` (elements and text nodes) and computed style."""

    __slots__ = (
        "tag",
        "attributes",
        "children",
        "context",
        "is_displayed",
        "is_visible",
        "display",
        "white_space",
        "list_style",
        "alignment",
    )

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.children = []
        self.is_displayed = True
        self.is_visible = True
        self.display = ""
        self.white_space = "normal"
        self.list_style = "disc"
        self.alignment = ""

    @property
    def is_folded(self) -> bool:
        return self.tag == "details" and "open" not in self.attributes


def parse_visible_tree(html: str) -> Element:
    """Parse a page and return its body with hidden content removed. Accepts any string, even malformed HTML."""
    tokens = list(
        _tokenize(
            html.replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
            .removeprefix("\ufeff")
        )
    )
    builder = _TreeBuilder(Cascade(_extract_style_sheets(tokens)))
    for kind, tag, value in tokens:
        if kind == "text":
            builder.text(value)
        elif kind == "start":
            builder.start(tag, value)
        else:
            builder.end(tag)
    return builder.body


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(kind, tag, value)`` tokens for start tags, end tags and text.

    A start tag's value is its unparsed attributes. A text token's tag is its enclosing raw-text element, if any.
    """
    position, in_svg = 0, False
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield "text", "", _decode_entities(html[position : markup.start()])
        slash, name, attributes = markup.groups()
        position = markup.end()
        if name:
            tag = name.lower()
            yield "end" if slash else "start", tag, attributes
            if tag == "svg":
                in_svg = not slash
            # Raw-text tags can only be self-closing inside SVG.
            elif (
                not slash
                and tag in _RAW_TEXT_END
                and not (in_svg and attributes.endswith("/"))
            ):
                raw = html[position : _find_raw_text_end(html, position, tag)]
                position += len(raw)
                yield "text", tag, _decode_entities(raw) if tag == "textarea" else raw
    yield "text", "", _decode_entities(html[position:])


def _find_raw_text_end(html: str, position: int, tag: str) -> int:
    """Return the offset at which a raw-text element's content ends.

    An HTML comment inside a script may contain a nested script, whose end tag does not close the outer one.
    """
    if tag != "script":
        return _RAW_TEXT_END[tag].search(html, position).start()
    in_comment = in_inner_script = False
    for marker in _SCRIPT_MARK.finditer(html, position):
        if marker[0] == "<!":
            in_comment = True
        elif marker[0] == "-->":
            in_comment = in_inner_script = False
        elif not marker[0].startswith("</"):
            in_inner_script = in_comment
        elif in_inner_script:
            in_inner_script = False
        else:
            return marker.start()
    return len(html)


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }


def _get_input_text(attributes: dict[str, str]) -> str:
    """Return the visible text of an input field or button, padded with spaces to separate it from adjacent text."""
    text = attributes.get("value") or attributes.get("placeholder")
    return (
        f" {_decode_entities(text)} "
        if text and (attributes.get("type") or "text").lower() in _INPUTS_WITH_TEXT
        else ""
    )


def _extract_style_sheets(tokens: Iterable[tuple[str, str, str]]) -> Iterator[str]:
    for (_, _, raw_attributes), (kind, tag, sheet) in pairwise(tokens):
        if kind == "text" and tag == "style":
            media = _parse_attributes(raw_attributes).get("media", "").strip().lower()
            yield (
                sheet
                if media in ("", "all", "screen")
                else f"@media {media} {{{sheet}}}"
            )


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid linear scans.

    ``html``, ``head`` and ``body`` are always implied, since head content is never rendered anyway.
    Root attributes are only used to match selectors: a fully hidden page is expected to be revealed by a script.
    """

    def __init__(self, cascade: Cascade):
        self.body = Element("body", {})
        self._cascade, self._stack = cascade, [self.body]
        self._roots: dict[str, dict[str, str]] = {"html": {}, "body": {}}
        self._match_roots()
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.tag in _PREFORMATTED_TAGS and not parent.children:
            text = text.removeprefix("\n")
        if parent.is_displayed and not parent.is_folded:
            parent.children.append(text if parent.is_visible else " ")

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "head", "body"):
            if tag != "head" and not self._roots[tag]:
                self._roots[tag] = _parse_attributes(raw_attributes)
                self._match_roots()
            return
        if tag in _TABLE_PARTS:
            if not self._depths["table"]:
                return
            self._prepare_table(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        elif tag == "a":
            self.end("a")
        if tag in BLOCKS:
            self._close(("p",), _SCOPE_TAGS)
            if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
                self._unwind(len(self._stack) - 1)
        self._open(tag, _parse_attributes(raw_attributes))
        if tag == "input":
            self.text(_get_input_text(self._stack[-1].attributes))
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and self._innermost(("svg", "math"))
        ):
            self._unwind(len(self._stack) - 1)

    def end(self, tag: str) -> None:
        if tag == self._stack[-1].tag != "body":
            self._unwind(len(self._stack) - 1)
        elif tag == "br":
            self.start("br", "")
        elif tag in ("table", "template"):
            self._close((tag,), ())
        elif tag in _TABLE_PARTS:
            self._close((tag,), ("table",))
        elif tag in BLOCKS or tag in _NON_RENDERED_TAGS or tag in ("button", "object"):
            if (
                not self._close(HEADINGS if tag in HEADINGS else (tag,), _SCOPE_TAGS)
                and tag == "p"
            ):
                self._open("p", {})
                self._unwind(len(self._stack) - 1)
        elif (depth := self._innermost((tag,))) > self._block_depths[-1]:
            self._unwind(depth)
        elif depth and not (
            self._stack[depth].is_displayed and self._stack[depth].is_visible
        ):
            # A misnested inline end tag normally leaves blocks open, but here that would hide the rest of the page.
            self._unwind(depth)

    def _match_roots(self) -> None:
        self.body.context = SelectorContext()
        for tag, attributes in self._roots.items():
            _, self.body.context = self._cascade.style(
                tag, attributes, self.body.context
            )

    def _prepare_table(self, tag: str) -> None:
        """Close the open cell, row or row group as required by ``tag``, and open its implied parent elements."""
        parents = ["table"]
        if tag in CELLS or tag == "tr":
            parents += ROW_GROUPS
        if tag in CELLS:
            parents.append("tr")
        self._unwind(self._innermost([*parents, "template"]) + 1)
        if "tbody" in parents and self._stack[-1].tag == "table":
            self._open("tbody", {})
        if tag in CELLS and self._stack[-1].tag != "tr":
            self._open("tr", {})

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if is_in_scope := depth > 0 and depth >= self._innermost(scope_tags):
            self._unwind(depth)
        return is_in_scope

    def _unwind(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            if self._depths[element.tag].pop() == self._block_depths[-1]:
                self._block_depths.pop()
                if len(self._stack) >= MAX_DEPTH and element.is_displayed:
                    element.children.append(Element(element.tag, {}))

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        element = Element(tag, attributes)
        self._apply_style(element, parent)
        if element.is_displayed and len(self._stack) < MAX_DEPTH:
            parent.children.append(element)
        elif element.is_displayed:
            element.children = parent.children
            element.children.append(Element(tag, {}))
        self._depths[tag].append(len(self._stack))
        if tag in BLOCKS or tag in _TABLE_PARTS:
            self._block_depths.append(len(self._stack))
        self._stack.append(element)

    def _apply_style(self, element: Element, parent: Element) -> None:
        """Compute an element's style from browser defaults, the page's CSS and inherited values."""
        tag, attributes = element.tag, element.attributes
        style, element.context = self._cascade.style(tag, attributes, parent.context)
        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        element.display = style.get("display", "none" if is_hidden else "")
        element.is_displayed = (
            parent.is_displayed
            and element.display != "none"
            and tag not in _NON_RENDERED_TAGS
            and style.get("opacity") not in HIDDEN_STYLE_VALUES["opacity"]
            and (tag == "summary" or not parent.is_folded)
        )
        visibility = style.get("visibility", "inherit")
        element.is_visible = (
            parent.is_visible
            if visibility == "inherit"
            else visibility not in HIDDEN_STYLE_VALUES["visibility"]
        )
        white_space = style.get(
            "white-space", "pre" if tag in _PREFORMATTED_TAGS else "inherit"
        )
        element.white_space = (
            parent.white_space if white_space == "inherit" else white_space
        )

        list_style = (
            "decimal" if tag == "ol" else "disc" if tag in LISTS else parent.list_style
        )
        if tag in ("ol", "li"):
            list_style = LIST_TYPES.get(attributes.get("type"), list_style)
        element.list_style = style.get("list-style-type", list_style)
        if tag in _TABLE_PARTS:
            element.alignment = (
                style.get("text-align")
                or attributes.get("align", "").lower()
                or parent.alignment
            )
