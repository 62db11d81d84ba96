"""Resolve the CSS cascade of a page's embedded stylesheets for properties that affect text visibility and layout.

Supports tag, class, ID and attribute selectors with descendant and child combinators. Rules for print,
generated content and interactive states such as hover are ignored. Rules with other conditions that cannot
be evaluated, such as screen width or sibling position, can reveal text but never hide it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from cardvigil.llm.html_markers import LIST_STYLES

HIDDEN_STYLE_VALUES = {
    "display": ("none",),
    "visibility": ("hidden", "collapse"),
    "opacity": ("0", "0.0", ".0", "0%"),
}
_PROPERTIES = {*HIDDEN_STYLE_VALUES, "white-space", "text-align"}

_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_CONDITIONAL_AT_RULE = re.compile(
    r"@(?:media(?!\s*+(?:only\s++)?print\b[^,]*+\Z)|supports|container|layer)\b",
    re.IGNORECASE,
)
_IGNORED_PSEUDO_SELECTOR = re.compile(
    r"::|:(?:hover|focus|active|target|visited|before|after|first-l(?:ine|etter))\b"
)
_CSS_IDENTIFIER = r"(?:[\w-]|\\.)++"
_SELECTOR_PART = re.compile(
    rf"""(?P<name>[.#]?{_CSS_IDENTIFIER}|\*)
    |\[\s*+(?P<attribute>[\w-]++)\s*+(?:=\s*+(?P<value>"[^"]*+"|'[^']*+'|[\w-]++)\s*+)?\]
    |\s*+(?P<combinator>[>+~])\s*+|(?P<space>\s++)
    |:[\w-]++|\[[^\]]*+\]?|.""",
    re.VERBOSE,
)


class SelectorContext(NamedTuple):
    """IDs of the selector steps matched by an element's ``ancestors`` and by its direct ``parent``."""

    ancestors: frozenset[int] = frozenset()
    parent: frozenset[int] = frozenset()


class _SelectorStep(NamedTuple):
    """A compound selector and the ``previous`` step that an ancestor (the parent, if ``is_child``) must match."""

    traits: frozenset[str]
    previous: int | None
    is_child: bool


class _DeclaredValue(NamedTuple):
    """A declared CSS value, ordered by cascade precedence. The highest one for a property applies."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    order: int
    text: str


class Cascade:
    """CSS rules compiled into a top-down tree automaton, so matching never has to traverse an element's ancestors."""

    def __init__(self, stylesheets: Iterable[str]):
        self._numbers: dict[_SelectorStep, int] = {}
        self._by_trait: dict[str, dict[int, _SelectorStep]] = defaultdict(dict)
        self._values: dict[int, dict[str, _DeclaredValue]] = defaultdict(dict)
        for order, (selectors, css, is_unconditional) in enumerate(
            rule for stylesheet in stylesheets for rule in _parse_rules(stylesheet)
        ):
            if declarations := list(_parse_declarations(css)):
                for selector in _strip_selector_arguments(selectors).split(","):
                    self._add(selector.strip(), declarations, order, is_unconditional)

    def style(
        self, tag: str, attributes: Mapping[str, str], context: SelectorContext
    ) -> tuple[dict[str, str], SelectorContext]:
        """Return an element's cascaded values by property and the selector context for its children."""
        if not self._numbers and "style" not in attributes:
            return {}, context
        simple_selectors = {
            "*",
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{class_name}" for class_name in attributes.get("class", "").split()),
        }
        simple_selectors.update(
            selector
            for name, value in attributes.items()
            for selector in (f"[{name}", f"[{name}={value}")
        )
        matched_steps = frozenset(
            step_id
            for selector in simple_selectors & self._by_trait.keys()
            for step_id, (required, previous_id, is_child) in self._by_trait[
                selector
            ].items()
            if required <= simple_selectors
            and (
                previous_id is None
                or previous_id in (context.parent if is_child else context.ancestors)
            )
        )
        values = [
            entry
            for step_id in matched_steps
            for entry in self._values[step_id].items()
        ]
        for order, (name, text, is_important) in enumerate(
            _parse_declarations(attributes.get("style", ""))
        ):
            values.append((name, _DeclaredValue(is_important, True, (), order, text)))
        ancestors = (
            context.ancestors
            if matched_steps <= context.ancestors
            else context.ancestors | matched_steps
        )
        return {
            name: declared.text
            for name, declared in sorted(values, key=lambda entry: entry[1])
        }, SelectorContext(ancestors, matched_steps)

    def _add(
        self,
        selector: str,
        declarations: list[tuple[str, str, bool]],
        order: int,
        is_unconditional: bool,
    ) -> None:
        if not selector or _IGNORED_PSEUDO_SELECTOR.search(selector):
            return
        simple_selectors = set()
        previous_id = None
        is_child = False
        specificity = [0, 0, 0]
        for token in _SELECTOR_PART.finditer(selector):
            if token["space"] or token["combinator"] == ">":
                simple_selectors, previous_id, is_child = (
                    set(),
                    self._number(simple_selectors, previous_id, is_child),
                    not token["space"],
                )
            elif token["combinator"]:
                simple_selectors, is_unconditional = set(), False
            elif token["attribute"]:
                value = (
                    "" if token["value"] is None else "=" + token["value"].strip("\"'")
                )
                simple_selectors.add(f"[{token['attribute'].lower()}{value}")
                specificity[1] += 1
            elif name := token["name"]:
                simple_selectors.add(
                    name.replace("\\", "") if name[0] in "#." else name.lower()
                )
                specificity[{"#": 0, ".": 1}.get(name[0], 2)] += name != "*"
            else:
                is_unconditional = False
                specificity[1] += 1
        values = self._values[self._number(simple_selectors, previous_id, is_child)]
        for name, text, is_important in declarations:
            if (
                is_unconditional
                or name in HIDDEN_STYLE_VALUES
                and text not in HIDDEN_STYLE_VALUES[name]
            ):
                value = _DeclaredValue(
                    is_important, False, tuple(specificity), order, text
                )
                if name not in values or value[:-1] >= values[name][:-1]:
                    values[name] = value

    def _number(
        self, simple_selectors: set[str], previous_id: int | None, is_child: bool
    ) -> int:
        """Register a selector step and return its ID.

        Selectors with a common prefix share steps. Each step is indexed by an ID or class selector if it has one.
        """
        step = _SelectorStep(frozenset(simple_selectors), previous_id, is_child)
        step_id = self._numbers.setdefault(step, len(self._numbers))
        self._by_trait[min(simple_selectors, default="*")][step_id] = step
        return step_id


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, declarations, is_unconditional)`` for each rule that may apply to screen media."""
    tokens = re.split(r"([{}])", _CSS_COMMENT.sub(" ", stylesheet))
    preludes = []
    excluded_depth = 0
    for text, brace in zip(tokens[::2], tokens[1::2], strict=False):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
            excluded_depth += not _CONDITIONAL_AT_RULE.match(preludes[-1])
        elif preludes:
            selectors = preludes.pop()
            excluded_depth -= not _CONDITIONAL_AT_RULE.match(selectors)
            if not excluded_depth and not selectors.startswith("@"):
                yield selectors, text, not preludes


def _parse_declarations(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(property, value, is_important)`` for each declaration that affects text rendering."""
    for name, _, value in (
        declaration.partition(":") for declaration in css.lower().split(";")
    ):
        text, important_flag, _ = value.partition("!")
        name, text = name.strip(), text.strip()
        if text and name in _PROPERTIES:
            yield name, text, bool(important_flag)
        elif name in ("list-style", "list-style-type") and (
            known_styles := LIST_STYLES.intersection(text.split())
        ):
            # If the shorthand also names a style, "none" refers to the marker image.
            yield "list-style-type", min(known_styles - {"none"}, default="none"), bool(
                important_flag
            )


def _strip_selector_arguments(selectors: str) -> str:
    """Remove parenthesized arguments so their commas and spaces are not parsed as separators or combinators."""
    top_level_tokens, depth = [], 0
    for token in re.split("([()])", selectors):
        if token in ("(", ")"):
            depth = depth + 1 if token == "(" else max(depth - 1, 0)
        elif not depth:
            top_level_tokens.append(token)
    return "".join(top_level_tokens)
