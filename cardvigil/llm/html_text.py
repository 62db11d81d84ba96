"""Render HTML pages as plain text, preserving paragraphs, lists and table alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cardvigil.llm.batches import make_row_udf
from cardvigil.llm.columns import quoted_col, sanitized_text_col
from cardvigil.llm.html_charset import decode_page
from cardvigil.llm.html_markers import format_list_marker
from cardvigil.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_visible_tree,
)

COLUMN_GAP = 2
MAX_COLUMN_WIDTH = 120
"""Wider cells overflow their column, so that one long cell doesn't add padding to all other rows."""

MAX_SPANNED_COLUMNS = 100
"""Maximum number of columns that spans can shift a cell by, so staggered spans can't cause unbounded padding."""

# Line breaks around an element: 1 starts a new line, 2 leaves a blank line.
_LINE_BREAKS_BY_TAG = dict.fromkeys(
    BLOCKS | CELLS | {"caption", "legend", "option", "tr"}, 1
) | dict.fromkeys(
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}, 2
)
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")
_PRESERVE_WHITESPACE_MODES = ("pre", "pre-wrap", "break-spaces")
# Fraction of a cell's unused width that becomes left padding, by text alignment.
_LEFT_PADDING_RATIOS = {"center": 0.5, "right": 1.0, "end": 1.0}
_SPACE_RUN = re.compile("  +")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(
    pages_df: DataFrame,
    html: str = "html",
    text_col: str = "text",
    content_type: str | None = None,
) -> DataFrame:
    """Add or replace ``text_col`` with each page's visible text, as formatted by `render`.

    Produces one output row per input row, regardless of other columns, without a shuffle. Null or empty
    pages yield an empty string. Malformed markup is repaired as in browsers, at any length or nesting depth.

    Binary pages are decoded with `decode_page`; ``content_type`` optionally names the HTTP header column.
    """
    if pages_df.select(quoted_col(html)).schema[0].dataType != BinaryType():
        return pages_df.withColumn(
            text_col, make_row_udf(render, "string")(sanitized_text_col(html))
        )
    header_col = sanitized_text_col(content_type) if content_type else F.lit("")
    render_bytes_udf = make_row_udf(
        lambda page, header: render(decode_page(page or b"", header)), "string"
    )
    return pages_df.withColumn(text_col, render_bytes_udf(quoted_col(html), header_col))


def render(html: str) -> str:
    """Return the visible text of an HTML page.

    Whitespace is collapsed unless the page preserves it. Block elements start a new line; paragraphs,
    headings, lists and tables are surrounded by blank lines. List items get a dash or a number in the
    list's style and are indented by depth. Table cells are padded so that columns line up, and are
    left-aligned unless the page specifies otherwise. Form fields and buttons render as their values.
    """
    return "\n".join(_lines(parse_visible_tree(html)))


class _TextFlow:
    """Lines of text being filled. Breaks are owed until text follows, so that neighbouring margins collapse."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._owed_breaks, self._owes_space = 0, False

    def margin(self, line_breaks: int) -> None:
        self._owed_breaks = max(self._owed_breaks, line_breaks)

    def newline(self) -> None:
        self._settle()
        self._end_line()

    def words(self, text: str) -> None:
        text = _SPACE_RUN.sub(
            " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        )
        self._owes_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._owes_space = text.endswith(" ")

    def text(self, text: str, white_space: str) -> None:
        """Append text according to the given CSS ``white-space`` mode."""
        if white_space not in _PRESERVE_WHITESPACE_MODES and white_space != "pre-line":
            self.words(text)
            return
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.newline()
            if white_space == "pre-line":
                self.words(line)
            elif line:
                self._write(line)

    def block(self, lines: list[str], prefix: str = "") -> None:
        """Append rendered lines, adding ``prefix`` to the first and indenting the rest to match."""
        self.margin(1)
        if lines:
            self._settle()
            self._lines += [
                prefix + lines[0],
                *(line and " " * len(prefix) + line for line in lines[1:]),
            ]

    def finish(self) -> list[str]:
        self._end_line()
        non_empty_indices = [
            line_index for line_index, line in enumerate(self._lines) if line
        ]
        return (
            self._lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )

    def _write(self, text: str) -> None:
        self._settle()
        self._parts.append(" " + text if self._owes_space and self._parts else text)
        self._owes_space = False

    def _settle(self) -> None:
        if self._owed_breaks and self._parts:
            self._end_line()
        if self._owed_breaks > 1 and self._lines and self._lines[-1]:
            self._lines.append("")
        self._owed_breaks = 0

    def _end_line(self) -> None:
        self._lines.append("".join(self._parts).rstrip(" "))
        self._parts = []


def _lines(element: Element) -> list[str]:
    """Render an element's children in a new text flow and return the lines."""
    flow = _TextFlow()
    _lay_out_children(element, flow)
    return flow.finish()


def _lay_out_children(parent: Element, flow: _TextFlow) -> None:
    if parent.tag in LISTS:
        _lay_out_list(parent, flow)
    else:
        for child in parent.children:
            _lay_out(child, parent, flow)


def _lay_out(node: Element | str, parent: Element, flow: _TextFlow) -> None:
    if isinstance(node, str):
        flow.text(node, parent.white_space)
        return
    line_breaks = _count_line_breaks(node, parent)
    flow.margin(line_breaks)
    if node.tag == "br":
        flow.newline()
    elif node.tag == "table":
        _lay_out_table(node, flow)
    elif _is_list_item(node):
        flow.block(_lines(node), "" if node.list_style == "none" else "- ")
    elif node.tag in ("blockquote", "dd") or node.tag in LISTS and parent.tag in LISTS:
        flow.block(_lines(node), "  ")
    elif node.display == "table-cell" or parent.display in (
        "inline-flex",
        "inline-grid",
    ):
        flow.words(" ")
        _lay_out_children(node, flow)
        flow.words(" ")
    else:
        _lay_out_children(node, flow)
    flow.margin(line_breaks)


def _count_line_breaks(element: Element, parent: Element) -> int:
    # Children of a flex or grid container are block-level regardless of their own display value.
    if parent.display in ("flex", "grid"):
        return _LINE_BREAKS_BY_TAG.get(element.tag, 1)
    if element.display.startswith("inline") or element.display == "table-cell":
        return 0
    if element.tag in LISTS and (parent.tag == "li" or parent.tag in LISTS):
        return 1
    return _LINE_BREAKS_BY_TAG.get(element.tag, int(element.display in _BLOCK_DISPLAYS))


def _has_tag(node: Element | str, *tags: str) -> bool:
    return not isinstance(node, str) and node.tag in tags


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _is_list_item(node: Element | str) -> bool:
    return _has_tag(node, "li") and node.display in ("", "list-item")


def _lay_out_list(list_element: Element, flow: _TextFlow) -> None:
    step = -1 if "reversed" in list_element.attributes else 1
    number = _get_int_attribute(
        list_element,
        "start",
        1 if step > 0 else sum(map(_is_list_item, list_element.children)),
    )
    for child in list_element.children:
        if _is_list_item(child):
            number = _get_int_attribute(child, "value", number)
            flow.block(_lines(child), format_list_marker(child.list_style, number))
            number += step
        else:
            _lay_out(child, list_element, flow)


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    alignment: str


def _lay_out_table(table: Element, flow: _TextFlow) -> None:
    """Render a table as aligned columns. Captions and content outside cells precede the grid, as in browsers."""

    def iter_table_parts(parent: Element, *tags: str) -> Iterator[Element]:
        for child in parent.children:
            if _has_tag(child, *tags):
                yield child
            else:
                _lay_out(child, parent, flow)

    row_groups = sorted(
        iter_table_parts(table, *ROW_GROUPS),
        key=lambda group: ("thead", "tbody", "tfoot").index(group.tag),
    )
    rows = [
        row
        for group in row_groups
        for row in _assign_cell_columns(
            [
                list(iter_table_parts(row, *CELLS))
                for row in iter_table_parts(group, "tr")
            ]
        )
    ]
    column_offsets = _compute_column_offsets([cell for row in rows for cell in row])
    lines = []
    for row in rows:
        line_fragments = [
            [] for _ in range(max((len(cell.lines) for cell in row), default=0))
        ]
        line_widths = [0] * len(line_fragments)
        for cell in row:
            cell_width = (
                column_offsets[cell.column + cell.span]
                - column_offsets[cell.column]
                - COLUMN_GAP
            )
            for line_index, line in enumerate(cell.lines):
                text_width = _width(line)
                start = column_offsets[cell.column] + int(
                    max(cell_width - text_width, 0)
                    * _LEFT_PADDING_RATIOS.get(cell.alignment, 0)
                )
                padding = max(
                    start - line_widths[line_index],
                    COLUMN_GAP if line_widths[line_index] else 0,
                )
                line_fragments[line_index].append(" " * padding + line)
                line_widths[line_index] += padding + text_width
        lines += ["".join(line).rstrip(" ") for line in line_fragments]
    flow.block(lines)


def _assign_cell_columns(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign a column to each cell in a row group, skipping columns occupied by rowspans from earlier rows."""
    spans_by_column: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        column, positioned_cells = 0, []
        for cell in row:
            while (
                column < MAX_SPANNED_COLUMNS
                and column in spans_by_column
                and spans_by_column[column][0] > row_index
            ):
                column += spans_by_column[column][1]
            span = min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_SPANNED_COLUMNS
            )
            spans_by_column[column] = (
                row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows)),
                span,
            )
            positioned_cells.append(_Cell(column, span, _lines(cell), cell.alignment))
            column += span
        yield positioned_cells


def _compute_column_offsets(cells: list[_Cell]) -> list[int]:
    """Return each column's start offset. A spanning cell that doesn't fit widens the last column it spans."""
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, span, lines, _ in sorted(
        (cell for cell in cells if cell.lines), key=lambda cell: cell.span
    ):
        required_width = min(max(map(_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        widths[column + span - 1] += max(
            required_width - sum(widths[column : column + span]), 0
        )
    return list(accumulate(widths, initial=0))


def _width(line: str) -> int:
    """Return the display width of a line in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        2 if east_asian_width(char) in ("W", "F") else 1
        for char in line
        if not combining(char)
    )
