"""Render HTML pages as plain text, preserving block spacing, lists and table alignment."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pulselake.llm.batches import annotate, sanitise_text
from pulselake.llm.html_styles import Styles
from pulselake.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
    tag_set,
)

# Tags that a browser's default stylesheet hides, separates with a blank line, or renders with whitespace preserved.
_UNRENDERED_TAGS = tag_set(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title video"
)
_PARAGRAPH_BREAK_TAGS = (
    HEADINGS | LISTS | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_LINE_BREAK_TAGS = BLOCKS | CELLS | tag_set("caption optgroup option textarea tr")

# Maps CSS list styles to the equivalent HTML list `type` attribute, with `*` for bullets.
_LIST_STYLES = {
    **{"none": "none", "disc": "*", "circle": "*", "square": "*", "decimal": "1"},
    **{"lower-alpha": "a", "lower-latin": "a", "upper-alpha": "A", "upper-latin": "A"},
    **{"lower-roman": "i", "upper-roman": "I"},
}
_ROMAN_DIGITS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

_BULLET = "* "
_INDENT = "    "
_COLUMN_GAP = 2
# Wider cells overflow without truncation, so one long cell does not widen every other row of the table.
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMN_SPAN = 1000

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_SMALL_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


class _Box:
    """A line buffer for the rendered text of a page, list item or table cell."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._wants_blank = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        line, self._pieces = "".join(self._pieces).replace("\xa0", " ").rstrip(" "), []
        if line:
            self.add_lines([line])
        elif self._lines and not self._wants_blank:
            self._lines.append("")

    def end_block(self, needs_blank_line: bool = False) -> None:
        if self._pieces:
            self.break_line()
        self._wants_blank |= needs_blank_line

    def add_lines(self, lines: list[str], prefix: str = "") -> None:
        """Append completed lines, prepending `prefix` to the first and indenting the rest to match."""
        if lines:
            if self._wants_blank and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines += [
                prefix + lines[0],
                *(" " * len(prefix) + line if line else "" for line in lines[1:]),
            ]
            self._wants_blank = False

    def finish(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    flush_right: bool


@dataclass
class _Grid:
    """A table layout grid. Each cell is placed in the next column not occupied by a rowspan from an earlier row."""

    rows: list[list[_Cell]] = field(default_factory=lambda: [[]])
    _occupied_until: dict[int, int] = field(default_factory=dict)

    def add(self, cell: Element, lines: list[str], flush_right: bool) -> None:
        row = self.rows[-1]
        column = row[-1].column + row[-1].span if row else 0
        while self._occupied_until.get(column, 0) >= len(self.rows):
            column += 1
        colspan = min(max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN)
        rowspan = _get_int_attribute(cell, "rowspan", 1)
        if rowspan > 1:
            self._occupied_until |= dict.fromkeys(
                range(column, column + colspan), len(self.rows) + rowspan - 1
            )
        row.append(_Cell(column, colspan, lines, flush_right))

    def _edges(self) -> list[int]:
        """Return the column offsets. A spanning cell that does not fit its columns widens the last one."""
        cells = sorted(
            (cell for row in self.rows for cell in row if cell.lines),
            key=lambda cell: cell.span,
        )
        widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
        for column, colspan, lines, _ in cells:
            required_width = (
                min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
            )
            widths[column + colspan - 1] += max(
                required_width - sum(widths[column : column + colspan]), 0
            )
        return [0, *accumulate(widths)]

    def lines(self) -> Iterator[str]:
        offsets = self._edges()
        for row in self.rows:
            height = max((len(cell.lines) for cell in row), default=0)
            fragments, line_ends = [[] for _ in range(height)], [0] * height
            for column, colspan, lines, flush_right in row:
                for i, line in enumerate(lines):
                    aligned_start = (
                        offsets[column + colspan] - _COLUMN_GAP - _display_width(line)
                        if flush_right
                        else 0
                    )
                    start = max(
                        offsets[column],
                        aligned_start,
                        line_ends[i] and line_ends[i] + _COLUMN_GAP,
                    )
                    fragments[i] += " " * (start - line_ends[i]), line
                    line_ends[i] = start + _display_width(line)
            yield from ("".join(line).rstrip(" ") for line in fragments)


class _Context(NamedTuple):
    """Inherited rendering state. Lists and tables nested beyond `indents_left` levels are not indented further."""

    box: _Box
    visible: bool = True
    preformatted: bool = False
    indents_left: int = 32
    numbers: "_Numbering | None" = None
    grid: _Grid | None = None


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        )
        for c in line
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _SMALL_INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_numeral(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals according to `list_type`, falling back to decimal digits."""
    numeral = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            numeral = chr(ord("a") + letter_index) + numeral
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN_DIGITS.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    return (numeral.upper() if list_type.isupper() else numeral) or str(number)


class _Numbering:
    """Generates the bullet or number markers for a list's items."""

    def __init__(self, element: Element, style: dict[str, str]) -> None:
        self._kind = element.attributes.get("type", "1") if element.tag == "ol" else "*"
        self._kind = _LIST_STYLES.get(style.get("list-style"), self._kind)
        self._step = -1 if "reversed" in element.attributes else 1
        is_list_item = (
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        self._next = _get_int_attribute(
            element, "start", sum(is_list_item) if self._step < 0 else 1
        )

    def marker(self, item: Element, style: dict[str, str]) -> str:
        number = _get_int_attribute(item, "value", self._next)
        list_type = _LIST_STYLES.get(style.get("list-style"), self._kind)
        self._next = number + self._step
        return (
            ""
            if list_type == "none"
            else (
                _BULLET
                if list_type == "*"
                else f"{_format_numeral(number, list_type)}. "
            )
        )


def _inherit_context(
    element: Element, style: dict[str, str], parent_ctx: _Context
) -> _Context:
    tag, ctx = element.tag, parent_ctx
    if "visibility" in style:
        ctx = ctx._replace(visible=style["visibility"] not in ("collapse", "hidden"))
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        ctx = ctx._replace(
            preformatted=style.get("white-space", "pre").startswith("pre")
        )
    if tag in LISTS:
        ctx = ctx._replace(numbers=_Numbering(element, style))
    if tag == "table":
        ctx = ctx._replace(grid=_Grid() if parent_ctx.indents_left else None)
    if parent_ctx.indents_left and (
        tag in ("blockquote", "dd", "li") or (tag in CELLS and parent_ctx.grid)
    ):
        ctx = ctx._replace(
            box=_Box(), indents_left=parent_ctx.indents_left - 1, grid=None
        )
    return ctx


def _lay_out(
    element: Element, parent_ctx: _Context, style: dict[str, str]
) -> Iterator[tuple[Element, _Context]]:
    """Render an element into its context's box, yielding each child element for the caller to render."""
    tag, children = element.tag, element.children
    display = style.get("display", "block" if tag in _LINE_BREAK_TAGS else "inline")
    if display == "none" or tag in _UNRENDERED_TAGS:
        return
    if tag == "details" and "open" not in element.attributes:
        children = [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    is_block = not display.startswith(("inline", "contents")) and tag not in ROW_GROUPS
    needs_blank_line = tag in _PARAGRAPH_BREAK_TAGS and not (
        tag in LISTS and parent_ctx.numbers is not None
    )
    ctx = _inherit_context(element, style, parent_ctx)
    if is_block or ctx.box is not parent_ctx.box:
        parent_ctx.box.end_block(needs_blank_line)
    if tag == "tr" and parent_ctx.grid:
        parent_ctx.grid.rows.append([])

    for child in children:
        if isinstance(child, Element):
            yield child, ctx
        elif ctx.visible:
            ctx.box.write(child, ctx.preformatted)

    if tag == "br":
        parent_ctx.box.break_line()
    elif tag == "table" and ctx.grid:
        parent_ctx.box.end_block()
        parent_ctx.box.add_lines(list(ctx.grid.lines()))
    elif ctx.box is not parent_ctx.box and tag in CELLS:
        alignment = style.get("text-align", element.attributes.get("align", "").lower())
        parent_ctx.grid.add(element, ctx.box.finish(), alignment == "right")
    elif ctx.box is not parent_ctx.box and tag == "li":
        parent_ctx.box.add_lines(
            ctx.box.finish(),
            (
                parent_ctx.numbers.marker(element, style)
                if parent_ctx.numbers
                else _BULLET
            ),
        )
    elif ctx.box is not parent_ctx.box:
        parent_ctx.box.add_lines(ctx.box.finish(), _INDENT)
    if is_block:
        parent_ctx.box.end_block(needs_blank_line)


def render(html: str) -> tuple[str | None, str]:
    """Return a page's title (None if missing) and its visible text."""
    root, raw_elements = parse(html)
    styles = Styles(element for element in raw_elements if element.tag == "style")
    page_box = _Box()
    # Use an explicit stack of generators so that deeply nested markup cannot hit the recursion limit.
    stack = [(_lay_out(root, _Context(page_box), {}), styles.within_body())]
    while stack:
        children, pending = stack[-1]
        if child := next(children, None):
            style, child_pending = styles.of(child[0], pending)
            stack.append((_lay_out(*child, style), child_pending))
        else:
            stack.pop()
    title = next(
        (
            " ".join(element.children[0].split())
            for element in raw_elements
            if element.tag == "title"
        ),
        None,
    )
    return title, "\n".join(page_box.finish())


def extract_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add each page's `title` and visible `text`, with browser-like layout. Does not shuffle.

    Paragraphs and headings are separated by a blank line, list items get bullets or numbers, and table cells are
    padded into columns. Navigation and footers are kept because they are visible. Scripts, comments and content
    hidden by an attribute, an inline style or the page's embedded stylesheets are dropped.

    Malformed markup never raises an error. A null or empty page gives empty text and a null title. Rows are
    rendered independently, so duplicates and null ids pass through. Existing `title` and `text` columns are
    replaced, and all other columns are preserved.
    """

    def render_batch(html_batch: pa.Array) -> tuple:
        return tuple(zip(*map(render, html_batch.to_pylist()), strict=True))

    return annotate(
        pages, sanitise_text(html), {"title": "string", "text": "string"}, render_batch
    )
