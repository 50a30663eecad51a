"""Text of web pages as a reader sees it.

A small tree builder reads the tags, supplies end tags that pages leave out, and drops what is not
shown: heads, scripts, styles, hidden elements. The renderer walks the tree and keeps the layout:
blocks start on new lines, paragraphs are set apart, list items carry a bullet or number, table
cells are aligned in columns, and preformatted text keeps its spaces. A table that holds other tables
arranges a page rather than data, so its cells follow one another as blocks.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("""
audio canvas datalist head iframe math noscript object script style svg template title video
""".split())
SPACED = frozenset("""
blockquote dl fieldset figure form h1 h2 h3 h4 h5 h6 hr ol p pre table ul
""".split())
BLOCKS = SPACED | frozenset("""
address article aside body caption center dd details dialog div dt figcaption footer header html
legend li main menu nav option section summary tbody tfoot thead tr
""".split())
# An opening tag ends the open elements named here, up to the nearest of the second set.
ENDS = {
    "li": ({"li"}, {"ol", "ul", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th", "caption"}, {"tr", "table"}),
    "th": ({"td", "th", "caption"}, {"tr", "table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (
        {"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
}
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
ROW_HOLDERS = frozenset("table tbody thead tfoot tr".split())
CELLS = frozenset("td th caption".split())
EXACT = frozenset("pre textarea".split())
IN_TABLE = ROW_HOLDERS - {"table"} | CELLS | {"colgroup", "col"}
HIDING = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
NUMBER = re.compile(r"\s*([+-]?\d{1,9})")
GAP = re.compile(r"[ \t\n\r\f]+")
WIDEST_CELL = 40
MOST_COLUMNS, MOST_ROWS = 1000, 65534  # that browsers let a cell span
DEEPEST_INDENT = 10


class Element:
    """A tag with its attributes and its children, which are elements or strings."""

    __slots__ = ("tag", "attributes", "children", "holds_table")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children, self.holds_table = tag, attributes, [], False

    def shown(self) -> bool:
        a = self.attributes
        return not (self.tag in UNSEEN or "hidden" in a or HIDING.search(a.get("style") or "")
                    or (self.tag == "input" and a.get("type") == "hidden")
                    or (self.tag == "dialog" and "open" not in a))

    def veiled(self, around: bool) -> bool:
        """Whether its own text is invisible, which elements inside it can undo."""
        found = VISIBILITY.search(self.attributes.get("style") or "")
        return found[1].lower() != "visible" if found else around

    def number(self, name: str, default: int) -> int:
        found = NUMBER.match(self.attributes.get(name) or "")
        return int(found[1]) if found else default


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, however incomplete its tags are.

    ``depths`` holds where each tag is open, so that deep pages need no search through all open elements.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers take ``<![...>`` for a comment, whatever it holds."""
        return self.parse_bogus_comment(i, report)

    def _enter(self, element: Element) -> None:
        self.depths[element.tag].append(len(self.open))
        self.open.append(element)

    def _leave(self, depth: int) -> None:
        """Ends all open elements from this depth on."""
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()

    def _nearest(self, names: Collection[str]) -> int:
        """The depth of the innermost open element of these names; 0 if there is none."""
        return max((self.depths[name][-1] for name in names if self.depths.get(name)), default=0)

    def _close(self, names: Collection[str], until: Collection[str]) -> None:
        """Ends the outermost open element of ``names`` that lies inside the nearest of ``until``."""
        border = self._nearest(until)
        inside = [held[at] for name in names if (held := self.depths.get(name))
                  and (at := bisect_right(held, border)) < len(held)]
        if inside:
            self._leave(min(inside))

    def _end_head(self) -> None:
        """Ends a head at the first thing that cannot stand in it."""
        if self.open[-1].tag == "head":
            self._leave(len(self.open) - 1)

    def _open_row(self, tag: str) -> None:
        """Returns from other elements to the table that a part of it belongs to; a cell gets a row."""
        depth = self._nearest({"table"} if tag == "caption" else ROW_HOLDERS)
        if depth > self._nearest(CELLS):
            self._leave(depth + 1)
            if tag in ("td", "th") and self.open[-1].tag != "tr":
                row = Element("tr", {})
                self.open[-1].children.append(row)
                self._enter(row)

    def _place(self, child: Element | str) -> None:
        """Adds a child; what lies in a table but in none of its cells comes before the table."""
        if self.open[-1].tag in ROW_HOLDERS or self.open[-1].tag == "colgroup":
            table = self._nearest({"table"})
            if table:  # an open table is its parent's last child
                self.open[table - 1].children.insert(-1, child)
                return
        self.open[-1].children.append(child)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ENDS:
            self._close(*ENDS[tag])
        elif tag in BLOCKS:
            self._close({"p"}, {"td", "th", "li", "table", "button", "object"})
        if tag in IN_TABLE and tag not in ("colgroup", "col"):
            self._open_row(tag)
        elif tag == "table" and self.open[-1].tag in ROW_HOLDERS:
            self._close({"table"}, CELLS)
        elif tag == "form" and self.open[-1].tag in ROW_HOLDERS:
            return  # the rows that follow belong to the table
        if tag == "table":
            self.open[self._nearest({"table"})].holds_table = True
        element = Element(tag, dict(attrs))
        if tag in IN_TABLE or tag in IN_HEAD:
            self.open[-1].children.append(element)
        else:
            self._place(element)
        if tag not in VOID:
            self._enter(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        depth = self._nearest({tag})
        if depth and (tag in ("table", "body", "html") or depth > self._nearest({"table"})):
            self._leave(depth)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag in EXACT and not self.open[-1].children:
            data = data.removeprefix("\n")
        if data.strip():
            self._end_head()
            self._place(data)
        else:
            self.open[-1].children.append(data)


class Renderer:
    """Collects lines; ``want`` is the number of line breaks due before the next text."""

    def __init__(self):
        self.parts: list[str] = []
        self.want, self.space, self.indent = 0, False, ""

    def write(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.want if self.want else " " * (self.space and not self.indent))
        self.parts.append(self.indent + text)
        self.want, self.space, self.indent = 0, False, ""

    def flow(self, text: str) -> None:
        words = GAP.sub(" ", text)
        bare = words.strip(" ")
        self.space |= words[:1] == " "
        if bare:
            self.write(bare)
            self.space = words[-1] == " "

    def exact(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.want, self.indent = self.want + 1, ""
            if line.strip():
                self.write(line)
            else:
                self.indent += line

    def break_line(self, lines: int) -> None:
        self.want, self.indent = max(self.want, lines), self.indent * (not lines)

    def text(self) -> str:
        return "".join(self.parts)


def _rows(table: Element, veiled: bool) -> Iterator[list[tuple[Element, bool]]]:
    """The cells of each shown row of a table, and whether their text is invisible."""
    waiting = [(table, veiled)]
    while waiting:
        element, veiled = waiting.pop()
        below = [(c, c.veiled(veiled)) for c in element.children if isinstance(c, Element) and c.shown()]
        if element.tag == "tr":
            yield [(c, hidden) for c, hidden in below if c.tag in ("td", "th")]
        elif element is table or element.tag in ("tbody", "thead", "tfoot"):
            waiting += reversed(below)


def _placed_cells(table: Element, veiled: bool) -> Iterator[list[tuple[int, int, str]]]:
    """The first column, the column after the last, and the text of each row's cells."""
    taken: dict[int, int] = {}  # rows that a cell from above still covers, by column
    for row in _rows(table, veiled):
        column, cells = 0, []
        below = {c: rows - 1 for c, rows in taken.items() if rows > 1}
        for cell, hidden in row:
            while column in taken:
                column += 1
            end = column + min(max(cell.number("colspan", 1), 1), MOST_COLUMNS)
            rows = min(cell.number("rowspan", 1), MOST_ROWS) or MOST_ROWS  # 0 reaches to the end
            if rows > 1:
                below |= dict.fromkeys(range(column, end), rows - 1)
            cells.append((column, end, render(cell.children, hidden)))
            column = end
        taken = below
        yield cells


def _table(table: Element, veiled: bool) -> str:
    """Rows with their cells in columns; a cell over several lines or very wide moves the next ones."""
    rows = list(_placed_cells(table, veiled))
    columns = sorted({column for row in rows for column, _, _ in row})
    after = dict(zip(columns, [*columns[1:], MOST_COLUMNS + columns[-1]] if columns else []))
    widths = dict.fromkeys(columns, 0)
    for column, end, cell in (cell for row in rows for cell in row):
        if end <= after[column] and len(cell) <= WIDEST_CELL and "\n" not in cell:
            widths[column] = max(widths[column], len(cell))
    starts, at = {}, 0
    for column in columns:
        starts[column] = at
        at += widths[column] + 2
    lines = []
    for row in rows:
        line = ""
        for column, _, cell in row:
            if cell:
                line += " " * max(starts[column] - len(line), 2 * bool(line)) + cell
        if line:
            lines.append(line)
    return "\n".join(lines)


def render(children: list[Element | str], veiled: bool = False) -> str:
    """The visible text of elements. Calls itself for the cells of a table that holds no other one."""
    out = Renderer()
    steps: list = [("in", child, 0, False, veiled) for child in reversed(children)]
    while steps:
        kind, item, depth, exact, veiled = steps.pop()
        if kind == "break":
            out.break_line(item)
        elif kind == "mark":
            out.write(item)
            out.space = True
        elif not isinstance(item, str):
            if item.shown():
                _enter(item, depth, exact, item.veiled(veiled), out, steps)
        elif not veiled:
            (out.exact if exact else out.flow)(item)
    return out.text()


def _enter(element: Element, depth: int, exact: bool, veiled: bool, out: Renderer, steps: list) -> None:
    """Schedules what an element shows: its breaks, its mark and its children."""
    tag = element.tag
    if tag == "br":
        out.want += 1
        return
    if tag == "img":
        out.flow(element.attributes.get("alt") or "" if not veiled else "")
        return
    lines = 0 if tag not in BLOCKS | CELLS else 2 if tag in SPACED and not depth else 1
    out.break_line(lines)
    steps.append(("break", lines, depth, exact, veiled))
    if tag == "table" and not element.holds_table:
        shown = _table(element, veiled)
        captions = [c for c in element.children if isinstance(c, Element) and c.tag == "caption"]
        if shown:
            steps.append(("mark", shown, depth, exact, veiled))
        steps += [("in", caption, depth, exact, veiled) for caption in captions]
        return
    inner = depth + (tag in ("ol", "ul", "menu"))
    indent = "  " * min(max(inner - 1, 0), DEEPEST_INDENT)
    number = element.number("start", 1)
    below = []
    for child in element.children:
        if isinstance(child, Element) and child.tag == "li" and child.shown():
            number = child.number("value", number)
            hidden = child.veiled(veiled)
            below.append(("break", 1, inner, exact, hidden))
            if not hidden:
                below.append(("mark", indent + (f"{number}." if tag == "ol" else "-"), inner, exact, hidden))
            below += [("in", part, inner, exact, hidden) for part in child.children]
            below.append(("break", 1, inner, exact, hidden))
            number += 1
        else:
            below.append(("in", child, inner, exact or tag in EXACT, veiled))
    steps += reversed(below)


def visible_text(html: str | None) -> str:
    """The text of one page; null gives an empty one."""
    builder = TreeBuilder()
    builder.feed((html or "").replace("\r\n", "\n").replace("\r", "\n"))
    builder.close()
    return render(builder.root.children)


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of every page: page_id, url, text.

    A page that is null, empty or shows nothing has an empty text. Repeated rows are rendered alike,
    an empty table gives an empty result, and other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(page.as_py()) for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")
