"""Render the visible text of web pages, laid out as a reader sees it.

Tags become a tree of open elements, with the start and end tags that HTML lets authors
leave out. Visibility rules drop what a browser never shows. The rest is written as it
is met: inline text flows together, blocks start on new lines, paragraphs and headings stand
apart, list items get markers and indentation, and table cells line up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"ul", "ol", "menu", "dir"}
#: Blocks with a blank line around them, and blocks that only start on a new line.
SPACED = HEADINGS | LISTS | {"p", "blockquote", "pre", "table", "dl", "figure", "hr"}
BLOCKS = SPACED | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
    "figcaption", "footer", "form", "header", "hgroup", "legend", "li", "main", "nav", "option", "search", "section",
    "summary", "tr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEAD = {"base", "head", "link", "meta", "noscript", "script", "style", "template", "title"}
UNSEEN = {
    "audio", "canvas", "datalist", "head", "iframe", "noembed", "noframes", "noscript", "object", "rp", "script",
    "style", "svg", "template", "title", "video",
}
ENDS_PARAGRAPH = (BLOCKS - {"body", "caption", "legend", "option", "tr", "dialog"}) | {"td", "th"}
CELLS, SECTIONS = {"td", "th"}, {"thead", "tbody", "tfoot"}
#: Open elements that a start tag ends, and the elements within which it does.
ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": (CELLS, {"table", "tr"}),
    "th": (CELLS, {"table", "tr"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(SECTIONS, (SECTIONS | {"caption"}, {"table"})),
}
#: Elements that end tags of others do not reach beyond.
FENCES = CELLS | {"table", "caption", "button"}
NO_BOX = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.I)
#: Elements of other languages, which a slash at the end of their start tag closes at once.
FOREIGN = {"svg", "math"}
#: Columns are no wider than this; the lines of longer cells are wrapped at spaces.
MAX_WIDTH = 60
#: Columns that one cell may span, and rows, as in browsers.
MAX_SPAN = 1000
#: Elements that may be open at once. As in browsers, further ones lie beside the innermost
#: instead of within, so that unclosed tags neither slow a page down nor indent without end.
MAX_OPEN = 512
_SPACES = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Cell:
    """Text of a table cell and the columns and rows it takes."""

    text: str
    columns: int
    rows: int


class _Flow:
    """Text written so far in the page or in one table cell."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.marker = 0, False, ""
        self.indents: list[str] = []

    def apart(self, breaks: int) -> None:
        """Ask for line breaks before whatever comes next."""
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks)
        if self.marker:
            self.parts += ["".join(self.indents[:-1]), self.marker]
        elif self.breaks or not self.parts:
            self.parts.append("".join(self.indents))
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space, self.marker = 0, False, ""

    def flow(self, text: str) -> None:
        """Inline text: white space collapses, also across elements."""
        words = _SPACES.sub(" ", text)
        body = words.strip(" ")
        self.space |= words.startswith(" ")
        if body:
            self.write(body)
            self.space = words.endswith(" ")

    def exact(self, text: str) -> None:
        """Text whose lines and spaces stay as they are."""
        for number, line in enumerate(text.expandtabs().split("\n")):
            self.breaks += number > 0
            if line.strip():
                self.write(line.rstrip("\r"))

    def text(self) -> str:
        return "".join(self.parts)


def _wrapped(cell: str) -> list[str]:
    """A cell's lines, those beyond a column's width wrapped at spaces; longer words stay whole."""
    lines = []
    for line in cell.split("\n"):
        indent = line[: len(line) - len(line.lstrip(" "))][: MAX_WIDTH // 2]
        while len(line) > MAX_WIDTH:
            cut = line.rfind(" ", len(indent) + 1, MAX_WIDTH + 1)
            if cut < 0:
                cut = line.find(" ", MAX_WIDTH)
            if cut < 0:
                break
            lines.append(line[:cut].rstrip())
            line = indent + line[cut:].lstrip(" ")
        lines.append(line)
    return lines


def _placed(rows: list[list[Cell]]) -> list[dict[int, Cell]]:
    """Each row's cells by column. A cell that spans rows keeps its columns in those below."""
    taken: dict[int, int] = {}
    placed = []
    for row in rows:
        column, found = 0, {}
        for cell in row:
            while taken.get(column, 0) > 0:
                column += 1
            found[column] = cell
            for spanned in range(column, column + cell.columns) if cell.rows > 1 else ():
                taken[spanned] = max(taken.get(spanned, 0), cell.rows)
            column += cell.columns
        taken = {column: left - 1 for column, left in taken.items() if left > 1}
        placed.append(found)
    return placed


def _aligned(rows: list[list[Cell]]) -> str:
    """Rows of cells as lines, each column as wide as its longest line."""
    placed = [{column: (cell, _wrapped(cell.text)) for column, cell in row.items()} for row in _placed(rows)]
    used = sorted({column for row in placed for column in row})
    widths = dict.fromkeys(used, 0)
    for row in placed:
        last = max(row, default=0)
        for column, (cell, lines) in row.items():
            if cell.columns == 1 and column != last:
                widths[column] = max(widths[column], *map(len, lines))
    for row in placed:
        for column, (cell, lines) in row.items():
            if cell.columns > 1 and column != max(row):
                over = used[bisect_left(used, column) : bisect_left(used, column + cell.columns)]
                room = sum(widths[c] + 2 for c in over) - 2
                widths[over[-1]] += max(0, max(map(len, lines)) - room)
    starts, at = {}, 0
    for column in used:
        starts[column] = at
        at += widths[column] + 2
    out = []
    for row in placed:
        for n in range(max((len(lines) for _, lines in row.values()), default=0)):
            line = ""
            for column in sorted(row):
                lines = row[column][1]
                if n < len(lines) and lines[n]:
                    # Two spaces at least, where a spanning cell reaches beyond its columns.
                    line = (line + "  " * bool(line)).ljust(starts[column]) + lines[n]
            out.append(line.rstrip())
    return "\n".join(line for line in out if line)


def _span(text: str | None, none: int = 1) -> int:
    """Columns or rows of a cell; 0 stands for ``none``, and anything else but a number for 1."""
    number = int(text) if text and text.isascii() and text.isdecimal() and len(text) < 10 else 1
    return min(number or none, MAX_SPAN)


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        #: For each open element, whether its own text is invisible, and whether it is a closed
        #: ``details``, of which only the first summary shows.
        self.states: list[list[bool]] = []
        #: Number of open elements up to the one that hides all within it; 0 if none does.
        self.hidden = 0
        #: Elements within a hidden one beyond the limit of open elements.
        self.beyond: Counter[str] = Counter()
        self.flows = [_Flow()]
        self.tables: list[list[list[Cell]]] = []
        self.spans: list[tuple[int, int]] = []
        self.lists: list[int | None] = []
        #: For each shown ``details``, whether its summary has come.
        self.summarised: list[bool] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and len(self.open) >= MAX_OPEN:
            self.beyond[tag] += tag not in VOID
            return
        while len(self.open) >= MAX_OPEN:
            self._pop()
        if "head" in self.open[:2] and tag not in HEAD:
            self._close("head", set())
        if tag in ENDS:
            inner, fences = ENDS[tag]
            for other in inner:
                self._close(other, fences)
        if tag in ENDS_PARAGRAPH:
            self._close("p", FENCES)
        if tag in CELLS | {"tr"} and "table" not in self.open:
            return
        if tag in CELLS and "tr" not in self.open[len(self.open) - self.open[::-1].index("table") :]:
            self.handle_starttag("tr", [])
        if tag in VOID:
            if not self.hidden:
                self._void(tag)
            return
        given = dict(attrs)
        above = self.states[-1] if self.states else [False, False]
        unseen = tag in UNSEEN or "hidden" in given or (tag == "dialog" and "open" not in given)
        if above[1]:
            unseen |= tag != "summary" or self.summarised[-1]
            self.summarised[-1] |= tag == "summary"
        style = given.get("style") or ""
        visibility = VISIBILITY.search(style)
        self.open.append(tag)
        self.states.append([visibility[1].lower() != "visible" if visibility else above[0], tag == "details" and "open" not in given])
        if not self.hidden:
            if unseen or NO_BOX.search(style):
                self.hidden = len(self.open)
            else:
                self._enter(tag, given)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """A slash at the end of a start tag means something in foreign elements only."""
        if tag not in FOREIGN and not any(x in FOREIGN for x in self.open):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden and self.beyond[tag]:
            self.beyond[tag] -= 1
        elif tag == "br" or (tag == "p" and "p" not in self.open):
            if not self.hidden:
                self._void("br") if tag == "br" else self.flows[-1].apart(2)
        elif tag in HEADINGS:
            found = next((x for x in reversed(self.open) if x in HEADINGS), None)
            self._close(found, FENCES)
        elif tag not in ("html", "body"):
            self._close(tag, FENCES - {tag} if tag not in SECTIONS | {"table", "tr"} else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden and not (self.states and any(self.states[-1])):
            exact = "pre" in self.open or "textarea" in self.open
            self.flows[-1].exact(data) if exact else self.flows[-1].flow(data)

    def _close(self, tag: str | None, fences: set[str]) -> None:
        """End the innermost open ``tag`` and all within, unless a fence stands between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] == tag:
                while len(self.open) > at:
                    self._pop()
                return
            if self.open[at] in fences:
                return

    def _pop(self) -> None:
        depth, tag = len(self.open), self.open.pop()
        self.states.pop()
        if self.hidden == depth:
            self.hidden = 0
            self.beyond.clear()
        elif not self.hidden:
            self._leave(tag)

    def _void(self, tag: str) -> None:
        flow = self.flows[-1]
        if tag == "br":
            flow.breaks, flow.space = min(flow.breaks + 1, 2), False
        elif tag == "hr":
            flow.apart(2)

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        flow = self.flows[-1]
        if tag in BLOCKS:
            flow.apart(2 if tag in SPACED and not (tag in LISTS and self.lists) else 1)
        if tag in LISTS:
            start = attrs.get("start") or "1"
            self.lists.append(int(start) if tag == "ol" and start.isdecimal() else 1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                self.lists[-1] = number + 1
            marker = "- " if number is None else f"{number}. "
            flow.marker = "" if self.states[-1][0] else marker
            flow.indents.append(" " * len(marker))
        elif tag == "dd" or tag == "blockquote":
            flow.indents.append("  ")
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in CELLS:
            self.flows.append(_Flow())
            self.spans.append((_span(attrs.get("colspan")), _span(attrs.get("rowspan"), MAX_SPAN)))
        elif tag == "details":
            self.summarised.append(False)

    def _leave(self, tag: str) -> None:
        if tag in CELLS:
            self.tables[-1][-1].append(Cell(self.flows.pop().text(), *self.spans.pop()))
            return
        flow = self.flows[-1]
        if tag == "table":
            rows = self.tables.pop()
            if any(cell.text for row in rows for cell in row):
                flow.exact(_aligned(rows))
        elif tag == "details":
            self.summarised.pop()
        elif tag in LISTS:
            self.lists.pop()
        elif tag in ("li", "dd", "blockquote"):
            flow.indents.pop()
            flow.marker = ""
        if tag in BLOCKS:
            flow.apart(2 if tag in SPACED and not (tag in LISTS and self.lists) else 1)

    def close(self) -> None:
        super().close()
        while self.open:
            self._pop()


def visible_text(html: str | None) -> str | None:
    """All visible text of a page; null for null, empty for a page that shows none."""
    if html is None:
        return None
    page = _Page()
    page.feed(html)
    page.close()
    return page.flows[0].text()


def rendered(html: Column) -> Column:
    """Visible text of a column of whole pages."""

    def render(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page.as_py()) for page in pages], pa.string())

    render.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(render, "string")(html)


def render_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id`` and its visible ``text``."""
    return pages.select("page_id", rendered(F.col("html")).alias("text"))
