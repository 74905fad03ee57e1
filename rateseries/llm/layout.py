"""The visible text of web pages, laid out in lines as a reader sees it.

A tree builder supplies the tags that HTML lets authors leave out and knows which elements
are hidden. As it enters and leaves elements, it fills lines: blocks start new ones, lists get
markers and indents, and the cells of a table are lined up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from html import unescape
from itertools import accumulate, zip_longest
from textwrap import wrap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that browsers do not show.
HIDDEN = set("head title script style template noscript datalist iframe object audio video canvas".split())
#: Elements that start on a new line, and those that also keep a blank line around them.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol menu dl blockquote pre table figure hr".split())
BLOCKS = SPACED | set(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header"
    " html legend li main nav option section summary tbody td tfoot th thead tr".split()
)
LISTS = {"ul", "ol", "menu"}
CELLS, ROW_GROUPS = {"td", "th"}, {"thead", "tbody", "tfoot"}
TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption"}
#: Elements that may stand in the head, and those whose content holds no tags.
OF_HEAD = set("html head title meta link base style script noscript template".split())
TAGLESS = set("title script style textarea iframe noframes xmp".split())
#: Types of input elements whose value can be read on the page.
SHOWN_INPUTS = {"", "text", "search", "email", "url", "tel", "number", "date", "time", "submit", "button", "reset"}

#: For a start tag: the open elements that it ends, unless one of the others lies between.
ENDS = {
    "li": ({"li"}, LISTS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    "option": ({"option"}, {"select"}),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, {"table"})),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (ROW_GROUPS | {"tr", "caption"}, {"table"})),
}

#: Prose in a column wraps at this width, unless it is the last column.
COLUMN_WIDTH = 100
#: How deep browsers nest elements. Tables beyond it are shown as plain blocks, and lists indented no
#: further.
MOST_NESTED = 512
#: The most columns and rows that a cell may span in HTML.
MOST_COLUMNS, MOST_ROWS = 1_000, 65_534

_SPACE = re.compile(r"[ \t\n\r\f]+")

#: A comment or declaration, or a tag: its slash, name and attributes. What has no end runs to
#: the end of the page, so that no text is looked at twice.
_MARKUP = re.compile(
    r"""<(?: !--(?: -?> | .*?--!?> | .* )
           | [!?][^>]*>? | /[^a-zA-Z][^>]*>?
           | (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=] | =\s*(?:"[^"]*"|'[^']*')? )*+) (?:>|\Z) )""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")


def attributes(text: str) -> dict[str, str]:
    """Attributes by lower-case name; of repeated ones the first counts."""
    found = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


class Lines:
    """Text flowing into lines."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent = self.marker = ""
        self.gap = False

    def write(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1][-1] == " ":
            text = text.removeprefix(" ")
        if text:
            self.line.append(text)

    def write_as_is(self, text: str) -> None:
        first, *rest = text.replace("\r\n", "\n").split("\n")
        self.line += [first] if first else []
        for line in rest:
            self.end(keep_empty=True)
            self.line += [line] if line else []

    def end(self, keep_empty: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text or keep_empty:
            self.add(text)

    def add(self, text: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.lines.append(((self.marker or self.indent) + text).rstrip(" "))
        self.marker, self.gap = "", False

    def space(self) -> None:
        self.end()
        self.gap = True


class Cell(NamedTuple):
    lines: list[str]
    columns: int  # that it spans
    rows: int


class Table:
    def __init__(self) -> None:
        self.rows: list[list[Cell]] = []

    def _placed(self) -> list[list[tuple[int, Cell]]]:
        """The cells of each row with the columns that they start in: the next ones that no cell from
        above reaches down into."""
        placed, taken = [], {}
        for row in self.rows:
            at, here = 0, []
            for cell in row:
                while at in taken:
                    at += 1
                here.append((at, cell))
                if cell.rows > 1:
                    taken |= dict.fromkeys(range(at, at + cell.columns), cell.rows)
                at += cell.columns
            taken = {column: rows - 1 for column, rows in taken.items() if rows > 1}
            placed.append(here)
        return placed

    def lines(self) -> list[str]:
        """Rows with the text of each cell starting where its column does."""
        placed = self._placed()
        columns = sorted({at for row in placed for at, _ in row})
        rows = [[(bisect_left(columns, at), bisect_left(columns, at + cell.columns), cell.lines) for at, cell in row] for row in placed]
        last = len(columns)
        rows = [[(i, j, lines if j == last else _wrapped(lines)) for i, j, lines in row] for row in rows]
        widths = [0] * last
        for span, i, j, width in sorted((j - i, i, j, max(map(len, lines), default=0)) for row in rows for i, j, lines in row):
            if j < last:  # what is missing goes to the last column spanned
                widths[j - 1] += max(0, min(width, 2 * COLUMN_WIDTH) - sum(widths[i:j]) - 2 * (span - 1))
        starts = [0, *accumulate(width + 2 for width in widths)]
        out = []
        for row in rows:
            for texts in zip_longest(*(lines for *_, lines in row), fillvalue=""):
                line = ""
                for (i, *_), text in zip(row, texts):
                    if text:
                        line = (line + "  " if len(line) > starts[i] - 2 and line else line.ljust(starts[i])) + text
                out.append(line.rstrip(" "))
        return out


def _wrapped(lines: list[str]) -> list[str]:
    """``lines`` with long ones broken between words, but for those that are laid out by spaces."""
    return [
        part
        for line in lines
        for part in (wrap(line, COLUMN_WIDTH, break_long_words=False, break_on_hyphens=False) if len(line) > COLUMN_WIDTH and "  " not in line else [line])
    ]


def _span(value: str | None, most: int) -> int:
    digits = re.match(r"\s*(\d{1,9})", value or "")
    return min(most, int(digits[1]) or (most if most == MOST_ROWS else 1)) if digits else 1


class Element(NamedTuple):
    tag: str
    gone: bool  # nothing in it is shown
    visible: bool  # its own text is shown
    as_is: bool  # white space counts
    leave: Callable[[], None] | None


class Page:
    """Builds the tree of one page; only the branch of open elements is held."""

    def __init__(self) -> None:
        self.open = [Element("", False, True, False, None)]
        self.count: Counter[str] = Counter()
        self.flows, self.tables, self.numbers = [Lines()], [], []

    def text(self, html: str) -> str:
        at = 0
        while markup := _MARKUP.search(html, at):
            self._write(html[at : markup.start()])
            at, (slash, tag, rest) = markup.end(), markup.groups()
            if tag:
                tag = tag.lower()
                self._end_tag(tag) if slash else self._start_tag(tag, rest)
                if tag in TAGLESS and not slash:
                    end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                    end = end.start() if end else len(html)
                    self._write(html[at:end])
                    at = end
        self._write(html[at:])
        self._leave_to(1)
        self.flows[0].end()
        return "\n".join(self.flows[0].lines)

    def _write(self, text: str) -> None:
        now = self.open[-1]
        if text and now.visible and not now.gone:
            text = unescape(text)
            self.flows[-1].write_as_is(text) if now.as_is else self.flows[-1].write(text)

    def _start_tag(self, tag: str, rest: str = "") -> None:
        if tag in TABLE_PARTS and not self.count["table"]:
            return
        if tag not in OF_HEAD:
            self._end({"head"}, set())
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in BLOCKS and tag not in TABLE_PARTS:
            self._end({"p"}, CELLS | {"table", "button"})
        if tag in CELLS and not self._inside("tr", "table"):
            self._start_tag("tr")
        named = attributes(rest) if rest.strip(" /") else {}
        up, style = self.open[-1], named.get("style", "").replace(" ", "").lower()
        gone = up.gone or tag in HIDDEN or "hidden" in named or "display:none" in style
        visible = "visibility:visible" in style or (up.visible and not re.search("visibility:(hidden|collapse)", style))
        if tag in VOID:
            if not gone:
                self._void(tag, named if visible else {})
            return
        leave = None if gone else self._enter(tag, named)
        self.open.append(Element(tag, gone, visible, up.as_is or tag in ("pre", "textarea"), leave))
        self.count[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag == "br":
            self._start_tag(tag)
        elif tag not in ("html", "body"):
            within = set() if tag == "table" else {"table"} if tag in TABLE_PARTS else CELLS | {"table"}
            self._end({tag}, within if tag in BLOCKS else BLOCKS)

    def _inside(self, tag: str, within: str) -> bool:
        return next((e.tag for e in reversed(self.open) if e.tag in (tag, within)), None) == tag

    def _end(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        if any(self.count[tag] for tag in tags):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in tags:
                    return self._leave_to(at)
                if self.open[at].tag in within:
                    return

    def _leave_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.count[element.tag] -= 1
            if element.leave:
                element.leave()

    def _void(self, tag: str, attrs: dict[str, str]) -> None:
        flow = self.flows[-1]
        if tag == "br":
            flow.end(keep_empty=bool(flow.line))
        elif tag == "hr":
            flow.space()
        elif tag == "input" and attrs.get("type", "").lower() in SHOWN_INPUTS:
            flow.write(f" {attrs.get('value', '')} ")

    def _enter(self, tag: str, attrs: dict[str, str]) -> Callable[[], None] | None:
        """Start the layout of an element; what is returned ends it."""
        flow = self.flows[-1]
        if tag == "table" and len(self.tables) < MOST_NESTED:
            self.tables.append(Table())
            return self._leave_table
        if self.tables and self.count["table"] <= MOST_NESTED:
            if tag == "tr":
                self.tables[-1].rows.append([])
            if tag in CELLS:
                self.flows.append(Lines())
                spans = _span(attrs.get("colspan"), MOST_COLUMNS), _span(attrs.get("rowspan"), MOST_ROWS)
                return lambda: self._leave_cell(*spans)
            if tag in ROW_GROUPS or tag == "tr":
                return None
        if tag == "li":
            return self._enter_item(flow)
        if tag in LISTS:
            self.numbers.append(0 if tag == "ol" else None)
            around = flow.end if len(self.numbers) > 1 else flow.space
            around()
            return lambda: (around(), self.numbers.pop())
        if tag in BLOCKS:
            around = flow.space if tag in SPACED else flow.end
            around()
            return around
        return None

    def _enter_item(self, flow: Lines) -> Callable[[], None]:
        flow.end()
        marker, before = "- ", flow.indent
        if self.numbers and self.numbers[-1] is not None:
            self.numbers[-1] += 1
            marker = f"{self.numbers[-1]}. "
        if len(self.numbers) <= MOST_NESTED:
            flow.marker = (flow.marker or before) + marker
            flow.indent = before + " " * len(marker)

        def leave() -> None:
            flow.end()
            flow.indent, flow.marker = before, ""

        return leave

    def _leave_cell(self, columns: int, rows: int) -> None:
        cell = self.flows.pop()
        cell.end()
        self.tables[-1].rows[-1].append(Cell(cell.lines, columns, rows))

    def _leave_table(self) -> None:
        flow = self.flows[-1]
        flow.space()
        for line in self.tables.pop().lines():
            flow.add(line)
        flow.space()


def visible_text(html: Column) -> Column:
    """The text that a page shows. Null stays null; a page that shows nothing gives an empty
    text. Broken markup never fails: what is no tag is text. A page is laid out in memory, so
    a worker must hold the largest one a few times over."""

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([None if page is None else Page().text(page) for page in pages.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(html)
