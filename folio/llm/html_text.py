"""Visible text of HTML pages, laid out as a browser would place it.

A small tree builder closes the elements whose end tags HTML lets authors leave
out, visibility rules drop what a browser does not show, and a renderer turns
the rest into text: blocks on their own lines, blank lines between paragraphs,
markers before list items and padded columns in tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import utf8_column

VOID = frozenset("area base basefont bgsound br col embed hr img input link meta source track wbr".split())
#: What may stand in a page's head; anything else ends it, as its end tag may be left out.
HEAD_PARTS = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
#: Never shown, or shown only when the element they stand in cannot be.
UNSEEN = frozenset(
    "head title script style template noscript iframe object video audio canvas "
    "datalist noframes noembed".split()
)
#: Parts of drawings and formulas that are not drawn where they stand.
UNDRAWN = frozenset(
    "defs desc metadata symbol clippath mask pattern marker filter lineargradient radialgradient "
    "annotation annotation-xml mphantom".split()
)
#: Parts of drawings and formulas that hold HTML.
_HOLD_HTML = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
#: Start tags that end an open drawing or formula, unless a part that holds HTML is open in it.
_END_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing "
    "menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
#: Parts drawn apart from what is next to them, and formulas whose parts are.
_APART = frozenset("text foreignobject mtd".split())
_PARTS_APART = frozenset("mfrac mroot munder munderover mtable".split())
#: Blocks with a blank line before and after, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl menu blockquote pre table figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside nav header footer main address form fieldset legend "
    "li dt dd figcaption details summary dialog center caption option tr search hgroup".split()
)
#: Start tag: the open elements it ends, and the elements beyond which it does not look.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th", "caption"}, {"table"}),
    "th": ({"td", "th", "caption"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
_CELL_WALLS = frozenset(("table", "td", "th", "caption"))
_SPACE = " \t\n\r\f"
_GAP = re.compile(r"[ \t\n\r\f]+")
_GONE = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.I)
_WHOLE = re.compile(r"\s*([+-]?[0-9]{1,9})")
#: A cell longer than this does not widen its column; its text stays whole.
WIDEST_COLUMN = 40


class Element:
    """A node of the page: its tag, attributes and children (elements or text).

    ``drawing`` is ``svg`` or ``math`` for those elements and their parts, else empty.
    """

    __slots__ = ("tag", "attrs", "children", "drawing")

    def __init__(self, tag: str, attrs: dict[str, str | None], drawing: str = "") -> None:
        self.tag, self.attrs, self.children, self.drawing = tag, attrs, [], drawing

    def inside(self) -> str:
        """What ``drawing`` is for the children."""
        return "" if self.tag in _HOLD_HTML else self.drawing

    def is_block(self) -> bool:
        if self.drawing:
            return self.tag == "math" and self.attrs.get("display") == "block"
        return self.tag in BLOCKS

    def shown(self) -> bool:
        if self.tag in UNSEEN or "hidden" in self.attrs:
            return False
        if self.tag == "dialog" and "open" not in self.attrs:
            return False
        if self.drawing and self.tag in UNDRAWN:
            return False
        if self.drawing == "svg" and self.attrs.get("display") == "none":
            return False
        style = self.attrs.get("style")
        return not (style and _GONE.search(style))

    def visible(self, around: bool) -> bool:
        """Whether its text can be seen; parts follow what is ``around`` them unless they say otherwise."""
        style = self.attrs.get("style")
        said = _VISIBILITY.findall(style) if style else []
        if self.drawing == "svg" and self.attrs.get("visibility") and not said:
            said = [self.attrs["visibility"]]
        return said[-1].lower() == "visible" if said else around

    def shown_children(self) -> list[Element | str]:
        """The children, or only the summary of ``details`` that are closed."""
        if self.tag != "details" or "open" in self.attrs:
            return self.children
        return [c for c in self.children if not isinstance(c, str) and c.tag == "summary"][:1]


class TreeBuilder(HTMLParser):
    """Builds the element tree, ending elements whose end tags are left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.counts: dict[str, int] = {}

    def _end(self, index: int) -> None:
        for node in self.open[index:]:
            self.counts[node.tag] -= 1
        del self.open[index:]

    def _end_nearest(self, tags: set[str] | frozenset[str], walls: set[str] | frozenset[str]) -> None:
        if not any(self.counts.get(tag) for tag in tags):
            return
        for index in range(len(self.open) - 1, 0, -1):
            if self.open[index].tag in tags:
                self._end(index)
                return
            if self.open[index].tag in walls:
                return

    def _leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self._end(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag not in HEAD_PARTS:
            self._leave_head()
        if tag in BLOCKS:
            self._end_nearest({"p"}, _CELL_WALLS)
        if tag in _ENDS:
            tags, walls = _ENDS[tag]
            if tag in ("tr", "tbody", "thead", "tfoot"):
                self._end_nearest({"td", "th"}, walls)
            if tag in ("tbody", "thead", "tfoot"):
                self._end_nearest({"tr"}, walls)
            self._end_nearest(tags, walls)
        if tag in _END_DRAWING:
            while self.open[-1].inside():
                self._end(len(self.open) - 1)
        parent = self.open[-1]
        node = Element(tag, dict(reversed(attrs)), tag if tag in ("svg", "math") else parent.inside())
        if parent.tag in _PARTS_APART:
            parent.children.append(" ")
        parent.children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.open[-1].drawing and self.open[-1].tag == tag:  # only there does the slash end an element
            self._end(len(self.open) - 1)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag not in ("html", "body"):
            inside_cells = tag not in ("table", "td", "th", "tr", "tbody", "thead", "tfoot")
            self._end_nearest({tag}, (_CELL_WALLS if inside_cells else {"table"}) - {tag})

    def handle_data(self, data):
        if data.strip(_SPACE):
            self._leave_head()
        elif self.open[-1].inside() == "math":
            return
        if self.open[-1].inside() != "svg" or self.counts.get("text"):  # shapes draw no text
            self.open[-1].children.append(data)


class _Lines:
    """Text under construction: collapses white space and keeps block spacing."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line: list[str] = []
        self.gap = self.blank = False
        self.marker = ""

    def text(self, data: str, kept: bool) -> None:
        if kept:
            first, *rest = data.split("\n")
            self._add(first)
            for part in rest:
                self.new_line(force=True)
                self._add(part)
            return
        data = _GAP.sub(" ", data)
        if data.startswith(" "):
            self.gap, data = True, data[1:]
        trailing = data.endswith(" ")
        if data.strip(" "):
            if self.gap and self.line:
                self.line.append(" ")
            self._add(data[:-1] if trailing else data)
            self.gap = trailing

    def _add(self, data: str) -> None:
        if data:
            if not self.line:
                if self.blank and self.done:
                    self.done.append("")
                self.blank = False
                self.line.append(self.marker)
                self.marker = " " * (len(self.marker) - len(self.marker.lstrip(" ")))
            self.line.append(data)

    def new_line(self, spaced: bool = False, force: bool = False) -> None:
        if self.line or force:
            self.done.append("".join(self.line).rstrip(" "))
        self.line, self.gap = [], False
        self.blank |= spaced

    def result(self) -> str:
        self.new_line()
        return "\n".join(self.done)


def _span(node: Element, name: str) -> int:
    value = node.attrs.get(name) or "1"
    return min(max(int(value), 1), 1000) if value.isascii() and value.isdigit() and len(value) < 7 else 1


def _number(node: Element, name: str, otherwise: int) -> int:
    """The whole number that an attribute starts with."""
    found = _WHOLE.match(node.attrs.get(name) or "")
    return int(found[1]) if found else otherwise


def _fill_spanned(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int]]]:
    """Rows of (text, columns, rows spanned), with empty cells below those that reach down."""
    filled: list[list[tuple[str, int]]] = []
    taken: dict[int, int] = {}  # column: the first row that is free again
    for number, row in enumerate(rows):
        at, cells = 0, []
        for text, across, down in row:
            while taken.get(at, 0) > number:
                cells.append(("", 1))
                at += 1
            cells.append((text, across))
            if down > 1:
                taken.update(dict.fromkeys(range(at, at + across), number + down))
            at += across
        filled.append(cells)
    return filled


def _table_lines(rows: list[list[tuple[str, int]]]) -> Iterator[str]:
    """Rows of (text, columns spanned) as lines with aligned columns."""
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for text, span in row:
            if span == 1:
                longest = max((len(x) for x in text.split("\n")), default=0)
                if longest <= WIDEST_COLUMN:
                    widths[at] = max(widths.get(at, 0), longest)
            at += span
    for row in rows:
        cells, at = [], 0
        for text, span in row:
            width = sum(widths.get(c, 0) + 2 for c in range(at, at + span)) - 2
            cells.append((text.split("\n"), max(width, 0)))
            at += span
        for k in range(max((len(lines) for lines, _ in cells), default=0)):
            line = "  ".join((lines[k] if k < len(lines) else "").ljust(w) for lines, w in cells)
            if line.strip():
                yield line.rstrip(" ")


def render(root: Element) -> str:
    """The visible text below ``root``.  Walks with a stack, so depth has no limit."""
    out, outer = _Lines(), []
    lists: list[list] = []
    tables: list[list[list[tuple[str, int, int]]]] = []
    kept, visible = 0, [True]
    work: list[tuple[str, object]] = [("node", root)]
    while work:
        step, item = work.pop()
        if step == "text":
            if visible[-1]:
                out.text(item, kept > 0)
            continue
        node = item
        tag = node.tag
        if step == "node":
            if not node.shown():
                continue
            if tag == "br":
                out.new_line(force=visible[-1])
                continue
            visible.append(node.visible(visible[-1]))
            if tag in ("td", "th") and tables:
                if not tables[-1]:
                    tables[-1].append([])
                outer.append(out)
                out = _Lines()
            elif node.is_block():
                out.new_line(spaced=tag in SPACED and not (lists and tag in ("ul", "ol", "menu")))
            elif node.drawing and tag in _APART:
                out.text(" ", kept > 0)
            if tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("pre", "textarea"):
                kept += 1
            elif tag in ("ul", "ol", "menu", "dl"):
                lists.append([tag, _number(node, "start", 1) - 1])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 0]
                kind[1] = _number(node, "value", kind[1] + 1)
                indent = "  " * max(min(len(lists), 20) - 1, 0)
                out.marker = indent + (f"{kind[1]}. " if kind[0] == "ol" else "- ")
            work.append(("end", node))
            work.extend(("text" if isinstance(c, str) else "node", c) for c in reversed(node.shown_children()))
            continue
        visible.pop()
        if tag in ("td", "th") and tables:
            text = out.result()
            out = outer.pop()
            tables[-1][-1].append((text, _span(node, "colspan"), _span(node, "rowspan")))
            continue
        if tag == "table":
            for line in _table_lines(_fill_spanned(tables.pop())):
                out._add(line)
                out.new_line()
        elif tag in ("pre", "textarea"):
            kept -= 1
        elif tag in ("ul", "ol", "menu", "dl"):
            lists.pop()
        if tag == "li" or tag in ("ul", "ol", "menu"):
            out.new_line()
            out.marker = ""
        if node.drawing and tag in _APART:
            out.text(" ", kept > 0)
        if node.is_block():
            out.new_line(spaced=tag in SPACED and not (lists and tag in ("ul", "ol", "menu")))
    return out.result()


def html_to_text(html: str | None) -> str | None:
    """Visible text of one page; NULL for NULL and ``''`` for a page that shows none."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame, html: str = "html", to: str = "text") -> DataFrame:
    """Add the visible text of the column ``html`` as the column ``to``.

    One narrow stage: pages are rendered in the tasks that read them, every row is
    kept (repeated rows too), and a column already named ``to`` is replaced.
    NULL pages give NULL; an empty table gives an empty one.
    """
    kept = [c for c in pages.columns if c.lower() != to.lower() or c == html]
    source = pages.select(*[pages[c] for c in kept]) if len(set(kept)) == len(kept) else pages
    name = "__text" if to.lower() in {c.lower() for c in kept} else to
    schema = F.struct(*[F.col(f"`{c}`") for c in source.columns], F.lit(None).cast("string").alias(name))
    schema = source.select(schema.alias("s")).schema["s"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [
                    html_to_text(None if x is None else x.decode("utf-8", "replace"))
                    for x in utf8_column(part, html)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, name]
                )

    done = source.mapInArrow(run, schema)
    return done if name == to else done.drop(to).withColumnRenamed(name, to)
