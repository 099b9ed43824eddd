"""Visible text of web pages, laid out as a browser would.

A tree is built first, with the end tags that authors leave out. Then a walk
over the tree writes what is visible: blocks on lines of their own, list items
with their marks, and tables with aligned columns. Table cells that hold blocks
keep their lines.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = frozenset("head title script style template noscript datalist iframe object canvas audio video".split())
# Elements that a drawing or a formula doesn't show.
UNSHOWN = {**dict.fromkeys("desc defs metadata symbol clippath mask pattern marker".split(), "svg"),
           **dict.fromkeys("annotation annotation-xml mphantom".split(), "math")}
# Blocks by the line breaks around them: two leave an empty line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | frozenset("html body div section article nav header footer main aside address form fieldset legend li dt "
                            "dd tr caption figcaption details summary hr center menu option optgroup".split())
# A start tag ends these open elements, up to the nearest of the elements after them.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **{x: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
    "option": ({"option"}, {"select", "optgroup", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
# An open paragraph outside of these stays open.
SCOPES = frozenset("table td th caption button select datalist foreignobject desc annotation-xml".split())
LINE = 200                                                          # a browser wraps wider cells, so no column is padded further


@dataclass
class Node:
    tag: str
    hidden: bool = False
    start: int = 1                                                  # of a numbered list
    apart: bool = False                                             # stands apart from the text around it
    spans: tuple[int, int] = (1, 1)                                 # rows and columns of a table cell
    attributes: dict[str, str | None] = field(default_factory=dict)     # of a select and its options
    children: list[Node | str] = field(default_factory=list)


def _is_hidden(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in INVISIBLE:
        return True
    for name, value in attributes:
        if name == "hidden":
            return True
        if name == "style" and value:
            style = "".join(value.lower().split())
            if "display:none" in style or "visibility:hidden" in style:
                return True
    return False


def _whole(text: str | None, least: int, most: int) -> int:
    """A number in an attribute; 1 if it is faulty."""
    text = (text or "").strip()
    return min(int(text[:6]), most) if text.isascii() and text.isdigit() and int(text[:6]) >= least else 1


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; never fails on faulty markup."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        #: The places of open elements in `open`, by tag, so that deep pages need no search through all of them.
        self.places: dict[str, list[int]] = {}

    def _nearest(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element of `tags`; 0 if there is none."""
        return max([self.places[tag][-1] for tag in tags if self.places.get(tag)], default=0)

    def _open(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.open))
        self.open.append(node)

    def _close(self, place: int) -> None:
        """Ends the element at `place` and all within it."""
        for node in self.open[place:]:
            self.places[node.tag].pop()
        del self.open[place:]

    def _end(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        """Ends the outermost open element of `tags` that stands inside the nearest of `within`."""
        outside = self._nearest(within)
        inside = [places[bisect_right(places, outside)] for tag in tags
                  if (places := self.places.get(tag)) and places[-1] > outside]
        if inside:
            self._close(min(inside))

    def _drawing(self) -> str:
        """svg or math, where new elements belong to one; else empty."""
        place = self._nearest(("svg", "math"))
        return self.open[place].tag if place > self._nearest(("foreignobject", "annotation-xml")) else ""

    def _place(self, node: Node, attrs: list[tuple[str, str | None]]) -> None:
        """Sets what depends on the elements around a node."""
        tag = node.tag
        if tag in UNSHOWN:
            node.hidden |= self._drawing() == UNSHOWN[tag]
        if ("display", "none") in attrs or ("visibility", "hidden") in attrs:
            node.hidden |= tag == "svg" or self._drawing() == "svg"
        if tag in ("select", "option", "optgroup"):
            node.attributes = dict(attrs)
        node.apart = (tag in ("select", "textarea", "mtd") or self.open[-1].tag == "mfrac"
                      or tag == "text" and self._drawing() == "svg" or tag == "tspan" and any(k in ("x", "y") for k, _ in attrs))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "textarea":                         # shows markup as it is written
            self.handle_data(unescape(self.get_starttag_text() or ""))
            return
        if tag == "html":
            return
        if tag in BLOCKS:
            self._end({"p"}, SCOPES)
        if tag in IMPLIED:
            self._end(*IMPLIED[tag])
        elif tag not in INVISIBLE and tag not in VOID and self.open[-1].tag == "head":
            self._close(len(self.open) - 1)                         # content ends a head that was left open
        node = Node(tag, _is_hidden(tag, attrs))
        if tag == "ol":
            start = dict(attrs).get("start") or ""
            node.start = int(start) if start.isascii() and start.isdigit() and len(start) < 10 else 1
        elif tag in ("td", "th"):
            given = dict(attrs)
            node.spans = _whole(given.get("rowspan"), 0, 65534), _whole(given.get("colspan"), 1, 1000)
        self._place(node, attrs)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self._open(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The slash has no meaning in HTML, but ends an element of a drawing or a formula.
        ends = tag not in VOID and (tag in ("svg", "math") or bool(self._drawing()))
        self.handle_starttag(tag, attrs)
        if ends and self.open[-1].tag == tag:
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1].tag == "textarea" and tag != "textarea":
            self.handle_data(f"</{tag}>")
        elif tag == "br":
            self.open[-1].children.append(Node("br"))
        elif tag not in ("html", "body"):
            place = self._nearest((tag,))
            reaches = tag in ("table", "tr", "tbody", "thead", "tfoot") or place >= self._nearest(("td", "th", "table"))
            if place and reaches:                                   # other end tags don't reach out of their cell
                self._close(place)

    def handle_comment(self, data: str) -> None:
        if self.open[-1].tag == "textarea":
            self.handle_data(f"<!--{data}-->")

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


class Canvas:
    """Text under way, with white space collapsed and line breaks held back until text follows."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.mark = ""                                              # of a list item that has no text yet

    def gap(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def _place(self) -> None:
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.space:
            self.parts.append(" ")
        if self.mark:
            self.parts.append(self.mark)
        self.breaks, self.space, self.mark = 0, False, ""

    def text(self, data: str) -> None:
        words = data.split()
        if data[:1].isspace():
            self.space = True
        if words:
            self._place()
            self.parts.append(" ".join(words))
            self.space = data[-1].isspace()

    def lines(self, data: str) -> None:
        """Text whose white space counts."""
        if data:
            self._place()
            self.parts.append(data)

    def result(self) -> str:
        return "".join(self.parts)


Cell = tuple[str, int, int]                                         # text, rows and columns


def _grid(rows: list[list[Cell]]) -> list[list[tuple[int, int, str]]]:
    """The first column, the column after the last one and the text of each cell.

    Cells take the first columns that no cell above still covers. Columns in
    which no cell starts are left out.
    """
    placed, covered = [], {}                                        # column -> the row from which it is free again
    for y, row in enumerate(rows):
        x, cells = 0, []
        for text, down, across in row:
            while covered.get(x, 0) > y:
                x += 1
            cells.append((x, x + across, text))
            if down != 1:                                           # 0 rows: all that are left
                covered.update(dict.fromkeys(range(x, x + across), y + down if down else len(rows)))
            x += across
        placed.append(cells)
    starts = sorted({x for cells in placed for x, _, _ in cells})
    return [[(bisect_left(starts, x), bisect_left(starts, end), text) for x, end, text in cells] for cells in placed]


def _table_text(rows: list[list[Cell]]) -> str:
    """Rows of one-line cells on a line each, with aligned columns; the cells of other rows as blocks below each other.

    Columns are padded to at most LINE characters. A wider cell stands in its row
    and moves only what follows it there.
    """
    grid = [[(x, end, text.strip("\n") if text.strip() else "") for x, end, text in cells] for cells in _grid(rows)]
    grid = [cells for cells in grid if any(text for _, _, text in cells)]
    single = [all("\n" not in text for _, _, text in cells) for cells in grid]
    widths = [0] * max((end for cells in grid for _, end, _ in cells), default=0)
    aligned = [cell for cells, line in zip(grid, single) if line for cell in cells if len(cell[2]) <= LINE]
    for x, end, text in sorted(aligned, key=lambda cell: cell[1] - cell[0]):
        # A cell over several columns widens the last of them if they are too narrow for it.
        room = sum(widths[x:end]) + 2 * (end - x - 1)
        widths[end - 1] += max(0, len(text) - room)
    begins = [0]
    for width in widths:
        begins.append(begins[-1] + width + 2)
    parts: list[str] = []
    for i, cells in enumerate(grid):
        if i:
            parts.append("\n" if single[i - 1] and single[i] else "\n\n")
        if not single[i]:
            parts.append("\n\n".join(text for _, _, text in cells if text))
            continue
        line, shift, at = [], 0, 0                                  # how far wide cells have moved the rest
        for x, _, text in cells:
            if text:
                gap = begins[x] + shift - at
                if at and gap < 2:
                    shift, gap = shift + 2 - gap, 2
                line += [" " * gap, text]
                at += gap + len(text)
        parts.append("".join(line))
    return "".join(parts)


def _shown(node: Node) -> list[Node | str]:
    """The children that show: of a menu only the chosen option, or else the first that can be chosen."""
    given = node.attributes
    if node.tag == "textarea":
        return ["".join(x for x in node.children if isinstance(x, str)).strip("\n")]
    if node.tag == "option" and given.get("label"):
        return [given["label"] or ""]
    if node.tag == "optgroup":
        return [given.get("label") or "", *node.children]
    if node.tag != "select" or "multiple" in given or (given.get("size") or "1").strip() not in ("0", "1"):
        return node.children
    chosen = first = None
    work: list[tuple[Node | str, bool]] = [(node, False)]
    while work:
        part, disabled = work.pop()
        if isinstance(part, str):
            continue
        disabled |= part is not node and "disabled" in part.attributes
        if part.tag != "option":
            work.extend((x, disabled) for x in reversed(part.children))
        elif "selected" in part.attributes:
            chosen = part
        elif first is None and not disabled:
            first = part
    option = chosen or first
    return _shown(option) if option else []


def render(root: Node) -> str:
    """The visible text of a tree. A stack of its own keeps deep trees from overflowing Python's."""
    canvases, tables = [Canvas()], []
    lists: list[int | None] = []                                    # the next number, or None for bullets
    preserved = 0
    work: list[tuple[Node | str, bool]] = [(root, False)]
    while work:
        node, leaving = work.pop()
        canvas = canvases[-1]
        if isinstance(node, str):
            (canvas.lines if preserved else canvas.text)(node)
            continue
        if node.hidden:
            continue
        tag, cell = node.tag, node.tag in ("td", "th") and bool(tables)
        if tag in BLOCKS and not cell and not (tag == "tr" and tables):
            canvas.gap(2 if tag in SPACED and not (tag in ("ul", "ol") and len(lists) > leaving) else 1)
        if node.apart:
            canvas.space = True
        if not leaving:
            if tag == "br":
                canvas.gap(canvas.breaks + 1 if canvas.breaks < 2 else 2)
            elif tag == "li":
                number = lists[-1] if lists else None
                canvas.mark = "  " * max(0, len(lists) - 1) + ("- " if number is None else f"{number}. ")
                if number is not None:
                    lists[-1] = number + 1
            elif tag in ("ul", "ol"):
                lists.append(node.start if tag == "ol" else None)
            elif tag in ("pre", "textarea"):
                preserved += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif cell:
                canvases.append(Canvas())
            work.append((node, True))
            work.extend((child, False) for child in reversed(_shown(node)))
        elif tag in ("ul", "ol"):
            lists.pop()
        elif tag == "li":
            canvas.mark = ""
        elif tag in ("pre", "textarea"):
            preserved -= 1
        elif cell:
            text = canvases.pop().result()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((text, *node.spans))
        elif tag == "table":
            canvas.lines(_table_text(tables.pop()))
            canvas.gap(2)
    return canvases[0].result()


def visible_text(html: str | None) -> str:
    """The visible text of one page; a null or empty page has none."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"),
                 pa.array([visible_text(x) for x in part.column("html").to_pylist()], pa.string())],
                ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and the visible text of each page's html.

    All visible text stays, menus, footers, formulas, labels of drawings and the
    contents of form fields too. Scripts, styles, the head, options not chosen and
    elements that are hidden by attribute or inline style don't. A null or empty
    page gives an empty text, repeated rows give one row each, and an empty table
    an empty result. Other columns are ignored.
    """
    types = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, f"page_id {types['page_id']}, url {types['url']}, text string")
