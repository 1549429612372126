"""Visible text of web pages, laid out as a reader sees it.

A tree is built from the tags, closing those that HTML lets authors leave out.
Hidden parts are left out. Blocks stand on lines of their own, list items have
their marks, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .text_batches import map_texts

#: A comment, declaration or tag. Each ends with the page at the latest, so the page is read once, whatever is left open.
_TOKEN = re.compile(
    r"<!--(?s:.*?)(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)(>|\Z)"
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*))?")
_SPACE = re.compile(r"[ \t\r\n\f]+")
_HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = set("head script style template title noscript iframe noembed noframes datalist audio video canvas object".split())
#: What a head may hold; anything else ends it, with or without its closing tag.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Blocks with an empty line around them, and blocks that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote article section hr figure form fieldset".split())
BLOCKS = SPACED | set("html body div nav header footer main aside address li dt dd tr caption figcaption details summary legend center option optgroup textarea".split())
#: Characters of the widest table cell that others are aligned with, and how often a table's text its padding may be.
WIDEST, MOST_PADDING = 80, 8
#: Columns that a cell can span at most, as in browsers.
MOST_COLUMNS = 1000
#: Parts of a drawing that are not drawn where they stand.
UNDRAWN = set("desc metadata defs symbol clippath mask pattern marker".split())
#: What an opening tag closes if it is still open, up to the nearest of the given ancestors.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
_ENDS_PARAGRAPH = BLOCKS - {"html", "body", "tr", "caption", "option", "optgroup", "textarea"}
_HOLDS_PARAGRAPHS = {"td", "th", "table", "button", "object", "body", "html"}


class Node:
    """An element: its tag, its attributes as written, and its texts and elements in order."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def attribute(self, name: str) -> str | None:
        for key, value in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape(value.strip("\"'"))
        return None

    def hidden(self) -> bool:
        if self.tag in HIDDEN:
            return True
        if not self.attributes:
            return False
        return self.attribute("hidden") is not None or bool(_HIDING.search(self.attribute("style") or ""))


def build_tree(html: str) -> Node:
    """The element tree of a page; stray closing tags are ignored and open ones end with the page."""
    root = Node("html")
    stack, at = [root], 0
    open_tags: Counter[str] = Counter()  # spares a search for tags that are not open

    def end(depth: int) -> None:
        open_tags.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    def close(tags: set[str], within: set[str]) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in within:
                return
            if stack[depth].tag in tags:
                last = depth
                while last > 1 and stack[last - 1].tag in tags:  # a row with its open cell
                    last -= 1
                end(last)
                return

    def write(text: str) -> None:
        text = unescape(text)
        if stack[-1].tag == "head" and text.strip(" \t\r\n\f"):
            end(len(stack) - 1)
        stack[-1].children.append(text)

    while match := _TOKEN.search(html, at):
        if match.start() > at:
            write(html[at : match.start()])
        at = match.end()
        closing, tag, attributes, closed = match.groups()
        if not closed:  # also a tag that the page leaves open
            continue
        tag = tag.lower()
        if closing:
            for depth in range(len(stack) - 1, 0, -1) if open_tags[tag] else ():
                if stack[depth].tag == tag:
                    end(depth)
                    break
                if stack[depth].tag in ("td", "th") and tag not in ("tr", "table", "thead", "tbody", "tfoot"):
                    break  # a tag closed in a cell was opened in it
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            end(len(stack) - 1)
        if tag in IMPLIED:
            close(*IMPLIED[tag])
        if tag in _ENDS_PARAGRAPH:
            close({"p"}, _HOLDS_PARAGRAPHS)
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if tag in RAW:
            last = re.compile(f"</{tag}[^>]*+(?:>|\\Z)|\\Z", re.I).search(html, at)
            text = html[at : last.start()]
            node.children.append(unescape(text).replace("\r\n", "\n").removeprefix("\n") if tag == "textarea" else text)
            at = last.end()
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
            open_tags[tag] += 1
    if at < len(html):
        write(html[at:])
    return root


class Page:
    """Lines of text under way; spaces collapse, and breaks only add up to an empty line."""

    def __init__(self):
        self.lines, self.line, self.breaks, self.space = [], [], 0, False
        self.marked = False  # the line has nothing but the mark of a list item

    def write(self, text: str) -> None:
        words = _SPACE.sub(" ", text)
        if words.startswith(" "):
            self.space = True
        if body := words.strip(" "):
            self._put((" " if self.space and self.line and not self.marked else "") + body)
            self.space = words.endswith(" ")

    def write_as_is(self, text: str) -> None:
        first, *others = text.split("\n")
        if first:
            self._put(first)
        for line in others:
            self.end_line()
            self.breaks = 0
            self.line = [line]

    def _put(self, text: str) -> None:
        if self.breaks and self.lines and not self.line:
            self.lines += [""] * (self.breaks - 1)
        self.breaks, self.marked = 0, False
        self.line.append(text)

    def mark(self, text: str) -> None:
        self._put(text)
        self.marked = True

    def end_line(self) -> None:
        self.lines.append("".join(self.line).rstrip(" "))
        self.line, self.space, self.marked = [], False, False

    def new_block(self, breaks: int) -> None:
        if self.marked:
            return
        if self.line:
            self.end_line()
        self.space = False
        self.breaks = max(self.breaks, breaks)

    def text(self) -> str:
        if self.line:
            self.end_line()
        return "\n".join(self.lines).strip("\n")


def align(rows: list[list[tuple[int, str]]]) -> list[str]:
    """The lines of a table from the column and text of each cell.

    Columns are two spaces apart. Cells of several lines, or wider than :data:`WIDEST`, are no columns: theirs
    is a row of cells below each other. A table that would mostly be padding is not aligned.
    """
    narrow = [all("\n" not in text and len(text) <= WIDEST for _, text in row) for row in rows]
    widths: dict[int, int] = {}
    for row, aligned in zip(rows, narrow):
        for column, text in row if aligned else ():
            widths[column] = max(widths.get(column, 0), len(text))
    columns = sorted(widths)
    places = dict(zip(columns, accumulate((widths[c] + 2 for c in columns), initial=0)))
    last = [places[row[-1][0]] for row, aligned in zip(rows, narrow) if aligned and row]
    padded = sum(last) <= MOST_PADDING * sum(len(text) + 2 for row in rows for _, text in row)
    lines = []
    for row, aligned in zip(rows, narrow):
        if not aligned:
            lines += [line for _, text in row if text for line in text.split("\n")]
            continue
        parts, end = [], 0
        for column, text in row:
            space = places[column] - end if padded else 2 * bool(parts)
            parts += [" " * space, text]
            end += space + len(text)
        lines.append("".join(parts).rstrip())
    return lines


def shown_options(select: Node) -> list[str | Node]:
    """All options of a list; of a menu, the text of the selected option, or else of the first that can be chosen."""
    size = select.attribute("size") or ""
    if select.attribute("multiple") is not None or (size.isdecimal() and int(size) > 1):
        return select.children
    selected, free = [], []
    todo = [(child, False) for child in reversed(select.children)]
    while todo:
        node, disabled = todo.pop()
        if isinstance(node, str):
            continue
        disabled = disabled or node.attribute("disabled") is not None
        if node.tag != "option":
            todo += [(child, disabled) for child in reversed(node.children)]
        elif node.attribute("selected") is not None:
            selected.append(node)
        elif not disabled:
            free.append(node)
    return [" ", *[part for option in selected[-1:] or free[:1] for part in labelled(option)], " "]


def labelled(option: Node) -> list[str | Node]:
    """What an option shows: its label, if it has one, instead of its text."""
    label = option.attribute("label")
    return [label] if label else option.children


def drawn_texts(svg: Node) -> list[Node]:
    """The texts of a drawing as blocks, since each has a place of its own."""
    found, todo = [], svg.children[::-1]
    while todo:
        node = todo.pop()
        if isinstance(node, str) or node.tag in UNDRAWN or node.hidden():
            continue
        if node.attribute("display") == "none" or node.attribute("visibility") == "hidden":
            continue
        if node.tag in ("text", "foreignobject"):
            found.append(Node("div"))
            found[-1].children = node.children
        else:
            todo += node.children[::-1]
    return found


def render(root: Node) -> str:
    """Text of all visible elements below ``root``. Works without recursion, so depth is no limit."""
    page = Page()
    pages: list[Page] = []  # of the tables and cells around
    tables: list[list[list[tuple[int, str]]]] = []
    ends: list[int] = []  # columns taken in the last row of each table
    lists: list[int | None] = []  # next number of the lists around, none for bullets
    plain = 0
    todo: list[tuple[object, bool]] = [(root, False)]
    while todo:
        item, leaving = todo.pop()
        if isinstance(item, str):
            (page.write_as_is if plain else page.write)(item)
            continue
        tag = item.tag
        if leaving:
            if tag in ("td", "th") and tables and pages:
                span = item.attribute("colspan") or ""
                cell, page = page.text(), pages.pop()
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append((ends[-1], cell))
                ends[-1] += max(1, min(int(span[:5]), MOST_COLUMNS)) if span.isdecimal() else 1
            elif tag == "table":
                for line in align([r for r in tables.pop() if any(text for _, text in r)]):
                    page.new_block(1)
                    page._put(line)
                ends.pop()
            elif tag in ("ul", "ol"):
                lists.pop()
            elif tag in ("pre", "textarea"):
                plain -= 1
            elif tag == "li":
                page.marked = False
            if tag in BLOCKS:
                page.new_block(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
            continue
        if item.hidden():
            continue
        if tag == "br":
            if page.line:
                page.end_line()
            else:
                page.breaks = 2
            continue
        if tag in BLOCKS:
            page.new_block(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
        if tag == "table":
            tables.append([])
            ends.append(0)
        elif tag == "tr" and tables:
            tables[-1].append([])
            ends[-1] = 0
        elif tag in ("td", "th") and tables:
            pages.append(page)
            page = Page()
        elif tag in ("ul", "ol"):
            lists.append(1 if tag == "ol" else None)
        elif tag in ("pre", "textarea"):
            plain += 1
        elif tag == "li":
            number = lists[-1] if lists else None
            page.mark("  " * (len(lists) - 1) + ("- " if number is None else f"{number}. "))
            if number is not None:
                lists[-1] = number + 1
        children = item.children
        if tag == "select":
            children = shown_options(item)
        elif tag == "option":
            children = labelled(item)
        elif tag == "optgroup":
            children = [item.attribute("label") or "", *children]
        elif tag == "svg":
            children = drawn_texts(item)
        elif tag == "tspan" and item.attribute("x") is not None:
            page.new_block(1)  # a further line of a drawn text
        todo.append((item, True))
        todo += [(child, False) for child in reversed(children)]
    return page.text()


def visible_text(html: str) -> str:
    """All text that a reader of the page sees."""
    return render(build_tree(html))


def extract_text(df: DataFrame, html: str = "html", text: str = "text", keep=None) -> DataFrame:
    """Add ``text``: the visible text of each page. A null or empty page gives an empty text."""
    added = T.StructType([T.StructField(text, T.StringType(), False)])
    return map_texts(df, html, added, lambda pages: [pa.array([visible_text(p) for p in pages], pa.string())], keep)
