"""Find raw notice texts in collected HTML pages.

This is the only per-row Python in the ingestion path: small trees built
with the standard library's ``html.parser``, and two fixed lookups. It runs
inside ``mapInArrow`` tasks, so Spark distributes it over the payloads.

A page can list any number of notices, so it is read in pieces, its records are
handed on as they are found, and no tree of a whole page is built. What an
element is gets decided when it opens, by the open elements around it; only a
notice's own section or table row is kept, until it closes.

Tree building follows the usual forgiving rules of an HTML tree builder
that does not repair documents: void elements never take children, an end
tag closes the most recent open element of that name (and everything opened
after it), and an end tag with no open element of that name is ignored.
Comments, scripts, styles and templates are not text content. Entities are
decoded.

Text of an element is every descendant text node stripped of surrounding
whitespace, empty ones skipped, joined with no separator, so
``<h3>A0002/24</h3> <p>E) X<br></p>`` reads as ``A0002/24E) X``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "basefont", "bgsound", "br", "col", "command", "embed", "frame",
    "hr", "image", "img", "input", "isindex", "keygen", "link", "menuitem", "meta",
    "nextid", "param", "source", "spacer", "track", "wbr",
})
# Elements whose text is not document content.
NON_CONTENT = frozenset({"script", "style", "template", "rt", "rp"})


# Bytes of a page that are read at once, at least.
PIECE = 65_536
_TAG = re.compile(b"<")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "tables")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        # Tables opened directly inside so far.
        self.tables = 0
        self.parent = parent

    def elements(self):
        """Descendant elements in document order, not including self."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def text(self) -> str:
        """Stripped descendant text nodes, joined with no separator."""
        parts: list[str] = []
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                piece = node.strip()
                if piece:
                    parts.append(piece)
            elif node.tag not in NON_CONTENT:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _Finder(HTMLParser):
    """Collects ``records`` from the outermost elements for which ``holds_record`` is true."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [Element("#document", {}, None)]
        self.kept: Element | None = None
        self.in_text = False
        self.records: list[str] = []

    def holds_record(self, node: Element) -> bool:
        """Called for every element outside kept ones as it opens."""
        raise NotImplementedError

    def read(self, node: Element) -> None:
        """Called with every kept element once it is complete."""
        raise NotImplementedError

    def closed(self, nodes: list[Element]) -> None:
        if self.kept in nodes:
            self.read(self.kept)
            self.kept = None

    def updatepos(self, i, j):
        # Nobody asks for line numbers, so lines are not counted.
        return j

    def open(self, tag, attrs) -> Element:
        parent = self.stack[-1]
        node = Element(tag, dict(attrs), parent)
        parent.tables += tag == "table"
        if self.kept is not None:
            parent.children.append(node)
        elif self.holds_record(node):
            self.kept = node
        return node

    def handle_starttag(self, tag, attrs):
        node = self.open(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.closed([self.open(tag, attrs)])

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                nodes = self.stack[i:]
                del self.stack[i:]
                self.closed(nodes)
                return

    def handle_data(self, data):
        if self.kept is not None:
            # The parser may deliver one text in pieces, as around a bare "<".
            children = self.stack[-1].children
            if self.in_text and children and isinstance(children[-1], str):
                children[-1] += data
            elif data:
                children.append(data)
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False

    handle_pi = handle_decl = handle_comment

    def unknown_decl(self, data):
        self.in_text = False
        if self.kept is not None and data.startswith("CDATA["):
            self.stack[-1].children.append(data[6:])

    def found(self) -> list[str]:
        """The records found since the last call."""
        records, self.records = self.records, []
        return records

    def find(self, page: bytes | memoryview) -> Iterator[str]:
        """The records of a page in UTF-8. Its pieces end before a tag or a bare "<", so no text is cut."""
        page, start = memoryview(page), 0
        while start < len(page):
            # The parser keeps markup without an end and reads it again with the next piece, which is as long at least.
            tag = _TAG.search(page, start + max(PIECE, 4 * len(self.rawdata)))
            end = tag.start() if tag else len(page)
            self.feed(str(page[start:end], "utf-8"))
            yield from self.found()
            start = end
        self.close()
        self.closed(self.stack)
        yield from self.found()


def parse(body: str) -> Element:
    """A short page as one tree."""
    finder = _Finder()
    root = finder.kept = finder.stack[0]
    finder.feed(body)
    finder.close()
    return root


def _has_ancestors(node: Element, chain: list) -> bool:
    """True when ancestors match ``chain`` (nearest first) as descendant steps."""
    current = node.parent
    for test in chain:
        while current is not None and current.tag != "#document" and not test(current):
            current = current.parent
        if current is None or current.tag == "#document":
            return False
        current = current.parent
    return True


# The notice list of the table layout: the third sibling table inside a
# cell of a table row, inside a div, inside the element with id form1.
_TABLE_ANCESTORS = [
    lambda e: e.tag == "td",
    lambda e: e.tag == "tr",
    lambda e: e.tag == "table",
    lambda e: e.tag == "div",
    lambda e: e.attrs.get("id") == "form1",
]


class TableFinder(_Finder):
    """Keeps the rows of the first notice table."""

    def __init__(self) -> None:
        super().__init__()
        self.table: Element | None = None
        self.in_table = False
        self.rows = 0

    def holds_record(self, node):
        if self.table is None and node.tag == "table" and node.parent.tables == 3 and _has_ancestors(node, _TABLE_ANCESTORS):
            self.table, self.in_table = node, True
        return self.in_table and node.tag == "tr"

    def closed(self, nodes):
        super().closed(nodes)
        if self.in_table and self.table in nodes:
            self.in_table = False

    def read(self, node):
        for row in [node, *(e for e in node.elements() if e.tag == "tr")]:
            self.rows += 1
            cells = [e for e in row.elements() if e.tag == "td"]
            if self.rows > 1 and len(cells) > 1 and (text := cells[1].text()):
                self.records.append(text)


def _is_notice_section(node: Element) -> bool:
    return node.tag == "section" and (node.attrs.get("id") or "").startswith("notam-")


class SectionFinder(_Finder):
    """Keeps the notice sections."""

    def holds_record(self, node):
        return _is_notice_section(node)

    def read(self, node):
        self.records += [e.text() for e in [node, *node.elements()] if _is_notice_section(e)]


def table_records(body: str) -> list[str]:
    """Texts of the second cell of every notice row of a table-layout page.

    The first row of the notice table is a heading and is skipped. Rows with
    fewer than two cells, or whose second cell has no text, give nothing.
    Nested rows and cells count, as they appear in document order.
    """
    return list(TableFinder().find(body.encode()))


def section_records(body: str) -> list[str]:
    """Texts of every ``section`` whose id starts with ``notam-``, empty ones included."""
    return list(SectionFinder().find(body.encode()))
