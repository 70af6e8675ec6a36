"""Render the visible text of web pages, keeping blocks, lists and table columns."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import table

HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "math", "datalist", "audio", "video", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Blocks with an empty line around them, and blocks that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "menu", "dl", "table", "pre", "blockquote", "figure"}
PLAIN = {
    "html", "body", "div", "section", "article", "aside", "nav", "header", "footer", "main", "address", "form", "fieldset", "legend", "details",
    "summary", "figcaption", "li", "dt", "dd", "caption", "hr", "thead", "tbody", "tfoot", "tr", "td", "th", "option", "select", "hgroup", "search",
}
GROUPS, CELLS = {"thead", "tbody", "tfoot"}, {"td", "th"}
#: For a starting tag: open elements that it ends, and those at which the search for them stops.
IMPLIED = (
    {t: ({"li"}, {"ul", "ol", "menu"}) for t in ("li",)}
    | {t: ({"dt", "dd"}, {"dl"}) for t in ("dt", "dd")}
    | {t: (CELLS, {"tr", "table"}) for t in CELLS}
    | {t: (GROUPS | {"caption", "tr"}, {"table"}) for t in GROUPS}
    | {"tr": ({"tr", "caption"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
)
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.IGNORECASE)
BLANK = re.compile(r"[ \t\n\r\f]+")
#: Columns of tables line up to this width; longer cells stay whole and push the rest of their row.
ALIGNED = 40


class _Block:
    """Finished lines of an element, and whether an empty line belongs around them."""

    __slots__ = ("lines", "spaced", "tag")

    def __init__(self, lines: list[str], spaced: bool, tag: str):
        self.lines, self.spaced, self.tag = lines, spaced, tag


class _Element:
    __slots__ = ("tag", "hidden", "parts")

    def __init__(self, tag: str, hidden: bool):
        self.tag, self.hidden, self.parts = tag, hidden, []


class _Renderer(HTMLParser):
    """Builds the tree on a stack of open elements and renders each element when it ends."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [_Element("", False)]
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in SPACED or tag in PLAIN) and tag not in CELLS and self.open["p"]:
            self._end({"p"}, CELLS | {"table", "caption"})
        if tag in IMPLIED:
            self._end(*IMPLIED[tag])
        if tag in VOID:
            if tag in ("br", "hr") and not self.stack[-1].hidden:
                self.stack[-1].parts.append("\0" if tag == "br" else _Block([], False, tag))
            return
        values = dict(attrs)
        hidden = self.stack[-1].hidden or tag in HIDDEN or "hidden" in values or bool(UNSEEN.search(values.get("style") or ""))
        self.stack.append(_Element(tag, hidden))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        inside = set() if tag in ("table", "body", "html") else {"table"} if tag in CELLS | GROUPS | {"tr", "caption"} else CELLS | {"table"}
        if self.open[tag]:
            self._end({tag}, inside)

    def handle_data(self, data: str) -> None:
        top = self.stack[-1]
        if not top.hidden:
            top.parts.append(data.replace("\0", "") if not self.open["pre"] else data.replace("\0", "").replace("\n", "\0").replace(" ", "\1"))

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """End the innermost open element among ``tags``, with all that is open in it."""
        if not any(self.open[t] for t in tags):
            return
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag in tags:
                while len(self.stack) > at:
                    self._close()
                return
            if self.stack[at].tag in limits:
                return

    def _close(self) -> None:
        element = self.stack.pop()
        self.open[element.tag] -= 1
        if element.hidden:
            return
        above = self.stack[-1].parts
        if element.tag in SPACED or element.tag in PLAIN:
            above.append(_block(element))
        else:
            above.extend(element.parts)

    def text(self) -> str:
        while len(self.stack) > 1:
            self._close()
        return "\n".join(_block(self.stack[0]).lines)


def _inline(parts: list[str]) -> list[str]:
    """Lines of running text: white space collapses, \\0 breaks the line and \\1 is a space to keep."""
    lines = [BLANK.sub(" ", line).strip(" ").replace("\1", " ").rstrip() for line in "".join(parts).split("\0")]
    while lines and not lines[-1]:
        lines.pop()
    return lines


def _block(element: _Element) -> _Block:
    blocks: list[_Block] = []
    running: list[str] = []
    for part in [*element.parts, None]:
        if isinstance(part, str):
            running.append(part)
            continue
        if running and (lines := _inline(running)):
            blocks.append(_Block(lines, False, ""))
        running = []
        if part is not None and (part.lines or part.tag in CELLS):
            blocks.append(part)
    tag = element.tag
    if tag == "tr":
        # Rows keep their cells apart until the whole table is known.
        return _Block([" ".join(line.strip() for line in b.lines if line) for b in blocks], False, tag)
    if tag in GROUPS and all(b.tag == "tr" for b in blocks):
        return _Block(blocks, False, "rows") if blocks else _Block([], False, tag)
    if tag == "table":
        rows = [r for b in blocks for r in (b.lines if b.tag == "rows" else [b])]
        cells = [r.lines for r in rows if r.tag == "tr"]
        widths = [min(ALIGNED, max(len(r[c]) for r in cells if c < len(r))) for c in range(max(map(len, cells), default=0))]
        lines = []
        for r in rows:
            aligned = r.tag == "tr"
            lines += [" | ".join(cell.ljust(w) for cell, w in zip(r.lines, widths, strict=False)).rstrip()] if aligned else r.lines
        return _Block(lines, True, tag)
    if tag in ("ul", "ol", "menu"):
        lines, number = [], 0
        for b in blocks:
            number += b.tag == "li"
            mark = ("- " if tag != "ol" else f"{number}. ") if b.tag == "li" else "  "
            lines += [(mark if i == 0 else " " * len(mark)) + line if line else line for i, line in enumerate(b.lines)]
        return _Block(lines, True, tag)
    spaced = tag in SPACED
    if len(blocks) == 1 and blocks[0].tag not in ("tr", "rows"):
        return _Block(blocks[0].lines, spaced or blocks[0].spaced, tag)
    lines = []
    for k, b in enumerate(blocks):
        if k and (b.spaced or blocks[k - 1].spaced):
            lines.append("")
        if b.tag == "rows":
            lines += [" | ".join(r.lines) for r in b.lines]
        else:
            lines += [" | ".join(b.lines)] if b.tag == "tr" else b.lines
    return _Block(lines, spaced or any(b.spaced for b in blocks), tag)


def render(html: str) -> str:
    """All visible text of a page."""
    page = _Renderer()
    page.feed(html)
    page.close()
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """Render every page: (page_id, text).

    ``pages`` needs page_id and html; other columns are ignored. End tags may be missing
    where HTML implies them, and stray ones are ignored. Text is left out only where a
    browser shows none: in scripts, styles, the head, and elements hidden by attribute or
    inline style. Null and empty pages give an empty text, repeated rows return repeatedly,
    and an empty table gives an empty result.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(html or "") for html in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("html").cast("string")).mapInArrow(read, "page_id long, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of all web pages."""
    return extract_text(table(spark, folder, "pages"))
