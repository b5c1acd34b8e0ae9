"""Parse HTML into rendered text lines, recording the tag count of each line.

Source line breaks are ignored, since many pages are served as a single line. A line here is the text between two
block boundaries. No DOM tree is built: each element only records the range of lines that it spans.
"""

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from patronlens.llm.html import markup


@dataclass(eq=False)
class Element:
    """An HTML element that spans the half-open line range ``[first, end)``.

    ``block`` is the nearest block, ``holder`` the nearest layout block (its container), and ``article`` and ``main``
    the nearest elements marked up with those roles. Each may be the element itself or one of its ancestors.
    """

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    holder: "Element | None" = None
    article: "Element | None" = None
    main: "Element | None" = None
    block: "Element | None" = None
    is_unseen: bool = False
    first: int = 0
    end: int = 0


@dataclass
class Line:
    text: str
    tags: int
    link_chars: int
    block: Element


class LineParser(HTMLParser):
    """Collects a page's ``lines``, its ``title``, and the blocks marked up as boilerplate (``furniture``)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.holder = root.block = root
        self.lines: list[Line] = []
        self.furniture: list[Element] = []
        self.title = ""
        self._stack = [root]
        self._open = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in markup.BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_line()
            self._end_implied(tag)
        self._tags += 1
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in markup.VOID_TAGS:
            attributes = dict(attrs)
            self._in_link = "href" in attributes if tag == "a" else self._in_link
            self._push(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not element.is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if self.rawdata.startswith("<") and len(self.rawdata) > 1:
            self.rawdata = ""  # The page was truncated inside a tag or a comment.
        super().close()
        while len(self._stack) > 1:
            self._pop()
        self._end_line()
        self._stack[0].end = len(self.lines)

    def _push(self, tag: str, attributes: markup.Attributes) -> None:
        parent = self._stack[-1]
        element = Element(
            tag,
            attributes.get("class") or "",
            parent,
            parent.holder,
            parent.article,
            parent.main,
        )
        element.first = len(self.lines)
        element.block = element if tag in markup.BLOCK_TAGS else parent.block
        element.is_unseen = parent.is_unseen or tag in markup.NON_TEXT_TAGS
        if tag not in ("html", "body") and (
            attributes or tag in markup.LAYOUT_BLOCK_TAGS
        ):
            self._note_role(element, attributes)
        if tag in markup.LAYOUT_BLOCK_TAGS:
            element.holder = element
        self._stack.append(element)
        self._open[tag] += 1

    def _note_role(self, element: Element, attributes: markup.Attributes) -> None:
        is_article = markup.is_article(element.tag, attributes)
        is_boilerplate = markup.is_boilerplate(
            element.tag, attributes, bool(element.article or element.main)
        )
        element.is_unseen |= markup.is_hidden(attributes)
        if element.tag not in markup.BLOCK_TAGS:
            element.is_unseen |= is_boilerplate and not (
                self._open["pre"] or self._open["code"]
            )
        elif (is_boilerplate and element.tag not in markup.HEADING_TAGS) or (
            is_article and element.article
        ):
            self.furniture.append(element)
        if is_article:
            element.article = element
        if markup.is_main(element.tag, attributes):
            element.main = element

    def _pop(self) -> Element:
        if self._stack[-1].tag in markup.BLOCK_TAGS:
            self._end_line()
        element = self._stack.pop()
        element.end = len(self.lines)
        self._open[element.tag] -= 1
        self._in_link = self._in_link and element.tag != "a"
        return element

    def _end_implied(self, tag: str) -> None:
        """Implicitly close a paragraph, list item or table cell whose end tag was omitted."""
        if tag != "br" and self._open["p"] and not self._stack[-1].is_unseen:
            self.handle_endtag("p")
        while self._stack[-1].tag in markup.IMPLIED_END_TAGS.get(tag, ()):
            self._pop()

    def _end_line(self) -> None:
        if self._stack[-1].is_unseen:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    min(self._link_chars, len(text)),
                    self._stack[-1].block,
                )
            )
            self._tags = 0
        self._pieces, self._link_chars, self._after_break = [], 0, False
