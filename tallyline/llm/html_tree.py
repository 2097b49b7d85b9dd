"""A lenient HTML parser that keeps what text extraction needs: nesting, tags, attributes and text.

Elements are stored in a flat list in document order, so an element's descendants are the range up
to its ``end`` and traversal needs no recursion. Any string can be parsed, in linear time.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import xxhash

# Elements without content, and elements that do not interrupt a line of text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small"
    " span strike strong sub sup time tt u var".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes. See Page._end_implied for paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|textarea)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?"
    r"|!--.*?(?:-->|\Z)"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# No code point has this many digits, and thousands of digits would exceed Python's int conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element. ``digest`` hashes the tags and text of its subtree, excluding attributes."""

    tag: str
    raw_attributes: str
    place: int
    parent: int
    block: int  # index of the nearest block element: the element itself, unless it is inline
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)

    @property
    def attributes(self) -> dict[str, str]:
        """Parsed attributes, with lowercased names and values."""
        return {
            name: "".join(values)
            for name, *values in _ATTRIBUTE.findall(self.raw_attributes.lower())
        }


class Page:
    """A parsed page: its ``elements`` under a synthetic root, and its text ``runs``.

    Each run is an (element index, decoded text) pair. Scripts, styles, the title and comments
    are dropped, and each block boundary adds a run containing a single space.
    """

    def __init__(self, source: str):
        root = Element("", "", place=0, parent=0, block=0)
        self.elements, self.runs = [root], []
        self._open = [root]
        self._open_by_tag = defaultdict(list, {"": [root]})
        position = 0
        for markup in _MARKUP.finditer(source):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(source[position:])
        self._close(root)

    def _add_text(self, raw: str) -> None:
        if raw:
            text = (
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            self.runs.append((self._open[-1].place, text))
            if stripped := text.strip():
                self._open[-1].content.append(stripped)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            if tag in ("br", "hr"):
                self.runs.append((self._open[-1].place, " "))
            return
        index = len(self.elements)
        block_index = self._open[-1].block
        if tag not in INLINE_TAGS:
            self._end_implied(tag)
            self.runs.append((self._open[-1].place, " "))
            block_index = index
        element = Element(tag, attributes, index, self._open[-1].place, block_index)
        self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)

    def _end_implied(self, tag: str) -> None:
        while True:
            block = self.elements[self._open[-1].block]
            closes_heading = block.tag in HEADINGS and (tag == "p" or tag in HEADINGS)
            if not (
                block.tag == "p"
                or closes_heading
                or block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                return
            self._close(block)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags are ignored, and an inline tag never closes a block."""
        open_elements = self._open_by_tag.get(tag)
        if open_elements and (
            tag not in INLINE_TAGS or open_elements[-1].block == self._open[-1].block
        ):
            self._close(open_elements[-1])

    def _close(self, outermost: Element) -> None:
        while not outermost.end:
            element = self._open.pop()
            self._open_by_tag[element.tag].pop()
            element.end = len(self.elements)
            if element.block == element.place:
                self.runs.append((element.parent, " "))
            if element.content:
                serialized = "\0".join([element.tag, *element.content]).encode()
                element.digest = xxhash.xxh3_64_intdigest(serialized) >> 1
                self.elements[element.parent].content.append(str(element.digest))
