"""Parse HTML into trees of block elements, with the text runs between them as leaves.

Inline markup creates no nodes. Content that a browser doesn't render as text is skipped: comments, scripts, styles,
the title, graphics and the contents of form controls. Malformed markup never raises and is parsed in linear time.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level HTML elements that can have content.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_NON_RENDERED_TAGS = "audio canvas iframe noembed noframes noscript script select style svg template textarea title video"
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
} | dict.fromkeys([*HEADINGS, "p"], HEADINGS)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS.split()
}
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{64,};?")


@dataclass
class Forest:
    """DOM nodes for a batch of pages, in document order. Node ``i``'s subtree spans the range ``[i, ends[i])``."""

    tags: list[str] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    inline_tags: list[int] = field(default_factory=list)

    def add_page(self, html: str) -> None:
        """Parse a page and append its tree. The root's parent index is -1."""
        _PageParser(self).read(html)

    def add_node(
        self,
        tag: str,
        attributes: str,
        parent: int,
        text: str = "",
        link_chars: int = 0,
        inline_tags: int = 0,
    ) -> int:
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.parents.append(parent)
        self.ends.append(len(self.tags))
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.inline_tags.append(inline_tags)
        return len(self.tags) - 1


class _PageParser:
    def __init__(self, forest: Forest):
        self._forest = forest
        self._open = [forest.add_node("body", "", -1)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._inline_tags = 0
        self._in_link = False
        self._never_ended: set[str] = set()

    def read(self, html: str) -> None:
        pos = 1 if html.startswith("\ufeff") else 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS or "-" in tag:
                self._end_run()
                if is_end_tag:
                    self._end_element(tag)
                else:
                    self._start_element(tag, attributes)
            elif tag in _BREAK_TAGS:
                self._end_run()
            elif tag in _CLOSING_TAG_PATTERNS:
                if not is_end_tag and not attributes.endswith("/"):
                    pos = self._skip(html, tag, pos)
            elif tag:
                self._inline_tags += not is_end_tag
                if tag == "a":
                    self._in_link = not is_end_tag and "href" in attributes.lower()
        self._add_text(html[pos:])
        self._end_run()
        while self._open:
            self._pop()

    def _skip(self, html: str, tag: str, pos: int) -> int:
        """Return the end offset of a non-rendered element.

        An unclosed script or style extends to the end of the page. Other unclosed elements are treated as empty.
        """
        if tag not in self._never_ended and (
            end_tag := _CLOSING_TAG_PATTERNS[tag].search(html, pos)
        ):
            return end_tag.end()
        self._never_ended.add(tag)
        return len(html) if tag in ("script", "style") else pos

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
        self._parts.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def _end_run(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self._forest.add_node(
                    TEXT, "", self._open[-1], text, link_chars, self._inline_tags
                )
            self._parts = []
        self._link_chars = self._inline_tags = 0

    def _start_element(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            current_tag := self._forest.tags[self._open[-1]]
        ) == "p" or current_tag in tags_to_close:
            self._pop()
        self._open.append(self._forest.add_node(tag, attributes, self._open[-1]))
        self._open_tags[tag] += 1

    def _end_element(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
            self._in_link = False

    def _pop(self) -> str:
        node = self._open.pop()
        self._forest.ends[node] = len(self._forest.tags)
        self._open_tags[self._forest.tags[node]] -= 1
        return self._forest.tags[node]
