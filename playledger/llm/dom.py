"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa

from playledger.llm.page_names import (
    CAPTION_PATTERN,
    MAX_CAPTION_CHARS,
    names_from_id,
    tokenize_name,
    get_representative_names,
)
from playledger.llm.words import as_list

TEXT_TAG = "#text"

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|(?:svg|iframe)(?![^<>]*/>))(?=[\s>/])"
    r"[^>]*+>?(.*?)(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTR_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_ID_ATTR_PATTERN = re.compile(
    r"""(?:^|\s)id\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# A short aria-label names a page region, while a longer one describes its content.
_SHORT_ARIA_LABEL_PATTERN = re.compile(
    r"""\saria-label\s*=\s*("[^"]{1,24}"|'[^']{1,24}')""", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}")
_HIDDEN_ATTR_PATTERN = re.compile(
    r"""(?:^|["']\s|^\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true"""
    r"|display\s*:\s*none|visibility\s*:\s*hidden",
    re.IGNORECASE,
)

_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p
    pre section select summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Treated as block elements inside a form, and as inline text inside a sentence.
_CONTROL_TAGS = frozenset(("button", "label"))
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}


class Node(NamedTuple):
    """An element or a text block.

    ``names`` holds the tokens of its class, id, role and label. Inline and custom elements do not
    become nodes; their names are inherited by the nodes they fully contain.
    """

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0


def _decode_entities(raw: str) -> str:
    # Python rejects integer strings with thousands of digits, which are invalid code points anyway.
    return (
        unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("&#xFFFD", raw)) if "&" in raw else raw
    )


@lru_cache(maxsize=4096)
def _extract_id_words(attributes: str) -> tuple[str, ...]:
    return tokenize_name(" ".join(_ID_ATTR_PATTERN.findall(attributes)))


@lru_cache(maxsize=4096)
def _extract_names(tag: str, attributes: str, with_id: bool = True) -> tuple[str, ...]:
    custom_tags = [tag] if "-" in tag else []
    values = " ".join(
        custom_tags
        + _NAME_ATTR_PATTERN.findall(attributes)
        + _SHORT_ARIA_LABEL_PATTERN.findall(attributes)
    )
    hidden = ["hidden"] if _HIDDEN_ATTR_PATTERN.search(attributes) else []
    return (
        *tokenize_name(values),
        *names_from_id(_extract_id_words(attributes) if with_id else ()),
        *hidden,
    )


class _InlineElementStack:
    """A stack of the open inline elements that have names.

    Unnamed elements nested in one with the same tag are tracked too, so end tags match correctly.
    """

    def __init__(self):
        self._open: list[Node] = []
        self._tags: Counter[str] = Counter()

    def names_in(self, block_index: int) -> tuple[str, ...]:
        return (
            self._open[-1].names
            if self._open and self._open[-1].parent == block_index
            else ()
        )

    def start(self, block_index: int, tag: str, names: tuple[str, ...]) -> None:
        if names or self._tags[tag]:
            self._open.append(
                Node(
                    block_index,
                    tag,
                    names + get_representative_names(self.names_in(block_index)),
                )
            )
            self._tags[tag] += 1

    def end(self, tag: str) -> None:
        while self._tags[tag] and self._close_innermost() != tag:
            pass

    def end_all_in(self, block_index: int) -> None:
        while self._open and self._open[-1].parent == block_index:
            self._close_innermost()

    def _close_innermost(self) -> str:
        tag = self._open.pop().tag
        self._tags[tag] -= 1
        return tag


class Page:
    """A parsed HTML page, with its ``title`` and its ``nodes`` in document order, root first."""

    def __init__(self, html: str | None):
        self.nodes, self.title = [Node(-1, "body")], ""
        self._open, self._open_tags = [0], Counter()
        self._inline = _InlineElementStack()
        self._pieces: list[str] = []
        self._text_names: set[str] | None = None
        self._link_chars, self._in_link = 0, False
        self._hiding: list[str] = []
        # Start tag attributes by node index, for elements that have an id but no text yet.
        self._anchors: dict[int, str] = {}

        html, offset = html or "", 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            raw_text_tag, content, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_text_tag and raw_text_tag.lower() == "title":
                self.title = self.title or " ".join(_decode_entities(content).split())
        self._add_text(html[offset:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        if self._hiding:
            return
        self._pieces.append(_decode_entities(raw))
        if visible_chars := len(self._pieces[-1].strip()):
            self._link_chars += visible_chars * self._in_link
            names = set(self._inline.names_in(self._open[-1]))
            self._text_names = (
                names if self._text_names is None else names & self._text_names
            )

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            names = tuple(sorted(self._text_names))
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(Node(self._open[-1], TEXT_TAG, names, text, link_chars))
            self._disregard_anchors(text)
        self._pieces, self._text_names, self._link_chars, self._hiding = [], None, 0, []

    def _disregard_anchors(self, text: str) -> None:
        """Ignore ids that match their element's heading: they are link targets, not region names."""
        anchors, self._anchors = self._anchors, {}
        if not anchors or self.nodes[self._open[-1]].tag not in _HEADING_TAGS:
            return
        if len(text) <= MAX_CAPTION_CHARS and CAPTION_PATTERN.fullmatch(text):
            return
        heading_tokens = tokenize_name(text)
        for node_index, attributes in anchors.items():
            if _extract_id_words(attributes) == heading_tokens:
                node = self.nodes[node_index]
                inherited_names = node.names[
                    len(_extract_names(node.tag, attributes)) :
                ]
                own_names = _extract_names(node.tag, attributes, with_id=False)
                self.nodes[node_index] = node._replace(
                    names=own_names + inherited_names
                )

    def _in_sentence(self) -> bool:
        follows_word = self._text_names is not None and self._pieces[-1][-1:].isspace()
        in_paragraph = self.nodes[self._open[-1]].tag == "p"
        return (follows_word or in_paragraph) and not self._open_tags["form"]

    def _close_innermost(self) -> str:
        self._inline.end_all_in(self._open[-1])
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not (tag in _CONTROL_TAGS and self._in_sentence()):
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self.nodes[self._open[-1]].tag
            ) == "p" or current_tag in tags_to_close:
                self._close_innermost()
            names = _extract_names(tag, attributes) + self._inline.names_in(
                self._open[-1]
            )
            self.nodes.append(Node(self._open[-1], tag, names))
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
            if _extract_id_words(attributes):
                self._anchors[self._open[-1]] = attributes
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag == "input":
            self.nodes.append(Node(self._open[-1], tag))
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._in_link = self._in_link or tag == "a"
            if not attributes.endswith("/"):
                with_id = self.nodes[self._open[-1]].tag not in _HEADING_TAGS
                self._inline.start(
                    self._open[-1], tag, _extract_names(tag, attributes, with_id)
                )
            if (
                tag in self._hiding[:1]
                or not self._hiding
                and _HIDDEN_ATTR_PATTERN.search(attributes)
            ):
                self._hiding.append(tag)

    def _end(self, tag: str) -> None:
        self._inline.end(tag)
        if self._open_tags[tag]:
            self._end_block()
            while self._close_innermost() != tag:
                pass
        elif tag in self._hiding[:1]:
            self._hiding.pop()
        self._in_link = self._in_link and tag not in ("a", "li", "td", "nav")


def visible_texts(pages: pa.Array) -> pa.Array:
    """Return the text of each page, with one text block per line."""
    blocks = (
        [node.text for node in Page(html).nodes if node.text] for html in as_list(pages)
    )
    return pa.array(map("\n".join, blocks), pa.string())
