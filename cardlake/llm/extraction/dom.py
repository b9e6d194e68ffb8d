"""Parse possibly malformed HTML into a tree of block elements whose leaves are blocks of visible text."""

import re
from collections import Counter
from html import unescape

from cardlake.llm.extraction.roles import (
    FIRST_BOILERPLATE_ROLE,
    HEADINGS,
    Role,
    classify_element,
)

BLOCK_TAGS = (
    *HEADINGS,
    *"p div section article main nav menu header footer aside form fieldset legend dialog".split(),
    *"ul ol li dl dt dd table caption thead tbody tfoot tr td th".split(),
    *"blockquote pre figure figcaption address details summary center hgroup".split(),
)
ROOT, TEXT, OTHER = range(3)
KINDS = {tag: kind for kind, tag in enumerate(BLOCK_TAGS, OTHER + 1)}

_NON_NESTING_TAGS = frozenset(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "button select datalist label svg template object video audio canvas".split()
)
_PHRASING_ONLY = frozenset(["p", *HEADINGS])
# The open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("tbody", "tfoot"), ("td", "th", "tr", "thead", "tbody")),
}
# Runs in linear time: possessive quantifiers prevent backtracking, and end of input terminates unclosed markup.
_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>]).*?(?:</\1(?:[\s/][^>]*+)?(?:>|\Z)|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python limits the length of integer strings. Truncating is safe, as eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_IGNORED = -1


class Tree:
    """The nodes of a page in document order: (parent, depth, kind, role, label, characters, linked characters).

    `texts` holds the text of each `TEXT` node, with character references decoded and whitespace collapsed.
    """

    def __init__(self, html: str):
        self.nodes = [(0, 0, ROOT, Role.NONE, -1, 0, 0)]
        self.texts: list[str] = []
        self._open = [("", 0)]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._linked = self._link_depth = 0

        parts = iter(_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}")))
        self._add_text(next(parts))
        for _, closing_slash, tag, attributes, text in zip(*[parts] * 5):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._open[-1][1] != _IGNORED and (self._pending or text.strip()):
            self._pending.append(text)
            if self._link_depth:
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if not self._pending:
            return
        decoded = [
            unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", part)) if "&" in part else part
            for part in self._pending
        ]
        if text := " ".join("".join(decoded).split()):
            self._add_node(TEXT, Role.NONE, -1, len(text), min(self._linked, len(text)))
            self.texts.append(text)
        self._pending, self._linked = [], 0

    def _add_node(
        self, kind: int, role: Role, label: int, n_chars: int = 0, n_link_chars: int = 0
    ) -> None:
        parent = self._open[-1][1]
        if parent == _IGNORED:
            parent = next(node for _, node in reversed(self._open) if node != _IGNORED)
        self.nodes.append(
            (
                parent,
                self.nodes[parent][1] + 1,
                kind,
                role,
                label,
                n_chars,
                n_link_chars,
            )
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _NON_NESTING_TAGS:
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_block()
            elif tag == "body":
                self.nodes[0] = (
                    0,
                    0,
                    ROOT,
                    Role.NONE,
                    classify_element(tag, attributes)[2],
                    0,
                    0,
                )
        elif tag in KINDS:
            self._start_block(tag, *classify_element(tag, attributes))
        elif not attributes.endswith(('"/', "'/", " /")) and attributes != "/":
            self._start_inline(tag, *classify_element(tag, attributes))
            if tag == "a" and "href" in attributes.lower():
                self._link_depth = len(self._open)

    def _start_block(self, tag: str, role: Role, hidden: bool, label: int) -> None:
        while (
            open_tag := self._open[-1][0]
        ) in _PHRASING_ONLY or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_last()
        if hidden or self._open[-1][1] == _IGNORED:
            self._push(tag, _IGNORED)
            return
        self._end_block()
        if role == Role.HEADER and self._open_tags["article"]:
            role = Role.HEADLINE
        self._add_node(KINDS.get(tag, OTHER), role, label)
        self._push(tag, len(self.nodes) - 1)

    def _start_inline(self, tag: str, role: Role, hidden: bool, label: int) -> None:
        """Open an inline element, creating a node only if it is between blocks and has a boilerplate role or label."""
        parent_tag, parent_node = self._open[-1]
        if hidden or tag in _NON_PROSE_TAGS:
            self._push(tag, _IGNORED)
        elif (role >= FIRST_BOILERPLATE_ROLE or label >= 0) and not (
            self._pending or parent_tag in _PHRASING_ONLY or self._open_tags["pre"]
        ):
            self._start_block(tag, role, hidden, label)
        elif self._open_tags.get(tag):
            self._push(tag, parent_node)

    def _push(self, tag: str, node: int) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag in HEADINGS and self._open[-1][0] in HEADINGS:
            self._close_last()
        elif self._open_tags.get(tag):
            while self._close_last() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close_last(self) -> str:
        tag, node = self._open[-1]
        if node not in (_IGNORED, self._open[-2][1]):
            self._end_block()
        self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag
