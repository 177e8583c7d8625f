"""Parse HTML into leaf blocks of visible text, each with its ancestor tag path."""

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Block tags start a new text block, void tags have no content, and non-rendered tags hide theirs.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend
    li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style svg template title".split()
)

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"button", "label", "select", "textarea"},
    "head": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Truncate numeric character references: eight digits already exceed the Unicode range, and
# thousands would exceed Python's integer conversion limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_QUALIFIERS = frozenset(["has", "with", "without", "no", "category", "tag"])


class Block(NamedTuple):
    """A span of text uninterrupted by block-level elements.

    `path` contains the ancestor tags, their class name words prefixed with ".", and the block's own
    tag prefixed with ">". `ups` and `downs` count the levels ascended and descended from the
    previous block. Blocks with the same `container` are siblings.
    """

    text: str
    path: frozenset[str]
    link_share: float
    ups: int
    downs: int
    container: int


class _Element(NamedTuple):
    tag: str
    path: frozenset[str]
    number: int
    block_index: int
    level: int


@lru_cache(maxsize=4_096)
def _extend_path(path: frozenset[str], tag: str, names: str = "") -> frozenset[str]:
    features = {tag}
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if _QUALIFIERS.isdisjoint(words[:-1]):
            features.update(f".{word}" for word in words)
    return path if features <= path else path | features


def _extract_names(attributes: list[tuple[str, str | None]]) -> str:
    names = []
    for key, value in attributes:
        if key in _NAMING_ATTRIBUTES and value:
            names.append(value)
        elif (
            key == "hidden"
            or key == "style"
            and "display:none" in (value or "").replace(" ", "")
        ):
            names.append("hidden")
    return " ".join(names)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", frozenset(), 0, 0, 0)]
        self._open = Counter()
        self._elements = self._unseen = 0
        self._parts: list[str] = []
        self._owner: _Element | None = None
        self._linked = 0
        self._last_level = self._lowest_level = 0

    def end_block(self) -> None:
        if owner := self._owner:
            raw_text = "".join(self._parts)
            block = self._stack[owner.block_index]
            self.blocks.append(
                Block(
                    " ".join(raw_text.split()),
                    _extend_path(owner.path, f">{block.tag}"),
                    self._linked / len(raw_text),
                    self._last_level - self._lowest_level,
                    block.level - self._lowest_level,
                    self._stack[max(owner.block_index - 1, 0)].number,
                )
            )
            self._owner, self._linked = None, 0
            self._last_level = self._lowest_level = block.level
        self._parts.clear()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if closed_tag in _BLOCK_TAGS and not self._unseen:
                self.end_block()
            self._stack.pop()
            self._open[closed_tag] -= 1
            self._unseen -= closed_tag in _NON_RENDERED_TAGS
        self._lowest_level = min(self._lowest_level, self._stack[-1].level)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        stack = self._stack
        is_block = tag in _BLOCK_TAGS and not self._unseen
        if is_block:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                enclosing := stack[stack[-1].block_index].tag, ()
            ):
                self._close(enclosing)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent = stack[-1]
        names = _extract_names(attrs) if attrs and tag not in ("html", "body") else ""
        path = _extend_path(parent.path, tag, names)
        self._elements += 1
        block_index = len(stack) if is_block else parent.block_index
        stack.append(
            _Element(tag, path, self._elements, block_index, parent.level + is_block)
        )
        self._open[tag] += 1
        self._unseen += tag in _NON_RENDERED_TAGS

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` sections as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)
        elif tag == "p" and not self._unseen:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        self._parts.append(data)
        if data and not data.isspace():
            # Take the block's path from the outermost element that directly contains its text.
            if self._owner is None or self._stack[-1].number < self._owner.number:
                self._owner = self._stack[-1]
            if self._open["a"]:
                self._linked += len(data)


def parse_blocks(html: str | None) -> list[Block]:
    """Return blocks in document order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    markup = (html or "").removeprefix("\N{BYTE ORDER MARK}")
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", markup))
    # If the page is truncated inside a tag or comment, close() would emit that markup as text.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks
