"""Parse possibly malformed HTML into text blocks with structural metadata."""

from __future__ import annotations

import html
import re
import string
from collections import defaultdict
from dataclasses import dataclass, field

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | frozenset("p li dt dd blockquote pre figcaption caption".split())

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"

# An element's role is inferred from its tag or from keywords in its class, id or role attribute.
_TAG_ROLES = {"article": ARTICLE, "main": MAIN, "header": HEADER} | dict.fromkeys(
    "nav aside footer form menu dialog fieldset".split(), FURNITURE
)
_HEADER_WORDS = frozenset("header masthead".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice
    alert disclaimer copyright nav navbar navigation menu topbar breadcrumb breadcrumbs pagination pager sidebar aside
    complementary widget footer contentinfo comment comments reply replies discussion share sharing social related
    newsletter subscribe signup popup modal dialog""".split()
)

# Modifier names such as "has-sidebar" and "tag-cookies" describe an element's contents or topic, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category|topic)[-_]\S*", re.IGNORECASE
)

_BLOCK_TAGS = TEXT_TAGS.union(
    _TAG_ROLES,
    "html body div section ul ol dl table thead tbody tfoot tr td th figure address center details summary hr".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "button select svg canvas audio video object template".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noframes noembed".split()
}
# Start tag -> (tags it implicitly closes, container tags that prevent this if opened in between).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    "a": (("a",), ()),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Block:
    """The text between two block-level tags.

    Attributes:
        tag: Tag of the innermost enclosing block-level element.
        path: ID of the DOM path (tags, classes and ids of block-level ancestors), shared by an article's paragraphs.
        shared_depth: Number of ancestors shared with the previous block.
    """

    text: str
    link_density: float
    tag: str
    path: int
    shared_depth: int


@dataclass
class Page:
    """A page's text blocks and, for each role, the block ranges spanned by elements with that role."""

    blocks: list[Block] = field(default_factory=list)
    regions: dict[str, list[range]] = field(default_factory=lambda: defaultdict(list))


def parse_page(source: str) -> Page:
    """Parse HTML into blocks in linear time, skipping scripts, styles, comments, controls and hidden elements."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(source, position):
        parser.add_text(source[position : markup.start()])
        position = markup.end()
        is_end_tag = markup[1]
        tag = (markup[2] or "").lower()
        attributes = markup[3]
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(source[position:])
    return parser.finish()


@dataclass
class _Element:
    tag: str = ""
    block_tag: str = ""
    path: int = 0
    role: str | None = None
    first_block: int = 0
    in_link: bool = False
    unread: bool = False


class _PageParser:
    """Parser that tracks a stack of open elements and implicitly closes unclosed ones."""

    def __init__(self) -> None:
        self._page = Page()
        self._stack = [_Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._paths: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._link_chars = self._shared_depth = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].unread:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._stack[-1].in_link:
                self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _IMPLICIT_CLOSE_RULES:
            item_depth, scope_depth = (
                max(map(self._depth_of, tags), default=0)
                for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            if item_depth > scope_depth:
                self._close_from(item_depth)
        if tag in _BLOCK_TAGS:
            self.close("p")
            self._end_block()
        if tag not in _VOID_TAGS and not (
            attribute_text.endswith("/") and tag in _SKIPPED_TAGS
        ):
            self._depths[tag].append(len(self._stack))
            self._stack.append(self._element(tag, attribute_text))

    def close(self, tag: str) -> None:
        if depth := self._depth_of(tag):
            self._close_from(depth)

    def finish(self) -> Page:
        self._close_from(1)
        self._end_block()
        return self._page

    def _depth_of(self, tag: str) -> int:
        return self._depths[tag][-1] if self._depths[tag] else 0

    def _element(self, tag: str, attribute_text: str) -> _Element:
        parent = self._stack[-1]
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        role = _get_role(tag, attributes)
        in_link = parent.in_link or tag == "a" and "href" in attributes
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        skip_text = parent.unread or hidden or tag in _SKIPPED_TAGS
        if tag not in _BLOCK_TAGS:
            in_code = self._depth_of("pre") or self._depth_of("code")
            skip_text |= role == FURNITURE and not in_code
            return _Element(
                tag, parent.block_tag, parent.path, in_link=in_link, unread=skip_text
            )
        id_prefix = (
            attributes.get("id", "").rstrip(string.digits) if tag == "div" else ""
        )
        path_key = parent.path, tag, attributes.get("class"), id_prefix
        path = self._paths.setdefault(path_key, len(self._paths) + 1)
        return _Element(
            tag, tag, path, role, len(self._page.blocks), in_link, skip_text
        )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._stack.pop()
            self._depths[element.tag].pop()
            self._shared_depth = min(self._shared_depth, len(self._stack))
            if element.role:
                self._page.regions[element.role].append(
                    range(element.first_block, len(self._page.blocks))
                )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._stack[-1]
            self._page.blocks.append(
                Block(
                    text,
                    self._link_chars / len(text),
                    parent.block_tag,
                    parent.path,
                    self._shared_depth,
                )
            )
            self._shared_depth = len(self._stack)
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _get_role(tag: str, attributes: dict[str, str]) -> str | None:
    if attributes and tag not in ("html", "body", "main"):
        names = " ".join(
            attributes.get(name, "")
            for name in ("class", "role", *(() if tag in HEADINGS else ("id",)))
        )
        words = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_NAME_PATTERN.sub("", names)
            )
        }
        if words & _BOILERPLATE_WORDS:
            return FURNITURE
        if words & _HEADER_WORDS:
            return HEADER
        if attributes.get("role") in (ARTICLE, MAIN):
            return attributes["role"]
    return _TAG_ROLES.get(tag)
