"""Parse HTML into text blocks, each with its enclosing elements. Malformed markup is tolerated."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that contain body text, or group it into lists, tables and figures.
TEXT_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr th td hgroup".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    TEXT_TAGS
    | _BOILERPLATE_TAGS
    | {*"body main article section div center address details summary".split()}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head".split()
)
_IGNORED_TAGS = frozenset("button select svg canvas object audio video".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = """
    nav navbar navigation menu breadcrumbs? pagination pager toolbar topbar header masthead footer contentinfo
    copyright sidebar side aside complementary widgets? related recommended ads? advert\\w* sponsor\\w* promo\\w*
    banner cookies? consent notices? newsletter subscribe signup popup modal dialog share sharing social
    comments? commentlist reply replies respond discussion"""
_BOILERPLATE_NAME = re.compile(
    rf"(?<![a-z0-9])(?<!has-)(?<!with-)(?<!no-)(?:{'|'.join(_BOILERPLATE_KEYWORDS.split())})(?![a-z0-9])"
)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|template|iframe)(?![^\s/>]).*?(?:</\1\s*+>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,}+;?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the blocks from index ``first`` to ``stop`` (exclusive).

    ``box`` is the nearest block-level element, possibly this one. ``parent`` is the nearest block-level ancestor.
    """

    tag: str
    label: str = ""
    parent: "Element | None" = None
    box: "Element | None" = None
    article: "Element | None" = None
    is_mute: bool = False
    is_link: bool = False
    first: int = 0
    stop: int = 0

    @property
    def signature(self) -> str:
        """The tag name and CSS classes as a single token."""
        return f"<{self.tag}.{self.label}>"


class Block(NamedTuple):
    """The text between two block boundaries, with its link density and enclosing block-level element."""

    text: str
    link_share: float
    box: Element


@dataclass
class Page:
    """A parsed page: blocks in document order, boilerplate elements (``chrome``) and main-content landmarks."""

    blocks: list[Block] = field(default_factory=list)
    chrome: list[Element] = field(default_factory=list)
    landmarks: list[Element] = field(default_factory=list)


class _PageParser:
    def __init__(self):
        root = Element("page")
        root.parent = root.box = root
        self.page = Page()
        self.open = [root]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        if not self.open[-1].is_mute:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self.pieces.append(text)
            self.link_chars += len(text.strip()) if self.open[-1].is_link else 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.blocks.append(
                    Block(
                        text, min(self.link_chars / len(text), 1.0), self.open[-1].box
                    )
                )
            self.pieces, self.link_chars = [], 0

    def close_last(self) -> Element:
        if self.open[-1].box is self.open[-1]:
            self.end_block()
        element = self.open.pop()
        element.stop = len(self.page.blocks)
        self.open_tags[element.tag] -= 1
        return element

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        # An inline end tag never closes a block-level element.
        while self.open_tags[tag] and (
            tag in _BLOCK_TAGS or self.open[-1].box is not self.open[-1]
        ):
            if self.close_last().tag == tag:
                return

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and raw_attrs.endswith("/")):
            return
        while is_block and self.open[-1].box.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, "").split(),
        ):
            self.end_tag(self.open[-1].box.tag)

        attrs = {
            name.lower(): "".join(value_groups)
            for name, *value_groups in _ATTRIBUTE.findall(raw_attrs)
        }
        parent = self.open[-1]
        element = Element(
            tag,
            ".".join(attrs.get("class", "").split()),
            parent.box,
            first=len(self.page.blocks),
        )
        element.box = element if is_block else parent.box
        element.article = parent.article or (element if tag == "article" else None)
        element.is_link = "href" in attrs or (parent.is_link and tag != "p")
        is_hidden = "hidden" in attrs or (
            "style" in attrs and _INVISIBLE_STYLE.search(attrs["style"].lower())
        )
        element.is_mute = parent.is_mute or tag in _IGNORED_TAGS or bool(is_hidden)
        if tag in ("h1", "main"):
            self.page.landmarks.append(element)
        elif (
            is_block
            and tag != "body"
            and _is_boilerplate(tag, attrs, in_article=parent.article is not None)
        ):
            self.page.chrome.append(element)
        self.open.append(element)
        self.open_tags[tag] += 1


def _is_boilerplate(tag: str, attrs: dict[str, str], in_article: bool) -> bool:
    """Check for boilerplate. Within an article, a header counts as content and a nested article as a user comment."""
    hints = {tag} & _BOILERPLATE_TAGS
    if attrs:
        names = " ".join(
            attrs.get(name, "")
            for name in ("class", "role", *(() if tag in HEADINGS else ("id",)))
        )
        hints |= set(
            _BOILERPLATE_NAME.findall(
                re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
            )
        )
    return tag == "article" or bool(hints - {"header"}) if in_article else bool(hints)


def parse_page(html: str) -> Page:
    """Parse HTML into blocks, decoding character references, collapsing whitespace and dropping hidden content."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            parser.add_text(html[offset : match.start()])
        _, slash, tag, raw_attrs = match.groups()
        if tag and slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), raw_attrs)
        offset = match.end()
    parser.add_text(html[offset:])
    while parser.open:
        parser.close_last()
    return parser.page
