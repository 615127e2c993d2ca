"""Split an HTML page into blocks of visible text, each with its position in the element tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# HTML elements, grouped by how they affect text extraction.
_RAW_TEXT = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_LEVEL_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    name: tags for tags in ({"li"}, {"dt", "dd"}, {"td", "th"}) for name in tags
} | {"tr": {"td", "th", "tr"}}

# Tags and role, class or id keywords that commonly identify page regions.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_NAME = re.compile(r"(article|entry|post|story)([-_]*(body|content|text))?")
_MAIN_NAME = re.compile(r"(main|content|page(?=.))([-_]*(body|content|text))?")
_DESCRIPTIVE_NAME = re.compile(r"(category|has|is|no|tag|with|without)[-_]")


class Region(Enum):
    """The type of a page region, inferred from its markup.

    ``MAIN`` may contain more than the article. A ``FORM`` is boilerplate unless it wraps ``MAIN`` or ``ARTICLE``.
    """

    UNMARKED = auto()
    MAIN = auto()
    ARTICLE = auto()
    FORM = auto()
    BOILERPLATE = auto()
    INVISIBLE = auto()


@dataclass(eq=False, slots=True)
class Element:
    """An element that starts a block or a region. Plain inline elements are not tracked."""

    name: str
    region: Region
    parent: "Element | None" = None
    depth: int = 0

    def steps_to(self, other: "Element", limit: int) -> int:
        """Return the tree distance to ``other``, capped at ``limit``."""
        node, distance = self, 0
        while node is not other and distance < limit:
            node, other = (
                (node.parent, other)
                if node.depth >= other.depth
                else (node, other.parent)
            )
            distance += 1
        return distance

    def lies_in(self, other: "Element", limit: int) -> bool:
        """Return whether this element is ``other`` or a descendant at most ``limit`` levels below it."""
        return 0 <= self.depth - other.depth == self.steps_to(other, limit + 2) <= limit


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def split_into_blocks(page: str) -> list[Block]:
    """Return the page's text blocks in order. Unmatched end tags are ignored; unclosed elements run to the end."""
    builder, position = _BlockBuilder(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, name, attributes = markup.groups("")
        name = name.lower()
        if is_end_tag:
            builder.end(name)
        elif name in _RAW_TEXT and not attributes.endswith("/"):
            position = _RAW_TEXT[name].search(page, position).start()
        elif name:
            builder.start(name, attributes)
    builder.add_text(page[position:])
    builder.end_block()
    return builder.blocks


@lru_cache(maxsize=4096)
def _classify_region(name: str, attributes: str, outer: Region) -> Region:
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    hidden = "hidden" in attrs or re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style", "")
    )
    if outer is Region.INVISIBLE or name in _NON_PROSE_TAGS or hidden:
        return Region.INVISIBLE
    if name in ("html", "body"):
        return outer
    if "main" in (name, attrs.get("role")):
        return outer if outer is Region.ARTICLE else Region.MAIN
    # Ignore a heading's id: it is usually a slug of the heading text and does not indicate a role.
    keys = (
        ("role", "class", "itemprop")
        if re.fullmatch("h[1-6]", name)
        else ("role", "class", "itemprop", "id")
    )
    tokens = [
        token
        for key in keys
        for token in attrs.get(key, "").split()
        if not _DESCRIPTIVE_NAME.match(token)
    ]
    words = set(re.findall("[a-z]+", " ".join(tokens)))
    is_page_header = "header" in {name, *words} and outer not in (
        Region.MAIN,
        Region.ARTICLE,
    )
    if (
        outer is Region.BOILERPLATE
        or name in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or is_page_header
    ):
        return Region.BOILERPLATE
    if (
        name == "article"
        or name in _BLOCK_LEVEL_TAGS
        and any(map(_ARTICLE_NAME.fullmatch, tokens))
    ):
        return Region.ARTICLE
    if (
        outer is not Region.ARTICLE
        and name in _BLOCK_LEVEL_TAGS
        and any(map(_MAIN_NAME.fullmatch, tokens))
    ):
        return Region.MAIN
    return Region.FORM if name == "form" else outer


class _BlockBuilder:
    def __init__(self):
        self.blocks: list[Block] = []
        self._current = Element("", Region.UNMARKED)
        self._open = Counter()
        self._link_holder: Element | None = None
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, raw: str) -> None:
        if self._current.region is not Region.INVISIBLE:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("&#xFFFD;", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            if self._link_holder:
                self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(1.0, self._linked / len(text)), self._current)
                )
            self._parts, self._linked = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_LEVEL_TAGS:
            self.end_block()
            while (
                self._current.name == "p"
                or self._current.name in _IMPLIED_END_TAGS.get(name, ())
            ):
                self._leave()
        elif name == "br":
            self._parts.append(" ")
        elif name == "a":
            self._link_holder = self._current if "href" in attributes.lower() else None
        elif attributes.endswith("/") or self._open["pre"]:
            return
        if name not in _VOID_TAGS:
            region = _classify_region(name, attributes, self._current.region)
            # Also track an inline element nested in a tracked element with the same tag, so that end tags match up.
            if (
                name in _BLOCK_LEVEL_TAGS
                or region is not self._current.region
                or self._open[name]
            ):
                self._enter(
                    Element(name, region, self._current, self._current.depth + 1)
                )

    def end(self, name: str) -> None:
        if name == "a":
            self._link_holder = None
        if self._open[name]:
            while self._leave() != name:
                continue
        elif name in _BLOCK_LEVEL_TAGS or name == "br":
            self.end_block()

    def _enter(self, element: Element) -> None:
        if element.region is not Region.INVISIBLE:
            self.end_block()
        self._open[element.name] += 1
        self._current = element

    def _leave(self) -> str:
        element = self._current
        if element.region is not Region.INVISIBLE:
            self.end_block()
        if element is self._link_holder:
            self._link_holder = None
        self._open[element.name] -= 1
        self._current = element.parent
        return element.name
