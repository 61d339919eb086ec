"""Parse HTML into blocks of visible text, each annotated with its position in the page layout."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML element categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary tbody tfoot thead tr ul".split()
)
_LANDMARK_TAGS = set("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _LANDMARK_TAGS | set(
    "article center details div fieldset form main section table td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = {"html", "head", "body"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in a role, class or id attribute that indicate boilerplate rather than article content.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu menubar modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}\b|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Very long character references can exceed Python's int conversion limit; browsers render them as U+FFFD.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
_MAX_COUNTED_SIBLINGS = 6


class Block(NamedTuple):
    """A block of visible text.

    ``slot`` is a hash of the DOM path, shared by blocks in the same region of the same layout. The flags are derived
    from the markup; ``in_furniture`` marks boilerplate.
    """

    words: list[str]
    tag: str
    slot: int
    is_link: bool
    in_article: bool
    in_furniture: bool


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    slot: int = 0
    hints: frozenset[str] = frozenset()
    unseen: bool = False
    in_link: bool = False
    in_code: bool = False
    in_main: bool = False
    in_article: bool = False
    in_furniture: bool = False
    in_article_header: bool = False
    holds_main: bool = False
    holds_title: bool = False
    word_count: int = 0
    children: dict[str, int] = field(default_factory=dict)


def parse_html_blocks(html: str) -> list[Block]:
    """Return the text blocks of a page in document order. Unclosed, unmatched and truncated tags are tolerated."""
    parser = _BlockParser()
    parser.read(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    _mark_boilerplate(parser.elements)

    def is_boilerplate(element: _Element) -> bool:
        return (
            element.in_furniture
            or element.in_article_header
            and element.tag not in _HEADING_TAGS
        )

    has_article = any(
        element.in_article and not is_boilerplate(element)
        for _, element, _ in parser.blocks
    )
    return [
        Block(
            words,
            element.tag,
            element.slot,
            is_link,
            element.in_article if has_article else element.in_main,
            is_boilerplate(element),
        )
        for words, element, is_link in parser.blocks
    ]


class _BlockParser:
    """A lenient HTML parser that collects text blocks.

    ``html.parser`` is not used because some Python versions raise on malformed markup or emit it as text.
    """

    def __init__(self):
        self._current = _Element("")
        self._current.block = self._current
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._has_plain_text = False
        self.elements = [self._current]
        self.blocks: list[tuple[list[str], _Element, bool]] = []

    def read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["slash"]:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not markup["attributes"].endswith(
                "/"
            ):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag:
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _BLOCK_TAGS and not (
            self._current.unseen and not self._current.block.unseen
        ):
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._current.block.tag)
        if (
            tag not in _VOID_TAGS
            and tag not in _IGNORED_TAGS
            and not _SELF_CLOSING_PATTERN.search(raw_attributes)
        ):
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            self._current = _create_child_element(self._current, tag, attributes)
            self._open[tag] += 1
            self.elements.append(self._current)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._current.block is self._current:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _add_text(self, text: str) -> None:
        if text and not self._current.unseen:
            self._parts.append(unescape(text))
            self._has_plain_text |= not self._current.in_link and any(
                map(str.isalnum, self._parts[-1])
            )

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            self.blocks.append((words, self._current.block, not self._has_plain_text))
            self._current.block.word_count += len(words)
        self._parts, self._has_plain_text = [], False


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> _Element:
    identifiers = " ".join(attributes.get(name, "") for name in ("role", "class", "id"))
    tokens = frozenset(
        token.lower() for token in _IDENTIFIER_WORD_PATTERN.findall(identifiers)
    )
    role = attributes.get("role", tag)
    hints = (tokens & _BOILERPLATE_KEYWORDS) | ({tag} & {*_LANDMARK_TAGS, "form"})
    child = _Element(tag, parent, parent.block, parent.slot, hints)
    child.holds_main, child.holds_title = "main" in (tag, role), tag == "h1"
    child.in_main = parent.in_main or child.holds_main
    child.in_article = parent.in_article or "article" in (tag, role)
    child.in_code = parent.in_code or tag in ("pre", "code")
    child.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    child.unseen = parent.unseen or tag in _NON_CONTENT_TAGS or bool(is_hidden)

    # Ignore keyword hints here: heading ids usually repeat the heading text, and syntax highlighters
    # give code comments a "comment" class.
    if tag in _HEADING_TAGS or parent.block.tag in _HEADING_TAGS or child.in_code:
        child.hints &= {tag}
    if tag in _BLOCK_TAGS:
        child.block = child
        if tag in _CONTAINER_TAGS and not tokens:
            parent.children[tag] = min(
                parent.children.get(tag, 0) + 1, _MAX_COUNTED_SIBLINGS
            )
            child.slot = _slot(parent, tag, str(parent.children[tag]))
        elif tag in _CONTAINER_TAGS or "class" in attributes:
            child.slot = _slot(parent, tag, *sorted(tokens))
    elif child.hints and tag in ("a", "span", "ins"):
        child.unseen = True
    return child


def _slot(parent: _Element, *tokens: str) -> int:
    """Return a 63-bit hash of the DOM path. Unlike the built-in ``hash``, it is stable across processes."""
    return (
        xxh3_64_intdigest(
            " ".join([str(parent.slot), *tokens]).encode(errors="replace")
        )
        >> 1
    )


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag elements as boilerplate based on their hints, unless they wrap the article (e.g. ``with-sidebar``)."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.word_count += element.word_count
        element.parent.holds_main |= element.holds_main
        element.parent.holds_title |= element.holds_title
    for element in descendants:
        parent = element.parent
        word_ratio = element.word_count / max(root.word_count, 1)
        has_most_text = (
            word_ratio > 0.5
            if element.holds_title
            else element.tag == "form" and word_ratio == 1
        )
        is_wrapper = (
            element.holds_main
            or has_most_text
            and element.tag not in _LANDMARK_TAGS
            and "header" not in element.hints
        )
        is_article_header = element.hints == {"header"} and (
            parent.in_article or parent.in_main
        )
        element.in_article_header = parent.in_article_header or is_article_header
        element.in_furniture = (
            parent.in_furniture
            or bool(element.hints)
            and not is_wrapper
            and not is_article_header
        )
