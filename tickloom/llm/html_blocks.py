"""Parse possibly malformed HTML into blocks of visible text and their positions in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？।،؟]")

# Block-level tags, split into those that structure prose and those that define page layout.
_PROSE_TAGS = HEADINGS | frozenset(
    "p blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption"
    " hgroup hr".split()
)
_LAYOUT_TAGS = frozenset(
    "html head body main article section div center address details summary fieldset"
    " header footer nav aside menu form dialog".split()
)
# Elements without an end tag, and elements whose content is excluded from the extracted text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video"
    " button select textarea label".split()
)
# Tags, roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("header footer nav aside menu form dialog".split())
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search"
    " header masthead banner footer contentinfo copyright sidebar aside complementary widget"
    " related recommended share sharing social newsletter subscribe signup login"
    " cookie cookies consent gdpr notice alert dialog alertdialog modal popup"
    " ad ads advert adverts advertisement advertising sponsor sponsored promo"
    " comment comments reply replies respond disqus".split()
)
# A header with one of these tokens is part of the article.
_ARTICLE_NAMES = frozenset("article entry post story".split())
# On these elements, "header" means a section or table header rather than the page header.
_HEADING_CONTENT = (HEADINGS - {"h1"}) | {"thead", "tr", "th"}
# Generic tokens that only describe a page region's position or content type.
_REGION_NAMES = frozenset(
    "site page main top bottom left right area section wrap wrapper container box bar block list"
    " form title links posts articles reader user".split()
)
_LAYOUT_NAMES = _BOILERPLATE_NAMES | _ARTICLE_NAMES | _REGION_NAMES
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_ENDED_BY_ANY_BLOCK = {"p", "head"}

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*|\d\w*")
# Blogs add a CSS class to a post for each of its tags and categories.
_TOPIC_CLASS = re.compile(r"(?<!\S)(?:tag|category)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """A block-level element containing the page's ``blocks[first:end]``.

    Elements share a ``path`` if the tags and classes from the root down to them are the same.
    ``flow`` is the path of the layout element whose text flow this element belongs to.
    ``is_furniture`` is true if the element's markup identifies it as boilerplate.
    """

    tag: str
    parent: "Element | None"
    path: int
    flow: int
    is_furniture: bool
    first: int
    end: int = 0

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements


@dataclass(eq=False, slots=True)
class Block:
    """Text between two block boundaries. ``link_share`` is its link density."""

    element: Element
    text: str
    link_share: float


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: Element
    is_hidden: bool
    is_link: bool


class Page(HTMLParser):
    """A parsed page with its text ``blocks`` and block-level ``elements`` in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None, 0, 0, False, 0)]
        self._stack = [_OpenTag("", self.elements[0], False, False)]
        self._open: Counter[str] = Counter()
        self._paths: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        # HTMLParser treats "<![" as an SGML marked section and fails on unknown section types.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        while self._stack:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _PROSE_TAGS or tag in _LAYOUT_TAGS
        if is_block and not self._stack[-1].is_hidden:
            self._end_block()
        if is_block:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._stack[-1].element.tag
            ) in _ENDED_BY_ANY_BLOCK or open_tag in tags_to_close:
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs}, is_block)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if current.is_link else 0

    def _push(self, tag: str, attributes: dict[str, str], is_block: bool) -> None:
        parent = self._stack[-1]
        element = self._stack[-1].element
        in_heading = not is_block and element.tag in HEADINGS
        class_tokens = _split_names(_TOPIC_CLASS.sub("", attributes.get("class", "")))
        id_tokens = _split_names(attributes.get("id"))
        # Heading and section ids are usually slugs of their text, such as "related-work".
        if (in_heading or tag in HEADINGS or tag == "section") and set(
            id_tokens
        ) - _LAYOUT_NAMES:
            id_tokens = ()
        tokens = class_tokens + id_tokens + _split_names(attributes.get("role"))
        is_boilerplate = _is_boilerplate(tag, tokens, in_heading)
        if is_block:
            path = self._paths.setdefault(
                (element.path, tag, tokens), len(self._paths) + 1
            )
            flow = (
                element.flow
                if tag in _PROSE_TAGS or (tag == "section" and not class_tokens)
                else path
            )
            element = Element(
                tag, element, path, flow, is_boilerplate, len(self.blocks)
            )
            self.elements.append(element)
        is_hidden = (
            parent.is_hidden
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or (
                "style" in attributes
                and bool(_HIDDEN_STYLE.search(attributes["style"]))
            )
            # Inside code, classes such as "comment" come from syntax highlighting.
            or (
                is_boilerplate
                and not (is_block or self._open["pre"] or self._open["code"])
            )
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._stack.append(_OpenTag(tag, element, is_hidden, is_link))
        self._open[tag] += 1

    def _pop(self) -> str:
        current = self._stack[-1]
        if current.tag == current.element.tag:
            if not current.is_hidden:
                self._end_block()
            current.element.end = len(self.blocks)
        self._open[current.tag] -= 1
        return self._stack.pop().tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._link_chars / len(text), 1)
            self.blocks.append(Block(self._stack[-1].element, text, link_density))
        self._pieces, self._link_chars = [], 0


def _is_boilerplate(tag: str, tokens: tuple[str, ...], in_heading: bool) -> bool:
    """Return whether an element's tag or its class, id or role tokens mark it as boilerplate."""
    markers = _BOILERPLATE_NAMES.intersection(tokens) | _BOILERPLATE_TAGS.intersection(
        [tag]
    )
    allow_header = (
        in_heading or tag in _HEADING_CONTENT or not _ARTICLE_NAMES.isdisjoint(tokens)
    )
    return bool(markers - {"header"} if allow_header else markers)


def _split_names(value: str | None) -> tuple[str, ...]:
    """Split an attribute into lowercase tokens, stripping trailing digits such as list indices."""
    if not value:
        return ()
    tokens = (
        token.lower().rstrip("0123456789") for token in _NAME_PARTS.findall(value)
    )
    return tuple(filter(None, tokens))
