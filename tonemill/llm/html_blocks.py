"""Parse possibly malformed HTML into text blocks annotated with their position in the DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Tag names grouped by role.
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_RAW_TEXT_TAGS = {*"iframe noembed noframes script style textarea title".split()}
HEADING_TAGS = {*"h1 h2 h3 h4 h5 h6".split()}
_BLOCK_TAGS = HEADING_TAGS | {
    *"address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption".split(),
    *"figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody".split(),
    *"td tfoot th thead tr ul".split(),
}
CONTAINER_TAGS = {*"article center div form html main section td".split()}
_FORMATTING_TAGS = {*"b big code em font i small span strong u".split()}
_CONTROL_TAGS = {
    *"audio button canvas datalist dialog noscript object select svg template video".split()
}
_BOILERPLATE_TAGS = {"aside", "footer", "menu", "nav"}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Keywords in a class, id or role that mark user comments and other boilerplate.
_COMMENT_WORDS = {*"comment comments discussion disqus replies reply respond".split()}
_BOILERPLATE_WORDS = {
    *"ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs".split(),
    *"complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr login".split(),
    *"masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended".split(),
    *"related search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar".split(),
    "widget",
}
_HEADER_WORDS = {"head", "header"}
# Keywords indicating that a class describes the surrounding layout rather than the element, as in "has-sidebar".
_LAYOUT_WORDS = {*"category has no tag with without".split()}
# Keywords from the sets above that can also be an article's topic, as in "side-effects" or "binary-search".
_TOPIC_WORDS = {
    *"advertising alert complementary consent cookie cookies copyright dialog discussion foot head menu modal".split(),
    *"navigation notice recommended related replies reply respond search share sharing side social".split(),
}
# Keywords that only describe the position or shape of boilerplate, as in "related-posts" or "search-box".
_WIDGET_WORDS = {
    *"area articles bar block bottom box buttons container content form icons left links list media panel post".split(),
    *"posts right section site slot stories this top user wrap wrapper".split(),
}
_MARKER_WORDS = _COMMENT_WORDS | _BOILERPLATE_WORDS | _HEADER_WORDS | _WIDGET_WORDS

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# A letter after a digit indicates an auto-generated name, where a keyword like "ad" would be a false match.
_GENERATED_NAME = re.compile(r"\d[A-Za-z]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, including the state inherited from its ancestors.

    Attributes:
        container: the nearest ancestor that can contain an article.
        place: a hash of the element's DOM path (containers and classes), stable across pages. A plain paragraph,
            heading, list or section shares its container's hash.
        furniture: whether the markup identifies the element as boilerplate.
        header: whether it is inside a header, where only the page title and main content headings are kept.
        has_prose: for an article, whether a block other than a heading or link has been parsed in it.
        has_furniture: for a container, whether it directly contains boilerplate.
        first: the index of its first block.
        last: the index of the first block after it (exclusive end).
    """

    tag: str
    number: int = 0
    container: "Element | None" = None
    article: "Element | None" = None
    place: int = 0
    furniture: bool = False
    header: bool = False
    link: bool = False
    main: bool = False
    has_prose: bool = False
    has_furniture: bool = False
    first: int = 0
    last: int = 0


class Block(NamedTuple):
    """Text between two block-level tags, its innermost block-level element, and whether it is mostly link text."""

    text: str
    element: Element
    is_link: bool


def parse_blocks(html: str, include_boilerplate: bool = False) -> list[Block]:
    """Return a page's text blocks in document order, excluding those that the markup identifies as boilerplate.

    Character references are decoded, whitespace is collapsed, and a ``br`` ends a block. A form or an element with a
    boilerplate-like name is treated as a plain wrapper if it contains the page title and most of the text.

    Args:
        include_boilerplate: keep boilerplate, dropping only hidden elements, controls and user comments.
    """
    if include_boilerplate:
        return _BlockParser(html, set(), include_boilerplate).blocks
    strict = _BlockParser(html, set())
    if not strict.wrappers:
        return strict.blocks
    lenient = _BlockParser(html, strict.wrappers)
    strict_length, lenient_length = (
        sum(len(block.text) for block in parser.blocks) for parser in (strict, lenient)
    )
    has_main_content = any(block.element.main for block in strict.blocks)
    return (
        lenient.blocks
        if lenient_length > 2 * strict_length and not has_main_content
        else strict.blocks
    )


class _ElementTraits(NamedTuple):
    classes: str
    hidden: bool
    named_comment: bool
    named_furniture: bool
    named_header: bool
    is_main: bool


@lru_cache(maxsize=4096)
def _parse_element_traits(
    source: str, in_main: bool, is_part_of_text: bool
) -> _ElementTraits:
    """Classify an element by its attributes.

    ``is_part_of_text`` is set for sections and headings, whose id usually names a topic rather than a role.
    """
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    keywords = set()
    for key, name in (
        (key, name)
        for key in ("class", "id", "role")
        for name in attributes.get(key, "").split()
    ):
        cleaned_name = " ".join(
            segment
            for segment in re.split("[-_]", name)
            if not _GENERATED_NAME.search(segment)
        )
        parts = {part.lower() for part in _NAME_PART.findall(cleaned_name)}
        has_only_markers = parts <= _MARKER_WORDS
        if parts & _LAYOUT_WORDS or (
            key == "id"
            and is_part_of_text
            and not has_only_markers
            and "comments" not in parts
        ):
            continue
        may_be_topic = in_main and (
            not has_only_markers or (key == "id" and len(parts) == 1)
        )
        keywords |= parts - _TOPIC_WORDS if may_be_topic else parts
    return _ElementTraits(
        _SERIAL_NUMBER.sub("", attributes.get("class") or attributes.get("id", "")),
        "hidden" in attributes or bool(_INVISIBLE.search(attributes.get("style", ""))),
        bool(keywords & _COMMENT_WORDS),
        bool(keywords & _BOILERPLATE_WORDS),
        bool(keywords & _HEADER_WORDS),
        attributes.get("role") == "main",
    )


def _decode_entities(source: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", source))


class _BlockParser:
    """Single-pass parser that splits a page into text blocks.

    Attributes:
        wrappers: the ids (``Element.number``) of the ancestors of the first ``h1`` or ``main`` element that look like
            boilerplate but may be plain wrappers.
    """

    def __init__(
        self, html: str, known_wrappers: set[int], include_boilerplate: bool = False
    ):
        self.blocks: list[Block] = []
        self.wrappers: set[int] | None = None
        self._known_wrappers = known_wrappers
        self._suspects = set()
        self._drops_furniture = not include_boilerplate
        self._open = [Element("html")]
        self._open_blocks = self._open[:]
        self._open_tags = Counter()
        self._elements, self._title = 0, ""
        self._pieces, self._link_length = [], 0

        position = 0
        while tag_match := _MARKUP.search(html, position):
            self._text(html[position : tag_match.start()])
            position = tag_match.end()
            name = (tag_match[2] or "").lower()
            if tag_match[1]:
                self._end(name)
            elif name in _RAW_TEXT_TAGS:
                position = _RAW_TEXT_ENDS[name].search(html, position).start()
                if name == "title" and not self._title:
                    self._title = " ".join(
                        _decode_entities(html[tag_match.end() : position]).split()
                    )
            elif name:
                self._start(name, tag_match[3])
        self._text(html[position:])
        self._end_block()
        for element in self._open:
            element.last = len(self.blocks)

    def _text(self, source: str) -> None:
        if source and not self._open[-1].furniture:
            self._pieces.append(_decode_entities(source))
            self._link_length += self._open[-1].link and len(self._pieces[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag != "br" and (
                (open_tag := self._open_blocks[-1].tag) == "p"
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(open_tag)
        elif tag == "a" == self._open[-1].tag:
            self._end(tag)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        element = self._element(
            tag,
            _parse_element_traits(
                attributes, self._open[-1].main, tag == "section" or tag in HEADING_TAGS
            ),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
        if self.wrappers is None and tag in ("h1", "main") and not element.header:
            self.wrappers = self._suspects & {
                ancestor.number for ancestor in self._open
            }

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1] is self._open_blocks[-1]:
                if tag in _FORMATTING_TAGS:
                    return
                self._end_block()
                self._open_blocks.pop().last = len(self.blocks)
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._open_blocks[-1]
        is_title = element.tag == "h1" and self._title.startswith(text)
        if text and (
            not element.header
            or is_title
            or (element.main and element.tag in HEADING_TAGS)
        ):
            self.blocks.append(Block(text, element, 2 * self._link_length > len(text)))
            if (
                element.article
                and element.tag not in HEADING_TAGS
                and not self.blocks[-1].is_link
            ):
                element.article.has_prose = True
        self._pieces, self._link_length = [], 0

    def _element(self, tag: str, traits: _ElementTraits) -> Element:
        parent = self._open[-1]
        parent_block = self._open_blocks[-1]
        self._elements += 1
        # Per the HTML standard, a nested article is related content, such as a comment on the outer article's text.
        is_comment = traits.named_comment or (
            tag == "article" and bool(parent.article) and parent.article.has_prose
        )
        looks_like_boilerplate = is_comment or (
            self._drops_furniture and (traits.named_furniture or tag == "form")
        )
        is_suspected_boilerplate = (
            looks_like_boilerplate and self._elements not in self._known_wrappers
        )
        if is_suspected_boilerplate:
            self._suspects.add(self._elements)
        is_boilerplate = (
            is_suspected_boilerplate
            or traits.hidden
            or tag in _CONTROL_TAGS
            or (self._drops_furniture and tag in _BOILERPLATE_TAGS)
        )
        is_header = self._drops_furniture and (
            tag == "header" or (traits.named_header and tag not in HEADING_TAGS)
        )
        extends_path = (tag in CONTAINER_TAGS and tag != "section") or traits.classes
        element = Element(
            tag,
            self._elements,
            container=(
                parent_block
                if parent_block.tag in CONTAINER_TAGS
                else parent_block.container
            ),
            article=parent.article,
            place=(
                crc32(f"{tag} {traits.classes}>".encode(), parent_block.place)
                if extends_path
                else parent_block.place
            ),
            furniture=parent.furniture or is_boilerplate,
            header=parent.header or is_header,
            link=parent.link or tag == "a",
            main=parent.main or traits.is_main or tag in ("article", "main"),
            first=len(self.blocks),
        )
        if tag == "article" and not parent.article:
            element.article = element
        if is_boilerplate:
            element.container.has_furniture = True
        return element
