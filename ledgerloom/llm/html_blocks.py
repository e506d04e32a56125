"""Parse an HTML page into text blocks with structural metadata. Malformed markup is parsed on a best-effort basis."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import xxhash

IN_MAIN, IN_ARTICLE = 1, 2

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Tags and ARIA roles that are boilerplate by definition.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id keywords for boilerplate that varies between pages, and for boilerplate in general.
DYNAMIC_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement comment comments replies sponsor sponsored".split()
)
BOILERPLATE_WORDS = DYNAMIC_CONTENT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu nav navbar navigation newsletter
    notice popup promo related search share sharing sidebar social subscribe""".split()
)
# Keywords that only describe an element's position or presentation.
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content form global icons inner item
    left link links list main media mobile outer page panel post posts primary right secondary section side signup
    site stories sub text top widget wrap wrapper""".split()
)
# Class name prefixes that indicate a page's topic or state.
MODIFIER_WORDS = frozenset("category has is no tag topic with without".split())

_BOILERPLATE_HINT_TAGS = BOILERPLATE_TAGS | {"form", "header"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Opening one of these tags implicitly closes an open element with the same tag.
_OPTIONAL_END_TAGS = frozenset("dd dt li p td th tr".split())
_CONTAINER_TAGS = frozenset("article body div main td".split())

# Elements whose content is never rendered as page text.
_IGNORED_TAGS_PATTERN = (
    "script|style|title|noscript|template|textarea|select|button|svg|iframe"
)
_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <({_IGNORED_TAGS_PATTERN})(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)


class Block(NamedTuple):
    text: str
    # Hash of the tag path from the root, which distinguishes identical text at different paths.
    place: int
    # ID of the element that contains this block and its sibling paragraphs.
    container: int
    # ID of the outermost enclosing <article>, falling back to the enclosing <main> and then to the container.
    region: int
    # Bitmask of IN_MAIN and IN_ARTICLE.
    declared: int
    is_link: bool
    # Half-open block index range of the innermost enclosing element that looks like boilerplate.
    marked: tuple[int, int] | None
    # Whether an enclosing element is definite boilerplate and contains neither an <h1> nor a <main>.
    is_furniture: bool


class _ElementKind(IntEnum):
    CONTENT = 0
    LIKE_FURNITURE = 1
    FURNITURE = 2


@dataclass
class _Mark:
    outer: "_Mark | None"
    look: _ElementKind
    first: int
    end: int = 0
    holds_main: bool = False
    is_furniture: bool = False


class _Element(NamedTuple):
    tag: str = ""
    place: int = 0
    container: int = 0
    region: int = 0
    declared: int = 0
    mark: _Mark | None = None


def parse_page_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with HTML entities decoded and ASCII whitespace collapsed.

    Text directly inside an inline element that looks like boilerplate, such as ``<ins class="ad">``, is dropped.
    """
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(html) + [None] * _MARKUP_PATTERN.groups
    for element_id, (text, _, closing, tag, attributes) in enumerate(
        zip(*[iter(parts)] * (_MARKUP_PATTERN.groups + 1)), 1
    ):
        if text:
            parser.read_text(text)
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, element_id)
    return parser.blocks()


class _BlockParser:
    """Incremental parser that keeps a stack of open block elements and inline elements that look like boilerplate."""

    def __init__(self):
        self._stack = [_Element()]
        self._n_open = Counter()
        self._marks = []
        self._found = []
        self._pending = []
        self._linked = 0
        self._in_link = False
        self._in_code = False

    def read_text(self, text: str) -> None:
        if len(self._stack) == 1 or self._stack[-1].tag in BLOCK_TAGS:
            self._pending.append(unescape(text))
            self._linked += self._in_link and len(self._pending[-1])

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        self._in_link, self._in_code = (
            self._in_link or tag == "a",
            self._in_code or tag in ("code", "pre"),
        )
        if tag == "br":
            self._pending.append(" ")
        elif tag in BLOCK_TAGS:
            self._end_block()
            if self._stack[-1].tag == "p":
                self.close("p")
            if tag in _OPTIONAL_END_TAGS and self._stack[-1].tag == tag:
                self.close(tag)
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        kind = (
            _ElementKind.CONTENT
            if self._in_code
            else _classify_element(tag, attributes.lower(), bool(parent.declared))
        )
        if tag in BLOCK_TAGS:
            self._push(_create_child_element(parent, tag, element_id), kind)
        elif (kind or self._n_open[tag]) and not attributes.endswith("/"):
            self._push(parent._replace(tag=tag), kind)

    def close(self, tag: str) -> None:
        self._in_link, self._in_code = (
            self._in_link and tag != "a",
            self._in_code and tag not in ("code", "pre"),
        )
        if tag in BLOCK_TAGS or (
            self._n_open[tag] and self._stack[-1].tag in BLOCK_TAGS
        ):
            self._end_block()
        while self._n_open[tag] and self._pop() != tag:
            pass

    def blocks(self) -> list[Block]:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        h1_prefix_sums = [
            0,
            *accumulate(element.tag == "h1" for _, element, _ in self._found),
        ]
        for mark in self._marks:
            has_main_content = (
                mark.holds_main or h1_prefix_sums[mark.end] > h1_prefix_sums[mark.first]
            )
            is_boilerplate = (
                mark.look == _ElementKind.FURNITURE and not has_main_content
            )
            mark.is_furniture = is_boilerplate or bool(
                mark.outer and mark.outer.is_furniture
            )
        return [
            Block(
                text,
                *location,
                is_link,
                mark and (mark.first, mark.end),
                bool(mark and mark.is_furniture),
            )
            for text, (_, *location, mark), is_link in self._found
        ]

    def _push(self, element: _Element, kind: _ElementKind) -> None:
        if kind:
            self._marks.append(
                _Mark(element.mark, kind, len(self._found) + bool(self._pending))
            )
            element = element._replace(mark=self._marks[-1])
        if element.tag == "main" and element.mark:
            element.mark.holds_main = True
        self._stack.append(element)
        self._n_open[element.tag] += 1

    def _pop(self) -> str:
        tag, *_, mark = self._stack.pop()
        self._n_open[tag] -= 1
        if mark is not self._stack[-1].mark:
            mark.end = len(self._found)
            mark.first = min(mark.first, mark.end)
            if mark.outer:
                mark.outer.holds_main |= mark.holds_main
        return tag

    def _end_block(self) -> None:
        raw_text = "".join(self._pending)
        if text := b" ".join(raw_text.encode().split()).decode():
            parent = next(
                element
                for element in reversed(self._stack)
                if not element.tag or element.tag in BLOCK_TAGS
            )
            self._found.append((text, parent, 2 * self._linked > len(raw_text)))
        self._pending, self._linked = [], 0


def _create_child_element(parent: _Element, tag: str, element_id: int) -> _Element:
    container = element_id if tag in _CONTAINER_TAGS else parent.container
    semantic_flag = {"main": IN_MAIN, "article": IN_ARTICLE}.get(tag, 0)
    region = (
        container
        if semantic_flag > parent.declared or not parent.declared
        else parent.region
    )
    path_hash = xxhash.xxh3_64_intdigest(tag.encode(), parent.place)
    return _Element(
        tag, path_hash, container, region, parent.declared | semantic_flag, parent.mark
    )


def _classify_element(
    tag: str, attributes: str, in_main_or_article: bool
) -> _ElementKind:
    """Classify an element from its opening tag. A header inside an <article> or <main> counts as content."""
    if not attributes and tag not in _BOILERPLATE_HINT_TAGS:
        return _ElementKind.CONTENT
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES or is_hidden:
        return _ElementKind.FURNITURE

    keywords = (
        BOILERPLATE_WORDS if in_main_or_article else BOILERPLATE_WORDS | {"header"}
    )
    classes, ids = (
        [re.findall("[a-z]+", name) for name in attrs.get(key, "").split()]
        for key in ("class", "id")
    )
    # Ids are often generated from headings, so "binary-search" must not match. Only classes may contain unknown words.
    matches = [
        words
        for words in classes + ids
        if keywords.intersection(words) and set(words) <= keywords | LAYOUT_WORDS
    ]
    matches += [
        words
        for words in classes
        if DYNAMIC_CONTENT_WORDS.intersection(words) and words[0] not in MODIFIER_WORDS
    ]
    if not matches:
        return _ElementKind(
            tag == "form" or (tag == "header" and not in_main_or_article)
        )
    is_all_dynamic = all(
        words in matches and DYNAMIC_CONTENT_WORDS.intersection(words)
        for words in classes or ids
    )
    return (
        _ElementKind.FURNITURE
        if is_all_dynamic and tag not in ("article", "body", "html")
        else _ElementKind.LIKE_FURNITURE
    )
