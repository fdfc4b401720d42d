"""Parse an HTML page into a token stream of tags and words, and extract its text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, roles and class names that mark boilerplate around an article. A name matches only if all
# of its words are listed here: "share-buttons" matches, but "share-price" does not.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog modal navbar navigation newsletter
    notice pagination popup promo related replies share sharing social sponsor sponsored
    subscribe""".split()
)
# Weaker signals, since these words also appear on wrappers around the whole page.
_LAYOUT_WORDS = frozenset("footer header masthead menu nav sidebar widget".split())
# Generic words that do not indicate boilerplate on their own.
_FILLER_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container form icons inner item items
    left link links list main outer page panel posts primary reader right secondary section signup
    site slot stories thread top unit user wrap wrapper""".split()
)
_ROLE_HINT_WORDS = (
    _BOILERPLATE_WORDS | _LAYOUT_WORDS | _FILLER_WORDS | {"article", "entry", "post"}
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)                                     # a comment
           | (script|style)(?![^\s/>]).*?(?:</\1[^>]*>?|\Z)       # an element of raw text
           | (/?[a-z](?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?     # a tag
           | [!?/][^>]*>? )                                       # a declaration""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_REMEMBERED_TAGS, _SHORT_TAG = 8192, 256


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning blocks `start:end`. `slot` is a hash of its template path."""

    tag: str
    parent: Element | None = None
    slot: int = 0
    words: frozenset[str] = frozenset()
    start: int = 0
    end: int = 0
    depth: int = 0
    block: Element | None = None
    article: Element | None = None
    unseen: bool = False
    in_link: bool = False
    holds_article: bool = False
    surrounding: bool = False

    def lineage(self) -> Iterator[Element]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent

    def holds(self, block: Block) -> bool:
        return self.start <= block.number < self.end


@dataclass(slots=True, eq=False)
class Block:
    """The text block at index `number`, spanning tokens `start:end` inside `element`."""

    number: int
    text: str
    start: int
    end: int
    element: Element
    link_share: float
    surrounding: bool


def parse_page(html: str) -> tuple[list[str], list[Block]]:
    """Return a page's tokens and visible text blocks. Parsing of malformed HTML is best-effort."""
    parser, parts = _PageParser(), _MARKUP.split(html)
    for text, raw_tag in zip(parts[::3], [*parts[2::3], None]):
        if text:
            parser.add_text(unescape(text))
        if raw_tag:
            tag = _parse_tag_cached(raw_tag)
            if tag.opens:
                parser.open_element(tag)
            if tag.closes:
                parser.close_element(tag.name)
    return parser.finish()


class _Tag(NamedTuple):
    name: str
    opens: bool
    closes: bool
    signature: str
    path_step: bytes
    words: frozenset[str]
    is_link: bool
    unseen: bool
    holds_article: bool


_tag_cache: dict[str, _Tag] = {}


def _parse_tag_cached(raw_tag: str) -> _Tag:
    """Parse the text between a tag's angle brackets, caching short tags because they recur."""
    if raw_tag in _tag_cache:
        return _tag_cache[raw_tag]
    if len(_tag_cache) >= _REMEMBERED_TAGS:
        _tag_cache.clear()
    tag = _parse_tag(raw_tag)
    if len(raw_tag) <= _SHORT_TAG:
        _tag_cache[raw_tag] = tag
    return tag


def _parse_tag(raw_tag: str) -> _Tag:
    (name, *_), *attr_matches = _ATTRIBUTE.findall(raw_tag)
    cased_attrs = {
        key.lower(): unescape("".join(value)) for key, *value in attr_matches
    }
    name = name.lower()
    attrs = {key: value.lower() for key, value in cased_attrs.items()}
    # Ignore a heading's id, which is usually generated from its text.
    keys = ("class", "role") if name in HEADING_TAGS else ("class", "id", "role")
    word_sets = (
        _split_identifier(ident)
        for key in keys
        for ident in cased_attrs.get(key, "").split()
    )
    signature = f"<{name} {attrs.get('class', '')}>"
    ends_in_unquoted_value = bool(attr_matches and attr_matches[-1][-1].endswith("/"))
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return _Tag(
        name,
        opens=raw_tag[0] != "/",
        closes=raw_tag[0] == "/" or raw_tag[-1] == "/" and not ends_in_unquoted_value,
        signature=signature,
        path_step=re.sub(r"[-_]\d+", "", signature).encode(),
        words=frozenset().union(
            *(words for words in word_sets if words <= _ROLE_HINT_WORDS)
        ),
        is_link=name == "a" and "href" in attrs,
        unseen=name in _HIDDEN_TAGS or hidden,
        holds_article=name in ("main", "h1") or attrs.get("role") == "main",
    )


def _split_identifier(name: str) -> set[str]:
    return {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)}


class _PageParser:
    def __init__(self) -> None:
        self._open = Element("")
        self._open.block = self._open
        self._elements = [self._open]
        self._open_tags = Counter()
        # Tags interleaved with lists of (text fragment, containing element) pairs.
        self._stream: list[str | list[tuple[str, Element]]] = []
        self._runs, self._run = 0, []

    def open_element(self, parsed_tag: _Tag) -> None:
        tag = parsed_tag.name
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._mark(f"<{tag}>")
            return
        while (
            tag in _CLOSED_BY.get(self._open.block.tag, ())
            and not self._in_unseen_span()
        ):
            self._close(self._open.block)
        parent, slot = self._open, self._open.slot
        if tag in _BLOCK_TAGS:
            self._mark(parsed_tag.signature)
            slot = xxh64_intdigest(parsed_tag.path_step, slot) >> 1
        element = Element(tag, parent, slot, parsed_tag.words, self._runs)
        element.depth = parent.depth + (tag in _BLOCK_TAGS)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = parent.article or (element if tag == "article" else None)
        element.in_link = parsed_tag.is_link or parent.in_link
        element.unseen = parsed_tag.unseen or parent.unseen
        element.holds_article = parsed_tag.holds_article
        self._open = element
        self._open_tags[tag] += 1
        self._elements.append(element)

    def close_element(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        element = self._open
        while element.tag != tag:
            if (
                element.tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _HIDDEN_TAGS
            ):
                return
            element = element.parent
        self._close(element)

    def add_text(self, text: str) -> None:
        if not self._open.unseen:
            self._run.append((text, self._open))

    def finish(self) -> tuple[list[str], list[Block]]:
        self._mark("<>")
        self._close(self._elements[0])
        for element in self._elements[:0:-1]:
            element.parent.holds_article |= element.holds_article
        articles = [element for element in self._elements if element.article is element]
        wrappers = set(articles[0].lineage()) if len(articles) == 1 else set()
        for element in self._elements[1:]:
            is_boilerplate = _is_boilerplate(element, element in wrappers)
            element.surrounding = element.parent.surrounding or is_boilerplate
        tokens, blocks, block_index = [], [], 0
        for item in self._stream:
            if isinstance(item, str):
                tokens.append(item)
                continue
            container = item[0][1].block
            fragments = [
                (text, node)
                for text, node in item
                if node.surrounding == container.surrounding
            ]
            if words := "".join(text for text, _ in fragments).split():
                text, start = " ".join(words), len(tokens)
                link_density = sum(
                    len(fragment.strip())
                    for fragment, node in fragments
                    if node.in_link
                ) / len(text)
                tokens += words
                blocks.append(
                    Block(
                        block_index,
                        text,
                        start,
                        len(tokens),
                        container,
                        link_density,
                        container.surrounding,
                    )
                )
            block_index += 1
        return tokens, blocks

    def _in_unseen_span(self) -> bool:
        return self._open.unseen and not self._open.block.unseen

    def _close(self, outermost: Element) -> None:
        while self._open is not outermost.parent:
            if self._open.tag in _BLOCK_TAGS:
                self._mark(f"</{self._open.tag}>")
            self._open.end = self._runs
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def _mark(self, tag: str) -> None:
        if self._run:
            self._stream.append(self._run)
            self._runs, self._run = self._runs + 1, []
        self._stream.append(tag)


def _is_boilerplate(element: Element, wraps_only_article: bool) -> bool:
    tag, words = element.tag, element.words
    if tag in ("html", "body", "main"):
        return False
    if tag in _BOILERPLATE_TAGS:
        return True
    if tag == "header" or "header" in words:
        return element.article is None and not words & {"article", "entry", "post"}
    is_layout = (tag == "form" or words & _LAYOUT_WORDS) and not wraps_only_article
    return bool(is_layout or words & _BOILERPLATE_WORDS) and not element.holds_article
