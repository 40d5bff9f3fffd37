"""Parse the visible text of an HTML page into blocks, classified by their surrounding markup."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched
from typing import NamedTuple
from zlib import crc32

from shotspark.functions.markup import decode_references

# Block location: page boilerplate, unclassified, the main content area or an article.
FRAME, LOOSE, MAIN, ARTICLE = range(4)
# Block type: bare text or links, a prose element, or a top-level heading.
PLAIN, PROSE, TITLE = range(3)
# Boilerplate signal, weakest first: none, a partial class name match or a form, a full name match,
# a comment section, or a boilerplate tag.
_UNMARKED, _HINTED, _NAMED, _COMMENTS, _DECLARED = range(5)

# HTML tags grouped by their role in text extraction.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = {
    *_HEADING_TAGS,
    *"p blockquote pre li dt dd td th caption figcaption".split(),
}
_BOILERPLATE_TAGS = {*"nav menu header footer aside dialog".split()}
_CONTAINER_TAGS = {
    *"body main article section div center form ul ol dl table tr figure hr".split()
}
_BLOCK_TAGS = {
    *_PROSE_TAGS,
    *_BOILERPLATE_TAGS,
    *_CONTAINER_TAGS,
    *"address details summary fieldset hgroup".split(),
}
_IGNORED_TAGS = {*"noscript template iframe object svg button select label".split()}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["dt", "dd"], {"dt", "dd"})
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})

# Keywords in class, id and role attributes that indicate comment sections, other boilerplate,
# main content and generic layout containers.
_COMMENT_KEYWORDS = {"comment", "comments", "reply", "replies"}
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | {
    *"nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar".split(),
    *"header masthead banner footer contentinfo sidebar complementary widget related".split(),
    *"cookie cookies consent notice newsletter subscribe signup popup modal share social".split(),
    *"ad ads advert adverts advertisement sponsor sponsored promo".split(),
}
_CONTENT_KEYWORDS = {
    "main",
    "content",
    "article",
    "articlebody",
    "post",
    "entry",
    "story",
}
_LAYOUT_KEYWORDS = _CONTENT_KEYWORDS | {
    *"area bar block body box button buttons container form links list posts section".split(),
    *"slot unit wrap wrapper site page top bottom".split(),
}
# Modifier classes such as has-sidebar or tag-social don't identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|tag|category)[-_]\S*")
_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |reader )?comments( \(\d+\))?|leave a (reply|comment)"
)
# Weight of text inside an article element when scoring a region as the main content.
_ARTICLE_WEIGHT = 4
_TAG_CACHE_SIZE = 2**13

# Matches HTML comments, raw text elements, tags and declarations, any of which may be truncated.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea)(?![^\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(class|id|role|style|hidden)(?![\w-])(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?|"[^"]*"|'[^']*'"""
)


class Block(NamedTuple):
    """A text block. ``slot`` is a hash of its DOM path and is stable across pages."""

    place: int
    kind: int
    slot: int
    text: str


def extract_blocks(html: str) -> list[Block]:
    """Return text blocks in page order, with character references decoded and whitespace collapsed.

    Forms and elements with a boilerplate class, id or role are classified as ``FRAME``, unless
    they wrap the page's main content.
    """
    return next(extract_blocks_batch([html]))


def extract_blocks_batch(pages: Iterable[str]) -> Iterator[list[Block]]:
    """Batch version of :func:`extract_blocks` that caches start tag classification across pages."""
    make_child = lru_cache(_TAG_CACHE_SIZE)(_Element.child)
    for html in pages:
        parser = _PageParser(make_child)
        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        parser.add_text(parts[0])
        for _, is_end_tag, tag, attributes, text in batched(parts[1:], 5):
            if is_end_tag:
                parser.close(tag.lower())
            elif tag:
                parser.open(tag.lower(), attributes.lower())
            if text:
                parser.add_text(text)
        yield parser.finish()


class _Element(NamedTuple):
    """An HTML element. ``block`` is the innermost block-level tag; ``framing`` is not inherited."""

    tag: str = ""
    block: str = ""
    slot: int = 0
    place: int = LOOSE
    framing: int = _UNMARKED
    heads_article: bool = False
    is_unseen: bool = False
    is_link: bool = False
    is_code: bool = False

    def child(self, tag: str, raw_attributes: str) -> "_Element":
        """Build the child element for a start tag inside this element."""
        attributes = {
            key: value
            for key, value in _HINT_ATTRIBUTE_PATTERN.findall(raw_attributes)
            if key
        }
        if tag in ("html", "body"):
            attributes = {}
        style = attributes.get("style", "").replace(" ", "")
        is_hidden = (
            tag in _IGNORED_TAGS or "hidden" in attributes or "display:none" in style
        )
        classes = _names(f"{attributes.get('class', '')} {attributes.get('role', '')}")
        ids = _names(attributes.get("id", ""))
        boilerplate_level = self._framing(tag, classes, ids)
        element = self._replace(
            tag=tag,
            framing=_UNMARKED,
            is_unseen=self.is_unseen
            or is_hidden
            or (tag not in _BLOCK_TAGS and boilerplate_level > _HINTED),
            is_link=self.is_link or tag == "a",
            is_code=self.is_code or tag in ("pre", "code"),
        )
        if tag not in _BLOCK_TAGS:
            return element

        words = set().union(*classes, *ids)
        if self.place >= MAIN and (
            words & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
        ) == {"header"}:
            element = element._replace(heads_article=True)
            boilerplate_level = _UNMARKED
        is_main = tag == "main" or (
            words & _CONTENT_KEYWORDS and boilerplate_level <= _HINTED
        )
        location = (
            ARTICLE if tag == "article" else max(self.place, MAIN if is_main else LOOSE)
        )
        path_hash = crc32(" ".join([tag, *sorted(words)]).encode(), self.slot)
        return element._replace(
            block=tag, slot=path_hash, place=location, framing=boilerplate_level
        )

    def _framing(self, tag: str, classes: list[set[str]], ids: list[set[str]]) -> int:
        if tag in _BOILERPLATE_TAGS:
            return _DECLARED
        if self.is_code or tag == "main":
            return _UNMARKED
        # Ignore ids on headings, since they are often generated from the heading text.
        specific_words = (
            name - _LAYOUT_KEYWORDS
            for name in (classes if tag in _HEADING_TAGS else classes + ids)
        )
        if matches := set().union(
            *(words for words in specific_words if words <= _BOILERPLATE_KEYWORDS)
        ):
            return _COMMENTS if matches & _COMMENT_KEYWORDS else _NAMED
        has_partial_match = any(name & _BOILERPLATE_KEYWORDS for name in classes)
        is_prose = self.place == ARTICLE or tag == "article" or tag in _PROSE_TAGS
        return (
            _HINTED
            if tag == "form" or (has_partial_match and not is_prose)
            else _UNMARKED
        )


def _names(attribute: str) -> list[set[str]]:
    """Split each name in an attribute value into a set of words, ignoring modifier classes."""
    return [
        set(re.findall("[a-z]+", name))
        for name in _MODIFIER_CLASS_PATTERN.sub("", attribute).split()
    ]


@dataclass(eq=False)
class _Region:
    """The page root or a suspected boilerplate element, excluding any nested regions."""

    framing: int = _UNMARKED
    outer: "_Region | None" = None
    text_by_article: Counter = field(default_factory=Counter)
    looks_like_content: bool = False

    def claim(self) -> float:
        """Score how likely this region is to hold the page's main content."""
        max_article_length = max(
            (
                length
                for article_id, length in self.text_by_article.items()
                if article_id
            ),
            default=0,
        )
        if self.framing >= _COMMENTS:
            return (
                max_article_length / _ARTICLE_WEIGHT if self.framing == _COMMENTS else 0
            )
        may_be_content = self.looks_like_content or self.framing < _NAMED
        score = max(
            _ARTICLE_WEIGHT * max_article_length,
            may_be_content * self.text_by_article.total(),
        )
        return score if self.outer is None else score / 2


class _OpenElement(NamedTuple):
    """A parser stack entry: an open element, its region and its article id (0 outside articles)."""

    element: _Element
    region: _Region
    article: int


class _PageParser:
    """Incremental parser that tracks completed blocks, open elements and the current text buffer."""

    def __init__(self, make_child: Callable[[_Element, str, str], _Element]) -> None:
        self.blocks: list[tuple[Block, _Region]] = []
        self.path = [_OpenElement(_Element(), _Region(), 0)]
        self.open_tags, self.child = Counter(), make_child
        self.pieces: list[str] = []
        self.linked = self.articles = 0
        self.after_break = False
        # The heading tag that started the current comment section, and the depth of its parent.
        self.comments_heading, self.comments_depth = "", 0

    def open(self, tag: str, attributes: str) -> None:
        """Handle a start tag, which may implicitly close elements whose end tag is optional."""
        if tag in _BLOCK_TAGS or (tag == "br" and self.after_break):
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                block_tag := self.path[-1].element.block, ()
            ):
                self.close(block_tag)
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and attributes.endswith("/")):
            return
        parent, region, article_id = self.path[-1]
        element = self.child(parent, tag, attributes)
        if tag == "main":
            region = self.path[0].region
        elif element.framing:
            inherited_level = (
                region.framing if region.framing >= _COMMENTS else _UNMARKED
            )
            region = _Region(max(element.framing, inherited_level), region)
            article_id = 0
        elif element.place > parent.place:
            region.looks_like_content |= element.place == MAIN
        if tag == "article":
            article_id = self.articles = self.articles + 1
        self.path.append(_OpenElement(element, region, article_id))
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Handle an end tag, also closing any descendants that are still open."""
        while self.open_tags[tag]:
            if (closed_tag := self.path[-1].element.tag) in _BLOCK_TAGS:
                self._end_block()
            self.path.pop()
            self.open_tags[closed_tag] -= 1
            if len(self.path) < self.comments_depth:
                self.comments_heading = ""
            if closed_tag == tag:
                break

    def add_text(self, text: str) -> None:
        """Buffer the text between two tags if it is visible."""
        if not (element := self.path[-1].element).is_unseen:
            self.pieces.append(text := decode_references(text))
            self.linked += len(text.strip()) if element.is_link else 0
            self.after_break &= text.isspace()

    def finish(self) -> list[Block]:
        """Return the blocks, marking all regions but the top-scoring one and its ancestors as ``FRAME``."""
        self._end_block()
        regions = dict.fromkeys(
            [self.path[0].region, *(region for _, region in self.blocks)]
        )
        current = max(regions, key=_Region.claim)
        content_regions = set()
        while current is not None:
            content_regions.add(current)
            current = current.outer
        return [
            b if region in content_regions else b._replace(place=FRAME)
            for b, region in self.blocks
        ]

    def _end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            (element, region, article_id), is_link_dense = self.path[
                -1
            ], 2 * self.linked > len(text)
            if is_heading := element.block in _HEADING_TAGS:
                self._note_heading(element.block, text)
            is_menu = is_link_dense and element.place != ARTICLE and not is_heading
            is_menu &= element.block != "p" or 10 * self.linked > 8 * len(text)
            is_byline = element.heads_article and not is_heading
            location = (
                FRAME
                if self.comments_heading or is_menu or is_byline
                else element.place
            )
            kind = (
                PROSE if element.block in _PROSE_TAGS and not is_link_dense else PLAIN
            )
            kind = TITLE if kind == PROSE and element.block == "h1" else kind
            self.blocks.append((Block(location, kind, element.slot, text), region))
            if location != FRAME:
                region.text_by_article[article_id] += len(text)
                region.looks_like_content |= kind == TITLE
        self.pieces, self.linked, self.after_break = [], 0, False

    def _note_heading(self, tag: str, text: str) -> None:
        """Track comment sections, which end at an equal or higher heading or when the parent closes."""
        if tag <= self.comments_heading:
            self.comments_heading = ""
        if (
            not self.comments_heading
            and tag != "h1"
            and _COMMENTS_HEADING.fullmatch(text)
        ):
            self.comments_heading, self.comments_depth = tag, len(self.path) - 1
