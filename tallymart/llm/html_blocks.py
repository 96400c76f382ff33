"""Parse an HTML page into a sequence of text blocks, each with its preceding markup. Tolerates malformed HTML."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*+"|'[^']*+'|\S++)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\shidden(?:=|\s*/?$)|aria-hidden=["']?true|display:\s*none""", re.IGNORECASE
)

# Void elements, containers that hold a section of a page, and block-level elements that end a text block.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside dialog div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote body caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li menu ol p pre summary table th tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "td", "th", "tr"}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_STATE_PREFIXES = {"has", "no", "with", "tag", "category"}


class Block(NamedTuple):
    # The block's token in the page's token sequence: the start tags since the previous block, followed by the text.
    token: str
    text: str
    # ID of the nearest enclosing container element; 0 is the document root.
    container: int
    in_article: bool
    is_marked_aside: bool
    is_link: bool


class _Element(NamedTuple):
    tag: str = ""
    container: int = 0
    in_article: bool = False
    is_aside: bool = False
    is_muted: bool = False
    in_link: bool = False


def parse_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = _MARKUP.split(page)
    for text, closing_slash, tag, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack, self._open = [_Element()], Counter()
        self._containers = 0
        self._markup: list[str] = []
        self._texts: list[str] = []
        self._has_unlinked_word = False

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_muted:
            self._texts.append(text := html.unescape(text))
            self._has_unlinked_word |= not element.in_link and any(
                map(str.isalnum, text)
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._pop("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
                self._pop(tag)
        elif tag == "br":
            self._texts.append(" ")
        self._markup.append(f"<{tag}>")
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append(self._child(tag, attributes))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._pop(tag)

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            parent = self._stack[-1]
            is_link = "<a>" in self._markup and not self._has_unlinked_word
            token = "".join(self._markup) + text
            self.blocks.append(
                Block(
                    token,
                    text,
                    parent.container,
                    parent.in_article,
                    parent.is_aside,
                    is_link,
                )
            )
            self._markup = []
        self._texts, self._has_unlinked_word = [], False

    def _child(self, tag: str, attributes: str) -> _Element:
        parent = self._stack[-1]
        is_boilerplate, is_header = _classify_tag(tag, attributes)
        is_boilerplate |= is_header and not (parent.in_article or self._open["main"])
        self._containers += 1
        return _Element(
            tag,
            self._containers if tag in _CONTAINER_TAGS else parent.container,
            parent.in_article or tag == "article",
            (parent.is_aside and tag != "main")
            or (is_boilerplate and tag in _BLOCK_TAGS),
            parent.is_muted or (is_boilerplate and tag not in _BLOCK_TAGS),
            parent.in_link or (tag == "a" and "href" in attributes.lower()),
        )

    def _pop(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        remaining = self._open.get(tag, 0) - 1
        while remaining >= 0 and self._open[tag] > remaining:
            self._open[self._stack.pop().tag] -= 1


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_header)`` for a start tag. Headers are separate because articles can have them."""
    words = (
        set()
        if tag in ("html", "body", "main")
        else set().union(
            *map(_tokenize_attribute, _LABEL_ATTRIBUTE.findall(attributes))
        )
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or bool(
        words & _BOILERPLATE_KEYWORDS or _HIDDEN.search(attributes)
    )
    return is_boilerplate, tag == "header" or words == {"header"}


def _tokenize_attribute(label: str) -> set[str]:
    """Split an attribute value into lowercase words, skipping names that describe state, such as ``has-sidebar``."""
    names = (
        re.findall("[a-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        for name in label.split()
    )
    return {
        word
        for words in names
        if words and words[0] not in _STATE_PREFIXES
        for word in words
    }
