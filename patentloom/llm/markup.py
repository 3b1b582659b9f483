"""Parse HTML into a sequence of start, end and text tokens for its block elements.

Each token hashes its content together with its DOM path, so the same text or tag under different
paths yields different tokens. Missing end tags are inferred, and unmatched ones are ignored.
"""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# The two lowest bits of a token encode its type. An element's id is its start token.
START, END, TEXT, KIND_BITS = 0, 1, 2, 3
ROOT = 0

_CONTAINER_TAGS = set("article center div main section table tbody td tr".split())
_PROSE_TAGS = set(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol "
    "p pre summary tfoot th thead ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS | _BOILERPLATE_TAGS
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_TAGS = {"html", "head", "body"}
# Open elements that a start tag implicitly closes, in addition to <p>.
_CELL_TAGS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
}
_IMPLIED_END_TAGS["tr"] = (*_CELL_TAGS, "tr")
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe".split()
)
_HEADER_NAMES = {"header", "site-header", "top-bar", "topbar"}
_MARKUP = re.compile(
    r"""<(script|style|title|textarea|noscript|iframe|noframes)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STATE_CLASS_PREFIX = re.compile(r"(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Role(IntEnum):
    PROSE, TITLE, CONTAINER, MAIN, ARTICLE = range(5)


class Element(NamedTuple):
    parent: int
    role: Role


class Block(NamedTuple):
    """A text block. `weight` counts non-link characters, or is 0 for boilerplate (`surrounds`)."""

    token: int
    element: int
    text: str
    weight: int
    links: int
    surrounds: bool


class _OpenElement(NamedTuple):
    tag: str
    element: int
    surrounds: bool = False
    is_hidden: bool = False
    in_link: bool = False
    in_article: bool = False
    block_depth: int = 0


class Page:
    """A parsed page: `tokens` and text `blocks` in document order, and `elements` parents first."""

    def __init__(self, html: str) -> None:
        self.tokens = [ROOT]
        self.blocks: list[Block] = []
        self.elements = {ROOT: Element(ROOT, Role.CONTAINER)}
        self._stack = [_OpenElement("", ROOT)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._links = 0

        parts = [*_MARKUP.split(html.removeprefix("\ufeff")), None, None, None, None]
        for text, _, is_end_tag, tag, attributes in zip(
            *[iter(parts)] * 5, strict=True
        ):
            if text:
                self._text(text)
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._close_to(1)
        self._finish_block()
        self.tokens.append(ROOT | END)

    def _text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.is_hidden:
            self._pieces.append(text := unescape(text))
            if current.in_link:
                self._link_chars += len(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr") and not self._stack[-1].is_hidden:
            self._finish_block()
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif not (
            tag in _VOID_TAGS
            or tag in _OPTIONAL_TAGS
            or (tag != "a" and attributes.endswith("/"))
        ):
            if tag == "a":
                self._end("a")
                self._links += 1
            parent = self._stack[-1]
            # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
            is_boilerplate = (
                not self._open_tags.get("pre") and _classify_element(tag, attributes)[2]
            )
            is_hidden = parent.is_hidden or tag in _NON_TEXT_TAGS or is_boilerplate
            in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
            self._push(
                _OpenElement(
                    tag,
                    parent.element,
                    parent.surrounds,
                    is_hidden,
                    in_link,
                    *parent[-2:],
                )
            )

    def _start_block(self, tag: str, attributes: str) -> None:
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while self._stack[depth := self._stack[-1].block_depth].tag in tags_to_close:
            self._close_to(depth)
        self._finish_block()

        parent = self._stack[-1]
        label, role, is_boilerplate = _classify_element(tag, attributes)
        is_header = tag == "header" or label.partition(".")[2] in _HEADER_NAMES
        is_boilerplate |= (
            not parent.in_article if is_header else tag in _BOILERPLATE_TAGS
        )
        is_boilerplate |= parent.surrounds and role != Role.MAIN
        element_id = _hash_token(label, parent.element, START)
        self.elements.setdefault(element_id, Element(parent.element, role))
        self.tokens.append(element_id)
        in_article = parent.in_article or role >= Role.MAIN
        depth = len(self._stack)
        element = _OpenElement(
            tag,
            element_id,
            is_boilerplate,
            parent.is_hidden,
            parent.in_link,
            in_article,
            depth,
        )
        self._push(element)

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            self._close_to(depth)
        elif tag in ("p", "br"):
            self._finish_block()

    def _close_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._finish_block()
                self.tokens.append(self._stack[-1].element | END)
            self._open_tags[self._stack.pop().tag] -= 1

    def _finish_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            _, element_id, is_boilerplate, *_ = self._stack[-1]
            weight = 0 if is_boilerplate else max(len(text) - self._link_chars, 0)
            token = _hash_token(text, element_id, TEXT)
            self.blocks.append(
                Block(token, element_id, text, weight, self._links, is_boilerplate)
            )
            self.tokens.append(token)
        self._pieces, self._link_chars, self._links = [], 0, 0


def _hash_token(content: str, parent_id: int, token_type: int) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(), parent_id) >> 3 << 2 | token_type


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, Role, bool]:
    """Return an element's DOM path label, role, and whether it is marked boilerplate or hidden."""
    attr_values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    ).split()
    semantic_names = " ".join(
        name for name in names if not _STATE_CLASS_PREFIX.match(name)
    )
    # A heading's id is usually a slug of its text, so only check its class.
    if tag[0] == "h" and tag[1:].isdigit():
        semantic_names = attr_values.get("class", "")
    is_boilerplate = (
        not _BOILERPLATE_NAMES.isdisjoint(re.findall("[a-z]+", semantic_names))
        or "hidden" in attr_values
        or _HIDDEN_STYLE.search(attr_values.get("style", "")) is not None
    )
    if tag == "article":
        role = Role.ARTICLE
    elif tag == "main" or attr_values.get("role") == "main":
        role = Role.MAIN
    else:
        role = (
            Role.TITLE
            if tag == "h1"
            else Role.PROSE if tag in _PROSE_TAGS else Role.CONTAINER
        )
    return (
        tag + "." + re.sub(r"\d+", "", names[0] if names else ""),
        role,
        is_boilerplate,
    )
