"""Tokenize an HTML page into a flat sequence of block element starts, ends and the text between them.

A token's hash includes its element's path from the root, so identical tags or texts at different paths are
different tokens. The parser tolerates malformed markup and runs in time linear in the page's length.
"""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

START, END, TEXT = 1, 2, 4
# Flags derived from the tag or ARIA role. CHROME marks boilerplate (menus, footers, forms) and CELL any table part.
CHROME, CONTAINER, ARTICLE, MAIN, HEADLINE, HEADING, PARAGRAPH, FORM, HEADER, CELL = (
    8 << bit for bit in range(10)
)
# The class or id contains a boilerplate keyword. False positives are common, e.g. ``no-sidebar``.
SUSPECTED_BOILERPLATE = 8 << 10

_CONTAINER_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "form",
    "center",
    "table",
    "tbody",
    "tr",
    "td",
}
_BOILERPLATE_TAGS = {"nav", "aside", "header", "footer", "form", "menu", "dialog"}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
        "li ol p pre summary tfoot th thead ul".split()
    )
)
_RAW_TEXT_TAGS = {"script", "style", "title", "textarea", "noscript", "iframe"}
_IGNORED_TAGS = {
    "button",
    "select",
    "svg",
    "template",
    "object",
    "video",
    "audio",
    "canvas",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_BOILERPLATE_ROLES = {
    "alert",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
    "search",
    "toolbar",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TERMS = {"dt", "dd"}
_CELLS = {"td", "th"}
_ROW_GROUPS = {"thead", "tbody", "tfoot"}
_TAGS_BY_FLAG = {
    CHROME: _BOILERPLATE_TAGS,
    CONTAINER: _CONTAINER_TAGS,
    ARTICLE: {"article"},
    MAIN: {"main"},
    HEADLINE: {"h1"},
    HEADING: _HEADING_TAGS,
    PARAGRAPH: {"p"},
    FORM: {"form"},
    HEADER: {"header"},
    CELL: {"tr", *_CELLS, *_ROW_GROUPS},
}
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"caption", "tr", *_CELLS},
    **dict.fromkeys(_TERMS, _TERMS),
    **dict.fromkeys(_CELLS, _CELLS),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
    **dict.fromkeys(_ROW_GROUPS, {"caption", "tr", *_CELLS, *_ROW_GROUPS}),
}

# Keywords in class names and ids that indicate non-article content.
_AD_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog foot footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup related replies reply search share sharing side sidebar signup social subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) >?  # a tag with its attributes
        | !-- .*? (?:(?<=--)>|\Z)                                                     # a comment
        | [!?/] [^>]*+ >?                                                             # a declaration
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class PageParser:
    """HTML tokenizer that caches tag classifications, since the same tags recur across a site."""

    def __init__(self):
        self._describe = lru_cache(4096)(_describe)

    def outline(
        self, html: str
    ) -> tuple[list[int], list[int], list[int], list[int], list[str]]:
        """Return each token's hash, flags, text length and link text length, plus the text of each ``TEXT`` token."""
        state, position, in_link = _ParseState(), 0, False
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                state.write(html[position : markup.start()], in_link)
            position, (closing_slash, name, attributes) = markup.end(), markup.groups()
            if not name:
                continue
            name, label, flags, is_ignored = self._describe(name, attributes)
            if closing_slash:
                state.close(name)
                in_link = in_link and name != "a" and name not in _BLOCK_TAGS
            elif name in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
            elif name in _BLOCK_TAGS:
                state.open_block(name, label, flags, is_ignored)
                if name in _VOID_TAGS:
                    state.close(name)
            elif is_ignored or (state.is_open(name) and not attributes.endswith("/")):
                state.open_unread(name)
            elif name == "a":
                in_link = "href" in attributes.lower()
            if name == "br":
                state.write(" ", False)
        state.write(html[position:], in_link)
        state.close("")
        return *map(list, zip(*state.tokens, strict=True)), state.texts


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements.

    ``role`` is the element's path hash, or ``None`` if it is ignored. ``scope`` names the element that a start
    tag could implicitly close from here.
    """

    name: str
    role: int | None
    scope: str
    in_paragraph: bool


class _ParseState:
    """The emitted tokens, the stack of open elements, and the buffer for the current text block.

    Ignored elements go on the stack like any other, so text is skipped until they close, explicitly or implicitly.
    """

    def __init__(self):
        self.tokens = [(0, START | CONTAINER, 0, 0)]
        self.texts = []
        self._open = [_OpenElement("", 0, "", False)]
        self._n_open = Counter([""])
        self._pieces = []
        self._n_linked = 0
        self._n_siblings = Counter()

    def is_open(self, name: str) -> bool:
        return self._n_open.get(name, 0) > 0

    def write(self, text: str, in_link: bool) -> None:
        if self._open[-1].role is not None:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._n_linked += in_link * len(text)

    def open_block(self, name: str, label: str, flags: int, is_ignored: bool) -> None:
        if self._open[-1].in_paragraph:
            self.close("p")
        while self._open[-1].scope in _IMPLIED_END_TAGS.get(name, ()):
            self.close(self._open[-1].scope)
        parent, path_hash = self._open[-1], None
        if parent.role is not None and not is_ignored:
            self._end_text(parent.role)
            path_hash = xxh3_64_intdigest(label, parent.role) >> 1
            if name == "article" or label in ("div", "table", "tr", "td"):
                # Articles and unnamed layout elements can only be distinguished by their sibling position.
                self._n_siblings[path_hash] += 1
                path_hash ^= self._n_siblings[path_hash]
            self.tokens.append((path_hash, START | flags, 0, 0))
        self._push(
            _OpenElement(
                name,
                path_hash,
                parent.scope if name in ("div", "p", "address") else name,
                name == "p",
            )
        )

    def open_unread(self, name: str) -> None:
        """Open an ignored non-block element.

        Tags such as ``button`` and ``template`` start a new scope, so their content cannot implicitly close ancestors.
        """
        context = (
            _OpenElement(name, None, name, False)
            if name in _IGNORED_TAGS
            else self._open[-1]
        )
        self._push(_OpenElement(name, None, context.scope, context.in_paragraph))

    def close(self, name: str) -> None:
        if name in _HEADING_TAGS and self._open[-1].scope in _HEADING_TAGS:
            name = self._open[-1].scope
        if self.is_open(name):
            while self._pop() != name:
                pass
        elif name in _BLOCK_TAGS and self._open[-1].role is not None:
            self._end_text(self._open[-1].role)

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._n_open[element.name] += 1

    def _pop(self) -> str:
        name, path_hash, _, _ = self._open.pop()
        self._n_open[name] -= 1
        if path_hash is not None:
            self._end_text(path_hash)
            self.tokens.append((~path_hash, END, 0, 0))
        return name

    def _end_text(self, path_hash: int) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                token = xxh3_64_intdigest(text, path_hash) >> 1
                self.tokens.append(
                    (token, TEXT, len(text), min(self._n_linked, len(text)))
                )
                self.texts.append(text)
            self._pieces, self._n_linked = [], 0


def _describe(name: str, attributes: str) -> tuple[str, str, int, bool]:
    """Return a tag's lowercase name, a label that is stable across its site, its flags, and whether to ignore it."""
    name = name.lower()
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split()
    is_wrapper = name in _CONTAINER_TAGS or name in ("ul", "ol")
    # Heading and paragraph ids are usually generated from their text, so they do not indicate the element's purpose.
    keyword_sources = (
        identifiers if is_wrapper else [attrs.get("class", ""), attrs.get("role", "")]
    )
    words = {
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(keyword_sources))
    }

    flags = sum(
        flag for flag, tags in _TAGS_BY_FLAG.items() if name in tags
    ) | SUSPECTED_BOILERPLATE * (not words.isdisjoint(_BOILERPLATE_KEYWORDS))
    flags |= MAIN * (attrs.get("role") == "main") | CHROME * (
        attrs.get("role") in _BOILERPLATE_ROLES
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).lower().replace(" ", "")
    is_ignored = (
        is_hidden
        or name in _IGNORED_TAGS
        or (name not in _BLOCK_TAGS and not words.isdisjoint(_AD_KEYWORDS))
    )
    has_content = (
        name not in _VOID_TAGS
        and name not in ("html", "body")
        and not attributes.endswith("/")
    )
    return (
        name,
        " ".join([name, *(re.sub(r"\d+", "", first) for first in identifiers[:1])]),
        flags,
        is_ignored and has_content,
    )
