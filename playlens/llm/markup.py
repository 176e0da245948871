"""Parse possibly malformed HTML into a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import xxhash

from playlens.llm.wrappers import ANONYMOUS_TAGS, MAX_SIBLINGS, WrapperNode

# Key suffix for elements whose markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"
# Elements with a higher link density are treated as menus.
MAX_LINK_SHARE = 0.7
SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())

# Deeper elements are flattened: their text is assigned to the deepest tracked ancestor.
_MAX_DEPTH = 64
_MAX_CACHED_TAGS = 50_000

# Splits HTML into text and four groups per tag: skipped element name (e.g. script), closing slash, name, attributes.
_TAG_PATTERN = re.compile(
    r"""<(?:(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
          |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
          |!--.*?(?:-->|\Z)
          |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_KEY_ATTRIBUTE_PATTERN = re.compile(
    r"\s(?:class|id|role|style|hidden|aria-hidden)\b", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric character references too long for Python's int conversion and far outside the Unicode range.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")

# Tag categories from the HTML standard.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small
    source span strike strong sub sup time tt u var wbr""".split()
)
_EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html input link meta param tbody track".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_TAGS_CLOSED_BY_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = ("ul", "ol")
_CONTROL_TAGS = frozenset("button label select svg".split())

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = _CONTROL_TAGS | set(
    "aside audio canvas dialog footer form header menu nav object video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A name such as has-sidebar describes the page, not the element.
_STATE_WORDS = frozenset("has with no without category tag".split())
# Comment section headings in English, German, French and Spanish, with an optional leading or trailing count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|replies|(?:leser)?kommentare?|commentaires?|comentarios?)[ (\d):]*",
    re.IGNORECASE,
)


class Page(NamedTuple):
    """A parsed page: its element tree and its text blocks in page order, each paired with its containing node."""

    root: WrapperNode
    blocks: list[tuple[WrapperNode, str]]


def get_tag(part: WrapperNode) -> str:
    """Return the tag name of a node."""
    return part.key.partition(".")[0].removesuffix(BOILERPLATE_MARKER)


class PageParser:
    """Lenient HTML parser that caches the element keys of start tags across pages."""

    def __init__(self) -> None:
        self.keys: dict[tuple[str, str], str] = {}
        self.tags: list[str] = []
        self.parts: list[WrapperNode] = []
        self.lists: set[WrapperNode] = set()

    def read(self, html: str) -> Page:
        """Parse a page, stripping inline tags, comments, scripts and styles. Unmatched end tags only end a text block."""
        page = Page(WrapperNode("page"), [])
        self.tags, self.parts, self.lists = [""], [page.root], set()
        tokens = iter(_TAG_PATTERN.split(html))
        fragments = [_decode_entities(next(tokens))]
        n_link_chars = 0
        in_link = False
        for _, slash, name, attributes, text in zip(
            tokens, tokens, tokens, tokens, tokens
        ):
            if name:
                name = name.lower()
                if name == "a":
                    in_link = not slash
                if name not in _INLINE_TAGS or self._is_element(
                    name, slash, attributes
                ):
                    if fragments:
                        _add_block(page, self.parts[-1], fragments, n_link_chars)
                        fragments, n_link_chars = [], 0
                    if slash:
                        in_link = False
                        self._close(name)
                    elif name not in _EMPTY_TAGS and not attributes.endswith("/"):
                        self._open(name, attributes)
            if text:
                fragments.append(_decode_entities(text) if "&" in text else text)
                n_link_chars += in_link and len(text)
        _add_block(page, self.parts[-1], fragments, n_link_chars)
        for node in [*filter(_is_menu, self.lists), *_find_comment_sections(page)]:
            node.key = node.key.removesuffix(BOILERPLATE_MARKER) + BOILERPLATE_MARKER
        return page

    def _is_element(self, name: str, slash: str, attributes: str) -> bool:
        """Return whether to track an inline tag: it is boilerplate, or directly inside boilerplate with the same tag."""
        if name == self.tags[-1]:
            return True
        if (
            slash
            or name in ("img", "source", "wbr")
            or not _KEY_ATTRIBUTE_PATTERN.search(attributes)
        ):
            return False
        return "pre" not in self.tags and self._key(name, attributes).endswith(
            BOILERPLATE_MARKER
        )

    def _open(self, name: str, attributes: str) -> None:
        tags, nodes = self.tags, self.parts
        if name not in _INLINE_TAGS and name not in _CONTROL_TAGS:
            implied_end_tags = _IMPLIED_END_TAGS.get(name, ())
            while tags[-1] in _TAGS_CLOSED_BY_BLOCKS or tags[-1] in implied_end_tags:
                del tags[-1], nodes[-1]
        key = self._key(name, attributes)
        if name == "header" and "article" in tags:
            key = key.removesuffix(BOILERPLATE_MARKER)
        if len(tags) < _MAX_DEPTH + key.endswith(BOILERPLATE_MARKER):
            tags.append(name)
            keep_separate = (
                key in ANONYMOUS_TAGS or name in _LIST_TAGS or name == "article"
            )
            nodes.append(_get_or_create_child(nodes[-1], key, keep_separate))
            if name in _LIST_TAGS:
                self.lists.add(nodes[-1])

    def _close(self, name: str) -> None:
        if name in self.tags:
            depth = len(self.tags) - 1 - self.tags[::-1].index(name)
            del self.tags[depth:], self.parts[depth:]

    def _key(self, name: str, attributes: str) -> str:
        if (key := self.keys.get((name, attributes))) is None:
            if len(self.keys) > _MAX_CACHED_TAGS:
                self.keys.clear()
            key = self.keys[name, attributes] = _build_element_key(name, attributes)
        return key


def _build_element_key(name: str, attributes: str) -> str:
    """Build a key from the tag, the class names (or else the id) without serial numbers, and any boilerplate marker."""
    values = {
        match[0].lower(): "".join(match[1:])
        for match in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = values.get("class", "").split()
    ids = values.get("id", "").split()
    role = values.get("role", "").lower()
    word_sets = [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(identifier)}
        for identifier in classes + ids
    ]
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or any(
            words & _BOILERPLATE_WORDS and not words & _STATE_WORDS
            for words in word_sets
        )
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
    )
    normalized_names = sorted(
        {re.sub(r"[-_]\d+$|\d{3,}", "", identifier) for identifier in classes or ids}
    )
    return (
        ".".join(["main" if role == "main" else name, *normalized_names]).rstrip(
            BOILERPLATE_MARKER
        )
        + BOILERPLATE_MARKER * is_boilerplate
    )


def _is_menu(part: WrapperNode) -> bool:
    return sum(node.linked - MAX_LINK_SHARE * node.chars for node in part.walk()) > 0


def _find_comment_sections(page: Page) -> Iterator[WrapperNode]:
    """Yield elements that start with a heading such as "3 comments". Those with their own prose count as article text."""
    headings = {
        node
        for node, text in page.blocks
        if _COMMENTS_HEADING_PATTERN.fullmatch(text) and get_tag(node) in SUBHEADINGS
    }
    for container in page.root.walk() if headings else ():
        starts_with_heading = (
            container is not page.root
            and container.children
            and container.children[0] in headings
        )
        if (
            starts_with_heading
            and not container.blocks
            and all(get_tag(child) not in ("p", "pre") for child in container.children)
        ):
            yield container


def _get_or_create_child(
    parent: WrapperNode, key: str, keep_separate: bool
) -> WrapperNode:
    """Return a node for a new element, reusing a matching previous sibling, or any recent match past ``MAX_SIBLINGS``."""
    siblings = parent.children
    if len(siblings) >= MAX_SIBLINGS:
        parent.any_order = True
        existing = next(
            (
                sibling
                for sibling in siblings[: -4 * MAX_SIBLINGS : -1]
                if sibling.key == key
            ),
            None,
        )
    elif siblings and siblings[-1].key == key and not keep_separate:
        existing = siblings[-1]
    else:
        existing = None
    if existing is None:
        siblings.append(WrapperNode(key))
        return siblings[-1]
    existing.count += 1
    existing.repeated = True
    return existing


def _decode_entities(text: str) -> str:
    if text.count("&") == text.count("&amp;"):
        return text.replace("&amp;", "&")
    return unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))


def _add_block(
    page: Page, part: WrapperNode, fragments: list[str], n_link_chars: int
) -> None:
    text = "".join(fragments)
    # The fast path is safe because every whitespace character except the plain space is unprintable.
    text = (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
    if text:
        page.blocks.append((part, text))
        part.blocks += 1
        part.chars += len(text)
        part.linked += min(n_link_chars, len(text))
        part.hashes.add(xxhash.xxh32_intdigest(text.encode()))
