"""Parse a web page into blocks of visible text, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, IntEnum, auto
from functools import lru_cache
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags, grouped by how their content is laid out.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id and role keywords, grouped by the element role they indicate.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
# Words that almost always indicate boilerplate, in English, German, French and Spanish.
_BOILERPLATE_WORDS = set(
    """ad ads adsense advert advertisement adverts alertdialog breadcrumb breadcrumbs comment
    comments contentinfo disqus footer masthead modal nav navbar newsletter pager pagination popup
    promo sidebar signup sponsored subscribe toolbar topbar widget
    anzeige anzeigen fusszeile kommentar kommentare seitenleiste werbung
    commentaire commentaires publicite
    anuncio anuncios comentario comentarios publicidad""".split()
)
# Words that indicate boilerplate in a class. In an id they may be the topic of a section.
_AMBIGUOUS_BOILERPLATE_WORDS = set(
    """advertising banner complementary consent cookie cookies copyright gdpr login menu navigation
    recommended related replies reply respond share sharing sponsor""".split()
)
# Words that indicate boilerplate on their own, but are unreliable in compound names.
_WEAK_BOILERPLATE_WORDS = set(
    "alert disclaimer discussion foot legal notice pub rail search side social".split()
)
# Words that only describe position or layout.
_LAYOUT_WORDS = set(
    """area articles bar block body bottom box button buttons col column container form global icons
    inline inner item items left link links list more outer page panel posts primary reader right
    row secondary section site slot stories text thread tools top unit user wrap wrapper""".split()
)
_HEADER_WORDS = {"head", "header"}
_ARTICLE_WORDS = set("article content entry main post story".split())
_WRAPPER_WORDS = set("content layout main page".split())
# Names that contain a qualifier or end in a state word do not describe the element's role.
_QUALIFIERS = set("category has no tag with without".split())
_STATE_WORDS = set("closed enabled free open".split())


class ElementRole(Enum):
    """The role of an element, inferred from its markup."""

    UNKNOWN = auto()
    ARTICLE = auto()
    HEADER = auto()
    # The tag or name suggests boilerplate, but is also used for wrappers around whole pages.
    FRAME = auto()
    # The only boilerplate signal is a name that may be an anchor generated from a title.
    ANCHORED = auto()
    UNSEEN = auto()


class BoilerplateLevel(IntEnum):
    """How strongly an element's markup suggests boilerplate. The classifier weights each level."""

    NONE = 0
    FAINT = 1
    LIKELY = 2
    STRONG = 3


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. ``box`` is the node itself if block-level, else its nearest block ancestor."""

    tag: str
    purpose: ElementRole
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    unseen: bool = False
    linked: bool = False
    attributes: str = ""
    suspicion: BoilerplateLevel = BoilerplateLevel.NONE
    in_suspect_phrase: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with whitespace collapsed and entities decoded."""

    text: str
    link_share: float
    suspect_share: float
    element: Element


class Page:
    """A parsed page, with its text ``blocks`` and ``elements`` in document order."""

    def __init__(self, html: str):
        self._current = Element("", ElementRole.UNKNOWN)
        self._current.box = self._current
        self.elements, self.blocks = [self._current], []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._suspect = 0
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (closing, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag == "br":
                self._add_text(" ")
            elif closing:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._current.unseen:
            self._pieces.append(unescape(text))
            self._linked += self._current.linked and len(self._pieces[-1].strip())
            self._suspect += self._current.in_suspect_phrase and len(
                self._pieces[-1].strip()
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                block_tag := self._current.box.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block_tag)
        (role, level), parent = _classify_element(tag, attributes), self._current
        is_hidden = parent.unseen or role is ElementRole.UNSEEN
        is_block = tag in _BLOCK_TAGS
        if is_block and not is_hidden:
            self._end_block()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        role = role if is_block else ElementRole.UNKNOWN
        in_link = parent.linked or (tag == "a" and "href" in attributes.lower())
        tree_position = parent, parent.box, parent.depth + 1
        self._current = Element(
            tag, role, *tree_position, is_hidden, in_link, attributes, level
        )
        if is_block:
            self._current.box = self._current
        else:
            in_code = self._open["pre"] or self._open["code"]
            is_boilerplate = level >= BoilerplateLevel.LIKELY and not in_code
            self._current.in_suspect_phrase = parent.in_suspect_phrase or is_boilerplate
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag``. An inline end tag cannot close a nested block."""
        if not self._open[tag]:
            if tag == "p":
                self._end_block()
            return
        while (
            tag in _BLOCK_TAGS
            or self._current.unseen
            or self._current.tag not in _BLOCK_TAGS
        ):
            element = self._current
            if element.box is element and not element.unseen:
                self._end_block()
            self._current = element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            ratios = (
                min(count / len(text), 1) for count in (self._linked, self._suspect)
            )
            self.blocks.append(Block(text, *ratios, self._current.box))
        self._pieces, self._linked, self._suspect = [], 0, 0


@lru_cache(maxsize=1024)
def _classify_element(
    tag: str, attributes: str
) -> tuple[ElementRole, BoilerplateLevel]:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        return ElementRole.UNSEEN, BoilerplateLevel.NONE
    if tag in ("html", "body"):
        return ElementRole.UNKNOWN, BoilerplateLevel.NONE
    signals = [
        (
            tag,
            {tag},
            (
                BoilerplateLevel.STRONG
                if tag in _BOILERPLATE_TAGS
                else BoilerplateLevel.NONE
            ),
        )
    ]
    for key in ("class", "id", "role", "itemprop"):
        for name in values.get(key, "").split():
            parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
            if _QUALIFIERS.isdisjoint(parts) and _STATE_WORDS.isdisjoint(parts[-1:]):
                signals.append(
                    (key, set(parts), _get_boilerplate_level(key, set(parts)))
                )
    max_level = max(level for *_, level in signals)
    words = set().union(*(parts for _, parts, _ in signals))
    if max_level < BoilerplateLevel.LIKELY:
        if words & _HEADER_WORDS:
            return ElementRole.HEADER, max_level
        return (
            ElementRole.ARTICLE if words & _ARTICLE_WORDS else ElementRole.UNKNOWN
        ), max_level
    is_title_like = all(
        key == "id" or len(parts) > 1 for key, parts, level in signals if level
    )
    is_ambiguous = max_level < BoilerplateLevel.STRONG and words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    if is_title_like and (tag in HEADINGS or tag == "section") and is_ambiguous:
        return ElementRole.ANCHORED, max_level
    return (
        ElementRole.FRAME
        if tag == "form" or words & _WRAPPER_WORDS
        else ElementRole.UNKNOWN
    ), max_level


def _get_boilerplate_level(key: str, parts: set[str]) -> BoilerplateLevel:
    """Score one name, higher if its keywords are unambiguous and it has no unrelated words."""
    keywords = parts & (
        _BOILERPLATE_WORDS | _AMBIGUOUS_BOILERPLATE_WORDS | _WEAK_BOILERPLATE_WORDS
    )
    if not keywords:
        return BoilerplateLevel.NONE
    strong_keywords = (
        keywords
        - _WEAK_BOILERPLATE_WORDS
        - (_AMBIGUOUS_BOILERPLATE_WORDS if key == "id" else set())
    )
    is_unambiguous = bool(strong_keywords) or len(keywords) > 1 or key == "role"
    return BoilerplateLevel(
        1 + is_unambiguous + (parts <= keywords | _LAYOUT_WORDS | _ARTICLE_WORDS)
    )
