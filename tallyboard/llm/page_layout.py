"""Detect page regions from the DOM structure, for use as classifier features."""

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from tallyboard.llm.html_blocks import (
    HEADINGS,
    Element,
    Page,
    ElementRole,
    BoilerplateLevel,
)

# Matches the headings of comment and related-content sections.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments?|responses?|replies|kommentare?|commentaires?|comentarios?)"
    r"( \(\d+\))?|leave a (comment|reply)"
    r"|(related|popular|recent|more) (articles|posts|stories)|related",
    re.IGNORECASE,
)
# These tags never wrap a whole page.
_PERIPHERAL_TAGS = {"aside", "dialog", "footer", "menu", "nav"}


class Layout(NamedTuple):
    """The elements in each page region, and their inherited boilerplate levels (``suspicion``)."""

    article: set[Element]
    densest: set[Element]
    header: set[Element]
    suspicion: dict[Element | None, BoilerplateLevel]


def detect_layout(page: Page) -> Layout:
    """Detect a page's regions, falling back to text density if no markup identifies the article."""
    main_ancestors = _ancestors(
        element for element in page.elements if element.tag == "main"
    )
    h1_ancestors = _ancestors(
        element.parent for element in page.elements if element.tag == "h1"
    )
    levels = _propagate_boilerplate_levels(page, main_ancestors, h1_ancestors)
    boilerplate = {
        element
        for element in page.elements
        if levels[element] >= BoilerplateLevel.LIKELY
    }
    headers = {
        element for element in page.elements if element.purpose is ElementRole.HEADER
    }
    articles = _find_articles(page, boilerplate, h1_ancestors)
    densest = set() if articles else _find_densest_elements(page, boilerplate)
    regions = articles, densest, headers - main_ancestors
    return Layout(*(_descendants(page, roots) for roots in regions), levels)


def _descendants(page: Page, roots: set[Element]) -> set[Element]:
    """Return the roots and all their descendants."""
    descendants = set(roots)
    for element in page.elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the elements and all their ancestors."""
    ancestors = set()
    for element in elements:
        while element is not None and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _opening_headings(page: Page) -> dict[Element, str]:
    """Map elements that start with a heading to its text, skipping the page's first text block."""
    headings, visited = {}, set()
    for block in page.blocks:
        element = block.element
        if visited and element.parent not in visited and element.tag in HEADINGS:
            headings[element.parent] = block.text
        while element is not None and element not in visited:
            visited.add(element)
            element = element.parent
    return headings


def _propagate_boilerplate_levels(
    page: Page, main_ancestors: set[Element], h1_ancestors: set[Element]
) -> dict[Element | None, BoilerplateLevel]:
    """Map each element to the highest boilerplate level among itself and its ancestors.

    Levels come from markup and opening headings. Article wrappers and anchors within the article
    text contribute no level of their own.
    """
    levels = {
        element: element.suspicion for element in page.elements if element.suspicion
    }
    exempt = main_ancestors | _anchors_within_text(page)
    for element, heading in _opening_headings(page).items():
        if _BOILERPLATE_HEADING_PATTERN.fullmatch(heading):
            levels[element] = BoilerplateLevel.STRONG
            exempt -= {element} - main_ancestors
    flagged = {
        element for element in levels if levels[element] >= BoilerplateLevel.LIKELY
    } - exempt
    exempt |= _find_wrappers(page, flagged, h1_ancestors)
    inherited = {None: BoilerplateLevel.NONE}
    for element in page.elements:
        level = (
            BoilerplateLevel.NONE
            if element in exempt
            else levels.get(element, BoilerplateLevel.NONE)
        )
        inherited[element] = max(inherited[element.parent], level)
    return inherited


def _anchors_within_text(page: Page) -> set[Element]:
    """Find anchored headings, and anchored sections in articles or beside non-boilerplate text."""
    text_nodes = {block.element for block in page.blocks}
    text_nodes.update(element for element in page.elements if element.tag == "section")
    counts = Counter(
        (e.parent, e.tag) for e in text_nodes if e.suspicion < BoilerplateLevel.LIKELY
    )
    # A single div with text may be the whole article rather than one of its paragraphs.
    containers = {
        parent for (parent, tag), count in counts.items() if tag != "div" or count > 1
    }
    containers.update(element for element in page.elements if element.tag == "article")
    anchored = (
        element for element in page.elements if element.purpose is ElementRole.ANCHORED
    )
    return {e for e in anchored if e.tag in HEADINGS or e.parent in containers}


def _find_wrappers(
    page: Page, flagged: set[Element], h1_ancestors: set[Element]
) -> set[Element]:
    """Find elements that wrap the article despite being flagged as boilerplate.

    An element qualifies if it contains the headline and most of the text. So does a frame, such as
    a form around the whole page, with a heading and far more text than lies outside all flagged
    elements. If no text lies outside them, frames and articles with most of the text also qualify.
    """
    total_len = _unlinked_text_lengths(page, set())
    own_len = _unlinked_text_lengths(page, flagged)
    dominant = {
        element for element in flagged if 2 * total_len[element] > total_len[None]
    }
    eligible = {element for element in flagged if element.tag not in _PERIPHERAL_TAGS}
    frames = {
        e
        for e in eligible
        if e.purpose is ElementRole.FRAME and own_len[e] > 3 * own_len[None]
    }
    with_heading = _ancestors(
        block.element for block in page.blocks if block.element.tag in HEADINGS
    )
    wrappers = (dominant & h1_ancestors) | (frames & with_heading)
    if not own_len[None]:
        article_ancestors = _ancestors(e for e in page.elements if e.tag == "article")
        wrappers |= dominant & (frames | (eligible & article_ancestors))
    return wrappers


def _find_articles(
    page: Page, boilerplate: set[Element], h1_ancestors: set[Element]
) -> set[Element]:
    """Find elements marked up as the article, excluding teasers with a small share of the text."""
    lengths = _unlinked_text_lengths(page, boilerplate)
    candidates = [
        element
        for element in page.elements
        if element.purpose is ElementRole.ARTICLE
        and element not in boilerplate
        and lengths[element]
    ]
    articles = [element for element in candidates if element.tag == "article"]
    max_length = max((lengths[element] for element in articles), default=0)
    if 8 * max_length >= lengths[None] or h1_ancestors.intersection(articles):
        return {
            e for e in articles if 4 * lengths[e] >= max_length or e in h1_ancestors
        }
    totals: Counter[object] = Counter()
    for element in candidates:
        totals[_markup_signature(element)] += lengths[element]
    return {
        e
        for e in candidates
        if 4 * totals[_markup_signature(e)] >= lengths[None] or e.tag == "main"
    }


def _markup_signature(element: Element) -> object:
    """Return a grouping key for siblings with the same markup, such as parts of a split article."""
    return (
        (element.parent, element.tag, element.attributes)
        if element.attributes
        else element
    )


def _find_densest_elements(page: Page, boilerplate: set[Element]) -> set[Element]:
    """Find the element with the highest text score, and its siblings with the same markup.

    Text in children counts in full, and text in grandchildren at a lower weight. The first
    headline's parent scores double, so that long comments do not outweigh the article.
    """
    scores: Counter[Element] = Counter()
    for block in page.blocks:
        if block.element not in boilerplate:
            length = len(block.text) * (1 - block.link_share)
            parent = block.element.parent
            scores[parent or block.element] += length
            if parent is not None and parent.parent is not None:
                scores[parent.parent] += 0.6 * length
    for element in page.elements:
        if element.tag == "h1" and element.parent in scores:
            scores[element.parent] *= 2
            break
    top_signatures = {
        _markup_signature(element) for element, _ in scores.most_common(1)
    }
    return {
        element for element in scores if _markup_signature(element) in top_signatures
    }


def _unlinked_text_lengths(
    page: Page, excluded: set[Element]
) -> Counter[Element | None]:
    """Return the length of non-link text in each element, with the page total keyed by ``None``."""
    lengths: Counter[Element | None] = Counter()
    for block in page.blocks:
        lengths[block.element] += len(block.text) * (1 - block.link_share)
    for element in reversed(page.elements):
        if element not in excluded:
            lengths[element.parent] += lengths[element]
    return lengths
