"""Extract the main text of a web page by minimum-cut labelling of its text blocks.

A logistic classifier gives each block its log-odds of being content, which become its capacity
from the source or to the sink. Edges connect blocks that are adjacent on the page or close in the
DOM tree, so a low-confidence block tends to take its neighbours' label. The maximum flow then
separates content from boilerplate. Pages are processed independently, with no shuffle.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import frames
from tallyboard.llm.calibration import fit_logistic
from tallyboard.llm.frames import ColumnBatch
from tallyboard.llm.html_blocks import HEADINGS, Block, Element, Page, BoilerplateLevel
from tallyboard.llm.min_cut import label_by_min_cut
from tallyboard.llm.page_layout import detect_layout

# Classifier weights, in the column order of ``block_features``. Trained with ``fit_block_weights``
# from an uninformative prior on the pages of 2,000 generated sites.
DEFAULT_WEIGHTS = {
    "bias": -0.7,
    "log_length": 0.49,
    "link_share": -6.79,
    "ends_sentence": -1.42,
    "stock_phrase": -2.31,
    "paragraph": 1.11,
    "heading": 0.57,
    "stray_headline": 0.32,
    "item_or_cell": -1.81,
    "in_suspect_phrase": -8.57,
    "in_article": 6.5,
    "beside_article": -6.13,
    "in_densest_part": 4.13,
    "beside_densest_part": -5.52,
    "in_page_header": -3.8,
    "byline": -11.32,
    "faintly_suspect": 0.65,
    "likely_furniture": -10.45,
    "strongly_suspect": -12.98,
}
# The features that identify a block's page region according to the markup.
_LAYOUT_FEATURES = slice(list(DEFAULT_WEIGHTS).index("in_suspect_phrase"), None)
_MAX_TREE_DISTANCE = 8
_COST_SCALE = 1000
# Phrases typical of short boilerplate notices.
_BOILERPLATE_PHRASE_PATTERN = re.compile(
    r"\u00a9|rights reserved|cookies|privacy policy|newsletter|subscribe|advertisement|sponsored",
    re.IGNORECASE,
)
_LONGEST_NOTICE, _LONGEST_BYLINE = 400, 80


@dataclass(frozen=True)
class PairwisePenalties:
    """Penalties, in log-odds, for assigning different labels to two connected blocks.

    Each block is connected to the previous block, with a penalty that decays with tree distance,
    and to its previous sibling with the same tag, which bridges inline adverts. The penalty is
    scaled by ``share_across_parts`` when the two blocks are in different page regions.
    """

    neighbours: float = 0.5
    siblings: float = 0.5
    share_across_parts: float = 0.2


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    penalties: PairwisePenalties = PairwisePenalties(),
) -> DataFrame:
    """Add a ``text`` column with the article and its headings, excluding boilerplate and comments.

    Character references are decoded, whitespace is collapsed, and the blocks are joined in page
    order with a single space. The text is empty if the page is null or has no content.
    """
    weight_vector = np.array([weights[name] for name in DEFAULT_WEIGHTS])

    def extract_batch(batch: pa.RecordBatch) -> ColumnBatch:
        return {
            "text": [
                main_text(html, weight_vector, penalties)
                for html in batch["html"].to_pylist()
            ]
        }

    inputs = {"html": frames.valid_text(html_column)}
    return frames.with_computed_columns(pages, inputs, extract_batch, "text string")


def fit_block_weights(
    examples: DataFrame,
    max_pages: int = 2000,
    prior: Mapping[str, float] = DEFAULT_WEIGHTS,
) -> dict[str, float]:
    """Fit the weights on at most ``max_pages`` rows of ``html`` and ground-truth main ``text``.

    Rows with a null in either column are ignored. Returns the ``prior`` if no rows remain.
    """
    pages = examples.dropna(subset=["html", "text"])
    pages = pages.select(
        *(frames.valid_text(name).alias(name) for name in ("html", "text"))
    )

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for example in (row for batch in batches for row in batch.to_pylist()):
            page, expected_text = (
                Page(example["html"]),
                f" {' '.join(example['text'].split())} ",
            )
            is_content = [f" {block.text} " in expected_text for block in page.blocks]
            yield {"features": block_features(page).tolist(), "content": is_content}

    sample = pages.orderBy(F.xxhash64("html", "text")).limit(max_pages)
    blocks = frames.map_batches(
        sample, label_blocks, "features array<double>, content boolean"
    ).toArrow()
    prior_weights = np.array([prior[name] for name in DEFAULT_WEIGHTS])
    features = (
        blocks["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(prior_weights))
    )
    fitted = fit_logistic(
        features, blocks["content"].to_numpy(), prior_weights, strength=1.0
    )
    return dict(zip(DEFAULT_WEIGHTS, fitted.tolist(), strict=True))


def main_text(
    html: str, weights: np.ndarray, penalties: PairwisePenalties = PairwisePenalties()
) -> str:
    """Return the text of one page's content blocks, joined with spaces."""
    page = Page(html)
    features = block_features(page)
    unary_scores = np.rint(features @ weights * _COST_SCALE).astype(int).tolist()
    labels = label_by_min_cut(
        unary_scores,
        _edges(page.blocks, features[:, _LAYOUT_FEATURES].tolist(), penalties),
    )
    return " ".join(
        block.text
        for block, is_content in zip(page.blocks, labels, strict=True)
        if is_content
    )


def block_features(page: Page) -> np.ndarray:
    """Build the feature matrix, with one row per block and one column per weight."""
    layout, feature_values = detect_layout(page), []
    main_elements = layout.article | layout.densest
    lacks_headline = all(element.tag != "h1" for element in main_elements)
    for index, block in enumerate(page.blocks):
        element, text = block.element, block.text
        is_heading = element.tag in HEADINGS
        is_headline = element.tag == "h1" and lacks_headline
        in_main = element in main_elements
        in_header = element in layout.header
        ends_sentence = text[-1] in '.!?:"\u201d\u2026\u3002'
        is_trusted = element in layout.article and not layout.suspicion[element]
        may_be_notice = len(text) <= _LONGEST_NOTICE and not is_trusted
        may_be_byline = len(text) < _LONGEST_BYLINE and not (
            is_heading or ends_sentence
        )
        feature_values += [
            1,
            min(math.log(len(text)), 6),
            block.link_share,
            ends_sentence,
            may_be_notice and _BOILERPLATE_PHRASE_PATTERN.search(text) is not None,
            element.tag in ("p", "pre", "blockquote"),
            is_heading,
            is_headline,
            element.tag in ("li", "dd", "dt", "td", "th"),
            block.suspect_share > 0.9,
            element in layout.article,
            bool(layout.article) and not (in_main or is_headline),
            element in layout.densest,
            bool(layout.densest) and not (in_main or is_headline),
            in_header and not in_main,
            in_header and in_main and may_be_byline,
            *(
                layout.suspicion[element] == level
                for level in BoilerplateLevel
                if level
            ),
        ]
    return np.array(feature_values, dtype=float).reshape(-1, len(DEFAULT_WEIGHTS))


def _edges(
    blocks: list[Block], layout_features: list[list], penalties: PairwisePenalties
) -> Iterator[tuple[int, int, int]]:
    last_sibling: dict[tuple[Element | None, str], int] = {}
    for index, block in enumerate(blocks):
        sibling_key = (block.element.parent, block.element.tag)
        edges = []
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            edges.append((index - 1, penalties.neighbours / max(distance - 1, 1)))
        if sibling_key in last_sibling:
            edges.append((last_sibling[sibling_key], penalties.siblings))
        for neighbour, cost in edges:
            scale = (
                1
                if layout_features[neighbour] == layout_features[index]
                else penalties.share_across_parts
            )
            yield neighbour, index, round(_COST_SCALE * cost * scale)
        last_sibling[sibling_key] = index


def _tree_distance(a: Element, b: Element) -> int:
    """Return the DOM path length between two elements, capped at ``_MAX_TREE_DISTANCE``."""
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
        distance += 1
    return distance
