"""Tests for the Jaccard similarity join on synthetic texts that share a template."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyboard.llm import jaccard
from tallyboard.llm.crowds import CoveringMasks
from tallyboard.llm.jaccard import (
    SimilarityConfig,
    near_duplicate_groups,
    similar_pairs,
)
from tallyboard.sources.scratch import materialize
from tests.llm.support import label_connected_components, shingles
from tests.support.compare import collect_sorted_tuples

SIMILARITY = SimilarityConfig(words=4, threshold=0.85)


def make_templated_texts(count: int, revised: int) -> list[list[str]]:
    """Generate texts with eight choices for every tenth word, plus near-threshold revisions."""
    rng = Random(1)

    def make_word(pos: int) -> str:
        return f"choice{rng.randrange(8)}" if pos % 10 == 5 else f"fixed{pos}"

    texts = [[make_word(pos) for pos in range(300)] for _ in range(count)]
    for i in range(revised):
        text = texts[i][: rng.choice([300, 300, 290, 270, 256, 255])]
        for pos in rng.sample(range(5, 250, 10), i % 9):
            text[pos] = make_word(pos) if i % 4 else f"own{i}"
        texts.append(text)
    return texts


def brute_force_similar_pairs(texts: list[list[str]]) -> list[tuple[int, int]]:
    """Find all similar pairs by multiplying the full incidence matrix by its transpose."""
    vocab = {}
    shingle_ids = [
        [vocab.setdefault(s, len(vocab)) for s in shingles(text, 4)] for text in texts
    ]
    incidence = np.zeros((len(texts), len(vocab)))
    for row, columns in zip(incidence, shingle_ids, strict=True):
        row[columns] = 1
    intersections = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    is_similar = 100 * intersections >= 85 * (sizes[:, None] + sizes - intersections)
    return list(map(tuple, np.argwhere(np.triu(is_similar, 1)).tolist()))


@pytest.fixture
def tiles(monkeypatch):
    recorded, make_tiles = [], jaccard._tiles

    def record_tiles(*args):
        recorded.append(materialize(make_tiles(*args)))
        return recorded[-1]

    monkeypatch.setattr(jaccard, "_tiles", record_tiles)
    return recorded


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_token_sets_within_radius_share_a_signature(radius):
    tokens = np.random.default_rng(radius).integers(-(1 << 63), 1 << 63, 12)

    def compute_signatures(tokens: np.ndarray) -> np.ndarray:
        masks = CoveringMasks(Fraction(4, 5), radius)
        return masks.signatures(tokens, np.array([len(tokens)]), np.array([1]))

    for dropped in combinations(range(len(tokens)), radius):
        matches = compute_signatures(np.delete(tokens, dropped)) == compute_signatures(
            tokens
        )
        assert matches.any() and not matches.all()


def test_prunes_most_candidate_pairs_without_splitting_groups(corpus, tiles):
    texts = make_templated_texts(3000, revised=300)
    groups = near_duplicate_groups(corpus(list(map(" ".join, texts))), SIMILARITY)
    expected = label_connected_components(len(texts), brute_force_similar_pairs(texts))
    assert [row[2] for row in collect_sorted_tuples(groups)] == [
        expected[n] for n in range(len(texts))
    ]
    pair_count_expr = "size(sets) * coalesce(array_size(others), (size(sets) - 1) / 2)"
    (num_comparisons,) = tiles[0].agg(F.sum(F.expr(pair_count_expr))).first()
    assert num_comparisons < 0.05 * len(texts) ** 2 / 2


def test_finds_all_pairs_within_template_cluster_and_with_outside_near_duplicates(
    corpus,
):
    texts = make_templated_texts(1200, revised=200)
    texts += [[*texts[0][:pos], "slip", *texts[0][pos + 1 :]] for pos in range(40)]
    texts = list(map(list, dict.fromkeys(map(tuple, texts))))
    pairs, _ = similar_pairs(corpus(list(map(" ".join, texts))), SIMILARITY)
    assert collect_sorted_tuples(
        pairs["left_id", "right_id"]
    ) == brute_force_similar_pairs(texts)
