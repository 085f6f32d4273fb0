"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyboard.llm import jaccard, parcels
from tallyboard.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tallyboard.llm.order_filters import SetBlock
from tests.llm.support import (
    find_similar_pairs,
    ascii_lower,
    label_connected_components,
    random_words,
    shingles,
    spaced_words,
)
from tests.support.compare import collect_sorted_tuples

# Limits small enough to exercise bucketing, hot-token handling, cell splitting and clustering.
SMALL_TOKEN_LIMITS = dict(bucket_tokens=5000, cell_tokens=4000)


def apply_random_edits(words: list[str], n_edits: int, rng: Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"e{rng.randrange(6)}"]
    return words


def make_near_duplicate_texts() -> list[str | None]:
    """Generate large and small clusters, a sliding-window chain, duplicates and edge cases."""
    rng = Random(1)
    docs = [
        apply_random_edits(random_words(0, 90), rng.randrange(1, 5), rng)
        for _ in range(120)
    ]
    docs += [
        apply_random_edits(random_words(n // 3 + 1, 70), n % 3, rng)
        + ["the", "end"] * 3
        for n in range(60)
    ]
    docs += [random_words(50, 300)[4 * step : 4 * step + 80] for step in range(30)]
    docs += [random_words(n, rng.randrange(1, 9), vocabulary=2) for n in range(40)]
    docs += [random_words(51, 30)] * 25 + [
        random_words(52, 20_000),
        random_words(52, 19_000),
    ]
    texts = [*map(" ".join, docs), None, "", " ", "One TWO", "one\ttwo", "É", "é"]
    rng.shuffle(texts)
    return texts


def build_shingle_sets(texts: list[str | None], shingle_size: int) -> list[set]:
    return [
        set(shingles(spaced_words(ascii_lower(text)), shingle_size)) for text in texts
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(4, 0.85, **SMALL_TOKEN_LIMITS),
        SimilarityConfig(2, 0.5, **SMALL_TOKEN_LIMITS),
    ],
)
def test_groups_match_connected_components_of_similar_pairs(corpus, similarity):
    texts = make_near_duplicate_texts()
    sets = build_shingle_sets(texts, similarity.words)
    components = label_connected_components(
        len(texts), find_similar_pairs(sets, str(similarity.threshold))
    )
    expected = [(n, len(sets[n]), components[n]) for n in range(len(texts))]
    assert (
        collect_sorted_tuples(near_duplicate_groups(corpus(texts), similarity))
        == expected
    )


def test_pairs_and_membership_match_brute_force(corpus, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 5)
    texts = make_near_duplicate_texts()
    sets = build_shingle_sets(texts, 4)
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    pairs, membership = similar_pairs(
        corpus(texts), SimilarityConfig(4, 0.85, **SMALL_TOKEN_LIMITS)
    )
    assert collect_sorted_tuples(membership) == list(enumerate(canonical_ids))
    assert collect_sorted_tuples(pairs) == [
        (a, b, score)
        for (a, b), score in find_similar_pairs(sets, "0.85").items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(corpus):
    words = [str(n) for n in range(40)]
    rows = [(5, words[:20]), (6, words[:17]), (7, words[20:]), (8, words[20:36])]
    rows += [
        (5, words[:20]),
        (None, words[20:]),
        (None, ["alone"]),
        (6, ["other", "text"]),
    ]
    documents = corpus([(id_, " ".join(text)) for id_, text in rows]).withColumn(
        "size", F.lit(0)
    )
    assert collect_sorted_tuples(
        near_duplicate_groups(documents, SimilarityConfig(1, 0.85))
    ) == [
        (None, 1, None),
        (None, 20, 7),
        (5, 20, 5),
        (5, 20, 5),
        (6, 2, 6),
        (6, 17, 5),
        (7, 20, 7),
        (8, 16, 8),
    ]


def test_deduplication_keeps_one_row_per_group_and_all_columns(corpus):
    text = " ".join(random_words(1, 100))
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (9, f"{text} more"),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    documents = corpus(rows).withColumns(
        {"row": F.create_map(F.lit(1), F.lit(2)), "doc": F.lit(1)}
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_sorted_tuples(deduplicated.select("doc_id", "text")) == [
        (3, text),
        (4, None),
        (5, ""),
        (6, ""),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(corpus, monkeypatch):
    original = random_words(1, 100)
    texts = [
        " ".join([*original[: n % 100], f"x{n}", *original[n % 100 :]])
        for n in range(2000)
    ]
    tiles, make_tiles = [], jaccard._tiles

    def tiles_spy(*args):
        tiles.append(make_tiles(*args))
        return tiles[-1]

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    groups = near_duplicate_groups(corpus(texts), SimilarityConfig(cell_tokens=4096))
    assert collect_sorted_tuples(groups.groupBy("component_id").count()) == [(0, 2000)]
    max_tiles = 2000 / 8
    assert tiles[0].count() <= max_tiles


def test_texts_exceeding_cell_token_limit_are_not_truncated(corpus):
    words = random_words(1, 400_000)
    texts = [" ".join(words[:length]) for length in (400_000, 390_000, 300_000)]
    assert [
        row[2] for row in collect_sorted_tuples(near_duplicate_groups(corpus(texts)))
    ] == [0, 0, 2]


def test_second_token_ordering_prunes_false_positive_candidates():
    sets = [[50, 1, 2, 3, 4], [50, 11, 12, 13, 14], [50, 1, 2, 3, 5]]
    block = SetBlock(
        pa.array([dict(set_id=b"", size=5, tokens=s, prefix=2) for s in sets])
    )
    left, right = block.candidates(*np.triu_indices(3, 1), Fraction(2, 3))
    assert (left.tolist(), right.tolist()) == ([0], [2])


def test_empty_input_returns_no_groups(corpus):
    assert near_duplicate_groups(corpus([])).count() == 0


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
