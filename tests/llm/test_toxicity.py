"""Tests for maximal segment search and toxicity scoring. All toxic words and texts are synthetic."""

from collections import Counter
from math import exp, log, log1p, sqrt
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyboard.llm.queries import read_table, toxicity_scores
from tallyboard.llm.segments import ExtremeValueDistribution, maximal_segments
from tallyboard.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import random_words
from tests.support.compare import collect_dicts, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


def find_maximal_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    """Find the top-scoring segment by brute force (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if (total := sum(scores[a:b])) <= 0:
        return []
    return [
        *find_maximal_segments(scores, start, a),
        (a, b, total),
        *find_maximal_segments(scores, b, stop),
    ]


@given(st.lists(st.integers(-5, 5), max_size=16))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(scores) == find_maximal_segments(scores, 0, len(scores))


def test_fitted_distribution_predicts_tail_frequency():
    scores = np.random.default_rng(1).exponential(0.5, 20_000) + 2
    distribution = ExtremeValueDistribution.fit(scores, n_words=1_000_000)
    expected = np.exp(-distribution.surprise(np.array(4.0), np.array(1_000_000)))
    assert expected == pytest.approx((scores >= 4).sum(), rel=0.15)


def make_labelled_texts() -> list[tuple[int, str]]:
    """Build (doc_id, text) pairs where every fifth text contains variants of one toxic stem."""
    rng, documents = Random(1), []
    for doc_id in range(400):
        words = random_words(doc_id, 120, vocabulary=300)
        for position in rng.sample(range(120), 0 if doc_id % 5 else 4):
            words[position] = f"grobl{rng.randrange(50)}"
        documents.append((doc_id, " ".join(words)))
    return documents


def extract_terms(word: str) -> set[str]:
    return {f"{word} ", *(f"{word} "[:length] for length in (4, 5, 6))}


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on the labelled texts, with nulls and duplicate IDs in documents and labels."""
    documents = make_labelled_texts()
    documents += [documents[0], (400, None), (None, "x")]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
    ]
    return fit_toxicity(
        spark.createDataFrame(documents, "doc_id long, text string").withColumn(
            "toxic", F.lit(1)
        ),
        spark.createDataFrame(labels, LABELS_SCHEMA).withColumn("text", F.lit("w1")),
    )


def test_lexicon_contains_all_significant_terms_with_log_odds(model):
    term_counts = [Counter(), Counter()]
    word_totals = [1, 1]
    for doc_id, text in make_labelled_texts():
        words, toxic = set(text.split()), doc_id % 5 == 0
        term_counts[toxic].update(
            term for word in words for term in extract_terms(word)
        )
        word_totals[toxic] += len(words)
    expected = {}
    for term in term_counts[True]:
        clean, toxic = (
            term_counts[label][term] + 2 * word_totals[label] / sum(word_totals)
            for label in (False, True)
        )
        log_odds = log(toxic / word_totals[True]) - log(clean / word_totals[False])
        if (
            term_counts[True][term] > 1
            and log_odds - 2.5 * sqrt(1 / toxic + 1 / clean) > 0.7
        ):
            expected[term] = log_odds
    actual = dict(
        zip(model.lexicon.terms.to_pylist(), model.lexicon.log_odds, strict=True)
    )
    assert expected and actual == pytest.approx(expected)


def test_scores_match_pure_python_reference(corpus, model):
    lexicon = dict(
        zip(model.lexicon.terms.to_pylist(), model.lexicon.log_odds, strict=True)
    )
    texts = [
        ["fine", "Grobl7"] * n + random_words(n, 30) + ["grob"] * (n % 2)
        for n in range(6)
    ]
    scored_rows = collect_dicts(
        score_toxicity(corpus(list(map(" ".join, texts))), model).orderBy("doc_id")
    )
    for words, row in zip(texts, scored_rows, strict=True):
        scores = [
            max(lexicon.get(term, -0.02) for term in extract_terms(w.lower()))
            for w in words
        ]
        e_values = [
            len(words) * exp(model.chance.log_rate - model.chance.decay * total)
            for *_, total in find_maximal_segments(scores, 0, len(scores))
        ]
        evidence = sum(log(0.05 / e_value) for e_value in e_values if e_value < 0.05)
        log_odds = model.weights[0] + model.weights[1] * log1p(evidence)
        assert row["score"] == pytest.approx(1 / (1 + exp(-log_odds)), rel=1e-9)


def test_detects_and_locates_short_toxic_passages_in_long_text(corpus, model):
    clean_words = random_words(1000, 60_000, vocabulary=300)
    toxic_words = ["GROBLish", "w1", "groblers", "w2", "groblest"]
    texts = [
        clean_words,
        clean_words[:59_000] + toxic_words + clean_words[:2000] + toxic_words,
        clean_words[:50],
    ]
    scored_rows = collect_dicts(
        score_toxicity(corpus(list(map(" ".join, texts))), model).orderBy("doc_id")
    )
    assert [row["score"] > 0.7 for row in scored_rows] == [False, True, False]
    assert scored_rows[0]["score"] < 0.1
    assert [(p["start"], p["stop"]) for p in scored_rows[1]["passages"]] == [
        (59_000, 59_005),
        (61_005, 61_010),
    ]


def test_handles_empty_texts_duplicate_rows_and_column_name_collisions(corpus, model):
    documents_df = corpus([(None, None), (1, ""), (1, ""), (2, "...")]).withColumn(
        "score", F.lit("x")
    )
    (row,) = collect_sorted_tuples(
        score_toxicity(documents_df, model).groupBy("score", "passages").count()
    )
    assert 0 < row[0] < 0.1 and row[1:] == ([], 4)
    assert score_toxicity(corpus([]), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "no toxic labels"]
)
def test_scores_are_low_without_toxic_training_examples(spark, corpus, labels):
    documents_df = corpus(["grobl1 grobl2", "fine"])
    model = fit_toxicity(documents_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert all(
        0 < row["score"] < 0.1
        for row in collect_dicts(score_toxicity(documents_df, model))
    )


def test_held_out_f1_score_meets_threshold(spark, medium):
    predictions_df = toxicity_scores(spark, medium).join(
        read_table(spark, medium, "labels"), "doc_id"
    )
    confusion_df = (
        predictions_df.filter("held_out").groupBy("toxic", "predicted").count()
    )
    counts = {
        (toxic, predicted): n
        for toxic, predicted, n in collect_sorted_tuples(confusion_df)
    }
    error_count = counts.get((1, 0), 0) + counts.get((0, 1), 0)
    assert 2 * counts[1, 1] / (2 * counts[1, 1] + error_count) >= 0.9
