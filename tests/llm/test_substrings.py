"""Tests for repeated passage removal against a sequential reference. All texts are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyboard.llm import parcels
from tallyboard.llm.substrings import remove_repeated_passages
from tests.llm.support import remove_duplicate_windows, random_words, spaced_words
from tests.support.compare import collect_dicts, collect_sorted_tuples


def make_overlapping_texts() -> list[str | None]:
    """Build texts with duplicates, internal repeats and edge cases. A third share one passage."""
    rng, passage = Random(1), random_words(0, 45)
    texts = [
        None,
        "",
        " \n",
        "short",
        "ha " * 300,
        " ".join(random_words(2, 40_000, vocabulary=3)),
    ]
    for i in range(150):
        words = random_words(i % 110 + 10, 60, vocabulary=40)
        if i % 3 == 0:
            words[30:30] = passage[rng.randrange(5) :]
        texts.append("".join(word + rng.choice(" \n\t ") for word in words))
    return [*texts, " ".join(passage).upper(), "\u00a0".join(passage)]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(20, 4 << 20), (20, 2000), (3, 20_000)]
)
def test_deduplication_matches_sequential_reference(
    corpus, monkeypatch, window, bucket_bytes
):
    monkeypatch.setattr(parcels, "FAN_OUT", 100)
    texts = make_overlapping_texts()
    documents_df = corpus(texts).repartition(7)
    rows = collect_dicts(
        remove_repeated_passages(documents_df, window, bucket_bytes=bucket_bytes)
    )
    rows.sort(key=lambda row: row["doc_id"])
    for row, text, expected_words in zip(
        rows, texts, remove_duplicate_windows(texts, window), strict=True
    ):
        assert spaced_words(row["kept_text"]) == expected_words
        assert (
            row["n_words"]
            == len(spaced_words(text))
            == len(expected_words) + row["n_removed"]
        )
        assert row["n_removed"] == sum(
            len(range(*span.values())) for span in row["removed_spans"]
        )
        assert row["n_removed"] or row["kept_text"] == text


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(corpus):
    rows = [
        (None, "a b c"),
        (7, "x\na b"),
        (7, "x\na b"),
        (-1, None),
        (8, "p q"),
        (8, "p q r"),
    ]
    colliding_columns = {
        name: F.lit("mine")
        for name in ("doc", "variant", "_found", "_result", "n_words")
    }
    result_df = remove_repeated_passages(
        corpus(rows).withColumns(colliding_columns), window=2
    )
    actual = collect_sorted_tuples(
        result_df.select("doc_id", "kept_text", "n_removed", "doc", "_found", "_result")
    )
    assert [row[:2] for row in actual[:4]] == [
        (None, "c"),
        (-1, None),
        (7, "x\na b"),
        (7, "x\na b"),
    ]
    assert sorted(row[2] for row in actual[4:]) == [0, 2]
    assert {row[3:] for row in actual} == {("mine",) * 3}
    assert result_df.columns.count("n_words") == 1


def test_empty_input_returns_no_rows(corpus):
    assert remove_repeated_passages(corpus([])).select("kept_text").count() == 0
