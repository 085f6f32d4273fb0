"""Test sequence packing: planning, chunk placement and the round trip back to documents."""

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyboard.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tallyboard.llm.packing_plan import fit_repeats, full_patterns, plan_packing
from tallyboard.llm.queries import TRAINING_TOKENIZER, packed_pieces, read_table
from tests.llm.support import reference_token_ids, random_words
from tests.support.compare import collect_dicts, collect_sorted_tuples


def count_gapless_sequences(chunks: list[dict], capacity: int) -> int:
    lengths: dict[int, int] = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(lengths.values()) <= capacity and set(lengths) == set(
        range(len(lengths))
    )
    return len(lengths)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_plan_assigns_every_chunk_once_within_capacity(counts):
    assigned_counts = Counter()
    for pattern, repeats in plan_packing(np.array([0, *counts])).items():
        assert sum(pattern) <= len(counts)
        for length in pattern:
            assigned_counts[length] += repeats
    assert assigned_counts == Counter(dict(enumerate(counts, start=1)))


def test_fit_recovers_histogram_generated_from_full_patterns():
    patterns = full_patterns(np.ones(33))
    assert {tuple(row) for row in patterns.tolist()} == {
        (32 - b - c, b, c) for c in range(33) for b in range(c, 33) if 32 - b - c >= b
    }
    repeats = np.random.default_rng(1).integers(0, 1000, len(patterns))
    histogram = np.bincount(patterns.ravel(), np.repeat(repeats, 3))
    fitted = fit_repeats(patterns, histogram)
    reconstructed = np.bincount(patterns.ravel(), np.repeat(fitted, 3))
    assert fitted.min() >= 0 and reconstructed[1:] == pytest.approx(
        histogram[1:], abs=1
    )


@pytest.mark.parametrize(
    ("capacity", "typical"), [(1024, 600), (1024, 90), (4096, 900)]
)
def test_padding_overhead_is_low(capacity, typical):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(typical), 0.9, 50_000).astype(int)
    )
    lengths = lengths % capacity + 1
    plan = plan_packing(np.bincount(lengths, minlength=capacity + 1))
    assert plan.total() <= 1.002 * lengths.sum() / capacity


@pytest.mark.parametrize("count", [200, 1000, 10_000])
def test_plan_needs_no_more_sequences_than_best_fit_decreasing(count):
    lengths = (
        np.random.default_rng(2).lognormal(np.log(500), 0.9, count).astype(int) % 1024
        + 1
    )
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_fit) if best_fit < len(free_space) else 1024) - length,
        )
    assert plan_packing(np.bincount(lengths, minlength=1025)).total() <= len(free_space)


def test_documents_round_trip_through_packed_sequences(corpus):
    texts = [
        None,
        "",
        "<|endoftext|>",
        " a" * 15,
        " a" * 16,
        " ".join(random_words(1, 3000)),
    ]
    texts += [" ".join(random_words(n, n % 9)) for n in range(60)]
    packed = pack_chunks(chunk_documents(corpus(texts), TRAINING_TOKENIZER, 2, 16), 16)
    sequences = {
        id_: (ids, offsets)
        for id_, ids, offsets in collect_sorted_tuples(assemble_sequences(packed))
    }
    chunks = collect_dicts(packed.orderBy("doc_id", "piece"))
    rebuilt = defaultdict(list)
    count_gapless_sequences(chunks, 16)
    for chunk in chunks:
        ids, offsets = sequences[chunk["sequence_id"]]
        assert (
            chunk["start"] == len(rebuilt[chunk["doc_id"]])
            and chunk["offset"] in offsets
        )
        assert chunk["length"] == 16 or chunk["piece"] == 0
        chunk_tokens = np.frombuffer(ids, "<u4", chunk["length"], 4 * chunk["offset"])
        rebuilt[chunk["doc_id"]] += chunk_tokens.tolist()
    assert list(rebuilt.values()) == [
        [*ids, 2] for ids in reference_token_ids(TRAINING_TOKENIZER, texts)
    ]


def test_handles_invalid_lengths_duplicate_rows_and_column_name_collisions(spark):
    rows = [(length, "mine", "mine", "x") for length in (None, 0, -1, 9, 4, 4, 4, 4, 8)]
    chunks = spark.createDataFrame(
        rows, "length int, row string, _number string, offset string"
    )
    packed = collect_dicts(pack_chunks(chunks, capacity=8))
    assigned = [chunk for chunk in packed if chunk["sequence_id"] is not None]
    assert sorted(chunk["length"] for chunk in assigned) == [4, 4, 4, 4, 8]
    assert count_gapless_sequences(assigned, 8) == 3
    assert [(chunk["row"], chunk["_number"]) for chunk in packed] == [
        ("mine", "mine")
    ] * 9


def test_chunk_placement_is_independent_of_partitioning(spark):
    chunks = spark.range(500).withColumn("length", F.pmod(F.hash("id"), F.lit(20)) + 1)
    assert collect_sorted_tuples(pack_chunks(chunks, 20)) == collect_sorted_tuples(
        pack_chunks(chunks.repartition(3), 20)
    )


def test_empty_input_returns_no_sequences(corpus):
    packed = pack_chunks(chunk_documents(corpus([]), TRAINING_TOKENIZER, 2))
    assert assemble_sequences(packed).count() == 0


def test_sample_corpus_packs_with_low_padding_overhead(spark, medium):
    texts = dict(
        collect_sorted_tuples(read_table(spark, medium, "documents")["doc_id", "text"])
    )
    tokens_by_doc = dict(
        zip(texts, reference_token_ids(TRAINING_TOKENIZER, texts.values()), strict=True)
    )
    chunks = collect_dicts(packed_pieces(spark, medium))
    total_tokens = sum(len(tokens) + 1 for tokens in tokens_by_doc.values())
    assert sum(chunk["length"] for chunk in chunks) == total_tokens
    assert count_gapless_sequences(chunks, 1024) <= ceil(1.006 * total_tokens / 1024)
    for chunk in chunks:
        tokens = [*tokens_by_doc[chunk["doc_id"]], 2][
            chunk["start"] : chunk["start"] + chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(np.array(tokens, "<u4"))
