"""Tests for the tokenization, hashing and shuffle primitives shared by all operators."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard.llm import frames, parcels
from tallyboard.llm.words import ALPHANUMERIC_TABLE, WHITESPACE_TABLE, TokenizedTexts
from tests.llm.support import ascii_lower, spaced_words
from tests.support.compare import collect_sorted_tuples

TEXTS = st.lists(
    st.none() | st.text("aB \t\n\x00\x1c.é\u00a0😀", max_size=30), max_size=6
)


def split(tokenized: TokenizedTexts) -> list[list[str]]:
    decoded_words = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.ids).to_pylist()
    ]
    return [decoded_words[start:stop] for start, stop in pairwise(tokenized.offsets)]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert split(TokenizedTexts(column, WHITESPACE_TABLE)) == list(
        map(spaced_words, texts)
    )
    alphanumeric = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t)) for t in texts
    ]
    assert split(TokenizedTexts(column, ALPHANUMERIC_TABLE)) == alphanumeric


def test_shingle_hash_is_position_independent():
    def hash_shingles(*texts: str) -> list[int]:
        tokenized = TokenizedTexts(pa.array(texts), WHITESPACE_TABLE)
        return tokenized.hashes(*tokenized.shingles(2)[1:]).tolist()

    assert hash_shingles("x y one\n\ttwo")[-1] == hash_shingles("z", "one two")[-1]
    hashes = hash_shingles(
        "a b", "b a", "a", "a\x00", "ab", "12345678abcdefgh", "abcdefgh12345678"
    )
    assert len(set(hashes)) == 7


def test_removing_words_preserves_remaining_whitespace():
    tokenized = TokenizedTexts(
        pa.array(["a  b\nc\nd", "e f", "g", None]), WHITESPACE_TABLE
    )
    removal_mask = np.array([0, 0, 1, 1, 1, 0, 0], dtype=bool)
    assert tokenized.without(removal_mask).to_pylist() == [b"a  b\n", b"f", None, None]
    spans = tokenized.spans(removal_mask)
    assert spans.to_pylist() == [
        [{"start": 2, "stop": 4}],
        [{"start": 0, "stop": 1}],
        [],
        [],
    ]
    assert (tokenized.within(spans) == removal_mask).all()


def test_batch_size_is_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["x" * 5000, *["y" * 436] * 5, None]})
    assert [len(chunk) for chunk in frames.split_batches([batch, batch[:0]], 1000)] == [
        1,
        2,
        2,
        2,
    ]


@pytest.mark.parametrize(
    ("fan_out", "span"), [(4096, 1), (4, 16)], ids=["direct", "three hops"]
)
def test_shuffle_routes_every_record_to_its_bucket(spark, monkeypatch, fan_out, span):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    router = parcels.BucketRouter.to(50, pa.schema({"id": pa.int64()}))
    assert router.span == span

    def pack_batches(batches):
        return router.pack((batch["id"].to_numpy(), batch) for batch in batches)

    def collect_bucket_ids(blocks):
        yield {
            "ids": [sorted(id_ for block in blocks for id_ in block["id"].to_pylist())]
        }

    blocks_df = frames.map_batches(
        spark.range(1000, numPartitions=3), pack_batches, parcels.SHUFFLE_BLOCK_SCHEMA
    )
    actual = collect_sorted_tuples(
        router.deliver(blocks_df, collect_bucket_ids, "ids array<long>", block_bytes=40)
    )
    assert actual == [(list(range(bucket, 1000, 50)),) for bucket in range(50)]


def test_detects_hot_keys_across_batches(spark):
    keys = np.array([5] * 30 + [6] * 3 + list(range(100, 200)))
    counts_df = spark.createDataFrame(pa.table(parcels.frequent_keys(keys)))
    hot_keys = parcels.HotKeys(
        counts_df.union(counts_df), total=2 * len(keys), least=10
    )
    assert Counter(hot_keys.counts(keys).tolist()) == {60: 30, 0: 103}
