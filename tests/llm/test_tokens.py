"""Tests for vectorized BPE merges and token counts against the ``tokenizers`` library."""

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyboard.llm.bpe import PLAIN_CHARACTERS, BatchEncoder, MergeTable
from tallyboard.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    read_table,
    token_counts,
)
from tallyboard.llm.token_counts import count_tokens
from tests.llm.support import reference_token_ids, random_words, tokenizer_file
from tests.support.compare import collect_sorted_tuples

TOKENIZER_FILES = [COUNTING_TOKENIZER, TRAINING_TOKENIZER]
FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\u00a0\u2003\u3000\u200b'.<aA1²éİΣς\u0301한\u11a8😀\x00",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@cache
def encoders(name: str) -> tuple[BatchEncoder, Tokenizer]:
    definition = tokenizer_file(name).read_text(encoding="utf-8")
    return BatchEncoder(definition), Tokenizer.from_str(definition)


def assert_same_ids(name: str, texts: list[str]) -> None:
    encoder, reference = encoders(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference(name, texts):
    assert_same_ids(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_tokenization_matches_reference_for_all_plain_characters(name):
    plain_chars = re.findall(f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(0xD800))))
    assert_same_ids(
        name, [" ".join(f"e{character}.{character}" for character in plain_chars)]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_adjacent_texts_are_encoded_independently(name):
    assert_same_ids(name, ["a\n\n", "b  ", "c<|endof", "text|>", " ", "d"])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_very_long_words(name):
    letters = re.sub(
        r"\d", lambda match: "etaoinshrd"[int(match[0])], "".join(random_words(1, 2000))
    )
    assert_same_ids(name, ["a" * 100_001, " " * 5000 + "x", letters, "=-" * 3000])


def test_newly_enabled_lower_rank_merge_takes_priority():
    a, b, ab, aba = range(4)
    table = MergeTable(np.array([(ab, a, aba), (a, b, ab)]), vocabulary_size=4)
    symbols, counts = table.apply(np.array([a, b, a, b, b]), np.array([4, 0, 1]))
    assert (symbols.tolist(), counts.tolist()) == ([aba, b, b], [2, 0, 1])


def test_rejects_unsupported_tokenizer():
    definition = json.loads(
        tokenizer_file(TRAINING_TOKENIZER).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="supported"):
        BatchEncoder(json.dumps(definition))


def test_handles_edge_case_rows_and_column_name_collisions(spark, corpus):
    rows = [
        (None, None),
        (1, ""),
        (2, "Two words"),
        (2, "Two words"),
        (3, " <|endoftext|> "),
    ]
    invalid_utf8_df = spark.sql("SELECT 4L, CAST(X'61FF' AS string)")
    documents_df = (
        corpus(rows).union(invalid_utf8_df).withColumn("n_tokens", F.lit("x"))
    )
    counts_df = count_tokens(documents_df, COUNTING_TOKENIZER).select(
        "doc_id", "n_tokens"
    )
    (repaired_ids,) = reference_token_ids(COUNTING_TOKENIZER, ["a\ufffd"])
    assert collect_sorted_tuples(counts_df) == [
        (None, 0),
        (1, 0),
        (2, 2),
        (2, 2),
        (3, 1),
        (4, len(repaired_ids)),
    ]
    assert count_tokens(corpus([]), COUNTING_TOKENIZER).count() == 0


def test_sample_corpus_token_counts_match_reference(spark, small):
    doc_ids, texts = zip(
        *collect_sorted_tuples(read_table(spark, small, "documents")["doc_id", "text"]),
        strict=True,
    )
    counts = map(len, reference_token_ids(COUNTING_TOKENIZER, texts))
    assert collect_sorted_tuples(token_counts(spark, small)) == [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(doc_ids, texts, counts, strict=True)
    ]
