"""Test each pipeline stage on a synthetic corpus with one injected case of each kind."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyboard.llm.queries import TRAINING_TOKENIZER
from tests.llm.support import reference_token_ids, random_words
from tests.support.compare import collect_dicts, collect_sorted_tuples

CLEAN_DOCS = {n: " ".join(random_words(n, 100, vocabulary=300)) for n in range(150)}
TOXIC_DOCS = {
    n: " ".join(random_words(n, 50, 300)) + f" grobl{n}a grobl{n}b grobl"
    for n in range(200, 240)
}
PASSAGE = " ".join(CLEAN_DOCS[2].split()[:60])
QUESTION = " ".join(random_words(1000, 25))
UNIQUE_TEXT = " ".join(random_words(1001, 80))
INJECTED_DOCS = {
    300: CLEAN_DOCS[0],
    301: f"{CLEAN_DOCS[1]} again",
    302: f"{PASSAGE}\n{UNIQUE_TEXT}",
    303: PASSAGE,
    304: f"Before.\n{QUESTION.upper()}. After.",
    305: None,
}


def write_corpus(spark, output_dir, texts: dict) -> str:
    rows = [*texts.items(), *list(texts.items())[:1]]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "score": F.lit("mine"),
            "n_hit": F.lit(None).cast("int"),
        }
    )
    labels = [(n, int(n in TOXIC_DOCS)) for n in texts if n % 10]
    tables = {
        "documents": documents,
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def lookups(spark, tmp_path_factory) -> str:
    """Return a directory containing the labels and benchmark tables."""
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS | TOXIC_DOCS
    )


@pytest.fixture
def outputs(monkeypatch):
    """Capture each stage's materialized output while the pipeline runs."""
    stage_outputs = []
    materialize = corpus_pipeline.materialize_and_release

    def materialize_spy(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_and_release", materialize_spy)
    return stage_outputs


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path, outputs):
    packed = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS)
    )
    deduplicated = CLEAN_DOCS | {
        n: text for n, text in INJECTED_DOCS.items() if n > 301
    }
    passage_deduplicated = {n: text for n, text in deduplicated.items() if n != 303} | {
        302: UNIQUE_TEXT
    }
    decontaminated = passage_deduplicated | {304: "Before.\nAfter."}
    expected = [
        [(0, CLEAN_DOCS[0]), *(CLEAN_DOCS | INJECTED_DOCS).items()],
        deduplicated,
        passage_deduplicated,
        decontaminated,
    ]
    for output, expected_docs in zip(outputs[:4], expected, strict=True):
        rows = (
            expected_docs.items() if isinstance(expected_docs, dict) else expected_docs
        )
        assert output.columns == ["doc_id", "text", "n_chars", "score", "n_hit"]
        assert collect_sorted_tuples(output) == [
            (n, text, text and len(text), "mine", None) for n, text in rows
        ]

    chunks = collect_dicts(packed.orderBy("doc_id"))
    assert [np.frombuffer(chunk["ids"], "<u4").tolist() for chunk in chunks] == [
        [*ids, 2]
        for ids in reference_token_ids(TRAINING_TOKENIZER, decontaminated.values())
    ]
    assert len({chunk["sequence_id"] for chunk in chunks}) < len(chunks) / 3


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_clean_edge_case_documents(spark, lookups, corpus, name):
    long_text = " ".join(random_words(2000, 120_000))
    unique_texts = [" ".join(random_words(seed, 40)) for seed in range(2001, 2005)]
    edge_cases = [
        (None, unique_texts[0]),
        (None, unique_texts[1]),
        (400, ""),
        (401, " \n"),
        (402, None),
        (403, long_text),
    ]
    edge_cases += [
        (404, unique_texts[2]),
        (404, unique_texts[3]),
        (405, "twice"),
        (405, "twice"),
    ]
    colliding_columns = dict.fromkeys(
        ["row", "doc", "variant", "tie", "kept_text", "n_words"], F.lit("x")
    )
    training_rows = (
        list((CLEAN_DOCS | TOXIC_DOCS).items()) if name == "toxicity" else []
    )
    documents = corpus(edge_cases + training_rows).withColumns(colliding_columns)
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, lookups)

    if name == "packing":
        expected_lengths = Counter()
        ids, texts = zip(*edge_cases, strict=True)
        for doc_id, tokens in zip(
            ids, reference_token_ids(TRAINING_TOKENIZER, texts), strict=True
        ):
            expected_lengths[doc_id] += len(tokens) + 1
        assert (
            dict(collect_sorted_tuples(result.groupBy("doc_id").sum("length")))
            == expected_lengths
        )
        return
    expected_rows = {
        "toxicity": edge_cases + list(CLEAN_DOCS.items()),
        "jaccard_join": edge_cases[:-1],
    }.get(name, edge_cases)
    assert result.columns == documents.columns
    assert Counter(collect_sorted_tuples(result)) == Counter(
        (*row, *"xxxxxx") for row in expected_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).count() == 0
