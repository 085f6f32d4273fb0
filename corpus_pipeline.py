"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

All stages handle edge cases consistently:

* A document with null or empty text passes through and is packed as a single end token.
* Text is never truncated. Packing splits it into as many chunks as needed.
* Deduplication keeps the lowest id, with null ids sorted last. Different texts that share an id
  are treated as distinct documents, with a hash of the text as the tiebreaker.
* The second stage deduplicates rows with the same id and text. Other stages treat them identically.
* Extra columns pass through unchanged until packing, regardless of their names or null values.
* Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.decontamination import decontaminate
from tallyboard.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tallyboard.llm.packing import chunk_documents, pack_chunks
from tallyboard.llm.queries import (
    END_ID,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    TRAINING_TOKENIZER,
    read_table,
)
from tallyboard.llm.substrings import remove_repeated_passages
from tallyboard.llm.toxicity import fit_toxicity, score_toxicity
from tallyboard.sources.scratch import materialize_and_release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scored as toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(_wrap_rows(docs), model)
        .filter(F.col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first. Drop documents that lose every word."""
    deduplicated = remove_repeated_passages(
        _wrap_rows(docs, with_text=False), window=20
    )
    return _apply_cleaned_text(
        deduplicated, docs, F.col("kept_text"), F.col("n_removed")
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match a benchmark item. Drop documents that lose every word."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    decontaminated = decontaminate(
        _wrap_rows(docs, with_text=False), benchmark, window=10
    )
    return _apply_cleaned_text(
        decontaminated, docs, F.col("clean_text"), F.col("n_hit")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a training sequence."""
    chunks = chunk_documents(docs, TRAINING_TOKENIZER, END_ID, SEQUENCE_TOKENS)
    return pack_chunks(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Select id, text and a ``row`` struct that keeps operators from overwriting input columns."""
    row = F.struct("*") if with_text else F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", row.alias("row"))


def _apply_cleaned_text(
    cleaned: DataFrame, docs: DataFrame, rest: Column, n_removed: Column
) -> DataFrame:
    """Unwrap rows with their cleaned text, dropping those that had every word removed."""
    row = F.col("row").withField("text", rest)
    if "n_chars" in docs.columns:
        length = F.length(rest).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(n_removed > 0, length).otherwise(F.col("row.n_chars"))
        )
    retained = cleaned.filter((n_removed == 0) | (n_removed < F.col("n_words")))
    return retained.select(row.alias("row")).select("row.*")
