"""Queries that run the corpus operators with their production settings.

Each query takes a Spark session and a folder of ``NAME.parquet`` tables. Where an operator returns
full texts, the query reports their digests instead, so results can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.chat import format_conversations, digest_conversations
from tallyboard.llm.decontamination import decontaminate
from tallyboard.llm.jaccard import SimilarityConfig, near_duplicate_groups
from tallyboard.llm.main_text import extract_main_text
from tallyboard.llm.manifest import build_manifest
from tallyboard.llm.neighbours import nearest_neighbours
from tallyboard.llm.packing import chunk_documents, pack_chunks
from tallyboard.llm.periodic_runs import collapse_periodic_runs
from tallyboard.llm.pseudo_likelihood import fit_and_score
from tallyboard.llm.substrings import remove_repeated_passages
from tallyboard.llm.token_counts import count_tokens
from tallyboard.llm.toxicity import fit_toxicity, score_toxicity
from tallyboard.llm.warc import read_archives, resolve_revisits, write_archives
from tallyboard.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.3
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word windows and report word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=20
    )
    digest = _digest_words("kept_text")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, folder, "documents")
    return near_duplicate_groups(documents, SimilarityConfig(words=4, threshold=0.85))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination, based on matching ten-word windows."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontaminate(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long")
    return extracted_df.select("page_id", "url", "text", n_chars.alias("n_chars"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels for evaluation."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score_toxicity(
        documents, fit_toxicity(documents, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's position in the packed training sequences and its token id checksum."""
    documents = read_table(spark, folder, "documents")
    chunks_df = chunk_documents(documents, TRAINING_TOKENIZER, END_ID, SEQUENCE_TOKENS)
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's pseudo-likelihood with a model trained on the whole corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return fit_and_score(documents).drop("text")


def conversation_digests(
    spark: SparkSession, folder: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Compute each conversation's digests from its formatted text and loss mask."""
    turns = read_table(spark, folder, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    if extra_turns is not None:
        turns = turns.unionByName(extra_turns)
    return digest_conversations(format_conversations(turns))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length limit."""
    return count_tokens(
        read_table(spark, folder, "documents"), COUNTING_TOKENIZER
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the pages through WARC files and return record metadata and payload digests."""
    archives_path = new_scratch_path(spark, "archives")
    gaps_path = new_scratch_path(spark, "gaps")
    write_archives(
        read_table(spark, folder, "pages"), archives_path, min_revisit_bytes=100
    )
    records_df = resolve_revisits(
        read_archives(spark, archives_path, gaps_path, payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build each document's Merkle leaf and proof, and verify them by rereading the corpus."""
    documents = read_table(spark, folder, "documents")
    return verification_report(documents, documents)


def verification_report(documents: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Build a manifest of the documents and verify each proof against a later snapshot."""
    siblings = F.transform(
        "proof", lambda step: F.concat(step["before"], step["after"])
    )
    proof_digest = F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256")
    verified_df = build_manifest(documents).verify(snapshot_df)
    return verified_df[
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    ]


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's runs of four or more repeats and a digest of its collapsed text."""
    return periodic_run_report(read_table(spark, folder, "documents"))


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and digests of its runs and collapsed text."""
    lengths = F.col("runs.length")
    first_longest = F.get(
        "runs", (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
    run_lines = F.expr(
        r"transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"
    )
    collapsed_df = collapse_periodic_runs(documents, min_words=6, min_repeats=4)
    return collapsed_df.withColumn("longest", first_longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", run_lines), 256).alias("runs_sha256"),
        _digest_words("collapsed_text").alias("collapsed_sha256"),
    )


def _digest_words(column: str) -> Column:
    """Return the SHA-256 digest of a text column after normalizing its whitespace."""
    # Single spaces need no replacement, and skipping them saves most of the work.
    normalized = F.regexp_replace(
        column, r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " "
    )
    return F.sha2(F.coalesce(F.trim(normalized), F.lit("")), 256)
