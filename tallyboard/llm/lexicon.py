"""Build a vocabulary that scales with the corpus and use it to encode texts.

The vocabulary is a Spark table. Texts are tokenized once, in blocks of a few megabytes, and only
the distinct words of each block are joined to that table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import arrays, frames
from tallyboard.llm.frames import ColumnBatch
from tallyboard.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tallyboard.sources.scratch import materialize, materialize_and_release

# A word is frequent if it accounts for at least 1 in N occurrences, so at most N words qualify.
_FREQUENT_ONE_IN = 50_000
_CLASSES_PER_DOUBLING = 4
# Wide enough for the token ids of all frequent words and frequency classes.
_TOKEN_DTYPE = np.dtype(np.uint16)
# Larger blocks have a lower fraction of distinct words, so fewer rows are emitted overall.
_BATCHES_PER_BLOCK = 8
_WORD_END = 0x20
_SPELLING_PRIOR = 10.0
_BLOCKS_SCHEMA = "block long, key binary, places binary, place int, word binary, count long, texts long"
_ENCODED_SCHEMA = "key binary, tokens binary, log_share double"


class Blocks(NamedTuple):
    """Dictionary-encoded blocks: distinct ``words`` per block, and ``texts`` as word indices."""

    texts: DataFrame
    words: DataFrame


class _BatchWordCounts(NamedTuple):
    """A batch of texts encoded as word ``ids``, with each word's term and document frequency."""

    keys: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray
    texts: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary whose ``entries`` map each known ``word`` to a ``token`` and a ``log_share``.

    ``log_share`` is the log-probability of the word given its token. Each ``frequent`` word has a
    dedicated token, starting at 1. The remaining tokens are classes of words of similar frequency,
    weighted by count within the class. Out-of-vocabulary words map to token 0 and are scored by a
    byte bigram model of all words in the corpus, so gibberish gets a low probability even when
    out-of-vocabulary words are common.
    """

    entries: DataFrame
    frequent: pa.Array
    token_counts: np.ndarray
    next_byte_logs: np.ndarray

    def code(self, blocks: Blocks) -> DataFrame:
        """Encode each text, returning its ``key``, ``tokens`` and total ``log_share``."""
        unknown_word = F.when(F.isnull("token"), F.col("word")).alias("unknown")
        joined = blocks.words.join(self.entries, "word", "left")
        word_tokens = joined.select(
            "block", "place", "token", "log_share", unknown_word
        )
        # Sort so that similar rows compress better on disk, here and in the next shuffle.
        word_tokens = materialize_and_release(
            word_tokens.sortWithinPartitions("block", "token", "log_share")
        )
        cogrouped = blocks.texts.groupBy("block").cogroup(word_tokens.groupBy("block"))
        bigram_log_probs = self.next_byte_logs

        def encode_group(texts: pa.Table, words: pa.Table) -> pa.Table:
            return _encode_block(
                bigram_log_probs, texts.sort_by("key"), words.sort_by("place")
            )

        return materialize_and_release(
            cogrouped.applyInArrow(encode_group, _ENCODED_SCHEMA)
        )


def text_key(text_column: str) -> Column:
    """Return the SHA-256 digest that identifies a text, treating null as an empty string."""
    return F.unhex(
        F.sha2(F.coalesce(F.col(text_column).cast("string"), F.lit("")), 256)
    )


def split_into_blocks(documents: DataFrame, text_column: str) -> Blocks:
    """Tokenize documents into dictionary-encoded blocks.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
    """
    texts = documents.select(
        text_key(text_column).alias("key"),
        F.col(text_column).cast("string").alias("text"),
    )
    blocks_df = materialize(frames.map_batches(texts, _split, _BLOCKS_SCHEMA))
    return Blocks(
        blocks_df.filter(F.isnotnull("key")).select("block", "key", "places"),
        blocks_df.filter(F.isnotnull("word")).select(
            "block", "place", "word", "count", "texts"
        ),
    )


def build_lexicon(blocks: Blocks, min_documents: int) -> Lexicon:
    """Build a lexicon of all words in at least ``min_documents`` texts, with no size limit."""
    count = F.col("count")
    total_count = F.sum("count").alias("count")
    is_known = (F.sum("texts") >= min_documents).alias("is_known")
    counts = materialize_and_release(
        blocks.words.groupBy("word").agg(total_count, is_known)
    )
    is_frequent = count >= (counts.agg(total_count).first()[0] or 0) / _FREQUENT_ONE_IN
    level = F.floor(F.log2(count) * _CLASSES_PER_DOUBLING)
    known_words = counts.filter("is_known").select(
        "word", "count", level.alias("level")
    )
    frequent_counts = known_words.filter(is_frequent).toArrow()
    frequent_counts = frequent_counts.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    classes = (
        known_words.filter(~is_frequent).groupBy("level").agg(total_count).toArrow()
    )
    classes = classes.sort_by([("level", "descending")])
    frequent = frequent_counts["word"].combine_chunks()
    levels = classes["level"].combine_chunks()
    token_counts = np.concatenate(
        ([0], frequent_counts["count"].to_numpy(), classes["count"].to_numpy())
    )
    token_counts[0] = counts.filter("NOT is_known").agg(total_count).first()[0] or 0

    def assign_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            class_indices = pc.add(pc.index_in(batch["level"], levels), len(frequent))
            tokens = (
                pc.coalesce(
                    pc.index_in(batch["word"], frequent), class_indices
                ).to_numpy()
                + 1
            )
            shares = batch["count"].to_numpy() / token_counts[tokens]
            yield {"word": batch["word"], "token": tokens, "log_share": np.log(shares)}

    entries = frames.map_batches(
        known_words, assign_tokens, "word binary, token int, log_share double"
    )
    return Lexicon(
        materialize(entries), frequent, token_counts, _byte_bigram_log_probs(counts)
    )


def unpack_tokens(encoded: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened tokens of a batch of encoded texts and the per-text offsets."""
    return _unpack_lists(encoded["tokens"], _TOKEN_DTYPE)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    blocks = batched(map(_count_batch_words, batches), _BATCHES_PER_BLOCK)
    for block_id, batch_stats in enumerate(
        blocks, start=TaskContext.get().partitionId() << 32
    ):
        merged = pa.concat_arrays(
            [stats.vocabulary for stats in batch_stats]
        ).dictionary_encode()
        vocab_size = len(merged.dictionary)
        end_offsets = np.cumsum([len(stats.vocabulary) for stats in batch_stats])
        index_maps = np.split(
            merged.indices.to_numpy().astype(np.min_scalar_type(vocab_size)),
            end_offsets[:-1],
        )
        term_freqs, doc_freqs = np.zeros((2, vocab_size), np.int64)
        for stats, word_indices in zip(batch_stats, index_maps, strict=True):
            term_freqs[word_indices] += stats.counts
            doc_freqs[word_indices] += stats.texts
            yield {
                "block": np.full(len(stats.keys), block_id),
                "key": stats.keys,
                "places": _pack_lists(word_indices[stats.ids], stats.offsets),
            }
        yield {
            "block": np.full(vocab_size, block_id),
            "place": np.arange(vocab_size),
            "word": merged.dictionary,
            "count": term_freqs,
            "texts": doc_freqs,
        }


def _count_batch_words(batch: pa.RecordBatch) -> _BatchWordCounts:
    words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
    vocab_size = len(words.vocabulary)
    doc_word_keys = np.sort(
        arrays.parent_indices(words.counts) * vocab_size + words.ids
    )
    term_freqs = np.bincount(words.ids)
    doc_freqs = np.bincount(
        doc_word_keys[arrays.run_offsets(doc_word_keys)[:-1]] % vocab_size
    )
    return _BatchWordCounts(
        batch["key"], words.ids, words.offsets, words.vocabulary, term_freqs, doc_freqs
    )


def _encode_block(
    bigram_log_probs: np.ndarray, texts: pa.Table, words: pa.Table
) -> pa.Table:
    word_indices, offsets = _unpack_lists(
        texts["places"].combine_chunks(), np.min_scalar_type(len(words))
    )
    tokens = words["token"].fill_null(0).to_numpy().astype(_TOKEN_DTYPE)
    log_shares = words["log_share"].fill_null(0).to_numpy().copy()
    bigrams, bigram_offsets = _byte_pairs(words["unknown"].combine_chunks().drop_null())
    log_shares[tokens == 0] = arrays.segment_sums(
        bigram_log_probs[bigrams], bigram_offsets
    )
    encoded = {
        "key": texts["key"].combine_chunks(),
        "tokens": _pack_lists(tokens[word_indices], offsets).cast(pa.binary()),
        "log_share": arrays.segment_sums(log_shares[word_indices], offsets),
    }
    return pa.table(encoded)


def _pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric lists into binary strings to avoid per-element overhead in Spark."""
    return arrays.buffers_to_strings(values.tobytes(), offsets * values.itemsize)


def _unpack_lists(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.strings_to_buffers(packed)
    return data.view(dtype), offsets // dtype.itemsize


def _byte_bigram_log_probs(words: DataFrame) -> np.ndarray:
    """Estimate the smoothed log P(next byte | previous byte) from all words."""
    bigram_counts = (
        frames.map_batches(words.select("word"), _count_pairs, "pair int, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((256, 256))
    counts.flat[bigram_counts["pair"].to_numpy()] = bigram_counts["count"].to_numpy()
    smoothed = (
        counts + (counts.sum(axis=0) + 1) / (counts.sum() + 256) * _SPELLING_PRIOR
    )
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).ravel()


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        bigrams, counts = np.unique(_byte_pairs(batch["word"])[0], return_counts=True)
        yield {"pair": bigrams, "count": counts}


def _byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of each word, space-padded at both ends, and the per-word offsets."""
    data, offsets = arrays.strings_to_buffers(words)
    padded = np.insert(data, offsets, _WORD_END).astype(np.uint16)
    return padded[:-1] << 8 | padded[1:], offsets + np.arange(len(offsets))
