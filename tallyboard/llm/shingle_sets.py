"""Shingle sets for a corpus, each ordered by corpus-wide shingle frequency, rarest first.

A shingle is stored as a 64-bit hash, called a *token*. For two documents of n shingles each, a
hash collision overcounts their overlap by one with a probability of about n^2 / 1e19.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import arrays, frames, parcels
from tallyboard.llm.frames import ColumnBatch
from tallyboard.llm.words import WHITESPACE_LOWER_TABLE, TokenizedTexts
from tallyboard.sources.scratch import materialize, materialize_and_release

# A token is a hot key once its postings fill 1/N of a bucket, where N is this value.
_HOT_SHARE_OF_BUCKET = 500
_MEMBERS_SCHEMA = (
    "id long, doc long, variant int, address long, size long, set_id binary"
)
_SETS_SCHEMA = (
    "set_id binary, size long, tokens array<long>, prefix int, home long, rarer long"
)
_POSTINGS_SCHEMA = pa.schema(
    {"token": pa.int64(), "doc": pa.int64(), "variant": pa.int32()}
)
_RANKED_POSTINGS_SCHEMA = _POSTINGS_SCHEMA.append(pa.field("rank", pa.int8()))


@dataclass(frozen=True)
class ShingleSets:
    """The inputs to a prefix-filtered similarity join over a corpus.

    ``members`` has one row per document, with the ``size`` of its set and a ``set_id``, which is
    a digest of the set, or null if the set is empty.

    ``joinable`` has one row per distinct set that may match another. A token unique to one
    document cannot match, so it counts towards ``size`` but is omitted from ``tokens``. Unique
    tokens sort first in every global order, and ``prefix`` is the number of further tokens that
    complete the prefix. Most documents have only unique tokens in their prefix and are pruned.
    ``home`` is the prefix token that similar sets most likely share, and ``rarer`` is the number
    of tokens that precede it.
    """

    members: DataFrame
    joinable: DataFrame


def build_shingle_sets(
    texts: DataFrame, words: int, threshold: Fraction, tokens_per_bucket: int
) -> ShingleSets:
    """Build shingle sets from ``(id, doc, variant, text)`` rows, ordering tokens by frequency."""
    stats_schema = f"{_MEMBERS_SCHEMA}, {parcels.KEY_COUNTS_SCHEMA}"
    stats_df = materialize(
        frames.map_batches(texts, partial(_compute_batch_stats, words), stats_schema)
    )
    members_df = stats_df.filter("doc IS NOT NULL").drop("key", "count")
    n_tokens = members_df.agg(F.sum("size")).first()[0] or 0
    hot_keys = parcels.HotKeys(
        stats_df, n_tokens, least=tokens_per_bucket // _HOT_SHARE_OF_BUCKET
    )
    n_buckets = n_tokens // tokens_per_bucket + 1
    token_router = parcels.BucketRouter.to(n_buckets, _POSTINGS_SCHEMA)
    doc_router = parcels.BucketRouter.to(n_buckets, _RANKED_POSTINGS_SCHEMA)

    postings_df = frames.map_batches(
        texts.drop("id"),
        lambda batches: token_router.pack(_emit_postings(words, hot_keys, batches)),
        parcels.SHUFFLE_BLOCK_SCHEMA,
    )
    ranked_df = token_router.deliver(
        postings_df,
        lambda blocks: doc_router.pack(_rank_postings(hot_keys, blocks)),
        parcels.SHUFFLE_BLOCK_SCHEMA,
    )
    representatives_df = (
        members_df.filter("size > 0")
        .groupBy("set_id", "size")
        .agg(F.min(F.struct("doc", "variant", "address")).alias("first"))
        .select("set_id", "size", "first.*")
        .withColumn("bucket", F.col("address") % n_buckets)
    )
    schema = frames.arrow_schema(_SETS_SCHEMA)

    def assemble_sets(shuffle_blocks: pa.Table, representatives: pa.Table) -> pa.Table:
        with frames.returning_memory():
            postings = pa.Table.from_batches(
                parcels.unpack(shuffle_blocks, _RANKED_POSTINGS_SCHEMA),
                _RANKED_POSTINGS_SCHEMA,
            )
            return pa.table(
                frames.batch_of(
                    schema, _build_joinable_sets(postings, representatives, threshold)
                )
            )

    cogrouped = (
        doc_router.narrow(ranked_df)
        .groupBy("bucket")
        .cogroup(representatives_df.groupBy("bucket"))
    )
    joinable_df = materialize_and_release(
        cogrouped.applyInArrow(assemble_sets, _SETS_SCHEMA)
    )
    return ShingleSets(members_df.drop("address"), joinable_df)


def _get_distinct_tokens(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct tokens in one flat array, and the count per text."""
    words = TokenizedTexts(texts, WHITESPACE_LOWER_TABLE)
    text_indices, starts, stops = words.shingles(shingle_size)
    tokens = words.hashes(starts, stops).view(np.int64)
    for start, stop in pairwise(arrays.run_offsets(text_indices).tolist()):
        tokens[start:stop].sort()
    distinct_indices = arrays.run_offsets(text_indices, tokens)[:-1]
    return tokens[distinct_indices], np.bincount(
        text_indices[distinct_indices], minlength=len(texts)
    )


def _compute_batch_stats(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        tokens, sizes = _get_distinct_tokens(batch["text"], words)
        token_sets = np.split(tokens, np.cumsum(sizes)[:-1])
        yield parcels.frequent_keys(tokens)
        yield {name: batch[name] for name in ("id", "doc", "variant")} | {
            "address": frames.document_hashes(batch),
            "size": sizes,
            "set_id": [
                hashlib.sha256(token_set).digest()[:16] if len(token_set) else None
                for token_set in token_sets
            ],
        }


def _emit_postings(
    words: int, hot_keys: parcels.HotKeys, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield postings keyed by token. Hot tokens are already counted, so are keyed by document."""
    for batch in batches:
        tokens, sizes = _get_distinct_tokens(batch["text"], words)
        doc_columns = {
            name: np.repeat(batch[name].to_numpy(), sizes)
            for name in ("doc", "variant")
        }
        doc_hashes = np.repeat(frames.document_hashes(batch), sizes)
        partition_keys = np.where(hot_keys.counts(tokens) > 0, doc_hashes, tokens)
        yield partition_keys, frames.batch_of(
            _POSTINGS_SCHEMA, {"token": tokens} | doc_columns
        )


def _rank_postings(
    hot_keys: parcels.HotKeys, buckets: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield the postings of shared tokens, keyed by document, with log2 frequency as ``rank``."""
    for postings in buckets:
        tokens = postings["token"].to_numpy()
        counts = arrays.estimate_hash_counts(tokens)
        hot_counts = hot_keys.counts(tokens)
        counts = np.where(hot_counts > 0, hot_counts, counts)
        ranks = np.log2(counts[counts > 1]).astype(np.int8)
        shared_postings = postings.filter(counts > 1).append_column(
            "rank", pa.array(ranks)
        )
        yield frames.document_hashes(shared_postings), shared_postings


def _build_joinable_sets(
    postings: pa.Table, representatives: pa.Table, threshold: Fraction
) -> ColumnBatch:
    """Build the sets of representatives that have enough shared tokens to reach ``threshold``."""
    indexed_docs = representatives.select(["doc", "variant"]).append_column(
        "row", [np.arange(len(representatives))]
    )
    postings = postings.join(
        indexed_docs, ["doc", "variant"], join_type="inner", use_threads=False
    )
    sizes = representatives["size"].to_numpy()
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)

    def filter_by_min_overlap(postings: pa.Table) -> pa.Table:
        rows = postings["row"].to_numpy()
        return postings.filter(
            (np.bincount(rows, minlength=len(representatives)) >= min_overlaps)[rows]
        )

    sort_keys = [(name, "ascending") for name in ("row", "rank", "token")]
    postings = filter_by_min_overlap(postings).sort_by(sort_keys)
    # Deduplicate the postings, since duplicate input rows emit each token several times.
    distinct_indices = arrays.run_offsets(
        postings["row"].to_numpy(), postings["token"].to_numpy()
    )[:-1]
    postings = filter_by_min_overlap(postings.take(distinct_indices))
    shared_counts = np.bincount(
        postings["row"].to_numpy(), minlength=len(representatives)
    )
    joinable_rows = np.flatnonzero(shared_counts)
    prefix_lengths = shared_counts - min_overlaps + 1

    tokens = postings["token"].to_numpy()
    offsets = arrays.lengths_to_offsets(shared_counts[joinable_rows])
    rank_offsets = arrays.run_offsets(
        postings["row"].to_numpy(), postings["rank"].to_numpy()
    )
    home_indices = rank_offsets[
        np.searchsorted(rank_offsets, offsets[:-1] + prefix_lengths[joinable_rows]) - 1
    ]
    return {
        "set_id": representatives["set_id"].take(joinable_rows).combine_chunks(),
        "size": sizes[joinable_rows],
        "tokens": arrays.make_list_array(shared_counts[joinable_rows], tokens),
        "prefix": prefix_lengths[joinable_rows],
        "home": tokens[home_indices],
        "rarer": sizes[joinable_rows] - (offsets[1:] - home_indices),
    }
