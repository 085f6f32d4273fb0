"""Exact substring deduplication using super-k-mer partitioning.

The method comes from k-mer counting (Li et al., VLDB 2013; Deorowicz et al., KMC 2). A window's
*minimiser* is the minimum hash of its short n-grams. Identical windows have the same minimiser, so
they land in the same bucket. Consecutive windows usually share a minimiser too, so a run of them
is shuffled as one string, a *super-k-mer*. Each word is then shuffled about three times instead of
once per window. Hashes are only used for partitioning and candidate selection: the final
comparison is word for word.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import arrays, frames, parcels
from tallyboard.llm.frames import ColumnBatch
from tallyboard.llm.words import WHITESPACE_TABLE, SPANS_SCHEMA, TokenizedTexts
from tallyboard.sources.scratch import materialize, materialize_and_release

_MINIMISER_WORDS = 4
_SHUFFLE_EXPANSION_FACTOR = 3
# A run takes about 200 bytes, so a minimiser is a hot key once its runs fill 1/40 of a bucket.
_BYTES_PER_HOT_RUN = 8000
_REPEATS_SCHEMA = "doc long, variant int, start int, stop int"
# A run of consecutive windows in one document. A null ``packed`` marks a known duplicate.
_RUNS_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "packed": pa.binary(),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a window of words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by document id, then by position. Duplicates are detected on the original input, not on the
    text left after removal. Every row is returned with these columns added:

    * ``n_words`` and ``n_removed``;
    * ``removed_spans``, the zero-based, half-open ranges of removed words;
    * ``kept_text``, the text without the removed words and their trailing whitespace.

    Null texts and texts shorter than a window are unchanged. Null ids sort last, and different
    texts with the same id are ordered by hash. Rows with the same id and text count as one
    document and are not deduplicated against each other. ``bucket_bytes`` is roughly how much text
    a task sorts at once, and does not affect the result.
    """
    join_key = F.struct(*frames.document_key(id_column, text_column))
    repeats_column = frames.unique_column_name(documents, "found")
    spans_df = (
        _find_repeated_spans(documents, window, id_column, text_column, bucket_bytes)
        .groupBy("doc", "variant")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        .select(
            F.struct(F.struct("doc", "variant").alias("key"), "spans").alias(
                repeats_column
            )
        )
    )
    text = F.col(text_column).cast("string")

    def build_output_columns(result: Column) -> dict[str, Column]:
        stats_columns = {
            name: result[name] for name in ("n_words", "n_removed", "removed_spans")
        }
        return stats_columns | {
            "kept_text": F.coalesce(result["rest"].cast("string"), text)
        }

    return frames.with_computed_columns(
        documents.join(
            materialize_and_release(spans_df),
            join_key == F.col(repeats_column)["key"],
            "left",
        ),
        {"text": text, "spans": F.col(repeats_column)["spans"]},
        _cut,
        f"n_words long, n_removed long, removed_spans {SPANS_SCHEMA}, rest binary",
        build_output_columns,
    ).drop(repeats_column)


def _find_repeated_spans(
    documents: DataFrame,
    window: int,
    id_column: str,
    text_column: str,
    bucket_bytes: int,
) -> DataFrame:
    """Return possibly overlapping word spans whose union covers exactly the duplicate windows."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    text = F.col(text_column).cast("string").alias("text")
    stats_df = materialize(
        frames.map_batches(
            documents.select(text),
            partial(_compute_batch_stats, window),
            f"{parcels.KEY_COUNTS_SCHEMA}, n_runs long, n_bytes long",
        )
    )
    n_runs, n_bytes = stats_df.agg(F.sum("n_runs"), F.sum("n_bytes")).fillna(0).first()
    router = parcels.BucketRouter.to(
        _SHUFFLE_EXPANSION_FACTOR * n_bytes // bucket_bytes + 1, _RUNS_SCHEMA
    )
    hot_keys = parcels.HotKeys(
        stats_df, n_runs, least=bucket_bytes // _BYTES_PER_HOT_RUN
    )
    blocks_df = frames.map_batches(
        documents.select(*frames.document_key(id_column, text_column), text),
        lambda batches: router.pack(_super_k_mers(window, hot_keys, batches)),
        parcels.SHUFFLE_BLOCK_SCHEMA,
    )
    return router.deliver(
        blocks_df,
        partial(_find_bucket_repeats, window),
        _REPEATS_SCHEMA,
        2 * bucket_bytes,
    )


class _Windows:
    """Sliding word windows, each located by text (``owners``) and first word (``starts``) index."""

    def __init__(self, texts: pa.Array, size: int):
        self.size = size
        self.words = TokenizedTexts(texts, WHITESPACE_TABLE)
        self.owners, self.starts = self.words.windows(size)

    def hashes(self) -> np.ndarray:
        """Return the hash of each full window."""
        return self.words.hashes(self.starts, self.starts + self.size)

    def minimisers(self) -> np.ndarray:
        """Return the minimum n-gram hash within each window."""
        ngram_size = min(_MINIMISER_WORDS, self.size)
        ngram_starts = np.arange(len(self.words) - ngram_size + 1)
        min_hashes = self.words.hashes(ngram_starts, ngram_starts + ngram_size)
        n_covered = 1
        while step := min(n_covered, self.size - ngram_size + 1 - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes[self.starts]

    def repeated(self, hashes: np.ndarray, locations: pa.RecordBatch) -> np.ndarray:
        """Flag duplicates of earlier windows in these texts, given their corpus ``locations``."""
        is_duplicate = np.zeros(len(hashes), dtype=bool)
        candidates = np.flatnonzero(arrays.estimate_hash_counts(hashes) > 1)
        if not len(candidates):
            return is_duplicate
        word_ids = sliding_window_view(self.words.ids, self.size)[
            self.starts[candidates]
        ]
        window_bytes = arrays.buffers_to_strings(
            word_ids.ravel(), np.arange(len(word_ids) + 1) * word_ids[0].nbytes
        )
        order, offsets = arrays.group_by_key(
            pc.rank(window_bytes, tiebreaker="dense").to_numpy()
        )
        candidates = candidates[order]
        doc_keys = np.column_stack((locations["doc"], locations["variant"]))
        doc_ranks = np.unique(doc_keys, axis=0, return_inverse=True)[1]
        positions = (doc_ranks[self.owners[candidates]] << 32) + self._positions(
            candidates, locations
        )
        earliest = np.minimum.reduceat(positions, offsets[:-1])
        is_duplicate[candidates] = positions > np.repeat(earliest, np.diff(offsets))
        return is_duplicate

    def runs(
        self, mask: np.ndarray, *group_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of selected windows with equal keys."""
        indices = np.flatnonzero(mask)
        columns = (column[indices] for column in (self.owners, *group_keys))
        offsets = arrays.run_offsets(indices - np.arange(len(indices)), *columns)
        return indices[offsets[:-1]], indices[offsets[1:] - 1]

    def spans(
        self, first: np.ndarray, last: np.ndarray, locations: pa.RecordBatch
    ) -> dict:
        """Return each run's document key and its word span within that document."""
        return {
            "doc": locations["doc"].take(self.owners[first]),
            "variant": locations["variant"].take(self.owners[first]),
            "start": self._positions(first, locations),
            "stop": self._positions(last, locations) + self.size,
        }

    def _positions(self, indices: np.ndarray, locations: pa.RecordBatch) -> np.ndarray:
        shifts = locations["start"].to_numpy() - self.words.offsets[:-1]
        return self.starts[indices] + shifts[self.owners[indices]]


def _super_k_mers(
    window: int, hot_keys: parcels.HotKeys, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Split documents into runs of windows and yield them with their partition keys.

    Duplicates within a batch are resolved map-side, so their words are shuffled once per batch.
    Windows with a hot minimiser are partitioned individually by their own hash to avoid skew.
    """
    for batch in batches:
        windows = _Windows(batch["text"], window)
        locations = batch.append_column("start", pa.repeat(0, len(batch)))
        hashes = windows.hashes()
        minimisers = windows.minimisers()
        partition_keys = np.where(hot_keys.counts(minimisers) > 0, hashes, minimisers)
        is_duplicate = windows.repeated(hashes, locations)

        first, last = windows.runs(~is_duplicate, partition_keys)
        packed = windows.words.phrases(
            windows.starts[first], windows.starts[last] + window
        )
        unresolved_runs = windows.spans(first, last, locations) | {"packed": packed}
        yield partition_keys[first], frames.batch_of(_RUNS_SCHEMA, unresolved_runs)

        duplicate_runs = frames.batch_of(
            _RUNS_SCHEMA, windows.spans(*windows.runs(is_duplicate), locations)
        )
        yield frames.document_hashes(duplicate_runs), duplicate_runs


def _compute_batch_stats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        minimisers = _Windows(batch["text"], window).minimisers()
        run_minimisers = minimisers[arrays.run_offsets(minimisers)[:-1]]
        n_bytes = pc.sum(pc.binary_length(batch["text"])).as_py()
        yield parcels.frequent_keys(run_minimisers)
        yield {"n_runs": [len(run_minimisers)], "n_bytes": [n_bytes]}


def _find_bucket_repeats(
    window: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield the duplicate spans in one bucket.

    A bucket has multiple blocks only when it is skewed by duplicates. In that case, only runs that
    contain a window's earliest occurrence are carried over to the next block.
    """
    runs = has_earliest = None
    for block in blocks:
        duplicate_runs = block.filter(block["packed"].is_null())
        yield dict(
            zip(duplicate_runs.column_names, duplicate_runs.columns, strict=True)
        )
        runs = (
            block
            if runs is None
            else pa.concat_batches([runs.filter(has_earliest), block])
        )
        windows = _Windows(runs["packed"], window)
        is_duplicate = windows.repeated(windows.hashes(), runs)
        yield windows.spans(*windows.runs(is_duplicate), runs)
        has_earliest = (
            np.bincount(windows.owners[~is_duplicate], minlength=len(runs)) > 0
        )


def _cut(batch: pa.RecordBatch) -> ColumnBatch:
    words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
    is_removed = words.within(batch["spans"])
    return {
        "n_words": words.counts,
        "n_removed": arrays.segment_sums(is_removed, words.offsets),
        "removed_spans": words.spans(is_removed),
        "rest": words.without(is_removed),
    }
