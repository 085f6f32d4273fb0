"""Detect and remove benchmark contamination in training documents.

Each task builds a word-level FM-index over a shard of its documents, runs a backward search for
every benchmark window (word n-gram), and locates the matches. The corpus is never shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import arrays, frames
from tallyboard.llm.fm_index import FMIndex
from tallyboard.llm.frames import ColumnBatch
from tallyboard.llm.words import ALPHANUMERIC_TABLE, SPANS_SCHEMA, TokenizedTexts
from tallyboard.sources.scratch import materialize

_BOUNDARY, _FIRST_WORD = 1, 2


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    text_column: str = "text",
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag every document word that is part of a match with a benchmark window.

    ``benchmark_df`` has ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased. A window is ``window`` consecutive words of an item, or the
    whole item if it is shorter and non-empty. All rows are returned with these columns added:

    * ``n_words`` and ``n_hit``, the total and matched word counts;
    * ``hit_spans``, the merged, zero-based, half-open ranges of matched words;
    * ``item_ids``, the sorted distinct IDs of items with a match in the document;
    * ``clean_text``, the text with matched words and their trailing separators removed.

    Null text has no words and stays null. Items with a null ID still match but are not listed.
    Duplicate items count once, and an empty benchmark matches nothing.

    Each index covers ``shard_bytes`` of text. The benchmark is broadcast in blocks of about
    ``block_bytes``, with one pass over the documents per block. Neither affects the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark_df.select("item_id", F.col("text").cast("string")).dropna(
        subset="text"
    )
    benchmark_bytes = items_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n_blocks = benchmark_bytes // block_bytes + 1
    ids_type = f"array<{items_df.schema['item_id'].dataType.simpleString()}>"
    text = F.col(text_column).cast("string")

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {name: result[name] for name in ("n_words", "n_hit", "hit_spans")} | {
            "item_ids": F.sort_array(
                F.array_compact(F.array_union("item_ids", result["items"]))
            ),
            "clean_text": F.coalesce(result["rest"].cast("string"), text),
        }

    result_df = documents_df.withColumns(
        {
            "hit_spans": F.array().cast(SPANS_SCHEMA),
            "item_ids": F.array().cast(ids_type),
        }
    )
    for block in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        windows = _BenchmarkWindows(block_df.distinct().toArrow(), window)
        windows_broadcast = documents_df.sparkSession.sparkContext.broadcast(windows)
        result_df = frames.with_computed_columns(
            result_df,
            {"text": text, "earlier": F.col("hit_spans")},
            partial(_search_shard, windows_broadcast),
            f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, items {ids_type}, rest binary",
            build_output_columns,
            shard_bytes,
        )
        if block + 1 < n_blocks:
            result_df = materialize(result_df)
            windows_broadcast.destroy()
    return result_df


class _BenchmarkWindows:
    """Windows for a block of benchmark items, stored as word spans."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.word_ids = words.ids
        self.items, self.starts, self.stops = words.shingles(window)

    def symbols_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Map benchmark words to a shard's symbol IDs, using zero for out-of-vocabulary words."""
        symbol_ids = pc.add(pc.index_in(self.vocabulary, vocabulary), _FIRST_WORD)
        return symbol_ids.fill_null(0).to_numpy()[self.word_ids]


def _search_shard(shared: Broadcast, shard: pa.RecordBatch) -> ColumnBatch:
    windows: _BenchmarkWindows = shared.value
    words = TokenizedTexts(shard["text"], ALPHANUMERIC_TABLE)
    # Insert a boundary symbol after each document so that matches cannot span documents.
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _BOUNDARY))
    low, high = index.search(
        windows.symbols_in(words.vocabulary), windows.starts, windows.stops
    )

    # Deduplicate windows shared by several items so that each is located only once.
    matched_windows = np.flatnonzero(low < high)
    results = np.column_stack((low, high - low, windows.stops - windows.starts))[
        matched_windows
    ]
    distinct_results, window_ids = np.unique(results, axis=0, return_inverse=True)
    first_rows, counts, lengths = distinct_results.T
    positions = index.locate(arrays.concat_ranges(first_rows, counts))
    doc_indices = np.searchsorted(words.offsets[1:] + np.arange(len(shard)), positions)
    starts = positions - doc_indices

    hit_mask = arrays.coverage_mask(
        starts, starts + np.repeat(lengths, counts), len(words)
    )
    hit_mask |= words.within(shard["earlier"])
    occurrences = _distinct(
        pa.table({"phrase": arrays.parent_indices(counts), "owner": doc_indices})
    )
    window_items = _distinct(
        pa.table({"phrase": window_ids, "item": windows.items[matched_windows]})
    )
    doc_items = occurrences.join(
        window_items, "phrase", use_threads=False
    ).drop_columns("phrase")
    doc_items = _distinct(doc_items).sort_by("owner")
    return {
        "n_words": words.counts,
        "n_hit": arrays.segment_sums(hit_mask, words.offsets),
        "hit_spans": words.spans(hit_mask),
        "items": arrays.make_list_array(
            np.bincount(doc_items["owner"].to_numpy(), minlength=len(shard)),
            windows.item_ids.take(doc_items["item"].to_numpy()),
        ),
        "rest": words.without(hit_mask),
    }


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
