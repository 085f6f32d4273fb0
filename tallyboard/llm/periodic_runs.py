"""Detect periodic runs in text, such as the repetitive output of a looping model.

The dictionary of basic factors assigns an id to every n-gram of 1, 2, 4, ... words, based on the
ids of its two halves. For a run of period q, take the length L with L < q <= 2L. The period has
more than L distinct n-grams of that length, so one of them occurs exactly once per period. Its
successive occurrences form an arithmetic progression with difference q, making q a candidate
period. Candidates are then extended word by word and deduplicated by span, keeping the smallest
period.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import arrays
from tallyboard.llm.frames import ColumnBatch, with_computed_columns
from tallyboard.llm.words import WHITESPACE_TABLE, TokenizedTexts

_RESULT_SCHEMA = """n_words long, runs array<struct<start:long,length:long,period:long>>,
    n_dropped long, rest binary"""


def collapse_periodic_runs(
    documents: DataFrame,
    min_words: int = 6,
    min_repeats: int = 4,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``runs``, ``n_dropped`` (words removed) and ``collapsed_text`` columns.

    A run is a maximal periodic span of at least ``min_words`` words and ``min_repeats`` repeats of
    its smallest period. Runs are listed as ``(start, length, period)``, sorted by start and then
    period, and may overlap or nest. Collapsing drops every word after the first period of any run,
    along with its trailing whitespace. Words are split on ASCII whitespace and compared exactly.

    Null or empty text has no runs and is unchanged. Each text is searched in full, in about
    O(n log n) time, with no shuffle. Ids are ignored, so duplicate rows get identical results.
    """
    if min_repeats < 3:
        raise ValueError(
            "progressions are certain to show only in runs of three periods or more"
        )

    def build_outputs(result: Column) -> dict[str, Column]:
        collapsed = F.coalesce(
            result["rest"].cast("string"), F.col(text_column).cast("string")
        )
        stats = {name: result[name] for name in ("n_words", "runs", "n_dropped")}
        return {**stats, "collapsed_text": collapsed}

    collapse = partial(_collapse_batch, min_words=min_words, min_repeats=min_repeats)
    inputs = {"text": F.col(text_column).cast("string")}
    return with_computed_columns(
        documents, inputs, collapse, _RESULT_SCHEMA, build_outputs
    )


def find_runs(symbols: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Return all runs as ``(start, stop, period)`` rows, sorted by start and then period."""
    results = [np.empty((0, 3), np.int64)]
    for size, positions, factor_ids in _basic_factors(symbols):
        first_terms, last_terms, periods = _progressions(
            size, positions, factor_ids, min_repeats - 1
        )
        if len(periods):
            # A run extends less than one period beyond the occurrences in its progression.
            runs = _extend_runs(
                symbols, first_terms - periods, last_terms + size, periods
            )
            long_enough = runs[:, 1] - runs[:, 0] >= np.maximum(
                min_words, min_repeats * runs[:, 2]
            )
            results.append(runs[long_enough])
    runs = np.unique(np.concatenate(results), axis=0)
    runs = runs[arrays.run_offsets(runs[:, 0], runs[:, 1])[:-1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _basic_factors(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each power-of-two size with its n-gram positions and ids, sorted by id and position.

    An n-gram that occurs only once cannot be part of a longer one that repeats. Such n-grams are
    pruned, which eliminates ordinary prose after a few doublings.
    """
    size = 1
    positions = np.arange(len(symbols))
    keys = symbols
    while len(positions):
        order = np.argsort(keys, kind="stable")
        counts = np.diff(arrays.run_offsets(keys[order]))
        positions = positions[order[np.repeat(counts > 1, counts)]]
        factor_ids = arrays.parent_indices(counts[counts > 1])
        yield size, positions, factor_ids
        id_by_position = np.full(len(symbols), -1)
        id_by_position[positions] = factor_ids
        positions = np.flatnonzero(
            (id_by_position[:-size] >= 0) & (id_by_position[size:] >= 0)
        )
        keys = (
            id_by_position[positions] * len(counts) + id_by_position[positions + size]
        )
        size *= 2


def _progressions(
    size: int, positions: np.ndarray, factor_ids: np.ndarray, min_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first term, last term and step of each progression of successive occurrences."""
    steps = np.diff(positions)
    # Shorter periods are already covered by shorter n-grams.
    steps[
        (np.diff(factor_ids) != 0) | (steps > 2 * size) | ((steps <= size) & (size > 1))
    ] = 0
    offsets = arrays.run_offsets(steps)
    starts, ends = offsets[:-1], offsets[1:]
    is_valid = (steps[starts] > 0) & (ends - starts + 1 >= min_terms)
    return (
        positions[starts[is_valid]],
        positions[ends[is_valid]],
        steps[starts[is_valid]],
    )


def _extend_runs(
    symbols: np.ndarray, lows: np.ndarray, highs: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return the maximal periodic spans ``(start, stop, period)`` within the candidate ranges."""
    # Merge overlapping ranges with the same period first to avoid duplicate comparisons.
    stride = len(symbols) + 1
    lows = np.sort(periods * stride + np.maximum(lows, 0))
    highs = np.sort(periods * stride + np.minimum(highs, len(symbols) - periods))
    is_disjoint = lows[1:] > highs[:-1]
    lows = lows[np.append(True, is_disjoint)]
    highs = highs[np.append(is_disjoint, True)]
    candidates = arrays.concat_ranges(lows, highs - lows)
    periods, positions = np.divmod(candidates, stride)
    matched = candidates[symbols[positions] == symbols[positions + periods]]

    offsets = arrays.run_offsets(matched - np.arange(len(matched)))
    periods, starts = np.divmod(matched[offsets[:-1]], stride)
    stops = starts + np.diff(offsets) + periods
    # Drop spans truncated by their range; any real run among them is found by another candidate.
    padded = np.append(symbols, -1)
    left_maximal = padded[starts - 1] != padded[starts - 1 + periods]
    right_maximal = padded[stops] != padded[stops - periods]
    return np.column_stack((starts, stops, periods))[left_maximal & right_maximal]


def _collapse_batch(
    batch: pa.RecordBatch, min_words: int, min_repeats: int
) -> ColumnBatch:
    words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
    doc_idx = arrays.parent_indices(words.counts)
    # Give each document its own symbol range so that runs cannot cross document boundaries.
    symbols = doc_idx * len(words.vocabulary) + words.ids
    starts, stops, periods = find_runs(symbols, min_words, min_repeats).T
    run_doc_idx = doc_idx[starts]
    runs = arrays.make_struct_array(
        start=starts - words.offsets[run_doc_idx], length=stops - starts, period=periods
    )
    drop_mask = arrays.coverage_mask(starts + periods, stops, len(words))
    return {
        "n_words": words.counts,
        "runs": arrays.make_list_array(
            np.bincount(run_doc_idx, minlength=len(batch)), runs
        ),
        "n_dropped": np.bincount(doc_idx[drop_mask], minlength=len(batch)),
        "rest": words.without(drop_mask),
    }
