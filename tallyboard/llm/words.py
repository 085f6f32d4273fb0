"""Tokenize a batch of texts without creating a Python object per word."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyboard.llm import arrays

# Spark schema for the result of ``TokenizedTexts.spans``.
SPANS_SCHEMA = "array<struct<start:int,stop:int>>"

_SPACE = 0x20
_HASH_BASE = 0x9E3779B97F4A7C15


def build_translation_table(separators: Iterable[int], lower: bool) -> bytes:
    """Build a byte table that maps separators to spaces and, if ``lower`` is set, A-Z to a-z."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table.lower() if lower else table)


_WHITE_SPACE = b" \t\n\v\f\r"
WHITESPACE_TABLE = build_translation_table(_WHITE_SPACE, lower=False)
WHITESPACE_LOWER_TABLE = build_translation_table(_WHITE_SPACE, lower=True)
# Treats digits, letters and all non-ASCII characters as word characters.
ALPHANUMERIC_TABLE = build_translation_table(
    (code for code in range(128) if not chr(code).isalnum()), lower=True
)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively. Null texts have no words.

    Text ``t`` has ``counts[t]`` words, starting at index ``offsets[t]``. Word ``w`` is
    dictionary-encoded as ``vocabulary[ids[w]]``, so ids are comparable only within this batch.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        non_null_texts = texts.cast(pa.large_binary()).fill_null(empty)
        padded_texts = pc.binary_join_element_wise(non_null_texts, empty, space)
        self._original, self._text_offsets = arrays.strings_to_buffers(padded_texts)
        self._bytes = self._original.tobytes().translate(translation_table)
        is_word_byte = np.frombuffer(self._bytes, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self._starts = boundaries[0::2]
        self._stops = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, self._text_offsets) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start of each sliding window of ``size`` words within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return arrays.parent_indices(counts), arrays.concat_ranges(
            self.offsets[:-1], counts
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and stop of each shingle of ``size`` words.

        A shorter text produces a single shingle, provided it has at least one word.
        """
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        text_indices = arrays.parent_indices(counts)
        starts = arrays.concat_ranges(self.offsets[:-1], counts)
        return (
            text_indices,
            starts,
            starts + np.repeat(np.minimum(self.counts, size), counts),
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each word span that is stable across batches."""
        prefix_sums, inverse_powers = self._rolling
        return arrays.mix64(
            (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return each word span as a binary string, with separators replaced by spaces."""
        bounds = zip(
            self._starts[starts].tolist(), self._stops[stops - 1].tolist(), strict=True
        )
        return pa.array(
            [self._bytes[start:stop] for start, stop in bounds], pa.large_binary()
        )

    def within(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words covered by each text's ``(start, stop)`` spans."""
        flat_spans = spans.flatten()
        base_offsets = np.repeat(self.offsets[:-1], arrays.list_lengths(spans))
        starts, stops = (
            base_offsets + flat_spans.field(name).to_numpy()
            for name in ("start", "stop")
        )
        return arrays.coverage_mask(starts, stops, len(self))

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's maximal ``(start, stop)`` spans of words selected by ``mask``."""
        text_indices, starts, stops = self._runs(mask)
        base_offsets = self.offsets[text_indices]
        spans = arrays.make_struct_array(
            start=starts - base_offsets, stop=stops - base_offsets
        )
        return arrays.make_list_array(
            np.bincount(text_indices, minlength=len(self.counts)), spans
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return each text without the words selected by ``mask`` and their trailing separators.

        The result is null for texts with no selected words.
        """
        text_indices, starts, stops = self._runs(mask)
        text_ends = self._text_offsets[1:] - 1
        drop_starts = self._starts[starts]
        drop_stops = np.minimum(
            np.append(self._starts, len(self._bytes))[stops], text_ends[text_indices]
        )
        texts: list[bytes | None] = [None] * len(self.counts)
        bounds = arrays.run_offsets(text_indices)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            text_index = text_indices[first]
            keep_starts = [self._text_offsets[text_index], *drop_stops[first:last]]
            keep_stops = [*drop_starts[first:last], text_ends[text_index]]
            keep_ranges = zip(keep_starts, keep_stops, strict=True)
            texts[text_index] = b"".join(
                self._original[start:stop] for start, stop in keep_ranges
            )
        return pa.array(texts, pa.binary())

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_indices = np.flatnonzero(mask)
        text_indices = np.searchsorted(self.offsets, word_indices, side="right") - 1
        bounds = arrays.run_offsets(
            text_indices, word_indices - np.arange(len(word_indices))
        )
        return (
            text_indices[bounds[:-1]],
            word_indices[bounds[:-1]],
            word_indices[bounds[1:] - 1] + 1,
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = arrays.lengths_to_offsets(self._stops - self._starts)
        return arrays.buffers_to_strings(
            self._bytes.translate(None, b" "), offsets
        ).dictionary_encode()

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial rolling hash prefix sums, and inverse powers that cancel a span's offset."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, dtype=np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        prefix_sums = np.zeros(len(self) + 1, dtype=np.uint64)
        np.cumsum(
            arrays.hash_strings(self.vocabulary)[self.ids] * powers, out=prefix_sums[1:]
        )
        return prefix_sums, inverse_powers
