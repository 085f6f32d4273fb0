"""Multi-order prefix filtering and Jaccard verification for a bounded number of sets.

If two sets meet the similarity threshold, their prefixes share a token under any global token
order. Each order therefore gives a filter with no false negatives, and a candidate must pass all of
them (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyboard.llm import arrays

_WORDS_PER_BATCH = 1 << 20


class SetBlock:
    """A block of joinable sets from ``build_shingle_sets``, with tokens encoded as dense ids."""

    def __init__(self, sets: pa.StructArray):
        self.ids = sets.field("set_id")
        self.sizes = sets.field("size").to_numpy()
        self._prefixes = sets.field("prefix").to_numpy()
        self._shared = arrays.list_lengths(sets.field("tokens"))
        self._owners = arrays.parent_indices(self._shared)
        vocabulary, self._tokens = np.unique(
            sets.field("tokens").flatten(), return_inverse=True
        )
        self._width = len(vocabulary) // 64 + 1

    def links(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs that meet the Jaccard threshold, with their intersection sizes."""
        left, right = self.candidates(left, right, threshold)
        overlaps = self._overlaps(self._owners, self._tokens, left, right)
        is_similar = self._suffices(overlaps, left, right, threshold)
        return left[is_similar], right[is_similar], overlaps[is_similar]

    def candidates(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass the size filter and the prefix filter for every order."""
        max_overlaps = np.minimum(self._shared[left], self._shared[right])
        passed = self._suffices(max_overlaps, left, right, threshold)
        left, right = left[passed], right[passed]
        for set_indices, tokens in self._prefixes_by_order():
            passed = self._overlaps(set_indices, tokens, left, right) > 0
            left, right = left[passed], right[passed]
        return left, right

    def _prefixes_by_order(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the prefixes in rarest-first, ascending hash and descending hash order."""
        positions = arrays.concat_ranges(0, self._shared)
        lengths = self._prefixes[self._owners]
        leading = positions < lengths
        trailing = positions >= self._shared[self._owners] - lengths
        by_hash = np.sort((self._owners << 32) | self._tokens) & 0xFFFFFFFF
        for tokens, in_prefix in (
            (self._tokens, leading),
            (by_hash, leading),
            (by_hash, trailing),
        ):
            yield self._owners[in_prefix], tokens[in_prefix]

    def _suffices(
        self,
        overlaps: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        union_sizes = self.sizes[left] + self.sizes[right] - overlaps
        return threshold.denominator * overlaps >= threshold.numerator * union_sizes

    def _overlaps(
        self,
        set_indices: np.ndarray,
        tokens: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Count how many of the given tokens each pair of sets has in common."""
        counts = np.zeros(len(left), dtype=np.int64)
        if not len(left):
            return counts
        bitmaps = np.zeros((len(self.sizes), self._width), dtype=np.uint64)
        bits = np.uint64(1) << (tokens & 63).astype(np.uint64)
        np.add.at(bitmaps.ravel(), set_indices * self._width + (tokens >> 6), bits)
        batch_size = _WORDS_PER_BATCH // self._width + 1
        for start in range(0, len(left), batch_size):
            rows = slice(start, start + batch_size)
            counts[rows] = np.bitwise_count(
                bitmaps[left[rows]] & bitmaps[right[rows]]
            ).sum(axis=1)
        return counts
