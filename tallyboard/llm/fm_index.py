"""A vectorised FM-index over a sequence of integers (Ferragina and Manzini, 2000).

Every query method takes arrays and processes all of their elements in one batch.
"""

import numpy as np

from tallyboard.llm import arrays

_ONE = np.uint64(1)


class BitVector:
    """Bits packed into 64-bit words, with cumulative popcounts for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] & (_ONE << (positions & 63).view(np.uint64))
            != 0
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masks = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, left children first (Claude et al., 2015).

    It branches on the least significant bit first, so its leaves are sorted by symbol. Tracing a
    position down to its leaf gives the count of all smaller symbols plus the position's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols in the sequence, plus equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, vector in enumerate(self._levels):
            is_right = (
                vector.get(positions)
                if symbols is None
                else symbols & (1 << level) != 0
            )
            ones = vector.rank(positions)
            positions = np.where(is_right, vector.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Counts and locates phrases in a text of positive integers, without storing the text."""

    def __init__(self, text: np.ndarray, sample_every: int = 8):
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._first_rows = arrays.lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the half-open suffix array range of each ``symbols[start:stop]`` by backward search.

        Symbols that do not occur in the text must be passed as zero.
        """
        last_symbols = symbols[stops - 1]
        rows = np.where(
            last_symbols > 0,
            self._first_rows[np.stack((last_symbols, last_symbols + 1))],
            0,
        )
        positions = stops - 1
        active = np.arange(len(starts))
        while True:
            active = active[
                (rows[0, active] < rows[1, active])
                & (positions[active] > starts[active])
            ]
            if not len(active):
                return rows[0], rows[1]
            positions[active] -= 1
            preceding = symbols[positions[active]]
            rows[:, active] = self._preceding.sorted_rank(
                rows[:, active], preceding
            ) * (preceding > 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), dtype=np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end in a unique zero sentinel.

    Each pass sorts only the suffixes that are still tied, by the ranks of their two halves.
    """
    ranks = arrays.lengths_to_offsets(np.bincount(text))[text]
    tied, prefix_length = np.arange(len(text)), 1
    # A key packs two ranks. The faster sort is exact if a key and a position fit in 64 bits.
    fits_64_bits = 3 * len(text).bit_length() <= 64
    while len(tied):
        keys = ranks[tied] * len(text) + ranks.take(tied + prefix_length, mode="clip")
        order = arrays.group_by_key(keys)[0] if fits_64_bits else np.argsort(keys)
        tied = tied[order]
        old_offsets = arrays.run_offsets(ranks[tied])
        new_offsets = arrays.run_offsets(keys[order])
        sizes = np.diff(new_offsets)
        ranks[tied] += np.repeat(new_offsets[:-1], sizes) - np.repeat(
            old_offsets[:-1], np.diff(old_offsets)
        )
        tied = tied[np.repeat(sizes > 1, sizes)]
        prefix_length = 2 * prefix_length
    suffixes = np.empty(len(text), dtype=np.int64)
    suffixes[ranks] = np.arange(len(text))
    return suffixes
