"""Plan how to pack chunks into sequences using only a histogram of their lengths.

The method is non-negative least-squares histogram packing (Krell et al., 2021). Its cost depends
on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

from tallyboard.llm import arrays

Pattern = tuple[int, ...]

_MAX_TRIPLES = 100_000
_ITERATIONS = 400


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per length pattern that packs exactly the given chunks.

    ``histogram[n]`` is the number of chunks of length ``n``, up to the sequence capacity.
    The fitted counts are rounded, and the remaining chunks are packed greedily. No rounding or
    packing heuristic is best for every histogram, so several are tried.
    """
    patterns = full_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    # Rounding the running total lets many small fractions add up to whole sequences.
    cumulative_rounded = np.diff(np.rint(np.cumsum(repeats)), prepend=0)
    plans = []
    for rounded in (cumulative_rounded, np.rint(repeats), np.floor(repeats)):
        remaining, fitted = histogram.astype(np.int64), Counter()
        for index in np.argsort(-rounded, kind="stable")[: np.count_nonzero(rounded)]:
            pattern = tuple(length for length in patterns[index].tolist() if length)
            fitted[pattern] += _consume_pattern(remaining, pattern, rounded[index])
        plans += [
            fitted + pack(remaining.copy())
            for pack in (_pack_best_fit_decreasing, _pack_min_slack)
        ]
    return min(plans, key=Counter.total)


def full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate zero-padded patterns of up to three observed lengths that exactly fill a sequence.

    If there are too many triples, they are sampled at a fixed stride.
    """
    capacity = len(histogram) - 1
    stride = capacity**2 // 12 // _MAX_TRIPLES + 1
    shortest = np.arange(capacity // 3 + 1)
    steps = np.where(shortest > 0, stride, 1)
    counts = ((capacity - shortest) // 2 - shortest) // steps + 1
    third = np.repeat(shortest, counts)
    second = third + arrays.concat_ranges(0, counts) * np.repeat(steps, counts)
    patterns = np.column_stack((capacity - second - third, second, third))
    return patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Uses accelerated projected gradient descent. Each count's step size is the inverse of its row
    sum in the normal matrix, which never overshoots.
    """
    lengths = np.ascontiguousarray(patterns.T)

    def gradient(repeats: np.ndarray, target: np.ndarray | float) -> np.ndarray:
        residual = (
            sum(np.bincount(row, repeats, len(histogram)) for row in lengths) - target
        )
        residual[0] = 0
        return residual.take(lengths).sum(axis=0)

    steps = 1 / gradient(np.ones(len(patterns)), 0.0)
    repeats = lookahead = np.zeros(len(patterns))
    for iteration in range(_ITERATIONS):
        prev, repeats = repeats, np.maximum(
            lookahead - steps * gradient(lookahead, histogram), 0
        )
        lookahead = repeats + iteration / (iteration + 3) * (repeats - prev)
    return repeats


def _consume_pattern(left: np.ndarray, pattern: Pattern, max_repeats: int) -> int:
    """Subtract ``pattern`` from ``left`` in place up to ``max_repeats`` times; return the count."""
    required = Counter(pattern)
    repeats = int(
        min(max_repeats, *(left[length] // count for length, count in required.items()))
    )
    for length, count in required.items():
        left[length] -= repeats * count
    return repeats


def _pack_best_fit_decreasing(left: np.ndarray) -> Counter[Pattern]:
    """Assign each chunk, longest first, to the fullest sequence that can hold it."""
    capacity = len(left) - 1
    bins = [(capacity, (), int(left.sum()))]
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            slack, pattern, available = bins.pop(bisect_left(bins, (length,)))
            per_bin = min(slack // length, count)
            repeats = min(available, count // per_bin)
            insort(
                bins, (slack - per_bin * length, pattern + (length,) * per_bin, repeats)
            )
            if available > repeats:
                insort(bins, (slack, pattern, available - repeats))
            count -= per_bin * repeats
    plan: Counter[Pattern] = Counter()
    for _, pattern, repeats in bins:
        plan[pattern] += repeats
    del plan[()]
    return plan


def _pack_min_slack(left: np.ndarray) -> Counter[Pattern]:
    """Pack sequences greedily, minimising the unused capacity of each."""
    plan: Counter[Pattern] = Counter()
    while left[1:].any():
        pattern = _find_min_slack_pattern(left)
        plan[pattern] += _consume_pattern(left, pattern, left.max())
    return plan


def _find_min_slack_pattern(left: np.ndarray) -> Pattern:
    """Find the minimum-slack pattern that includes the longest chunk, preferring longer chunks."""
    longest = int(np.flatnonzero(left)[-1])
    slack = len(left) - 1 - longest
    # Subset-sum bitset: bit n is set if some subset of the chunks tried so far sums to n.
    reachable = 1
    slack_mask = (2 << slack) - 1
    history = []
    for length in np.flatnonzero(left[1 : slack + 1])[::-1].tolist():
        length += 1
        for _ in range(min(left[length] - (length == longest), slack // length)):
            history.append((length, reachable))
            reachable = (reachable | reachable << length) & slack_mask
        if reachable >> slack:
            break
    pattern = [longest]
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            pattern.append(length)
            total -= length
    return tuple(sorted(pattern, reverse=True))
