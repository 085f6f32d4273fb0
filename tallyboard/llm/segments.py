"""Maximal scoring segments of a sequence and their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class _CandidateSegment(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    lower: int


def maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return every maximal scoring segment as ``(start, stop, score)``, in linear time.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side
    of it (Ruzzo and Tompa, 1999). A candidate's ``lower`` field is the index of the nearest earlier
    candidate that starts at a lower cumulative score.
    """
    candidates: list[_CandidateSegment] = []
    total = 0.0
    for position, score in enumerate(scores):
        start = position
        total_before = total
        total = total + score
        if score <= 0:
            continue
        lower_index = len(candidates) - 1
        while True:
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].total_after >= total:
                break
            previous = candidates[lower_index]
            del candidates[lower_index:]
            start = previous.start
            total_before = previous.total_before
            lower_index = previous.lower
        candidates.append(
            _CandidateSegment(start, position + 1, total_before, total, lower_index)
        )
    return [
        (seg.start, seg.stop, seg.total_after - seg.total_before) for seg in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """The null distribution of segment scores in background text (Karlin and Altschul, 1990).

    In n words, ``rate * n * exp(-decay * s)`` segments are expected to score at least s, so the
    maximum score follows a Gumbel distribution.
    """

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_words: int) -> Self:
        """Fit the distribution to all segment scores from ``n_words`` words of background text.

        A pseudocount of one segment keeps the estimate defined and shrinks the decay towards 1,
        its value for true log-odds scores.
        """
        min_score = scores.min() if len(scores) else 0.0
        decay = (len(scores) + 1) / ((scores - min_score).sum() + 1)
        return cls(np.log((len(scores) + 1) / (n_words + 1)) + decay * min_score, decay)

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each score in a text of ``n_words`` words."""
        return self.decay * scores - self.log_rate - np.log(n_words)
