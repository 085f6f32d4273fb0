"""Synthetic text generators and reference implementations of the operators."""

import os
import re
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from random import Random

from tokenizers import Tokenizer


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(words: list[str], size: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``size`` words. A shorter, non-empty text yields a single shingle."""
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def remove_duplicate_windows(
    texts: Iterable[str | None], window_size: int
) -> list[list[str]]:
    """Return the words of each text after removing previously seen n-grams."""
    seen, deduplicated = set(), []
    for words in map(spaced_words, texts):
        duplicate_indices = set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    return deduplicated


def find_similar_pairs(sets: list[set], threshold: str) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every pair of sets at or above the threshold."""
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    }


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name: str, texts: Iterable[str | None]) -> list[list[int]]:
    """Return the token ids produced by the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
