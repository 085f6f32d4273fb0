"""Vectorized byte-pair encoding (BPE) for batches of text.

A batch's pre-tokens are flattened into one array. Each iteration finds the lowest-ranked pair in
every sequence and applies those merges together. Token IDs match the ``tokenizers`` library's
output for the same file without added special tokens, truncation or padding.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tallyboard.llm import arrays

# Default byte-level pre-tokenizer pattern, used when the tokenizer file does not define one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Non-combining Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul characters whose classes
# are stable across Unicode versions. Words with other characters use the library's pre-tokenizer.
PLAIN_CHARACTERS = (
    "\t\n\r -~\u00a1-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u2010-\u2027"
    "\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
)
_SLOW_PATH_PATTERN = re.compile(rf"[^{PLAIN_CHARACTERS}]|\s\s")
_SPACES = b" \t\n\v\f\r"
_IS_SPACE = bytes(code in _SPACES for code in range(256))
# Leading bytes of all UTF-8 whitespace. Some also start non-whitespace characters.
_MAY_BE_SPACE = bytes(code in _SPACES + b"\xc2\xe1\xe2\xe3" for code in range(256))
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64


class MergeTable:
    """Ranked BPE merge rules that can be applied to a batch of sequences."""

    def __init__(self, merges: np.ndarray, vocabulary_size: int):
        """``merges`` has one (left, right, merged) row of symbols per rank."""
        left, right, merged = merges.astype(np.int64).T
        self._end = vocabulary_size
        self._pairs = pd.Index(left * (self._end + 1) + right)
        self._merged = merged
        self._no_rank = len(merges)
        creation_rank = np.full(vocabulary_size, -1)
        ranks = np.arange(len(merges))
        np.maximum.at(creation_rank, merged, ranks)
        # If a merge can create a lower-ranked pair, identical pairs must be merged one at a time.
        self._ordered = bool(
            (np.maximum(creation_rank[left], creation_rank[right]) < ranks).all()
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to flattened sequences and return the merged symbols and new lengths."""
        output_offsets = arrays.lengths_to_offsets(lengths)
        results = np.empty_like(symbols)
        counts = np.zeros(len(lengths), dtype=np.int64)
        active = np.arange(len(lengths))
        symbols = np.insert(symbols, output_offsets[1:], self._end)
        ranks = np.full(len(symbols), -1, dtype=np.int32)
        while len(active):
            self._rank_changed_pairs(symbols, ranks)
            bounds = np.append(0, np.flatnonzero(symbols == self._end) + 1)
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            sizes = np.diff(bounds)
            done = min_ranks == self._no_rank
            counts[active[done]] = final_lengths = sizes[done] - 1
            final_symbols = symbols[
                arrays.concat_ranges(bounds[:-1][done], final_lengths)
            ]
            results[
                arrays.concat_ranges(output_offsets[active[done]], final_lengths)
            ] = final_symbols

            target_ranks = np.repeat(np.where(done, -1, min_ranks), sizes)
            positions = self._separate(np.flatnonzero(ranks == target_ranks), bounds)
            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions] = ranks[positions - 1] = -1
            target_ranks[positions + 1] = -1
            keep_indices = np.flatnonzero(target_ranks >= 0)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            active = active[~done]
        return results[arrays.concat_ranges(output_offsets[:-1], counts)], counts

    def _rank_changed_pairs(self, symbols: np.ndarray, ranks: np.ndarray) -> None:
        changed = np.flatnonzero(ranks < 0)
        left = symbols[changed].astype(np.int64)
        right = symbols.take(changed + 1, mode="clip")
        pair_ranks = self._pairs.get_indexer(left * (self._end + 1) + right)
        ranks[changed] = np.where(pair_ranks < 0, self._no_rank, pair_ranks)

    def _separate(self, positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Select pairs that are safe to merge in one step, resolving overlaps left to right."""
        if not self._ordered:
            return positions[
                arrays.run_offsets(np.searchsorted(bounds, positions, side="right"))[
                    :-1
                ]
            ]
        runs = arrays.run_offsets(positions - np.arange(len(positions)))
        return positions[arrays.concat_ranges(0, np.diff(runs)) & 1 == 0]


class BatchEncoder:
    """Encodes text using a byte-level BPE definition in the ``tokenizers`` format.

    Text is split into words and BPE runs only on uncached words, so the tokenizer's split pattern
    must not match across whitespace boundaries. A special token's string in the input is encoded
    as that token, matching the library's default.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_tokenizer_config(config)
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        split_pattern = _get_component_steps(config["pre_tokenizer"])[0].get(
            "pattern", {"Regex": _BYTE_LEVEL_PATTERN}
        )
        self._split = regex.compile(split_pattern["Regex"]).findall
        self._plain_forms = [
            (
                self._normalizer.normalize_str(character)
                if not _SLOW_PATH_PATTERN.match(character)
                else None
            )
            for character in map(chr, range(0x10000 if self._normalizer else 0))
        ]

        model = config["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._merges = MergeTable(merges.reshape(-1, 3), max(vocab.values()) + 1)
        self._inner = np.array(
            [vocab[char] for char in _bytes_to_unicode()], dtype=np.int32
        )
        self._final = np.array(
            [vocab[char + suffix] for char in _bytes_to_unicode()], dtype=np.int32
        )

        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._known = {
            word: token_id.to_bytes(4, "little")
            for word, token_id in added_tokens.items()
        }

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count for each text."""
        encoded, word_indices, offsets = self._encode_words(texts)
        return (
            arrays.segment_sums(
                np.diff(arrays.strings_to_buffers(encoded)[1])[word_indices], offsets
            )
            // 4
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and each text's offset into them."""
        encoded, word_indices, offsets = self._encode_words(texts)
        data, word_offsets = arrays.strings_to_buffers(encoded.take(word_indices))
        return data.view("<u4"), word_offsets[offsets] // 4

    def _encode_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return packed IDs per distinct word, dictionary indices, and word offsets per text."""
        data, offsets = arrays.strings_to_buffers(texts)
        boundaries = self._cuts(data.tobytes(), offsets)
        words = arrays.buffers_to_strings(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct_words))
        cache_misses = [i for i, packed in enumerate(encoded) if packed is None]
        for i, packed in zip(
            cache_misses,
            self._merge([distinct_words[i] for i in cache_misses]),
            strict=True,
        ):
            encoded[i] = packed
        for i in cache_misses[: max(0, _MAX_CACHED_WORDS - len(self._known))]:
            if len(distinct_words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[distinct_words[i]] = encoded[i]
        packed_ids = pa.array(encoded, pa.large_binary())
        return (
            packed_ids,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Find safe split offsets: before a whitespace run's last byte and around special tokens."""
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_space = np.frombuffer(data.translate(_IS_SPACE), bool)
        is_boundary[:-2] = (
            is_space[:-1] & ~np.frombuffer(data.translate(_MAY_BE_SPACE), bool)[1:]
        )
        # Ignore the lookahead at each text's last byte, since it reads into the next text.
        is_boundary[offsets - 1] = False
        special_spans = [
            match.span()
            for start, stop in pairwise(offsets.tolist())
            for match in self._special.finditer(data, start, stop)
        ]
        for start, stop in special_spans:
            is_boundary[max(start - 1, 0) : stop] = False
        is_boundary[[*offsets, *chain.from_iterable(special_spans)]] = True
        return np.flatnonzero(is_boundary)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Run BPE and return the packed token IDs for each word."""
        pre_tokens, word_offsets = [], [0]
        for word in words:
            pre_tokens += self._pre_tokens(word.decode())
            word_offsets.append(len(pre_tokens))
        data, offsets = arrays.strings_to_buffers(
            pa.array(pre_tokens, pa.large_string())
        )
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        ids, counts = self._merges.apply(symbols, np.diff(offsets))
        packed = arrays.buffers_to_strings(
            ids.astype("<u4"), 4 * arrays.lengths_to_offsets(counts)[word_offsets]
        )
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _pre_tokens(self, word: str) -> list[str]:
        if not _SLOW_PATH_PATTERN.search(word):
            return self._split(
                word.translate(self._plain_forms) if self._plain_forms else word
            )
        if self._normalizer:
            word = self._normalizer.normalize_str(word)
        return [
            word[start:stop]
            for _, (start, stop) in self._pre_tokenizer.pre_tokenize_str(word)
        ]


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer file contents. When broadcast, the cached encoder is scoped to that job."""

    definition: str

    @cached_property
    def encoder(self) -> BatchEncoder:
        """The lazily built encoder, whose word cache is reused across tasks."""
        return BatchEncoder(self.definition)


def _bytes_to_unicode() -> list[str]:
    """Map visible bytes to themselves and the rest to consecutive code points from U+0100."""
    fallback_codes = iter(range(256, 512))
    is_visible = [chr(code).isprintable() and code != 0x20 for code in range(256)]
    return [
        chr(code if is_visible[code] else next(fallback_codes)) for code in range(256)
    ]


def _get_component_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"])
    layout = [
        (step["type"], step.get("use_regex"), step.get("invert"))
        for step in pre_tokenizers
    ]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "add_prefix_space",
    )
    unsupported_options += ("single_word", "lstrip", "rstrip")
    is_supported = (
        model["type"] == "BPE"
        and layout
        in (
            [("ByteLevel", True, None)],
            [("Split", None, True), ("ByteLevel", False, None)],
        )
        and pre_tokenizers[0].get("behavior", "Removed") == "Removed"
        and all(
            step["type"] in ("NFC", "Lowercase")
            or step.get("pattern") == {"Regex": r"\s+"}
            for step in _get_component_steps(config["normalizer"])
        )
        and not any(
            component.get(option)
            for component in (model, *pre_tokenizers, *config["added_tokens"])
            for option in unsupported_options
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
