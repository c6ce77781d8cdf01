"""Vectorized tokenization and word hashing for batches of texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    ranges,
    mix64,
    sliding_longs,
)

_SPACE = ord(" ")
_PREFIX_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separator_pattern: str) -> bytes:
    """Build a byte translation table that lowercases A-Z, then maps ASCII separators to spaces."""
    return re.sub(separator_pattern.encode(), b" ", bytes(range(256)).lower())


WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WHITESPACE_TABLE = build_translation_table(WHITE_SPACE)
ALPHANUMERIC_TABLE = build_translation_table(NOT_ALPHANUMERIC)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts in one flat buffer. Word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def grams(self, *offsets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes and per-text bounds for the given relative word offsets.

        Offsets 0, 1, 2 give trigrams, and 0, 2 give 1-skip bigrams. N-grams never span texts.
        """
        num_windows = max(len(self.hashes) - offsets[-1], 0)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in offsets:
            hashes += self.hashes[offset : offset + num_windows] + np.uint64(offset)
            hashes *= GOLDEN_RATIO
        counts = np.maximum(np.diff(self.bounds) - offsets[-1], 0)
        return mix64(hashes[ranges(self.bounds[:-1], counts)]), lengths_to_offsets(
            counts
        )

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and per-text bounds for word prefixes of ``length`` bytes (at most 8).

        Shorter words are skipped.
        """
        word_indices = np.flatnonzero(self.ends - self.starts >= length)
        stems = (
            sliding_longs(self.data)[self.starts[word_indices]] & _PREFIX_MASKS[length]
        )
        return mix64(mix64(stems) - np.uint64(length)), np.searchsorted(
            word_indices, self.bounds
        )


def split_words(texts: pa.Array, table: bytes) -> TokenizedTexts:
    """Normalize texts with a translation table, split on spaces and compute 64-bit word hashes."""
    raw = as_bytes(texts)
    data = b" ".join([b"", *raw, b" " * 8]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in raw])
    )
    return TokenizedTexts(
        data, starts, ends, _hash_words(data, starts, ends - starts), bounds
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    longs = sliding_longs(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = longs[positions] & _PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunks) + remaining.view(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_words] - 1) // 8
    indices = np.repeat(long_words, num_extra_chunks)
    offsets = 8 * ranges(1, num_extra_chunks)
    np.add.at(
        hashes,
        indices,
        hash_chunks(starts[indices] + offsets, lengths[indices] - offsets),
    )
    return hashes
