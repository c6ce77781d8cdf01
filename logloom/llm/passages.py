"""Split texts into passages and extract a feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    ranges,
    mix64,
)
from logloom.llm.words import WHITESPACE_TABLE, TokenizedTexts, split_words

PASSAGE_WORDS = 64

# Each entry defines a byte class. The last is a catch-all for the remaining bytes.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\r\n",
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in string.punctuation),
    bytes(range(0x100)),
]
_CLASS_OF_BYTE = np.array(
    [
        next(i for i, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class)
        for byte in range(0x100)
    ]
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 32
_REPEAT_WIDTHS = (1, 3, 8)

PASSAGE_FEATURES = (
    len(_BYTE_CLASSES) + _WORD_LENGTHS + _WORD_BUCKETS + len(_REPEAT_WIDTHS) + 1
)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's offsets into it.

    Features lie in [0, 1]. They are the square roots of the relative frequencies of byte classes,
    word lengths, word hash buckets and n-grams repeated within the text, and of the passage length
    relative to a full passage. Every byte belongs to exactly one passage, and an empty text still
    produces one passage.
    """
    words, (data, byte_offsets) = split_words(texts, WHITESPACE_TABLE), flatten_bytes(
        texts
    )
    word_counts = np.diff(words.bounds)
    offsets = lengths_to_offsets(np.maximum(-(-word_counts // PASSAGE_WORDS), 1))
    word_positions = ranges(0, word_counts)
    word_to_passage = (
        np.repeat(offsets[:-1], word_counts) + word_positions // PASSAGE_WORDS
    )

    starts = np.full(offsets[-1] + 1, len(data))
    first_words = np.flatnonzero(word_positions % PASSAGE_WORDS == 0)
    starts[word_to_passage[first_words]] = (
        words.starts[first_words]
        - offsets_to_row_indices(words.bounds)[first_words]
        - 1
    )
    starts[offsets[:-1]] = byte_offsets[:-1]

    def compute_frequencies(
        passage_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bin_ids, minlength=offsets[-1] * n_bins
        )
        counts = counts.reshape(-1, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    length_bins = np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1
    features = [
        compute_frequencies(
            offsets_to_row_indices(starts), _CLASS_OF_BYTE[data], len(_BYTE_CLASSES)
        ),
        compute_frequencies(word_to_passage, length_bins, _WORD_LENGTHS),
        compute_frequencies(
            word_to_passage,
            (words.hashes % _WORD_BUCKETS).view(np.int64),
            _WORD_BUCKETS,
        ),
        *(
            compute_frequencies(word_to_passage, _is_repeated_ngram(words, n), 2)[:, 1:]
            for n in _REPEAT_WIDTHS
        ),
        np.bincount(word_to_passage, minlength=offsets[-1])[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32), offsets


def _is_repeated_ngram(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Flag each word that starts an n-gram occurring more than once in the same text."""
    hashes, offsets = words.grams(*range(ngram_size))
    keys = hashes + mix64(offsets_to_row_indices(offsets).view(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    first_words = ranges(words.bounds[:-1], np.diff(offsets))
    is_repeated = np.zeros(len(words.hashes), np.int64)
    is_repeated[first_words[order[np.concatenate([duplicates, duplicates + 1])]]] = 1
    return is_repeated
