"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

Letters and numbers are classified using Arrow's tables, which follow Unicode 16, as tiktoken's do.
The ``regex`` package also recognizes newer characters and would split texts containing them
differently.
"""

import sys
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from logloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    run_offsets,
)

# Pre-tokenization regex of the public 50,000-token byte-level vocabularies, and its contractions.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _SPACE, _LETTER, _NUMBER = range(4)
_SURROGATES = range(0xD800, 0xE000)
_NONCHARACTER = "\uffff"

# Valid, non-null texts -> (flat binary array of words, each text's offsets into that array)
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Return a splitter that extracts matches of ``pattern``, vectorized for the default pattern."""
    char_classes, too_new = _build_character_tables()
    if pattern != SPLIT_PATTERN:
        return partial(_split_by_pattern, regex.compile(pattern), too_new)
    offsets = run_offsets(char_classes)
    return partial(
        _split_by_character_class, char_classes[offsets[:-1]], np.diff(offsets)
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, dict[int, str]]:
    """Return each code point's class and a translation table masking newer letters and numbers."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = ord(_NONCHARACTER)
    all_chars = str(code_points, "utf-32-le")
    char_array = pa.array(list(all_chars))
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    char_classes[np.asarray(pc.utf8_is_alpha(char_array))] = _LETTER
    char_classes[np.asarray(pc.utf8_is_numeric(char_array))] = _NUMBER
    char_classes[list(map(ord, regex.findall(r"\s", all_chars)))] = _SPACE
    regex_alphanumerics = map(ord, regex.findall(r"[\p{L}\p{N}]", all_chars))
    return char_classes, {
        cp: _NONCHARACTER for cp in regex_alphanumerics if char_classes[cp] == _OTHER
    }


def _split_by_pattern(
    pattern: regex.Pattern, too_new: dict[int, str], texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    words_per_text = [
        [
            text[match.start() : match.end()]
            for match in pattern.finditer(text.translate(too_new))
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(words_per_text, pa.list_(pa.binary())).values, lengths_to_offsets(
        list(map(len, words_per_text))
    )


def _split_by_character_class(
    run_kinds: np.ndarray, run_lengths: np.ndarray, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever the character class changes, with two exceptions.

    The last whitespace character before non-whitespace starts a new word, and is attached to the
    following characters if it is a plain space. An apostrophe that starts a word and is followed by
    a contraction suffix forms a word with just that suffix.
    """
    data, byte_offsets = flatten_bytes(texts)
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    char_classes = np.repeat(run_kinds, run_lengths).take(code_points)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, byte_offsets)] = True

    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_word_start[last_spaces], is_word_start[last_spaces + 1] = True, code_points[
        last_spaces
    ] != ord(" ")
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    word_offsets = char_offsets[is_word_start]
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, byte_offsets)
