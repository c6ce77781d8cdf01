"""Front-coded runs of sorted suffixes and a k-way merge using a loser tree.

As the corpus grows, each task's suffixes are spread over more buckets, so its runs get shorter.
Short runs compress poorly on their own, so all runs share one compression dictionary.
"""

import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import zstandard

# (bytes starting at the position, left context immediately before it, doc_id, position)
Suffix = tuple[bytes, bytes, int, int]

_COUNT_FORMAT = "<I"
# Longest common prefix (LCP) length with the previous suffix, remaining length, left context
# length, doc_id and position.
_COLUMN_TYPES = ("<u2", "<u2", "<u2", "<i8", "<u4")
MAX_SUFFIX_LENGTH = 0xFFFF
_DICTIONARY_BYTES = 1 << 16


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    if left[:1] != right[:1]:
        return 0
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


def train_run_dictionary(sample_suffixes: Sequence[Suffix]) -> bytes:
    """Train a Zstandard dictionary for runs, or return empty bytes if there are too few samples."""
    samples = [_front_encode([suffix]) for suffix in sample_suffixes]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def encode_run(suffixes: Sequence[Suffix], dictionary: bytes = b"") -> bytes:
    """Compress sorted suffixes, omitting the prefix each shares with the previous suffix."""
    compressor, _ = _get_codecs(dictionary)
    return compressor.compress(_front_encode(suffixes))


@lru_cache(maxsize=1)
def _get_codecs(
    dictionary: bytes,
) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    codec_options = (
        {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    )
    compressor = zstandard.ZstdCompressor(write_dict_id=False, **codec_options)
    return compressor, zstandard.ZstdDecompressor(**codec_options)


def _front_encode(suffixes: Sequence[Suffix]) -> bytes:
    keys, contexts, doc_ids, positions = zip(*suffixes)
    lengths = np.array([len(key) for key in keys])
    padded = (
        np.array(keys, f"S{lengths.max() + 1}").view(np.uint8).reshape(len(keys), -1)
    )
    mismatches = padded[1:] != padded[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    lcps = np.append(0, mismatches.argmax(axis=1))
    columns = (
        lcps,
        lengths - lcps,
        [len(context) for context in contexts],
        doc_ids,
        positions,
    )
    parts = [struct.pack(_COUNT_FORMAT, len(keys))]
    parts += [
        np.asarray(column, dtype).tobytes()
        for column, dtype in zip(columns, _COLUMN_TYPES)
    ]
    parts += [
        context + key[lcp:] for key, context, lcp in zip(keys, contexts, lcps.tolist())
    ]
    return b"".join(parts)


def decode_run(run: bytes, dictionary: bytes = b"") -> Iterator[tuple[int, Suffix]]:
    """Decode a run, yielding (LCP length with the previous suffix, suffix) pairs."""
    _, decompressor = _get_codecs(dictionary)
    data, columns = decompressor.decompress(run), []
    (count,), offset = struct.unpack_from(_COUNT_FORMAT, data), struct.calcsize(
        _COUNT_FORMAT
    )
    for dtype in _COLUMN_TYPES:
        column = np.frombuffer(data, dtype, count, offset)
        columns.append(column.tolist())
        offset += column.nbytes
    key = b""
    for lcp, tail_length, context_length, doc_id, position in zip(*columns):
        tail_start = offset + context_length
        key = key[:lcp] + data[tail_start : tail_start + tail_length]
        yield lcp, (key, data[offset:tail_start], doc_id, position)
        offset = tail_start + tail_length


def merge_runs(
    runs: Sequence[bytes], dictionary: bytes = b""
) -> Iterator[tuple[int, Suffix]]:
    """Merge runs, yielding (LCP length with the previous suffix, suffix) pairs in sorted order.

    Each tree node stores the loser of its last comparison and that suffix's LCP length with the
    winner (Ng and Kakehi, 2008). Of two suffixes, the one with the longer LCP with the previous
    output sorts first. Bytes are compared only on a tie, starting after the known common prefix.
    """
    size = 1 << (len(runs) - 1).bit_length()
    sources = [decode_run(run, dictionary) for run in runs] + [iter(())] * (
        size - len(runs)
    )
    # Start each run with an empty sentinel, never emitted, so building the tree needs no comparisons.
    sentinel, exhausted = (b"",), (-1, None)
    heads, lcps = [sentinel] * size, [0] * size
    losers = [_first_leaf(2 * node + 1, size) for node in range(size)]
    winner = 0
    while True:
        winner_lcp, heads[winner] = next(sources[winner], exhausted)
        node = (winner + size) >> 1
        while node:
            if lcps[node] > winner_lcp:
                losers[node], winner = winner, losers[node]
                lcps[node], winner_lcp = winner_lcp, lcps[node]
            elif lcps[node] == winner_lcp >= 0:
                winner_tail = heads[winner][0][winner_lcp:]
                loser_tail = heads[losers[node]][0][winner_lcp:]
                lcps[node] += common_prefix(winner_tail, loser_tail)
                if loser_tail < winner_tail:
                    losers[node], winner = winner, losers[node]
            node >>= 1
        if winner_lcp < 0:
            return
        if heads[winner] is not sentinel:
            yield winner_lcp, heads[winner]


def _first_leaf(node: int, size: int) -> int:
    return (node << (size.bit_length() - node.bit_length())) - size
