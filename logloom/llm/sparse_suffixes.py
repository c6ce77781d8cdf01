"""Find all repeated fixed-length windows using a sparse subset of suffixes.

Each window is *anchored* at its minimizer, which depends only on the window's content, so identical
windows are anchored at the same offset. Adjacent windows usually share an anchor and are
represented by a single suffix. That suffix extends to the end of the last window, and its left
context extends to the start of the first. A window is repeated if and only if it is covered by the
combined backward and forward match between two suffixes.
"""

import math
import zlib
from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from logloom.llm.arrays import run_offsets, sliding_longs
from logloom.llm.sorted_runs import Suffix, common_prefix
from logloom.llm.words import GOLDEN_RATIO

# (doc_id, start, end)
Span = tuple[int, int, int]

_MIN_KEY_LENGTH = 32
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_BITS = 20


def key_lengths(window: int) -> list[int]:
    """Return the key length at each anchoring level: the minimum bytes from anchor to window end."""
    min_length = min(_MIN_KEY_LENGTH, (window + 1) // 2)
    return [min_length, window + 1 - math.isqrt(window + 1 - min_length), window]


def extract_anchored_suffixes(
    doc_id: int, text: bytes, window: int
) -> Iterator[Suffix]:
    """Yield suffixes anchored at each window's minimum-hash position, leaving room for a key."""
    key_length = key_lengths(window)[0]
    n_candidates = window - key_length + 1
    for start in range(0, len(text) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = text[start : start + _WINDOW_BATCH_SIZE + window - 1]
        ngrams = sliding_longs(chunk + bytes(7))[
            : len(chunk) - key_length + 1
        ] << 8 * max(8 - key_length, 0)
        minimizers = (ngrams * GOLDEN_RATIO) >> _POSITION_BITS << _POSITION_BITS
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        offsets = run_offsets(minimizers)
        anchors = minimizers[offsets[:-1]] % (1 << _POSITION_BITS)
        ends = offsets[1:] + (window - 1)
        for context_start, anchor, end in zip(
            offsets.tolist(), anchors.tolist(), ends.tolist()
        ):
            yield chunk[anchor:end], chunk[context_start:anchor], doc_id, start + anchor


def deduplicate_suffixes(
    suffixes: Iterable[Suffix], repeats: list[Span]
) -> list[Suffix]:
    """Deduplicate suffixes by their bytes and left context, keeping the first occurrence.

    Appends the span of every duplicated suffix, including its first occurrence, to ``repeats``.
    """
    first_by_content, duplicated = {}, set()
    for suffix in suffixes:
        first = first_by_content.setdefault(suffix[:2], suffix)
        if first is not suffix:
            repeats.append(_suffix_span(suffix))
            duplicated.add(first)
    repeats.extend(map(_suffix_span, duplicated))
    return list(first_by_content.values())


def assign_suffix_keys(
    suffixes: Iterable[Suffix], window: int, crowded: Sequence[set[int]], level: int = 0
) -> Iterator[tuple[int, int, Suffix]]:
    """Yield (level, key hash, suffix). Suffixes of identical windows get the same hash.

    ``crowded`` holds the hashes of each level's hot keys, those shared by too many distinct
    suffixes. Windows with a hot key are re-anchored closer to their start to get a longer key.
    """
    lengths = key_lengths(window)
    hot_keys = crowded[level] if level < len(crowded) else ()
    for suffix in suffixes:
        key_hash = zlib.crc32(suffix[0][: lengths[level]])
        if key_hash in hot_keys:
            reanchored = _shift_window_anchors(
                suffix, window, band=window + 1 - lengths[level + 1]
            )
            yield from assign_suffix_keys(reanchored, window, crowded, level + 1)
        else:
            yield level, key_hash, suffix


def iter_repeated_spans(
    sorted_entries: Iterable[tuple[int, Suffix]], window: int
) -> Iterator[Span]:
    """Yield repeated spans from (LCP length, suffix) pairs sorted by suffix.

    Each longest common prefix (LCP) is measured against the previous suffix.
    """
    key_length, group = key_lengths(window)[0], []
    for entry in sorted_entries:
        if entry[0] < key_length:
            if len(group) > 1:
                yield from _find_match_spans(group, window)
            group = []
        group.append(entry)
    yield from _find_match_spans(group, window)


def _find_match_spans(group: list[tuple[int, Suffix]], window: int) -> Iterator[Span]:
    """Yield the span over which each suffix matches others, avoiding an all-pairs comparison.

    Adjacent intervals of the group are merged in descending LCP order. Each interval stays sorted
    by reversed left context. Inserting a suffix can then only extend matches between it and its
    two neighbours in that order.
    """
    intervals = [[(suffix[1][::-1], row)] for row, (_, suffix) in enumerate(group)]
    opposite_end = list(range(len(group)))
    backward_lengths, forward_lengths = {}, {}
    for boundary in sorted(range(1, len(group)), key=lambda row: -group[row][0]):
        forward_length = group[boundary][0]
        first = opposite_end[boundary - 1]
        last = opposite_end[boundary]
        smaller, larger = sorted((intervals[first], intervals[boundary]), key=len)
        for entry in smaller:
            insert_index = bisect(larger, entry)
            for neighbour in larger[max(insert_index - 1, 0) : insert_index + 1]:
                backward_length = common_prefix(entry[0], neighbour[0])
                if backward_length + forward_length >= window:
                    for row in (entry[1], neighbour[1]):
                        backward_lengths[row] = max(
                            backward_lengths.get(row, 0), backward_length
                        )
                        forward_lengths.setdefault(row, forward_length)
            larger.insert(insert_index, entry)
        intervals[first], opposite_end[first], opposite_end[last] = larger, last, first
    for row, backward_length in backward_lengths.items():
        _, _, doc_id, position = group[row][1]
        yield doc_id, position - backward_length, position + forward_lengths[row]


def _shift_window_anchors(suffix: Suffix, window: int, band: int) -> Iterator[Suffix]:
    """Shift each window's anchor back by multiples of ``band`` into its first ``band`` bytes."""
    suffix_bytes, context, doc_id, position = suffix
    text = context + suffix_bytes
    anchor = len(context)
    for shift in range((window - len(suffix_bytes)) // band * band, anchor + 1, band):
        new_anchor = anchor - shift
        yield text[new_anchor : new_anchor + window], text[
            max(new_anchor - band + 1, 0) : new_anchor
        ], doc_id, position - shift


def _suffix_span(suffix: Suffix) -> Span:
    suffix_bytes, context, doc_id, position = suffix
    return doc_id, position - len(context), position + len(suffix_bytes)
