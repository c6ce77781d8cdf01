"""Apply byte-pair merges in rank order to a batch of words."""

import base64
from array import array
from collections.abc import Iterable
from heapq import heappop, heappush
from pathlib import Path

import numpy as np

Ranks = dict[bytes, int]
Merges = dict[tuple[int, int], int]

_WORD_EDGE, _MERGED_AWAY = -1, -2


def load_ranks(path: str | Path) -> Ranks:
    """Read a rank file with one base64-encoded token and its id per line."""
    lines = (line.split(b" ") for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_merge_table(ranks: Ranks) -> Merges:
    """Map each mergeable pair of token ids to the merged token's id, which is the merge's rank."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    return {
        (ranks[token[:split_at]], ranks[token[split_at:]]): rank
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    }


def apply_merges(
    words: Iterable[bytes], ranks: Ranks, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words and return their flattened token ids and per-word offsets.

    All words share one doubly linked list of tokens. An inverted index maps each merge to the
    positions of its pairs. Merges are applied in rank order, left to right, and each adds only the
    two pairs it creates to the index. Words already in the vocabulary need no merging.
    """
    byte_ids = [ranks[bytes([byte])] for byte in range(256)]
    tokens = [_WORD_EDGE]
    for word in words:
        tokens += [ranks[word]] if word in ranks else [byte_ids[byte] for byte in word]
        tokens.append(_WORD_EDGE)
    prev_pos = array("i", range(-1, len(tokens)))
    next_pos = array("i", range(1, len(tokens) + 1))
    positions_by_rank: dict[int, list[int]] = {}
    rank_heap: list[int] = []

    def enqueue_pair(left: int, right: int) -> None:
        rank = merges.get((tokens[left], tokens[right]))
        if rank in positions_by_rank:
            heappush(positions_by_rank[rank], left)
        elif rank is not None:
            positions_by_rank[rank] = [left]
            heappush(rank_heap, rank)

    for position in range(len(tokens) - 1):
        enqueue_pair(position, position + 1)
    while rank_heap:
        rank = rank_heap[0]
        left = heappop(positions_by_rank[rank])
        if not positions_by_rank[rank]:
            del positions_by_rank[heappop(rank_heap)]
        right = next_pos[left]
        if merges.get((tokens[left], tokens[right])) == rank:
            tokens[left], tokens[right] = rank, _MERGED_AWAY
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            enqueue_pair(prev_pos[left], left)
            enqueue_pair(left, next_pos[left])

    remaining = np.array(tokens, np.int32)
    remaining = remaining[remaining != _MERGED_AWAY]
    boundaries = np.flatnonzero(remaining == _WORD_EDGE)
    return remaining[remaining != _WORD_EDGE], boundaries - np.arange(len(boundaries))
