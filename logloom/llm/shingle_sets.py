"""Word shingle sets, MinHash signatures and pairwise comparison within size-bounded groups."""

import hashlib
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    iter_chunks,
    distinct,
    flatten_bytes,
    ranges,
    run_offsets,
    rebatch_by_key,
)
from logloom.llm.linking import merge_labels
from logloom.llm.words import WHITESPACE_TABLE, split_words

_SHINGLE_BATCH_SIZE = 512


def build_shingle_sets(
    texts: pa.Array, width: int, translation_table: bytes = WHITESPACE_TABLE
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words is treated as a single shingle.
    """
    words = split_words(texts, translation_table)
    widths = np.clip(np.diff(words.bounds), 1, width).tolist()
    ngrams_by_width = {size: words.grams(*range(size)) for size in set(widths)}
    return [
        distinct(hashes[offsets[row] : offsets[row + 1]])
        for row, (hashes, offsets) in enumerate(map(ngrams_by_width.get, widths))
    ]


def compute_minhash_signatures(
    texts: DataFrame, width: int, tokens: int, seed: tuple[int, ...]
) -> DataFrame:
    """Compute MinHash signatures, returning (doc_id, n_shingles, set_key, signature).

    Identical shingle sets share a ``set_key``. A signature stores the low byte of each of
    ``tokens`` MinHash values.
    """
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=tokens, dtype=np.uint32) | 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        min_hashes = np.full(tokens, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            chunk = shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                np.uint32
            )
            np.minimum(min_hashes, (chunk * multipliers).min(axis=0), out=min_hashes)
        return min_hashes.astype(np.uint8).tobytes()

    def sketch_batches(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            shingle_sets = build_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_key": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "signature": [
                        compute_signature(shingles) for shingles in shingle_sets
                    ],
                }
            )

    schema = "doc_id long, n_shingles long, set_key binary, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def compare_leaves(
    leaves: DataFrame, threshold: Fraction, min_matches: int
) -> DataFrame:
    """Compare signatures pairwise within each size-bounded leaf, without emitting the pairs.

    Two documents in different components are candidates if they pass the size filter and their
    signatures match in at least ``min_matches`` positions. Returns (anchor, block, doc_id,
    component_id) for each candidate, where ``anchor`` is the smallest doc_id reachable through
    candidate pairs.
    """

    def find_candidates(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "leaf"):
            sizes = batch["n_shingles"].to_numpy()
            components = batch["component_id"].to_numpy()
            signatures = flatten_bytes(batch["signature"])[0].reshape(len(batch), -1)
            offsets = run_offsets(batch["leaf"].to_numpy())
            leaf_ends = np.repeat(offsets[1:], np.diff(offsets))
            rows = labels = np.arange(len(batch))
            for distance in count(1):
                rows = rows[rows + distance < leaf_ends[rows]]
                if not len(rows):
                    break
                other_rows = rows + distance
                is_unlinked = (components[rows] != components[other_rows]) & (
                    labels[rows] != labels[other_rows]
                )
                left = rows[
                    is_unlinked
                    & _passes_size_filter(sizes[rows], sizes[other_rows], threshold)
                ]
                n_matches = np.count_nonzero(
                    signatures[left] == signatures[left + distance], axis=1
                )
                left = left[n_matches >= min_matches]
                labels = merge_labels(labels, left, left + distance)
            anchored = batch.select(["block", "doc_id", "component_id"])
            anchored = anchored.add_column(0, "anchor", batch["doc_id"].take(labels))
            yield anchored.filter(np.bincount(labels)[labels] > 1)

    sorted_leaves = leaves.repartition("leaf").sortWithinPartitions("leaf", "doc_id")
    return sorted_leaves.mapInArrow(
        find_candidates, "anchor long, block long, doc_id long, component_id long"
    )


def confirm_links(groups: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return edges connecting near-duplicates in each group, verified by exact Jaccard similarity.

    ``groups`` has columns (group, doc_id, component_id, text), and each group is bounded in size.
    Documents in the same component are already connected and are not compared. At most one edge is
    emitted per input row.
    """

    def verify_candidates(batches: Batches) -> Batches:
        for batch in rebatch_by_key(iter_chunks(batches), "group"):
            shingle_sets = [
                s
                for chunk in iter_chunks([batch])
                for s in build_shingle_sets(chunk["text"], width)
            ]
            doc_ids, components = (
                batch["doc_id"].to_numpy(),
                batch["component_id"].to_numpy(),
            )
            labels = np.concatenate(
                [
                    _link_similar(
                        shingle_sets[start:end], components[start:end], threshold
                    )
                    for start, end in pairwise(run_offsets(batch["group"].to_numpy()))
                ]
            )
            yield pa.record_batch({"doc_id": doc_ids, "other_id": labels}).filter(
                labels != components
            )

    sorted_groups = groups.repartition("group").sortWithinPartitions("group", "doc_id")
    return sorted_groups.mapInArrow(verify_candidates, "doc_id long, other_id long")


def _link_similar(
    shingle_sets: list[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Compare each set with later ones and merge the labels of similar sets into the smallest."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    labels = labels.copy()
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    for row in range(len(shingle_sets) - 1):
        is_candidate = (labels != labels[row]) & _passes_size_filter(
            sizes, sizes[row], threshold
        )
        candidates = row + np.flatnonzero(is_candidate[row:])
        if not len(candidates):
            continue
        in_current_set = np.zeros(len(vocabulary), bool)
        in_current_set[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        is_shared = in_current_set[
            shingle_ids[ranges(offsets[candidates], sizes[candidates])]
        ]
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        similar = candidates[
            _meets_threshold(
                n_shared, sizes[row] + sizes[candidates] - n_shared, threshold
            )
        ]
        labels_to_merge = np.append(labels[similar], labels[row])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _passes_size_filter(
    left_sizes: np.ndarray, right_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return _meets_threshold(
        np.minimum(left_sizes, right_sizes),
        np.maximum(left_sizes, right_sizes),
        threshold,
    )


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return numerator * threshold.denominator >= denominator * threshold.numerator
