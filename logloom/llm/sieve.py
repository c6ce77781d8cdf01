"""A blocked Bloom filter for 64-bit hashes, with a few false positives and no false negatives."""

import numpy as np

# Cap the filter at 32 MB. Beyond that, adding items only raises the false positive rate.
_MOST_SLOTS = 1 << 22
_SLOTS_PER_MEMBER = 4


def create_bloom_filter(expected_items: int) -> np.ndarray:
    """Create an empty filter sized for ``expected_items``."""
    return np.zeros(
        min(1 << (_SLOTS_PER_MEMBER * expected_items).bit_length(), _MOST_SLOTS),
        np.uint64,
    )


def compute_slot_masks(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slot index and a mask of the four bits it sets in that slot."""
    masks = np.zeros_like(hashes)
    for shift in (40, 46, 52, 58):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return _slot_indices(hashes, n_slots), masks


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    candidates = np.flatnonzero(bloom_filter[_slot_indices(hashes, len(bloom_filter))])
    slots, masks = compute_slot_masks(hashes[candidates], len(bloom_filter))
    return candidates[bloom_filter[slots] & masks == masks]


def _slot_indices(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_slots - 1)
