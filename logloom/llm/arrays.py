"""Arrow batches and ragged NumPy arrays, for the operators that compute inside tasks.

A ragged array is a flat array plus *bounds*: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def iter_chunks(
    batches: Batches, column: str = "text", size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes or elements of ``column`` in each."""
    for batch in batches:
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        marks = lengths_to_offsets(measure(values).fill_null(0).to_numpy())[:-1] // size
        for start, end in pairwise(run_offsets(marks)):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Re-cut batches that are sorted by a numeric ``key``, so that no group is divided."""
    held = None
    for batch in batches:
        joined = batch if held is None else pa.concat_batches([held, batch])
        last = run_offsets(joined[key].to_numpy())[-2]
        if last:
            yield joined.slice(0, last)
        held = joined.slice(last)
    if held is not None:
        yield held


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, a null one being empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as one ragged array, a null text being empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each row of a ragged array."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(flat)]
    )


def list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The rows of a ragged array as lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once."""
    ordered = np.sort(values)
    return ordered[run_offsets(ordered)[:-1]]


def sliding_longs(data: bytes) -> np.ndarray:
    """The eight bytes that start at each position, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, one to one, with SplitMix64's finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
