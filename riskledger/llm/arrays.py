"""NumPy and Arrow helpers for the work inside one task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The working arrays for this much text fit the processor's cache.
SLICE_BYTES = 128 * 1024


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items, each at most ``limit`` in size apart from its last item."""
    if len(sizes):
        cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
        yield from (slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(sizes)]))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of ``text``; no text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in chunk_slices(sizes, limit))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True at the first value, and wherever a value differs from the one before."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists end to end, and the offsets of the lists among them."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )
