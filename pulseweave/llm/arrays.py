"""Small helpers for work on Arrow and NumPy arrays inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Binary values without nulls as one array of bytes, and the offsets at which they start and the last ends."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the position before, and the first position."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive values that hold about ``size`` bytes; only the last value of a range may jut out."""
    return pairwise([*find_run_starts(offsets[:-1] // size).tolist(), len(offsets) - 1])


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The rows in batches that hold about ``size`` bytes in a binary column; none of them is empty."""
    for batch in batches:
        for first, last in chunk_ranges(flatten_binary(batch[column])[1], size):
            yield batch.slice(first, last - first)
