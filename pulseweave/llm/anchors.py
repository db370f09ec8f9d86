"""Assigns each sliding window of a text a content-defined anchor, so identical windows share the same key."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from pulseweave.llm.arrays import find_run_starts

# Texts are processed in slices that fit the CPU cache; no run is longer than a slice.
SLICE_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``recurs`` flags runs in which it occurs more than once."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, using O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(_HASH_MULTIPLIER)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _find_slice_runs(
    data: np.ndarray, offsets: np.ndarray, base: int, width: int, gram: int
) -> AnchorRuns:
    hashes = _rolling_reduce(
        data[base : base + SLICE_WINDOWS + width - 1].astype(np.uint64),
        gram,
        _combine_hashes,
    )
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _rolling_reduce(indexed_hashes, width - gram + 1, np.minimum)
    row_boundaries = offsets[
        slice(*np.searchsorted(offsets, [base, base + len(minimizers)]))
    ]
    start = np.sort(
        np.concatenate([base + find_run_starts(minimizers), row_boundaries])
    )
    row = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(
        np.append(start[1:], base + len(minimizers)), offsets[row + 1] - width + 1
    )
    row, start, end = (column[start < end] for column in (row, start, end))
    anchor = hashes[minimizers[start - base] & _POSITION_MASK].view(np.int64)
    first = find_run_starts(row, anchor)
    last = first + np.diff(first, append=len(row)) - 1
    row_offset = offsets[row[first]]
    return AnchorRuns(
        row[first],
        start[first] - row_offset,
        end[last] - row_offset,
        anchor[first],
        last > first,
    )


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, gram: int
) -> AnchorRuns:
    """Group all windows of ``width`` bytes into runs by anchor. Texts must be at least ``width`` bytes long.

    A window's anchor is the hash of its minimizer: the leftmost substring of ``gram`` bytes with the smallest
    hash. Adjacent windows usually share a minimizer, so a run contains about ``(width - gram) / 2`` windows.
    """
    bases = range(0, len(data) - width + 1, SLICE_WINDOWS)
    return AnchorRuns(
        *map(
            np.concatenate,
            zip(
                *(_find_slice_runs(data, offsets, base, width, gram) for base in bases)
            ),
        )
    )
