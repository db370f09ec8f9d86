"""Suffix arrays of byte shards, their common prefixes, and the merging of shards. All of it runs inside tasks."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pulseweave.llm.arrays import chunk_ranges, concat_ranges, find_run_starts

# Two ranks and a position share one 64-bit sort key, since NumPy sorts values several times faster than indexes.
_POSITION_BITS = 21
_SEED_BYTES = 5
_LANE_LENGTH = 32
MAX_SHARD_BYTES = 2**_POSITION_BITS - _SEED_BYTES


def _read_64bit_words(data: np.ndarray, dtype: str) -> np.ndarray:
    """The eight bytes from each position on, the end included, as one number; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """The start of every suffix in sorted order, by the refinement of Larsson and Sadakane.

    Suffixes that agree so far form a group, ranked by its last slot. Each pass sorts only the groups of two or
    more, by the rank of the suffix ``depth`` bytes further on, and so doubles the depth.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    order = np.empty(size, np.int64)
    slots = np.arange(size)
    # The lowest ranks lie past the end and fall, so that a suffix comes before those that continue it with zeros.
    rank = np.concatenate([np.empty(size, np.int64), np.arange(_SEED_BYTES)[::-1]])
    keys = (_read_64bit_words(data, ">u8")[:size] >> 8 * (8 - _SEED_BYTES)).astype(
        np.int64
    ) << _POSITION_BITS | slots
    depth = _SEED_BYTES
    while len(slots):
        keys.sort()
        order[slots] = suffixes = keys & (2**_POSITION_BITS - 1)
        starts = find_run_starts(keys >> _POSITION_BITS)
        sizes = np.diff(starts, append=len(keys))
        rank[suffixes] = groups = np.repeat(
            slots[starts + sizes - 1] + _SEED_BYTES, sizes
        )
        unsorted = np.flatnonzero(np.repeat(sizes > 1, sizes))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            groups[unsorted] << _POSITION_BITS | rank[suffixes + depth]
        ) << _POSITION_BITS | suffixes
        depth *= 2
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, each sorted suffix shares with the one before, by the method of Kasai.

    In text order a suffix shares at least one byte less than its forerunner did, so comparing resumes there.
    The text is cut into lanes that take these steps side by side.
    """
    size = len(data)
    words = _read_64bit_words(data, "<u8")
    neighbour = np.empty(size, np.int64)
    shared = np.empty(size, np.int64)
    neighbour[order] = np.concatenate([[size], order])[:-1]
    for step in range(min(_LANE_LENGTH, size)):
        own = np.arange(step, size, _LANE_LENGTH)
        other = neighbour[own]
        room = np.minimum(size - np.maximum(own, other), most)
        length = (
            np.clip(shared[own - 1] - 1, 0, room)
            if step
            else np.zeros(len(own), np.int64)
        )
        lanes = np.flatnonzero(length < room)
        while len(lanes):
            known = length[lanes]
            difference = words[own[lanes] + known] ^ words[other[lanes] + known]
            equal = np.bitwise_count((difference - np.uint64(1)) & ~difference) >> 3
            length[lanes] = known = known + equal
            lanes = lanes[(equal == 8) & (known < room[lanes])]
        shared[own] = np.minimum(length, room)
    return shared[order]


def find_distinct_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Where each distinct string of ``width`` bytes first starts inside one of a shard's texts, in sorted order."""
    inside = np.zeros(len(data), bool)
    inside[concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))] = (
        True
    )
    order = build_suffix_array(data)
    strings = np.cumsum(build_lcp_array(data, order, width) < width)
    whole = np.flatnonzero(inside[order])
    return np.minimum.reduceat(order[whole], find_run_starts(strings[whole]))


class MergedShards:
    """The sorted distinct windows of all shards that were added so far, as positions in their common bytes."""

    def __init__(self, data: np.ndarray, width: int) -> None:
        self.positions = np.empty(0, np.int64)
        self._heads = np.empty(0, np.uint64)
        self._windows = sliding_window_view(data, width)
        self._words = _read_64bit_words(data, ">u8")
        self._spare_bits = 8 * max(8 - width, 0)

    def add(self, positions: np.ndarray) -> None:
        """Look up a later shard's sorted windows by binary search, and insert those that no earlier one holds."""
        heads = self._words[positions] >> self._spare_bits
        low = np.searchsorted(self._heads, heads, "left")
        high = np.searchsorted(self._heads, heads, "right")
        new = np.ones(len(positions), bool)
        searching = np.flatnonzero(low < high)
        while len(searching):
            middle = (low[searching] + high[searching]) // 2
            sought = self._windows[positions[searching]]
            met = self._windows[self.positions[middle]]
            deciding = np.arange(len(middle)), (sought != met).argmax(axis=1)
            sign = sought[deciding].astype(np.int16) - met[deciding]
            low[searching[sign > 0]] = middle[sign > 0] + 1
            high[searching[sign < 0]] = middle[sign < 0]
            new[searching[sign == 0]] = False
            searching = searching[(sign != 0) & (low[searching] < high[searching])]
        self.positions = np.insert(self.positions, low[new], positions[new])
        self._heads = np.insert(self._heads, low[new], heads[new])


def find_first_window_positions(
    data: np.ndarray, offsets: np.ndarray, width: int, shard_bytes: int
) -> np.ndarray:
    """The ascending positions at which a string of ``width`` bytes starts for the first time inside a text."""
    merged = MergedShards(data, width)
    for first, last in chunk_ranges(offsets, shard_bytes):
        start = offsets[first]
        merged.add(
            start
            + find_distinct_windows(
                data[start : offsets[last]], offsets[first : last + 1] - start, width
            )
        )
    return np.sort(merged.positions)
