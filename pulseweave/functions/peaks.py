"""Picks the heartbeats out of one block of a lead's samples. This is the NumPy step inside a task."""

import numpy as np

# A beat's main peak rises and falls within FLANK_S on either side; the slower P and T waves do not.
FLANK_S = 0.075
REFRACTORY_S = 0.2

# It stands out by a fair share of the tallest peak within CONTEXT_S.
MIN_PROMINENCE_RATIO = 0.35
CONTEXT_S = 1.0

# Below CLEAR_PEAK_MV it must also be this many times the usual wiggle within CONTEXT_S, and FAINTEST_PEAK_MV.
CLEAR_PEAK_MV = 0.25
MIN_SIGNAL_TO_NOISE = 3.5
MIN_PEAK_MV = 0.08

# A longer step from one sample to the next is a hole, and says nothing about the signal's course.
MAX_STEP_S = 0.5

# A block that sees this far beyond its borders finds just the peaks that the whole signal has there.
MARGIN_S = 2


def _reduce_ranges(
    combine: np.ufunc, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """The extreme or sum of ``values[start:stop]`` for each of many non-empty ranges."""
    return combine.reduceat(
        np.append(values, 0), np.column_stack([starts, stops]).ravel()
    )[::2]


def _neighborhood_bounds(
    ticks: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    return ticks.searchsorted(ticks - int(reach)), ticks.searchsorted(
        ticks + int(reach), "right"
    )


def _compute_prominences(
    ticks: np.ndarray, values: np.ndarray, ticks_per_second: int
) -> np.ndarray:
    """How far each local maximum stands above the lower ends of both its flanks; zero for any other sample."""
    unbroken = np.diff(ticks) <= MAX_STEP_S * ticks_per_second
    rises = values[1:] > values[:-1]
    tops = np.flatnonzero((unbroken & rises)[:-1] & (unbroken & ~rises)[1:]) + 1
    at = ticks[tops]
    flank = int(FLANK_S * ticks_per_second)
    left = _reduce_ranges(
        np.minimum, values, np.minimum(ticks.searchsorted(at - flank), tops - 1), tops
    )
    right = _reduce_ranges(
        np.minimum,
        values,
        tops,
        np.maximum(ticks.searchsorted(at + flank, "right"), tops + 2),
    )
    prominences = np.zeros(len(values))
    prominences[tops] = values[tops] - np.maximum(left, right)
    return prominences


def find_peaks(
    ticks: np.ndarray, values: np.ndarray, ticks_per_second: int
) -> np.ndarray:
    """The positions of the main peaks, upright or inverted, among finite ``values`` at ascending whole ``ticks``.

    Holes and uneven spacing are fine. Every decision looks only a bounded time around the sample, and any two
    peaks are more than ``REFRACTORY_S`` apart.
    """
    either_way = _compute_prominences(
        ticks, values, ticks_per_second
    ) + _compute_prominences(ticks, -values, ticks_per_second)
    turns = np.flatnonzero(either_way)
    at, prominence = ticks[turns], either_way[turns]
    rank = prominence.argsort(kind="stable").argsort()
    is_main = rank == _reduce_ranges(
        np.maximum, rank, *_neighborhood_bounds(at, REFRACTORY_S * ticks_per_second)
    )

    starts, stops = _neighborhood_bounds(at, CONTEXT_S * ticks_per_second)
    # A geometric mean follows the many small turns of the noise, and hardly the few beats.
    noise = np.exp(
        _reduce_ranges(np.add, np.log(prominence), starts, stops) / (stops - starts)
    )
    floor = np.clip(MIN_SIGNAL_TO_NOISE * noise, MIN_PEAK_MV, CLEAR_PEAK_MV)
    needed = np.maximum(
        MIN_PROMINENCE_RATIO * _reduce_ranges(np.maximum, prominence, starts, stops),
        floor,
    )
    return turns[is_main & (prominence >= needed)]
