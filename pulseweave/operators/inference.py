"""Infers annotations for devices that send only the signal.

Beats are detected in the first lead and classified by morphology and timing. The inferred annotations then go
through the same windows and rules as expert annotations, so they produce the same alert types.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    struct,
    timestamp_micros,
    unix_micros,
)

from pulseweave.functions.clock import MINUTE, SECOND
from pulseweave.functions.numbers import finite_or_null
from pulseweave.functions.peaks import MAX_STEP_S, MARGIN_S, REFRACTORY_S, find_peaks
from pulseweave.operators.beats import MAX_INTERVAL_S
from pulseweave.operators.sequences import with_halo

# A ventricular beat is above the shoulder threshold 50 ms before its peak and below the undershoot threshold
# 100 ms after it. Both are fractions of the peak amplitude, measured from the baseline 100 ms before the peak.
WIDE_SHOULDER_THRESHOLD = 0.2
UNDERSHOOT_THRESHOLD = -0.08

# The rhythm is regular if half the intervals within RHYTHM_CONTEXT_S of a beat are within tolerance of their median.
RHYTHM_CONTEXT_S = 6
REGULAR_RHYTHM_TOLERANCE = 0.07
MIN_INTERVALS = 5

# An atrial beat is a premature beat in a regular rhythm, followed by a longer interval.
PREMATURE_RATIO = 0.88
PAUSE_RATIO = 1.1

# A sample's annotation depends only on samples within this many microseconds of it.
BLOCK_OVERLAP = (MARGIN_S + RHYTHM_CONTEXT_S) * SECOND

_BLOCK_SPAN = 2 * MINUTE


def _interpolate_signal(
    query_times: np.ndarray, times: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Linearly interpolate the signal at ``query_times``, using the nearest sample inside signal gaps."""
    next_idx = times.searchsorted(query_times).clip(1, len(times) - 1)
    nearest_idx = np.where(
        query_times - times[next_idx - 1] <= times[next_idx] - query_times,
        next_idx - 1,
        next_idx,
    )
    in_gap = times[next_idx] - times[next_idx - 1] > MAX_STEP_S * SECOND
    return np.where(in_gap, values[nearest_idx], np.interp(query_times, times, values))


def _compute_reference_interval(
    beat_times: pd.Series, intervals: pd.Series
) -> pd.Series:
    """Return the median RR interval around each beat, excluding its own two; NaN unless the rhythm is regular."""
    max_beats = int(RHYTHM_CONTEXT_S / REFRACTORY_S)
    preceding = (
        intervals.shift(step).where(
            beat_times.diff(step + 1) <= RHYTHM_CONTEXT_S * SECOND
        )
        for step in range(1, max_beats)
    )
    following = (
        intervals.shift(-step).where(
            -beat_times.diff(-step) <= RHYTHM_CONTEXT_S * SECOND
        )
        for step in range(2, max_beats)
    )
    nearby_intervals = pd.concat([*preceding, *following], axis=1).dropna(
        thresh=MIN_INTERVALS
    )
    median_interval = nearby_intervals.median(axis=1)
    is_regular = (
        nearby_intervals.sub(median_interval, axis=0).abs().median(axis=1)
        <= REGULAR_RHYTHM_TOLERANCE * median_interval
    )
    return median_interval.where(is_regular).reindex(beat_times.index)


def _classify_beats(
    times: np.ndarray, values: np.ndarray, peaks: np.ndarray
) -> np.ndarray:
    """Classify each peak as ventricular (V), atrial (A) or normal (N)."""
    beat_times = times[peaks]
    baseline, shoulder, tail = (
        _interpolate_signal(beat_times + ms * 1000, times, values)
        for ms in (-100, -50, 100)
    )
    amplitude = values[peaks] - baseline
    is_wide = (shoulder - baseline) * amplitude > WIDE_SHOULDER_THRESHOLD * amplitude**2
    is_ventricular = is_wide & (
        (tail - baseline) * amplitude < UNDERSHOOT_THRESHOLD * amplitude**2
    )

    intervals = (
        pd.Series(beat_times)
        .diff()
        .where(lambda interval: interval <= MAX_INTERVAL_S * SECOND)
    )
    reference_interval = _compute_reference_interval(pd.Series(beat_times), intervals)
    is_atrial = (intervals < PREMATURE_RATIO * reference_interval) & (
        intervals.shift(-1) > PAUSE_RATIO * reference_interval
    )
    return np.select([is_ventricular, is_atrial], ["V", "A"], "N")


def _annotate_block(
    patient_id: pa.Scalar, readings: pa.StructArray, start: int, end: int
) -> pa.RecordBatch:
    """Return the annotated readings in ``[start, end)``, keeping the maximum value for duplicate timestamps."""
    times, values = (
        field.to_numpy(zero_copy_only=False)
        for field in readings.sort(by="at").flatten()
    )
    times, first_indexes = np.unique(times, return_index=True)
    values = np.fmax.reduceat(values, first_indexes)
    valid_indexes = np.flatnonzero(~np.isnan(values))
    symbols = np.full(len(times), "")
    peaks = find_peaks(times[valid_indexes], values[valid_indexes], SECOND)
    if len(peaks):
        symbols[valid_indexes[peaks]] = _classify_beats(
            times[valid_indexes], values[valid_indexes], peaks
        )
    columns = {
        "at": times,
        "channel_0": pa.array(values, from_pandas=True),
        "annotation": symbols,
    }
    block = pa.record_batch(
        {"patient_id": pa.repeat(patient_id, len(times)), **columns}
    )
    return block.filter((times >= start) & (times < end))


def infer_annotations(samples: DataFrame, span: int = _BLOCK_SPAN) -> DataFrame:
    """Deduplicate each patient's samples and infer ``annotation`` and ``is_arrhythmia`` from ``channel_0`` alone.

    Samples are shuffled once, as deduplicated arrays per block, into partitions that Spark sizes by bytes.
    """

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for patient_id, block, readings in zip(
                batch["patient_id"], batch["block"].to_pylist(), batch["readings"]
            ):
                yield _annotate_block(
                    patient_id, readings.values, block * span, (block + 1) * span
                )

    event_micros = unix_micros("event_time")
    reading = struct(
        event_micros.alias("at"), finite_or_null(col("channel_0")).alias("channel_0")
    )
    return (
        with_halo(
            samples, event_micros, span, before=BLOCK_OVERLAP, after=BLOCK_OVERLAP
        )
        .groupBy("patient_id", "block")
        .agg(collect_set(reading).alias("readings"))
        .mapInArrow(
            annotate_batches,
            "patient_id string, at long, channel_0 double, annotation string",
        )
        .withColumns(
            {
                "event_time": timestamp_micros("at"),
                "is_arrhythmia": col("annotation").isin("V", "A"),
            }
        )
        .drop("at")
    )
