"""Merges a patient's successive windows into episodes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from pulseweave.functions.clock import HOUR, SECOND
from pulseweave.operators.sequences import Measures, merge_runs
from pulseweave.operators.windows import STANDARD_WINDOW

_WINDOW_LENGTH = STANDARD_WINDOW.length_s * SECOND
_WINDOW_SLIDE = STANDARD_WINDOW.slide_s * SECOND


def _build_episodes(
    windows: DataFrame,
    finding_col: str,
    linked: Callable[[Column], Column],
    measures: Measures,
) -> DataFrame:
    keys = ["patient_id", finding_col]
    runs = merge_runs(
        windows, keys, unix_micros("window_start"), HOUR, linked, measures=measures
    )
    return runs.select(
        *keys,
        timestamp_micros("first").alias("episode_start"),
        timestamp_micros(col("last") + _WINDOW_LENGTH).alias("episode_end"),
        col("size").alias("window_count"),
        *measures,
    )


def merge_overlapping_windows(windows: DataFrame, measures: Measures) -> DataFrame:
    """Merge overlapping or adjacent windows with the same ``arrhythmia_type``. Expects deduplicated windows."""
    return _build_episodes(
        windows, "arrhythmia_type", lambda gap: gap <= _WINDOW_LENGTH, measures
    )


def merge_consecutive_windows(
    windows: DataFrame, finding_col: str, measures: Measures
) -> DataFrame:
    """Merge windows exactly one slide apart with the same ``finding_col`` value. Expects deduplicated windows."""
    return _build_episodes(
        windows, finding_col, lambda gap: gap == _WINDOW_SLIDE, measures
    )
