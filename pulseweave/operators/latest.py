"""Deduplicates append-only tables by selecting the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from pulseweave.functions.numbers import is_finite
from pulseweave.functions.rules import DEFAULT_THRESHOLDS

WINDOW_KEY = ("patient_id", "window_start")

# The lake is fed by 360 Hz devices. A window's heart rate is reliable when the window is at least 90% complete.
FULL_WINDOW_SAMPLES = 10_800
USABLE_WINDOW_SAMPLES = 9_720


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key; tied rows must be exact duplicates.

    Each task shuffles only its own top row per key, so keys with many versions do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(desc(order_col)))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def get_latest_windows(lake: DataFrame) -> DataFrame:
    """Return the latest version of each window with a non-null ``patient_id``."""
    return get_latest_per_key(
        lake.filter(col("patient_id").isNotNull()), WINDOW_KEY, "processing_ts"
    )


def has_valid_heart_rate() -> Column:
    """Return whether a window has the minimum beat count and a finite heart rate."""
    return (col("beat_count") >= DEFAULT_THRESHOLDS.min_beats) & is_finite(
        col("heart_rate_bpm")
    )


def is_usable() -> Column:
    """Return whether a window has a valid heart rate and enough samples not to underestimate it."""
    return (col("sample_count") >= USABLE_WINDOW_SAMPLES) & has_valid_heart_rate()


def get_usable_windows(lake: DataFrame) -> DataFrame:
    """Return the latest window versions, keeping only those with a reliable heart rate."""
    return get_latest_windows(lake).filter(is_usable())


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Return the most recently stored alert for each patient and window."""
    return get_latest_per_key(alerts, WINDOW_KEY, "alert_id")
