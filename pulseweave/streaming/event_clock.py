"""Shifted event time for streaming watermarks.

Spark's watermark starts at the Unix epoch and would silently drop earlier samples, such as those from a device whose
clock was reset. Streams therefore shift event time forward by exactly 2,000 years and shift windows back on write.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, window

from pulseweave.functions.clock import DAY, SECOND, add_micros
from pulseweave.sources.filesystem import Folder

# The Gregorian calendar repeats every 400 years (146,097 days).
_CLOCK_OFFSET_YEARS = 2000
_CLOCK_OFFSET = _CLOCK_OFFSET_YEARS // 400 * 146_097 * DAY

_INITIAL_WATERMARK = "1970-01-01T00:00:00.000Z"


def with_stream_time(samples: DataFrame, lateness_s: int) -> DataFrame:
    """Add the shifted ``stream_time`` column and set a watermark on it with a delay of ``lateness_s`` seconds."""
    shifted_df = samples.withColumn(
        "stream_time", add_micros("event_time", _CLOCK_OFFSET)
    )
    return shifted_df.withWatermark("stream_time", f"{lateness_s} seconds")


def stream_window(time_column: str, length_s: int, slide_s: int) -> Column:
    """Build sliding windows over ``stream_time`` or a shorter ``window`` column, aligned to the unshifted epoch."""
    return window(
        time_column,
        f"{length_s} seconds",
        f"{slide_s} seconds",
        f"{_CLOCK_OFFSET // SECOND % slide_s} seconds",
    )


def to_event_time_window() -> Column:
    """Shift the ``window`` column back to event time."""
    return struct(
        *(
            add_micros(f"window.{bound}", -_CLOCK_OFFSET).alias(bound)
            for bound in ("start", "end")
        )
    )


def to_event_time_watermark(watermark: str) -> str | None:
    """Convert a query progress watermark to an ISO-8601 event time, or return None if it has not been set yet."""
    year, rest = watermark.split("-", 1)
    year = int(year) - _CLOCK_OFFSET_YEARS
    return (
        None
        if watermark == _INITIAL_WATERMARK
        else f"{year:{'04' if 0 <= year <= 9999 else '+05'}}-{rest}"
    )


def read_batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """Read a batch's watermark in event-time microseconds. Spark writes it to the offset log before the batch runs."""
    metadata_json = (
        Folder(spark, f"{checkpoint}/offsets/{batch_id}").read_text().splitlines()[1]
    )
    return json.loads(metadata_json)["batchWatermarkMs"] * 1000 - _CLOCK_OFFSET
