"""Streaming-style event-time watermarks: the maximum event time among the rows that have arrived so far."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from pulseweave.functions.clock import DAY, MINUTE, SECOND
from pulseweave.operators.sequences import Measure, add_cumulative_measures


def compute_arrival_watermarks(
    samples: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return one row per key and ``arrived_at`` with the maximum event time of all strictly earlier arrivals.

    ``output_col`` holds this watermark in microseconds and is null for a key's first arrival. ``newest`` holds the
    maximum event time of the arrival itself. With keys, work is partitioned by key and minute. Without keys, it is
    partitioned by second, then by day with one row per second, so only one row per day goes to a single partition.
    """
    arrivals = samples.groupBy(*keys, "arrived_at").agg(
        F.max("event_time").alias("newest")
    )
    measures = {output_col: Measure(F.max, unix_micros("newest"))}
    span, outer_span = (MINUTE, None) if keys else (SECOND, DAY // SECOND)
    return add_cumulative_measures(
        arrivals, keys, unix_micros("arrived_at"), span, measures, outer_span=outer_span
    )
