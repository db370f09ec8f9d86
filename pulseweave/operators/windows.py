"""Signal metrics and classification over sliding event-time windows.

Samples are first reduced to *partial aggregates*: fixed-width, mergeable metrics per time bucket and flagged symbol.
Grouping by the symbol, instead of collecting a set of symbols, keeps the per-sample work in a code-generated hash
aggregate. Only the partial aggregates, a few per window, go through the slower final aggregation.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    nanvl,
    pmod,
    sort_array,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
    window,
)

from pulseweave import schemas
from pulseweave.functions.clock import SECOND
from pulseweave.functions.rules import DEFAULT_THRESHOLDS, Thresholds, verdict

# rr_std_ms is a proxy for beat variability: it is the amplitude's standard deviation times this factor.
VARIABILITY_SCALE = 100.0

# The payload fields that the window metrics require; the others need not be parsed.
WINDOW_FIELDS = ("patient_id", "channel_0", "annotation", "is_arrhythmia")

# Watermark delay: how far a sample may lag the latest event time before a stream treats it as late.
LATENESS_S = 15

PARTIAL_METRICS_SCHEMA = schemas.build_schema(
    **dict.fromkeys(
        ("sample_count", "beat_count", "arrhythmia_count", "value_count"),
        schemas.BIGINT,
    ),
    **dict.fromkeys(
        ("value_sum", "value_variance", "value_min", "value_max"), schemas.DOUBLE
    ),
)


@dataclass(frozen=True)
class SlidingWindowSpec:
    """Epoch-aligned, end-exclusive windows of ``length_s`` seconds that start every ``slide_s`` seconds."""

    length_s: int = 30
    slide_s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.length_s:
            raise ValueError(
                f"the slide must be positive and no longer than the window: {self}"
            )

    @property
    def pane_s(self) -> int:
        """The pane length in seconds: the longest interval that divides both the window length and the slide."""
        return math.gcd(self.length_s, self.slide_s)

    @property
    def per_minute(self) -> float:
        """The factor that converts a count per window to a rate per minute."""
        return 60.0 / self.length_s

    def covering(self, timestamp: Column | str) -> Column:
        """Return the windows that contain a timestamp; selecting or grouping by this repeats the row for each."""
        return window(timestamp, f"{self.length_s} seconds", f"{self.slide_s} seconds")

    def pane(self, timestamp: Column | str) -> Column:
        """Return the start of the pane that contains a timestamp."""
        micros = unix_micros(timestamp)
        return timestamp_micros(micros - pmod(micros, lit(self.pane_s * SECOND)))

    def heart_rate(self, beat_count: Column) -> Column:
        """Convert a beat count to beats per minute, assuming a complete window."""
        return F.round(beat_count * self.per_minute, 1)


STANDARD_WINDOW = SlidingWindowSpec()


def is_annotated() -> Column:
    """Return whether a sample has an annotation, which the window metrics count as a beat."""
    return col("annotation") != ""


def signal_moments() -> list[Column]:
    """Return partial aggregates of ``channel_0`` that ``pooled_stddev`` can merge."""
    return [
        F.count("channel_0").alias("value_count"),
        F.sum("channel_0").alias("value_sum"),
        var_pop("channel_0").alias("value_variance"),
        F.min("channel_0").alias("value_min"),
        F.max("channel_0").alias("value_max"),
    ]


def with_squared_deviation(partials: DataFrame, *group_cols: str) -> DataFrame:
    """Add each partial's sum of squares about its group's mean. Centring first avoids catastrophic cancellation."""
    group_window = Window.partitionBy(*group_cols)
    mean = try_divide(
        F.sum("value_sum").over(group_window), F.sum("value_count").over(group_window)
    )
    mean_diff = try_divide("value_sum", "value_count") - mean
    return partials.withColumn(
        "squared_deviation", col("value_count") * (col("value_variance") + mean_diff**2)
    )


def pooled_stddev() -> Column:
    """Merge partial aggregates from ``with_squared_deviation`` into the overall sample standard deviation.

    If the squared deviations overflow, the result is infinite, regardless of how the values were partitioned.
    """
    count = F.sum("value_count")
    total = nanvl(F.sum("squared_deviation"), lit(math.inf))
    sum_of_squares = when(F.min("value_min") == F.max("value_max"), 0.0).otherwise(
        total
    )
    return when(count > 1, sqrt(try_divide(sum_of_squares, count - 1)))


def variability_proxy(stddev: Column) -> Column:
    """Derive ``rr_std_ms`` from the amplitude's standard deviation."""
    return F.round(stddev * VARIABILITY_SCALE, 2)


def compute_partial_metrics(
    samples: DataFrame, key: str, time_bucket: Column
) -> DataFrame:
    """Compute mergeable partial aggregates per key, time bucket and flagged symbol."""
    flagged_symbol = when(col("is_arrhythmia"), col("annotation")).alias(
        "flagged_symbol"
    )
    return samples.groupBy(key, time_bucket, flagged_symbol).agg(
        F.count("*").alias("sample_count"),
        count_if(is_annotated()).alias("beat_count"),
        count_if("is_arrhythmia").alias("arrhythmia_count"),
        *signal_moments(),
    )


def merge_partial_metrics(
    partials: DataFrame, key: str, shape: SlidingWindowSpec
) -> DataFrame:
    """Merge partial aggregates into one row of final metrics per key and ``window``."""
    stddev = pooled_stddev()
    with_bounds = partials.withColumns(
        {"window_start": col("window.start"), "window_end": col("window.end")}
    )
    return (
        with_squared_deviation(with_bounds, key, "window_start")
        .groupBy(key, "window_start", "window_end")
        .agg(
            F.sum("sample_count").alias("sample_count"),
            try_divide(F.sum("value_sum"), F.sum("value_count")).alias(
                "mean_channel_0"
            ),
            stddev.alias("std_channel_0"),
            F.min("value_min").alias("min_channel_0"),
            F.max("value_max").alias("max_channel_0"),
            F.sum("beat_count").alias("beat_count"),
            F.sum("arrhythmia_count").alias("arrhythmia_count"),
            array_join(sort_array(collect_set("flagged_symbol")), ",").alias(
                "arrhythmia_types"
            ),
            shape.heart_rate(F.sum("beat_count")).alias("heart_rate_bpm"),
            variability_proxy(stddev).alias("rr_std_ms"),
        )
    )


def aggregate_panes(
    samples: DataFrame, key: str, shape: SlidingWindowSpec
) -> DataFrame:
    """Compute partial aggregates per key and pane; the ``pane`` column holds the pane's start time."""
    return compute_partial_metrics(samples, key, shape.pane("event_time").alias("pane"))


def merge_panes(panes: DataFrame, key: str, shape: SlidingWindowSpec) -> DataFrame:
    """Compute the final metrics of every window that contains a pane from ``aggregate_panes``."""
    return merge_partial_metrics(
        panes.withColumn("window", shape.covering("pane")), key, shape
    )


def compute_window_metrics(
    samples: DataFrame,
    key: str = "patient_id",
    shape: SlidingWindowSpec = STANDARD_WINDOW,
) -> DataFrame:
    """Compute the metrics of every non-empty window in batch mode.

    A sample is aggregated once, into its pane; only the panes are replicated across overlapping windows.
    Both shuffles are also keyed by time, so a high-volume patient does not cause skew.
    """
    return merge_panes(aggregate_panes(samples, key, shape), key, shape)


def classify(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the five ``verdict`` columns to any table of window metrics.

    They are produced by a generator, so predicate pushdown does not duplicate the rules in downstream filters.
    """
    return metrics.select("*", inline(array(verdict(thresholds))))
