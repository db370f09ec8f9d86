"""Offline analysis of data lost to the streaming watermark, based on arrival times in the message log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from pulseweave.functions.clock import SECOND, utc_date
from pulseweave.functions.numbers import floor_div
from pulseweave.operators.arrival import compute_arrival_watermarks
from pulseweave.operators.windows import LATENESS_S, STANDARD_WINDOW, SlidingWindowSpec
from pulseweave.sources.topic import load_samples
from pulseweave.sources.workspace import materialize

CANDIDATE_DELAYS_S = (0, 5, 15, 30, 60, 300, 3600)

# How far a device's clock may run ahead of the broker's before it is flagged as skewed.
CLOCK_TOLERANCE_S = 1

# Offsets are unique within a partition, so splitting packets by offset range bounds row size even during a burst.
_MAX_SAMPLES_PER_ROW = 8192


def count_late_samples(samples: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Count each patient's late samples under the global watermark and under a per-patient watermark.

    Samples are aggregated into one row per packet before the shuffle, and both watermarks are derived from each
    packet's maximum event time. Individual timestamps are checked only when a packet straddles a watermark.
    """
    offset_bucket = floor_div(col("log_offset"), _MAX_SAMPLES_PER_ROW).alias("part")
    packets = samples.groupBy(
        "patient_id", "arrived_at", "topic_partition", offset_bucket
    ).agg(
        F.min(unix_micros("event_time")).alias("oldest"),
        F.max("event_time").alias("event_time"),
        collect_list(unix_micros("event_time")).alias("times"),
    )
    packets = materialize(packets.withColumn("sender", struct("patient_id")), "packets")
    patient_watermarks = compute_arrival_watermarks(packets, ["sender"], "own_clock")
    global_watermarks = compute_arrival_watermarks(packets, [], "shared_clock")

    def count_late(clock_col: str) -> Column:
        cutoff = col(clock_col) - lateness_s * SECOND
        partial_count = when(
            col("oldest") < cutoff, size(F.filter("times", lambda ts: ts < cutoff))
        ).otherwise(0)
        return F.sum(
            when(unix_micros("event_time") < cutoff, size("times")).otherwise(
                partial_count
            )
        )

    return (
        packets.join(
            patient_watermarks.join(global_watermarks, "arrived_at"),
            ["sender", "arrived_at"],
        )
        .groupBy("patient_id")
        .agg(
            F.sum(size("times")).alias("sample_count"),
            count_late("shared_clock").alias("late_shared"),
            count_late("own_clock").alias("late_own"),
            (
                F.max(greatest(col("shared_clock") - col("oldest"), lit(0))) / SECOND
            ).alias("max_shared_lag_s"),
        )
    )


def sweep_delays(
    samples: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    trigger_s: int = 10,
) -> DataFrame:
    """For each candidate watermark delay, count the samples that would miss some or all of their standard windows."""
    window_spec = STANDARD_WINDOW
    batch_spec = SlidingWindowSpec(trigger_s, trigger_s)
    batch_panes = materialize(
        samples.groupBy(
            "patient_id",
            batch_spec.pane("arrived_at").alias("arrived_at"),
            window_spec.pane("event_time").alias("pane"),
        ).agg(count("*").alias("samples"), F.max("event_time").alias("event_time")),
        "batch-panes",
    )
    watermark_lag = (
        col("clock") - unix_micros("pane") - col("delay_s").cast("long") * SECOND
    )

    def count_closed_window_samples(window_end_offset_s: int) -> Column:
        return F.sum(
            when(watermark_lag >= window_end_offset_s * SECOND, col("samples"))
        )

    losses = (
        batch_panes.join(
            compute_arrival_watermarks(batch_panes, [], "clock"), "arrived_at"
        )
        .withColumn("delay_s", explode(lit(list(delays_s))))
        .filter(watermark_lag >= window_spec.slide_s * SECOND)
        .groupBy("delay_s")
        .agg(
            count_closed_window_samples(window_spec.slide_s).alias("affected_samples"),
            count_closed_window_samples(window_spec.length_s).alias("dropped_samples"),
            count_distinct("patient_id").alias("affected_patients"),
        )
    )
    delays = samples.sparkSession.range(1).select(
        explode(lit(list(delays_s))).alias("delay_s")
    )
    return delays.join(losses, "delay_s", "left").fillna(0)


def detect_clock_skew(samples: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Summarise event-to-arrival delays and classify clock skew per device and arrival date.

    A packet cannot arrive before it is sent, so the minimum delay bounds the skew. A device that is ``ahead`` advances
    the global watermark, so other devices' samples are dropped. One that is ``behind`` delivered no samples on time.
    """
    delay = (unix_micros("arrived_at") - unix_micros("event_time")) / SECOND
    min_delay = col("min_delay_s")
    status = (
        when(min_delay < -CLOCK_TOLERANCE_S, "ahead")
        .when(min_delay > lateness_s, "behind")
        .otherwise("in_step")
    )
    return (
        samples.groupBy("device_id", utc_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("sample_count"),
            count_if(delay > lateness_s).alias("delayed_samples"),
            F.min(delay).alias("min_delay_s"),
            F.max(delay).alias("max_delay_s"),
        )
        .withColumn("clock", status)
    )


def late_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each patient's late samples under the global watermark and under a per-patient watermark."""
    return count_late_samples(load_samples(spark, data_dir, ("patient_id",)))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the samples lost at each candidate delay, to help tune the watermark."""
    return sweep_delays(load_samples(spark, data_dir, ("patient_id",)))


def device_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clock skew per device, since one fast clock advances the watermark for all devices."""
    return detect_clock_skew(load_samples(spark, data_dir, ("device_id",)))
