"""Detect transport faults between device and topic: missing offsets, signal dropouts and hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    greatest,
    lead,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from pulseweave.functions.clock import HOUR, MINUTE, SECOND
from pulseweave.functions.numbers import floor_div
from pulseweave.operators.sequences import Measure, add_cumulative_measures, with_halo
from pulseweave.sources.tables import load_table
from pulseweave.sources.topic import load_samples

DEFAULT_SAMPLING_RATE = 360

# A longer gap counts as a new monitoring session rather than a dropout.
MAX_DROPOUT_DURATION = 10 * MINUTE

_OFFSETS_PER_MASK = 64
_OFFSET_SPAN = 2**22


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Return the offset range and gap statistics for each topic partition.

    Offsets are shuffled as bitmasks, 64 per row. A gap is either a run of zeros within a mask or lies between masks.
    """
    offset = col("log_offset")
    first = col("first")
    last = col("last")
    bit = call_function(
        "shiftleft",
        lit(1).cast("long"),
        pmod(offset, lit(_OFFSETS_PER_MASK)).cast("int"),
    )
    masks = messages.groupBy(
        "topic_partition", floor_div(offset, _OFFSETS_PER_MASK).alias("mask_number")
    ).agg(
        bit_or(bit).alias("mask"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
    )
    offset_count = bit_count("mask")
    inner_gaps = when(
        offset_count <= last - first, regexp_extract_all(F.bin("mask"), lit("(0+)1"))
    )
    gap_before = coalesce(first - col("previous") - 1, lit(0))
    return (
        add_cumulative_measures(
            masks,
            ["topic_partition"],
            first,
            _OFFSET_SPAN,
            earlier={"previous": Measure(F.max, last)},
        )
        .withColumn("holes", coalesce(inner_gaps, array()))
        .groupBy("topic_partition")
        .agg(
            F.min(first).alias("first_offset"),
            F.max(last).alias("last_offset"),
            F.sum(offset_count).alias("message_count"),
            (count_if(gap_before > 0) + F.sum(size("holes"))).alias("gap_count"),
            (F.max(last) - F.min(first) + 1 - F.sum(offset_count)).alias(
                "lost_offsets"
            ),
            F.max(greatest(gap_before, length(array_max("holes")))).alias(
                "largest_gap"
            ),
        )
    )


def _micro_periods() -> Column:
    """Return the time from ``at`` to ``next`` in millionths of a sampling period; null if too long for a dropout."""
    interval = col("next") - col("at")
    rate = when(col("rate") > 0, col("rate")).otherwise(DEFAULT_SAMPLING_RATE)
    return when(interval <= MAX_DROPOUT_DURATION, interval * rate)


def find_dropouts(samples: DataFrame) -> DataFrame:
    """Find gaps longer than 1.5 sampling periods in each patient's signal.

    Samples are sorted within each second. Only its first and last samples and its dropouts reach the next shuffle.
    When samples share a timestamp, the highest sampling rate sorts last and is used to measure the following gap.
    """
    event_micros = col("at")
    is_dropout = _micro_periods() > 3 * SECOND // 2
    time_and_rate = struct(
        unix_micros("event_time").alias("at"), col("sampling_rate").alias("rate")
    )
    boundaries = (
        samples.filter(col("patient_id").isNotNull())
        .groupBy("patient_id", unix_seconds("event_time"))
        .agg(sort_array(collect_set(time_and_rate)).alias("moments"))
        .select("*", posexplode("moments").alias("place", "moment"))
        .select(
            "patient_id",
            "place",
            "moment.*",
            get("moments", col("place") + 1)["at"].alias("next"),
        )
        .filter((col("place") == 0) | col("next").isNull() | is_dropout)
    )
    block_window = Window.partitionBy("patient_id", "block").orderBy(
        event_micros, "place"
    )
    return (
        with_halo(boundaries, event_micros, HOUR, after=MAX_DROPOUT_DURATION)
        .withColumn("next", coalesce("next", lead(event_micros).over(block_window)))
        .filter(col("is_own") & is_dropout)
        .select(
            "patient_id",
            timestamp_micros(event_micros).alias("gap_start"),
            timestamp_micros("next").alias("gap_end"),
            ((col("next") - event_micros) / SECOND).alias("gap_seconds"),
            (floor_div(_micro_periods() + SECOND // 2, SECOND) - 1).alias(
                "missing_samples"
            ),
        )
    )


def find_hot_keys(messages: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the keys that account for at least ``min_percent`` percent of all keyed messages.

    Exact counts cost no more than a sketch here: only one partial count per device and task is shuffled.
    """
    key_counts = messages.filter(col("msg_key").isNotNull()).groupBy("msg_key").count()
    total = key_counts.agg(F.sum("count")).scalar()
    key_stats = key_counts.select(
        "msg_key",
        col("count").alias("estimated_messages"),
        total.alias("total_messages"),
    )
    return key_stats.filter(
        col("estimated_messages") * 100 >= col("total_messages") * min_percent
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets missing from the topic, which a streaming query skips silently."""
    return audit_offsets(load_table(spark, data_dir, "sample_messages"))


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dropouts in each patient's signal, which cause windows to underestimate heart rate."""
    return find_dropouts(load_samples(spark, data_dir, ("patient_id", "sampling_rate")))


def approx_busiest_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices that flood the topic and exhaust its ingestion rate limit."""
    return find_hot_keys(load_table(spark, data_dir, "sample_messages"))
