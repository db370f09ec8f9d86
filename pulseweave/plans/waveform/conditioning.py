"""Signal conditioning for display and detection: quality checks, downsampling and baseline wander removal."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, rint, when

from pulseweave.functions.numbers import finite_or_null, floor_div, is_finite
from pulseweave.operators.chunks import (
    BLOCK_KEY,
    get_first_lead_chunks,
    partition_signal_blocks,
    summarise_chunk_segments,
    explode_chunks,
)
from pulseweave.operators.sequences import with_moving_sums
from pulseweave.sources.archive import Archive
from pulseweave.sources.tables import load_table

# Range of the devices' ADC, in mV. A reading at either limit has been clipped.
LOWEST_MV, HIGHEST_MV = -5.12, 5.115

ZOOM_LEVELS = (36, 360, 3600)


def judge_seconds(archive: Archive) -> DataFrame:
    """Classify each stored second of the first lead as invalid, clipped, short, flat or good."""
    value = finite_or_null(col("sample"))
    segments = summarise_chunk_segments(
        explode_chunks(get_first_lead_chunks(archive)),
        by=["fs", floor_div(col("sample_index"), col("fs")).alias("time_s")],
        counts={
            "invalid_count": value.isNull(),
            "clipped_count": (value <= LOWEST_MV) | (value >= HIGHEST_MV),
        },
        figures=[F.min(value).alias("min_mv"), F.max(value).alias("max_mv")],
    )
    per_second_stats = segments.groupBy("record_id", "time_s", "fs").agg(
        *[
            F.sum(name).alias(name)
            for name in ("sample_count", "invalid_count", "clipped_count")
        ],
        F.min("min_mv").alias("min_mv"),
        F.max("max_mv").alias("max_mv"),
    )
    quality = (
        when(col("invalid_count") > 0, "invalid")
        .when(col("clipped_count") > 0, "clipped")
        .when(col("sample_count") < col("fs"), "short")
        .when(col("min_mv") == col("max_mv"), "flat")
        .otherwise("good")
    )
    return per_second_stats.withColumn("quality", quality).drop("fs")


def compute_envelopes(
    chunks: DataFrame, bucket_sizes: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Compute each lead's finite min and max per bucket. Samples are scanned once, then rolled up to each size."""
    base_bucket_size = math.gcd(*bucket_sizes)
    agg_specs = {
        f"{name}_{channel}": (agg_func, col("sample")[channel])
        for channel in ("channel_0", "channel_1")
        for name, agg_func in (("min", F.min), ("max", F.max))
    }
    segments = summarise_chunk_segments(
        explode_chunks(chunks),
        by=[
            (floor_div(col("sample_index"), base_bucket_size) * base_bucket_size).alias(
                "first_index"
            )
        ],
        counts={},
        figures=[
            agg_func(finite_or_null(value)).alias(name)
            for name, (agg_func, value) in agg_specs.items()
        ],
    )
    return (
        segments.withColumn("bucket_size", explode(lit(list(bucket_sizes))))
        .groupBy(
            "record_id",
            "bucket_size",
            floor_div(col("first_index"), col("bucket_size")).alias("bucket"),
        )
        .agg(
            F.sum("sample_count").alias("sample_count"),
            *[agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()],
        )
    )


def without_drift(archive: Archive, span: int | None = None) -> DataFrame:
    """Subtract a moving-average baseline (0.5 s on either side) from the first lead's finite samples."""
    index = col("sample_index")
    value = col("sample")
    count = col("neighbours")
    radius = floor_div(col("fs"), 2)
    samples = explode_chunks(
        partition_signal_blocks(archive, margin_s=0.5, span=span, to_unpack=True)
    )
    samples = samples.filter(
        is_finite(value)
        & index.between(col("block") - radius, col("block_end") + radius)
    )

    # Window frame bounds must be constants. Dividing by radius + 0.5 puts every neighbour less than 1 away
    # at any sampling rate, and no sample falls exactly on a frame bound.
    scaled_position = (index - col("block") + radius) / (radius + 0.5)
    # Sum integer and fractional parts separately: the integer sum is exact, so a large DC offset loses no precision.
    sum_inputs = {
        "neighbours": lit(1),
        "wholes": rint(value),
        "fractions": value - rint(value),
    }
    baseline = col("wholes") / count + col("fractions") / count
    return (
        with_moving_sums(
            samples, BLOCK_KEY, scaled_position, sum_inputs, first=-1, last=1
        )
        .filter(index.between(col("block"), col("block_end") - 1))
        .select(
            "record_id", index, count.cast("int"), baseline.alias("baseline_mv"), value
        )
        .withColumn("corrected_mv", value - col("baseline_mv"))
        .drop("sample")
    )


def signal_quality_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess signal quality from the raw waveform, flagging invalid, clipped and flat seconds."""
    return judge_seconds(Archive.load(spark, data_dir))


def waveform_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample both leads to envelopes at three zoom levels, to plot long recordings without losing peaks."""
    return compute_envelopes(load_table(spark, data_dir, "signal_chunks"))


def remove_baseline_wander(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove baseline wander from the first lead, since it triggers false fibrillation alerts."""
    return without_drift(Archive.load(spark, data_dir))
