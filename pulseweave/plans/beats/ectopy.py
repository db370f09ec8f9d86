"""Ectopic beat analysis: ventricular runs, bigeminy and trigeminy, and per-patient burden."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    try_divide,
)

from pulseweave.functions import symbols
from pulseweave.operators.beats import BEAT_SPAN, get_all_beats, with_header
from pulseweave.operators.sequences import Measure, add_cumulative_measures, merge_runs
from pulseweave.sources.archive import Archive

# Ventricular tachycardia is three or more consecutive ventricular beats at over 100 bpm.
MIN_RUN_LENGTH = 3
TACHYCARDIA_BPM = 100

# In these patterns every second or every third beat is premature, for at least three repetitions.
PATTERN_PERIODS = {"bigeminy": 2, "trigeminy": 3}
MIN_PATTERN_LENGTH = 3

_BEAT_NUMBER_SPAN = 2**14


def find_runs(archive: Archive) -> DataFrame:
    """Return runs of consecutive ventricular beats with their duration and rate."""
    is_ventricular = col("symbol").isin(*symbols.VENTRICULAR)
    runs = merge_runs(
        get_all_beats(archive),
        ["record_id"],
        col("sample_index"),
        BEAT_SPAN,
        label=is_ventricular,
    )
    long_runs = runs.filter(col("label") & (col("size") >= MIN_RUN_LENGTH))
    duration_samples = col("last") - col("first")
    interval_count = col("size") - 1
    duration_s = duration_samples / col("fs")
    return with_header(long_runs, archive, "fs", "patient_id", salt_by="first").select(
        "record_id",
        col("first").alias("first_index"),
        col("last").alias("last_index"),
        "patient_id",
        col("size").alias("beat_count"),
        duration_s.alias("duration_s"),
        (60 * interval_count / duration_s).alias("rate_bpm"),
        (60 * interval_count * col("fs") > TACHYCARDIA_BPM * duration_samples).alias(
            "is_tachycardia"
        ),
    )


def find_patterns(archive: Archive) -> DataFrame:
    """Return episodes in which premature ventricular beats recur with a fixed period, measured in beats."""
    index = col("sample_index")
    numbered_beats = add_cumulative_measures(
        get_all_beats(archive),
        ["record_id"],
        index,
        BEAT_SPAN,
        {"number": Measure(F.sum, lit(1))},
    )
    patterns = map_from_arrays(
        lit(list(PATTERN_PERIODS)), lit(list(PATTERN_PERIODS.values()))
    )
    candidates = numbered_beats.filter(
        col("symbol") == symbols.PREMATURE_VENTRICULAR
    ).select("*", explode(patterns).alias("pattern", "period"))
    episodes = merge_runs(
        candidates,
        ["record_id", "pattern", "period"],
        coalesce("number", lit(0)),
        _BEAT_NUMBER_SPAN,
        linked=lambda gap: gap == col("period"),
        measures={
            "first_index": Measure(F.min, index),
            "last_index": Measure(F.max, index),
        },
    )
    return episodes.filter(col("size") >= MIN_PATTERN_LENGTH).select(
        "record_id",
        "first_index",
        "last_index",
        "pattern",
        col("size").alias("ectopic_beats"),
    )


def compute_burden(archive: Archive) -> DataFrame:
    """Compute each patient's share and hourly rate of ventricular and atrial beats across all recordings."""
    recording_counts = (
        get_all_beats(archive)
        .groupBy("record_id")
        .agg(
            count("*").alias("beat_count"),
            count_if(col("symbol").isin(*symbols.VENTRICULAR)).alias(
                "ventricular_beats"
            ),
            count_if(col("symbol").isin(*symbols.ATRIAL)).alias("atrial_beats"),
        )
    )
    ventricular = col("ventricular_beats")
    atrial = col("atrial_beats")
    return (
        archive.recordings.join(recording_counts, "record_id", "left")
        .fillna(0)
        .groupBy("patient_id")
        .agg(
            count("*").alias("recording_count"),
            F.sum(col("sig_len") / col("fs") / 3600).alias("recorded_hours"),
            *[
                F.sum(name).alias(name)
                for name in ("beat_count", "ventricular_beats", "atrial_beats")
            ],
        )
        .withColumns(
            {
                "ventricular_share": try_divide(ventricular, "beat_count"),
                "atrial_share": try_divide(atrial, "beat_count"),
                "ectopic_per_hour": try_divide(ventricular + atrial, "recorded_hours"),
            }
        )
    )


def ventricular_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more ventricular beats and flag those fast enough to be tachycardia."""
    return find_runs(Archive.load(spark, data_dir))


def ectopic_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes where every second or every third beat is a premature ventricular beat."""
    return find_patterns(Archive.load(spark, data_dir))


def ectopic_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's share and hourly rate of ventricular and atrial ectopic beats."""
    return compute_burden(Archive.load(spark, data_dir))
