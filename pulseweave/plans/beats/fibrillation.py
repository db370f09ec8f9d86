"""Detects possible atrial fibrillation from RR intervals rather than the amplitude-based proxy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pulseweave.functions.numbers import floor_div
from pulseweave.functions.symbols import SINUS
from pulseweave.operators.beats import get_beat_intervals, with_header
from pulseweave.operators.sequences import Measure, merge_runs
from pulseweave.sources.archive import Archive

# A jump is an interval that differs from the previous one by more than JUMP_PERCENT. A segment is irregular if it
# has at least MIN_STEPS successive differences and at least IRREGULAR_PERCENT of them are jumps.
SEGMENT_S = 30
JUMP_PERCENT = 10
MIN_STEPS = 10
IRREGULAR_PERCENT = 40

_SEGMENT_SPAN = 2**12


def find_irregular_segments(archive: Archive) -> DataFrame:
    """Return each recording's irregular segments.

    Intervals around ectopic beats are excluded because they would always count as jumps.
    """
    interval = col("interval")
    prev_interval = col("earlier_interval")
    return (
        get_beat_intervals(archive)
        .filter(
            col("earlier_symbol").isin(*SINUS) & col("previous_symbol").isin(*SINUS)
        )
        .filter(col("symbol").isin(*SINUS))
        .groupBy(
            "record_id",
            floor_div(col("sample_index"), col("fs").cast("long") * SEGMENT_S).alias(
                "segment"
            ),
        )
        .agg(
            count("*").alias("steps"),
            count_if(
                F.abs(interval - prev_interval) * 100 > prev_interval * JUMP_PERCENT
            ).alias("jumps"),
            F.sum(interval).alias("total"),
        )
        .filter(
            (col("steps") >= MIN_STEPS)
            & (col("jumps") * 100 >= col("steps") * IRREGULAR_PERCENT)
        )
    )


def find_irregular_episodes(archive: Archive) -> DataFrame:
    """Merge consecutive irregular segments into episodes with their mean heart rate and share of jumps.

    Episode bounds are in seconds from the start of the recording.
    """
    episodes = merge_runs(
        find_irregular_segments(archive),
        ["record_id"],
        col("segment"),
        _SEGMENT_SPAN,
        linked=lambda gap: gap == 1,
        measures={
            name: Measure(F.sum, col(name)) for name in ("steps", "jumps", "total")
        },
    )
    return with_header(episodes, archive, "fs", "patient_id", salt_by="first").select(
        "record_id",
        "patient_id",
        (col("first") * SEGMENT_S).alias("start_s"),
        ((col("last") + 1) * SEGMENT_S).alias("end_s"),
        (60.0 * col("fs") * col("steps") / col("total")).alias("mean_bpm"),
        (col("jumps") / col("steps")).alias("jump_share"),
    )


def fibrillation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in each recording whose RR irregularity is consistent with atrial fibrillation."""
    return find_irregular_episodes(Archive.load(spark, data_dir))
