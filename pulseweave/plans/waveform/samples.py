"""Flatten stored waveforms into annotated samples and run detection on them directly, bypassing the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl

from pulseweave.functions.clock import sample_time
from pulseweave.functions.numbers import finite_or_null, replace_non_finite
from pulseweave.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from pulseweave.operators.chunks import (
    attach_annotations,
    get_first_lead_chunks,
    explode_annotated_chunks,
)
from pulseweave.operators.windows import (
    STANDARD_WINDOW,
    SlidingWindowSpec,
    classify,
    compute_window_metrics,
)
from pulseweave.sinks.folders import VersionedTable
from pulseweave.sources.archive import Archive
from pulseweave.sources.workspace import create_scratch_path


def get_annotated_samples(archive: Archive) -> DataFrame:
    """Return one row per stored sample, with its annotation, label and arrhythmia flag."""
    return explode_annotated_chunks(attach_annotations(archive.chunks, archive)).select(
        "record_id",
        "sample_index",
        replace_non_finite(col("sample.channel_0")).alias("channel_0"),
        replace_non_finite(col("sample.channel_1")).alias("channel_1"),
        "annotation",
        "annotation_label",
        "is_arrhythmia",
    )


def write_sample_table(archive: Archive, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the annotated samples, and return it."""
    samples = get_annotated_samples(archive)
    table = VersionedTable(samples.sparkSession, path, samples.schema)
    table.replace(samples)
    return table.read()


def classify_recording_windows(
    archive: Archive,
    window_spec: SlidingWindowSpec = STANDARD_WINDOW,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classify each recording's windows, deriving event times from its start. NaN is treated as 0, as in messages."""
    samples = explode_annotated_chunks(
        attach_annotations(get_first_lead_chunks(archive, "started_at"), archive)
    ).withColumns(
        {
            "event_time": sample_time(
                col("started_at"), col("sample_index"), col("fs")
            ),
            "channel_0": finite_or_null(nanvl("sample", lit(0.0))),
        }
    )
    return classify(
        compute_window_metrics(samples, "record_id", window_spec), thresholds
    )


def annotate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all stored waveforms into a sample table joined to the sparse annotations."""
    return write_sample_table(
        Archive.load(spark, data_dir), create_scratch_path(spark, "samples")
    )


def detect_recording_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run arrhythmia detection directly on stored recordings."""
    return classify_recording_windows(Archive.load(spark, data_dir)).select(
        *(
            "record_id",
            "window_start",
            "sample_count",
            "beat_count",
            "heart_rate_bpm",
            "rr_std_ms",
        ),
        *("arrhythmia_type", "severity", "requires_alert"),
    )
