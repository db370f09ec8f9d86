"""Streaming queries that compute only the heart rate per window, with a global watermark and optional deduplication."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    size,
    unix_date,
    unix_micros,
    when,
)

from pulseweave.functions.clock import SECOND, utc_date
from pulseweave.functions.numbers import floor_div
from pulseweave.operators.windows import (
    LATENESS_S,
    STANDARD_WINDOW,
    SlidingWindowSpec,
    is_annotated,
)
from pulseweave.sources.replay import Replay
from pulseweave.sources.topic import load_samples, stream_samples
from pulseweave.sources.workspace import create_scratch_path
from pulseweave.streaming.event_clock import (
    with_stream_time,
    stream_window,
    to_event_time_window,
)
from pulseweave.streaming.progress import BatchProgressTracker, extract_batch_metrics
from pulseweave.streaming.runner import NO_PAUSE, TRIGGER_S, StreamJob, start_file_sink

log = logging.getLogger(__name__)

# Each pane's deduplication state is bucketed into sets of this many sample indexes, to bound set size during bursts.
_INDEXES_PER_SET = 1024


def _aggregate_rate_windows(
    df: DataFrame,
    time_col: str,
    sample_count: Column,
    beat_count: Column,
    window_spec: SlidingWindowSpec,
) -> DataFrame:
    """Compute heart rate per patient and window over ``time_col``, using the given sample and beat count aggregates."""
    return (
        df.groupBy(
            "patient_id",
            stream_window(time_col, window_spec.length_s, window_spec.slide_s),
        )
        .agg(sample_count.alias("sample_count"), beat_count.alias("beat_count"))
        .select(
            "patient_id",
            to_event_time_window()["start"].alias("window_start"),
            "sample_count",
            "beat_count",
            window_spec.heart_rate(col("beat_count")).alias("heart_rate_bpm"),
        )
    )


def start_rate_windows(
    samples: DataFrame,
    folder: str,
    trigger_s: int | None = TRIGGER_S,
    shape: SlidingWindowSpec = STANDARD_WINDOW,
    lateness_s: int = LATENESS_S,
) -> StreamJob:
    """Start a stream that emits each window once it closes. Late samples count only in windows that are still open."""
    watermarked_df = with_stream_time(samples, lateness_s)
    windows = _aggregate_rate_windows(
        watermarked_df, "stream_time", count("*"), count_if(is_annotated()), shape
    )
    return start_file_sink(windows, folder, trigger_s)


def start_deduplicated_windows(
    samples: DataFrame,
    folder: str,
    trigger_s: int | None = TRIGGER_S,
    shape: SlidingWindowSpec = STANDARD_WINDOW,
    lateness_s: int = LATENESS_S,
) -> StreamJob:
    """Start a stream that emits closed windows of deduplicated samples. A sample is a beat if any copy is annotated.

    Each open pane keeps its distinct samples and beats in state, and emits only their counts when it closes.
    Unlike ``dropDuplicates``, this deduplicates before the shuffle, lets a later correction add a beat, and
    needs about one state row per thousand samples instead of one per sample.
    """
    sample_index = col("sample_index")
    pane_offset = pmod(unix_micros("event_time"), lit(shape.pane_s * SECOND))
    dedup_key = pane_offset * _INDEXES_PER_SET + coalesce(
        pmod(sample_index, lit(_INDEXES_PER_SET)), lit(0)
    )
    panes = (
        with_stream_time(samples, lateness_s)
        .withColumns(
            {
                "index_range": floor_div(sample_index, _INDEXES_PER_SET),
                "identity": dedup_key,
            }
        )
        .groupBy(
            "patient_id",
            stream_window("stream_time", shape.pane_s, shape.pane_s),
            "index_range",
        )
        .agg(
            size(collect_set("identity")).alias("samples"),
            size(collect_set(when(is_annotated(), col("identity")))).alias("beats"),
        )
    )
    return start_file_sink(
        _aggregate_rate_windows(
            panes, "window", F.sum("samples"), F.sum("beats"), shape
        ),
        folder,
        trigger_s,
    )


def _log_delivery(tracker: BatchProgressTracker) -> None:
    batch_metrics = [extract_batch_metrics(entry) for entry in tracker.newly_finished()]
    if batch_metrics:
        has_dropped_rows = any(
            metrics["late_rows_dropped"] for metrics in batch_metrics
        )
        log.info(
            "delivery done: watermark=%s late_data_dropped=%s",
            batch_metrics[-1]["watermark"],
            has_dropped_rows,
        )


def stream_late_data_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the samples day by day with a watermark, so late data cannot reopen a closed window.

    Logs the watermark and whether any data was dropped after each day's delivery.
    """
    replay = Replay(
        load_samples(spark, data_dir, ("patient_id", "annotation")),
        unix_date(utc_date("arrived_at")),
    )
    job = start_rate_windows(
        replay.stream(), create_scratch_path(spark, "cutoff"), NO_PAUSE
    )
    tracker = BatchProgressTracker(job.query)
    return job.feed(replay, after_each=lambda: _log_delivery(tracker))


def stream_deduplicated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and window the sample stream, so retried messages cannot inflate the heart rate."""
    samples = stream_samples(
        spark, data_dir, ("patient_id", "sample_index", "annotation")
    )
    return start_deduplicated_windows(
        samples, create_scratch_path(spark, "deduplicated"), trigger_s=None
    ).finish()
