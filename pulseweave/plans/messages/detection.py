"""Batch arrhythmia detection. Unlike the streaming job, it includes late samples and finalises every window."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lag,
    lit,
    stddev_samp,
    unix_micros,
    when,
)

from pulseweave import schemas
from pulseweave.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from pulseweave.operators.inference import infer_annotations
from pulseweave.operators.latest import WINDOW_KEY
from pulseweave.operators.sizing import lookup_join
from pulseweave.operators.windows import (
    STANDARD_WINDOW,
    WINDOW_FIELDS,
    SlidingWindowSpec,
    classify,
    is_annotated,
    pooled_stddev,
    signal_moments,
    variability_proxy,
    compute_window_metrics,
    with_squared_deviation,
)
from pulseweave.sinks.alert_stores import build_outgoing_alerts, assign_alert_ids
from pulseweave.sinks.folders import VersionedTable, overwrite_partitioned_by_date
from pulseweave.sources.tables import load_table
from pulseweave.sources.topic import load_samples
from pulseweave.sources.workspace import create_scratch_path


def reprocess(
    samples: DataFrame,
    lake_path: str,
    alerts_path: str,
    spec: SlidingWindowSpec = STANDARD_WINDOW,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate samples into classified windows, then write the windows to a lake and their alerts to an alert table.

    Each run overwrites the previous output. Returns the written lake.
    """
    spark = samples.sparkSession
    lake = VersionedTable(spark, lake_path, schemas.LAKE_WINDOW)
    windows = classify(compute_window_metrics(samples, shape=spec), thresholds)
    overwrite_partitioned_by_date(
        lake, windows.withColumn("processing_ts", current_timestamp())
    )

    written_windows = lake.read().select(*schemas.LAKE_WINDOW.names)
    alerts, _ = assign_alert_ids(
        build_outgoing_alerts(written_windows), WINDOW_KEY, after=0
    )
    overwrite_partitioned_by_date(
        VersionedTable(spark, alerts_path, schemas.STORED_ALERT), alerts
    )
    return written_windows


def _variability_band(variability_col: str, thresholds: Thresholds) -> Column:
    value = coalesce(variability_col, lit(0.0))
    return (value > thresholds.irregular_ms).cast("int") + (
        value > thresholds.very_irregular_ms
    ).cast("int")


def compare_variability(
    samples: DataFrame,
    symbols: DataFrame,
    spec: SlidingWindowSpec = STANDARD_WINDOW,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare RR standard deviation (SDNN) with its amplitude-based proxy for each window with enough beats.

    Both come from one pass: unannotated samples are pre-aggregated by pane, while annotated ones keep their timestamp.
    """
    partial_aggs = (
        samples.filter(col("patient_id").isNotNull())
        .groupBy(
            "patient_id",
            spec.pane("event_time").alias("pane"),
            col("annotation").alias("symbol"),
            when(is_annotated(), unix_micros("event_time")).alias("annotated_at"),
        )
        .agg(*signal_moments())
    )
    windowed = (
        lookup_join(
            partial_aggs,
            symbols.select("symbol", "is_beat"),
            "symbol",
            salt_by="pane",
            how="left",
        )
        .withColumns(
            {
                "beat_at": when(col("is_beat"), col("annotated_at")),
                "window": spec.covering("pane"),
            }
        )
        .withColumn("window_start", col("window.start"))
    )
    rr_us = col("beat_at") - lag("beat_at").over(
        Window.partitionBy(*WINDOW_KEY).orderBy("beat_at")
    )
    return (
        with_squared_deviation(
            windowed.withColumn("interval_ms", when(rr_us > 0, rr_us / 1000)),
            *WINDOW_KEY,
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            (count("interval_ms") + 1).alias("true_beats"),
            F.round(stddev_samp("interval_ms"), 2).alias("sdnn_ms"),
            variability_proxy(pooled_stddev()).alias("rr_std_ms"),
        )
        .filter(col("true_beats") >= thresholds.min_beats)
        .withColumn(
            "same_band",
            _variability_band("sdnn_ms", thresholds)
            == _variability_band("rr_std_ms", thresholds),
        )
    )


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal statistics, beat counts, heart rate and variability per patient and sliding window."""
    return compute_window_metrics(load_samples(spark, data_dir, WINDOW_FIELDS))


def _reprocess_in_scratch(samples: DataFrame) -> DataFrame:
    output_dir = create_scratch_path(samples.sparkSession, "detection")
    return reprocess(samples, f"{output_dir}/lake", f"{output_dir}/alerts").drop(
        "processing_ts"
    )


def detect_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the full message log into a lake of classified windows and an alert table."""
    return _reprocess_in_scratch(load_samples(spark, data_dir, WINDOW_FIELDS))


def detect_without_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write classified windows and alerts from the raw signal alone, for devices that send no annotations."""
    return _reprocess_in_scratch(
        infer_annotations(load_samples(spark, data_dir, ("patient_id", "channel_0")))
    )


def classify_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the detection rules to window metrics precomputed by other devices."""
    classified = classify(load_table(spark, data_dir, "window_metrics"))
    return classified.select(
        "metric_id", "heart_rate_bpm", "rr_std_ms", *schemas.CLASSIFICATION.names
    )


def true_rr_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true beat-to-beat variability with the proxy used by the fibrillation rules."""
    samples = load_samples(spark, data_dir, ("patient_id", "channel_0", "annotation"))
    return compare_variability(samples, load_table(spark, data_dir, "beat_symbols"))
