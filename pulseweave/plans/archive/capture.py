"""Stores device samples as recordings so that the archive jobs can process them.

Each patient's samples are sorted and split into segments within time blocks. Only the segments, one row each, are
then linked across blocks into recordings, so no single task has to process all of a patient's samples.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_add,
    unix_micros,
    when,
)

from pulseweave import schemas
from pulseweave.functions.clock import DAY, MINUTE, SECOND
from pulseweave.functions.numbers import finite_or_null, floor_div
from pulseweave.operators.numbering import assign_row_ids
from pulseweave.operators.sequences import Measure, add_cumulative_measures
from pulseweave.operators.windows import is_annotated
from pulseweave.plans.messages.parsing import get_latest_samples
from pulseweave.sinks.folders import VersionedTable
from pulseweave.sources.archive import Archive
from pulseweave.sources.tables import load_table, table_path
from pulseweave.sources.topic import load_samples
from pulseweave.sources.workspace import create_scratch_path, staging

# A gap longer than MAX_GAP_S ends a recording. The default sampling rate applies if none of its samples has one.
MAX_GAP_S = 600
DEFAULT_SAMPLING_RATE = 360
CHUNK_SAMPLES = 720

QUARANTINE_TABLE = "samples_set_aside"

_SEGMENT_KEY = ["patient_id", "piece"]


def capture(
    samples: DataFrame, symbols: DataFrame, target_dir: str, block_size: int = MINUTE
) -> Archive:
    """Write the samples and symbol table as an archive in ``target_dir`` and return the written archive.

    Resent samples are deduplicated, keeping the latest. A patient's next sample starts a new recording after a long
    gap, or if its index does not increase. Indexes are relative to the recording's ``first_index``, with gaps
    preserved. Samples without a patient or a valid index go to ``QUARANTINE_TABLE`` with the reason. Each run
    overwrites the previous run's tables, so an interrupted run is safe to retry.
    """
    spark = samples.sparkSession
    index = col("sample_index")
    reason = when(col("patient_id").isNull(), "no_patient").when(
        index.isNull(), "no_index"
    )
    deduplicated = get_latest_samples(
        samples, F.max(when(col("sampling_rate") > 0, col("sampling_rate"))).alias("fs")
    )
    with staging(spark, "capture") as stage:
        deduplicated = stage(
            deduplicated.withColumn("reason", reason.when(index < 0, "negative_index"))
        )
        valid_samples = stage(
            _assign_segments(deduplicated.filter(col("reason").isNull()), block_size)
        )
        segments = stage(
            _add_recording_start(stage(_get_segment_bounds(valid_samples)))
        )
        headers = stage(_build_headers(segments))
        record_lookup = segments.join(headers, ["patient_id", "started_at"]).select(
            *_SEGMENT_KEY, "record_id", "first_index"
        )
        tables = {
            "signal_chunks": _build_chunks(valid_samples, record_lookup),
            "beat_annotations": _build_annotations(valid_samples, record_lookup),
            "beat_symbols": symbols,
            QUARANTINE_TABLE: deduplicated.filter(col("reason").isNotNull()),
            "recordings": headers,
        }
        for name, df in tables.items():
            VersionedTable(spark, table_path(target_dir, name), df.schema).replace(df)
    return Archive.load(spark, target_dir)


def _is_same_recording(sample: Column, previous: Column) -> Column:
    """Return whether a sample (a struct of time ``at`` and ``index``) continues the previous sample's recording."""
    is_continuation = (sample["at"] - previous["at"] <= MAX_GAP_S * SECOND) & (
        sample["index"] > previous["index"]
    )
    return coalesce(is_continuation, lit(False))


def _assign_segments(samples: DataFrame, block_size: int) -> DataFrame:
    """Add ``piece``, the segment's start time within its block, and ``run``, a group id for consecutive indexes."""
    event_micros = unix_micros("event_time")
    position = col("place")
    window_spec = Window.partitionBy("patient_id", "block").orderBy(
        "event_time", "sample_index"
    )
    return (
        samples.withColumn("block", floor_div(event_micros, block_size))
        .withColumn(
            "place",
            struct(event_micros.alias("at"), col("sample_index").alias("index")),
        )
        .withColumns(
            {
                "before": lag(position).over(window_spec),
                "run": position["index"] - row_number().over(window_spec),
            }
        )
        .withColumn(
            "piece",
            F.max(
                when(~_is_same_recording(position, col("before")), event_micros)
            ).over(window_spec),
        )
        .select(
            *_SEGMENT_KEY, "run", "place", "channel_0", "channel_1", "annotation", "fs"
        )
    )


def _get_segment_bounds(samples: DataFrame) -> DataFrame:
    """Return each segment's first and last sample. Min and max suffice because time and index increase together."""
    first, last = (
        struct(agg("place.at").alias("at"), agg("place.index").alias("index"))
        for agg in (F.min, F.max)
    )
    return samples.groupBy(*_SEGMENT_KEY).agg(
        first.alias("first"), last.alias("last"), F.max("fs").alias("fs")
    )


def _add_recording_start(segments: DataFrame) -> DataFrame:
    """Add ``started_at``, the start time of the recording that each segment belongs to."""
    start = col("piece")
    segments = add_cumulative_measures(
        segments, ["patient_id"], start, DAY, {"before": Measure(F.max, col("last"))}
    )
    recording_start = when(~_is_same_recording(col("first"), col("before")), start)
    segments = add_cumulative_measures(
        segments,
        ["patient_id"],
        start,
        DAY,
        {"opened": Measure(F.max, recording_start)},
    )
    return segments.withColumn(
        "started_at", timestamp_micros(coalesce(recording_start, "opened"))
    )


def _build_headers(segments: DataFrame) -> DataFrame:
    recordings = segments.groupBy("patient_id", "started_at").agg(
        F.min("first.index").alias("first_index"),
        try_add(F.max("last.index") - F.min("first.index"), lit(1)).alias("sig_len"),
        coalesce(F.max("fs"), lit(DEFAULT_SAMPLING_RATE)).alias("fs"),
    )
    with_ids, _ = assign_row_ids(
        recordings, ["patient_id", "started_at"], "record_id", after=0
    )
    metadata_cols = {
        "record_name": concat(lit("d"), "record_id"),
        "sig_name": lit(["channel_0", "channel_1"]),
        **dict.fromkeys(("rhythm_label", "note"), lit(None).cast("string")),
    }
    return with_ids.withColumns(metadata_cols).select(*schemas.CAPTURED_RECORDING.names)


def _build_chunks(samples: DataFrame, record_lookup: DataFrame) -> DataFrame:
    index = col("place.index")
    readings = sort_array(
        collect_list(struct(index, struct("channel_0", "channel_1").alias("reading")))
    )
    chunks = samples.groupBy(*_SEGMENT_KEY, "run", floor_div(index, CHUNK_SAMPLES)).agg(
        F.min(index).alias("start_index"), readings["reading"].alias("samples")
    )
    start = col("start_index") - col("first_index")
    return chunks.join(record_lookup, _SEGMENT_KEY).select(
        "record_id", start.alias("start_index"), "samples"
    )


def _build_annotations(samples: DataFrame, record_lookup: DataFrame) -> DataFrame:
    """Build the annotation rows. A sample has at most one annotation, so its index is also the sequence number."""
    index = col("place.index") - col("first_index")
    annotated = samples.filter(is_annotated()).join(record_lookup, _SEGMENT_KEY)
    return annotated.select("record_id", index, index, "annotation").toDF(
        *schemas.ANNOTATION.names
    )


def archive_device_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the device messages as recordings and summarize each recording from the written archive."""
    target_dir = create_scratch_path(spark, "captured")
    archive = capture(
        load_samples(spark, data_dir),
        load_table(spark, data_dir, "beat_symbols"),
        target_dir,
    )
    finite_values = transform("samples.channel_0", finite_or_null)
    signal_stats = archive.chunks.groupBy("record_id").agg(
        F.sum(size("samples")).alias("stored_samples"),
        F.min(array_min(finite_values)).alias("min_mv"),
        F.max(array_max(finite_values)).alias("max_mv"),
    )
    annotation_counts = archive.annotations.groupBy("record_id").count()
    headers = VersionedTable(
        spark, table_path(target_dir, "recordings"), schemas.CAPTURED_RECORDING
    ).read()
    return (
        headers.join(signal_stats, "record_id")
        .join(annotation_counts, "record_id", "left")
        .select(
            *(
                "patient_id",
                "started_at",
                "first_index",
                "sig_len",
                "fs",
                "stored_samples",
            ),
            coalesce("count", lit(0)).alias("annotation_count"),
            *("min_mv", "max_mv"),
        )
    )
