"""Checks that the archive's headers, waveforms and annotations are consistent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    lit,
    posexplode,
    size,
    when,
)

from pulseweave.operators.chunks import CHUNK_KEY
from pulseweave.operators.sizing import lookup_join
from pulseweave.sources.archive import Archive


def _compute_waveform_metrics(chunks: DataFrame) -> DataFrame:
    """Count the stored samples, waveform gaps and duplicate chunks per recording.

    Each chunk has a start and an end boundary. A start that matches no other chunk's end begins a new contiguous
    segment, so segments can be counted without sorting the chunks.
    """
    start = col("start_index")
    length = col("length")
    is_start = col("side") == 0
    return (
        chunks.withColumn("length", size("samples.channel_0"))
        .filter(length > 0)
        .groupBy(*CHUNK_KEY, "length")
        .agg((count("*") - 1).alias("repeats"))
        .select("*", posexplode(array(start, start + length)).alias("side", "border"))
        .groupBy("record_id", "border")
        .agg(
            F.sum(when(is_start, length)).alias("length"),
            F.sum(when(is_start, col("repeats"))).alias("repeats"),
            bool_and(is_start).alias("begins_piece"),
        )
        .groupBy("record_id")
        .agg(
            F.sum(length).alias("stored_samples"),
            (count_if("begins_piece") - 1).alias("waveform_holes"),
            F.sum("repeats").alias("repeated_chunks"),
        )
    )


def _compute_annotation_metrics(archive: Archive) -> DataFrame:
    """Count each recording's annotations: total, out of range, with an unknown symbol, and superseded."""
    index = col("sample_index")
    lengths = archive.recordings.select("record_id", "sig_len")
    symbols = archive.symbols.select("symbol", "is_beat")
    annotations = lookup_join(
        archive.annotations.distinct(), symbols, "symbol", salt_by="ann_seq", how="left"
    )
    by_sample = annotations.groupBy("record_id", index).agg(
        count("*").alias("marks"), count_if(col("is_beat").isNull()).alias("unlisted")
    )
    return (
        lookup_join(by_sample, lengths, "record_id", salt_by="sample_index", how="left")
        .groupBy("record_id")
        .agg(
            F.sum("marks").alias("annotation_count"),
            F.sum(when((index < 0) | (index >= col("sig_len")), col("marks"))).alias(
                "outside_marks"
            ),
            F.sum("unlisted").alias("unlisted_marks"),
            F.sum(col("marks") - 1).alias("corrected_marks"),
        )
    )


def check_archive(archive: Archive) -> DataFrame:
    """Return one row of counts and integrity metrics per record id found in any of the archive's tables."""
    return (
        archive.recordings.select("record_id", lit(True).alias("has_header"))
        .join(_compute_waveform_metrics(archive.chunks), "record_id", "full")
        .join(_compute_annotation_metrics(archive), "record_id", "full")
        .fillna(False)
        .fillna(0)
    )


def archive_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing headers, waveform gaps, duplicate chunks and invalid annotations."""
    return check_archive(Archive.load(spark, data_dir))
