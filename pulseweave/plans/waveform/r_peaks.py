"""Detect R-peaks in stored waveforms and evaluate them against expert annotations."""

import logging
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, when

from pulseweave.functions.numbers import floor_div
from pulseweave.functions.peaks import MARGIN_S, find_peaks
from pulseweave.operators.beats import with_header
from pulseweave.operators.chunks import (
    BLOCK_KEY,
    map_marks_to_chunks,
    partition_signal_blocks,
)
from pulseweave.operators.sequences import with_halo
from pulseweave.operators.sizing import lookup_join
from pulseweave.sources.archive import Archive
from pulseweave.sources.workspace import materialize

log = logging.getLogger(__name__)

MATCH_TOLERANCE_MS = 150

# Block size, in samples, for joining peaks to annotations. A block holds about one beat.
_MATCH_SPAN = 256


class PeakAccuracy(NamedTuple):
    """Counts of annotated beats, detected peaks, false negatives (``missed``) and false positives (``false``)."""

    annotated: int
    found: int
    missed: int
    false: int


def r_peaks(archive: Archive, span: int | None = None) -> DataFrame:
    """Return the ``sample_index`` of each R-peak in the first lead, detected without using annotations."""

    def detect_block_peaks(key: tuple[int, int], chunks: pd.DataFrame) -> pd.DataFrame:
        record_id, block_start = key
        chunks = chunks.sort_values("start_index")
        values = np.concatenate(
            [np.asarray(samples, dtype=float) for samples in chunks["samples"]]
        )
        indexes = np.concatenate(
            [
                start + np.arange(len(samples))
                for start, samples in zip(chunks["start_index"], chunks["samples"])
            ]
        )
        finite_mask = np.isfinite(values)
        peaks = indexes[finite_mask][
            find_peaks(indexes[finite_mask], values[finite_mask], chunks["fs"].iloc[0])
        ]
        block_peaks = peaks[
            (peaks >= block_start) & (peaks < chunks["block_end"].iloc[0])
        ]
        return pd.DataFrame({"record_id": record_id, "sample_index": block_peaks})

    blocks = partition_signal_blocks(archive, MARGIN_S, span)
    return blocks.groupBy(*BLOCK_KEY).applyInPandas(
        detect_block_peaks, "record_id long, sample_index long"
    )


def compute_peak_accuracy(peaks: DataFrame, archive: Archive) -> PeakAccuracy:
    """Match each stored, annotated beat to its nearest peak within the tolerance, counting each peak at most once."""
    index = col("sample_index")
    beat_symbols = archive.symbols.where("is_beat").select("symbol")
    beats = lookup_join(
        archive.annotations, beat_symbols, "symbol", "sample_index"
    ).select("record_id", index)
    lead_chunks = archive.chunks.withColumn("samples", col("samples.channel_0"))
    reference_beats = map_marks_to_chunks(
        lead_chunks, with_header(beats.distinct(), archive)
    )
    reference_beats = reference_beats.withColumn("block", floor_div(index, _MATCH_SPAN))

    tolerance = floor_div(col("fs").cast("long") * MATCH_TOLERANCE_MS, 1000)
    candidate_peaks = with_halo(
        with_header(peaks, archive, "fs"), index, _MATCH_SPAN, tolerance, tolerance
    )
    distance = F.abs(col("peak") - index)
    beat_count, match_count = (
        reference_beats.join(
            candidate_peaks.withColumnRenamed("sample_index", "peak"),
            ["record_id", "block"],
            "left",
        )
        .groupBy("record_id", index)
        .agg(min_by("peak", when(distance <= tolerance, distance)).alias("peak"))
        .agg(count("*"), count_distinct("record_id", "peak"))
        .first()
    )
    peak_count = peaks.count()
    return PeakAccuracy(
        beat_count,
        peak_count,
        missed=beat_count - match_count,
        false=peak_count - match_count,
    )


def detect_r_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect R-peaks in the raw waveform, and log missed and false detections against the annotations."""
    archive = Archive.load(spark, data_dir)
    peaks = materialize(r_peaks(archive), "peaks")
    log.info("%s", compute_peak_accuracy(peaks, archive))
    return peaks
