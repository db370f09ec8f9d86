"""Measure mains interference in the first lead, a sign of loose electrodes or a faulty device."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    count_if,
    hypot,
    inline,
    lit,
    pmod,
    sin,
    struct,
)

from pulseweave.functions.numbers import finite_or_null, floor_div
from pulseweave.operators.chunks import (
    get_first_lead_chunks,
    summarise_chunk_segments,
    explode_chunks,
)
from pulseweave.sources.archive import Archive

MAINS_HZ = (50, 60)

# Minimum amplitude at which a second is flagged for mains hum; equal to four ADC steps.
HUM_THRESHOLD_MV = 0.02


def hum_levels(archive: Archive, frequencies_hz: Sequence[int] = MAINS_HZ) -> DataFrame:
    """Summarise hum amplitude per recording and frequency below Nyquist, over complete seconds of finite samples.

    Each second's amplitude comes from a single Fourier coefficient. That needs only two sums, so chunks are
    aggregated independently and are shuffled only if the recording headers are too large to broadcast.
    """
    index = col("sample_index")
    fs = col("fs")
    value = finite_or_null(col("sample"))
    phase = 2 * math.pi * pmod(index, fs) / fs
    segments = summarise_chunk_segments(
        explode_chunks(get_first_lead_chunks(archive)),
        by=["fs", floor_div(index, fs).alias("time_s")],
        counts={"finite": value.isNotNull()},
        figures=[
            avg(value * basis_func(phase * hz)).alias(f"{name}_{hz}")
            for hz in frequencies_hz
            for name, basis_func in (("cos", cos), ("sin", sin))
        ],
    )

    def build_fourier_term(hz: int) -> Column:
        amplitude = (
            2
            * hypot(
                *(F.sum(col(f"{name}_{hz}") * col("finite")) for name in ("cos", "sin"))
            )
            / fs
        )
        return struct(lit(hz).alias("frequency_hz"), amplitude.alias("amplitude"))

    return (
        segments.groupBy("record_id", "fs", "time_s")
        .agg(
            F.sum("finite").alias("finite"),
            array(*map(build_fourier_term, frequencies_hz)).alias("terms"),
        )
        .filter(col("finite") == fs)
        .select("record_id", "fs", inline("terms"))
        .filter(2 * col("frequency_hz") < fs)
        .groupBy("record_id", "frequency_hz")
        .agg(
            count("*").alias("measured_seconds"),
            count_if(col("amplitude") >= HUM_THRESHOLD_MV).alias("humming_seconds"),
            avg("amplitude").alias("mean_mv"),
            F.max("amplitude").alias("max_mv"),
        )
    )


def mains_hum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure 50 and 60 Hz interference in each recording, to find faulty devices and loose electrodes."""
    return hum_levels(Archive.load(spark, data_dir))
