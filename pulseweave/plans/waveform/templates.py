"""Beat templates: the average waveform of each beat type in a recording."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, posexplode

from pulseweave.functions.numbers import floor_div, is_finite
from pulseweave.operators.beats import get_all_beats
from pulseweave.operators.chunks import (
    get_first_lead_chunks,
    join_chunks,
    map_marks_to_chunks,
)
from pulseweave.sources.archive import Archive


def compute_beat_templates(archive: Archive) -> DataFrame:
    """Aggregate first-lead values by recording, symbol and sample offset, from 0.25 s before a beat to 0.4 s after."""
    fs = col("fs").cast("long")
    before = floor_div(fs, 4)
    after = floor_div(2 * fs, 5)
    chunks = get_first_lead_chunks(archive)
    beat_chunks = join_chunks(
        chunks, map_marks_to_chunks(chunks, get_all_beats(archive), before, after)
    )

    beat_pos = col("sample_index") - col("start_index")
    start = greatest(beat_pos - before, lit(0))
    beat_slice = F.slice(
        "samples", (start + 1).cast("int"), (beat_pos + after - start + 1).cast("int")
    )
    return (
        beat_chunks.select(
            "record_id",
            "symbol",
            (start - beat_pos).alias("first_offset"),
            beat_slice.alias("values"),
        )
        .select("*", posexplode("values").alias("step", "value"))
        .filter(is_finite(col("value")))
        .groupBy(
            "record_id",
            "symbol",
            (col("first_offset") + col("step")).cast("int").alias("sample_offset"),
        )
        .agg(
            count("*").alias("beat_count"),
            avg("value").alias("mean_mv"),
            F.min("value").alias("min_mv"),
            F.max("value").alias("max_mv"),
        )
    )


def beat_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average beat waveform for each recording and beat symbol."""
    return compute_beat_templates(Archive.load(spark, data_dir))
