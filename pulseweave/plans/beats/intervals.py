"""Beat-to-beat (RR) interval analysis: interval series, heart-rate variability and pauses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from pulseweave.functions import symbols
from pulseweave.functions.numbers import floor_div
from pulseweave.operators.beats import (
    BEAT_SPAN,
    MAX_INTERVAL_S,
    get_all_beats,
    get_beat_intervals,
    is_plausible_interval,
    with_header,
)
from pulseweave.operators.sequences import Measure, add_cumulative_measures
from pulseweave.operators.sizing import lookup_join
from pulseweave.sources.archive import Archive

# Standard short-term HRV settings: five-minute segments and a 50 ms threshold for successive differences.
SEGMENT_S = 300
LARGE_STEP_MS = 50


def build_interval_series(archive: Archive) -> DataFrame:
    """Return each beat with its number, the previous beat's symbol and the RR interval, regardless of its length."""
    index = col("sample_index")
    measures = {
        "beats_before": Measure(F.sum, lit(1)),
        "previous": Measure(F.max, struct(index, "symbol")),
    }
    beats = add_cumulative_measures(
        get_all_beats(archive), ["record_id"], index, BEAT_SPAN, measures
    )
    rr_ms = (index - col("previous.sample_index")) * 1000.0 / col("fs")
    return with_header(beats, archive, "fs").select(
        "record_id",
        index,
        (coalesce("beats_before", lit(0)) + 1).alias("beat_no"),
        "symbol",
        col("previous.symbol").alias("previous_symbol"),
        rr_ms.alias("rr_ms"),
        (60_000 / rr_ms).alias("instant_bpm"),
    )


def variability(archive: Archive) -> DataFrame:
    """Compute the mean, SDNN, RMSSD and pNN50 of sinus (NN) intervals per recording and five-minute segment."""
    fs = col("fs").cast("long")
    index = col("sample_index")
    interval = col("interval")

    def is_nn_interval(length: Column, from_symbol: str, to_symbol: str) -> Column:
        return (
            is_plausible_interval(length)
            & col(from_symbol).isin(*symbols.SINUS)
            & col(to_symbol).isin(*symbols.SINUS)
        )

    def get_segment(sample_index: Column) -> Column:
        return floor_div(sample_index, fs * SEGMENT_S)

    prev_interval = col("earlier_interval")
    has_prev_nn = is_nn_interval(prev_interval, "earlier_symbol", "previous_symbol") & (
        get_segment(index - interval) == get_segment(index)
    )
    scaled_diff = when(has_prev_nn, F.abs(interval - prev_interval) * 1000)
    interval_ms = interval * 1000 / fs
    return (
        get_beat_intervals(archive)
        .filter(is_nn_interval(interval, "previous_symbol", "symbol"))
        .groupBy("record_id", get_segment(index).alias("segment"))
        .agg(
            count("*").alias("nn_count"),
            avg(interval_ms).alias("mean_nn_ms"),
            stddev_samp(interval_ms).alias("sdnn_ms"),
            sqrt(avg((scaled_diff / fs) ** 2)).alias("rmssd_ms"),
            avg((scaled_diff > fs * LARGE_STEP_MS).cast("double")).alias("pnn50"),
        )
    )


def find_pauses(archive: Archive) -> DataFrame:
    """Return intervals longer than two seconds, flagging those that contain a noise annotation as ``noisy``."""
    index = col("sample_index")
    annotations = archive.annotations.groupBy("record_id", index).agg(
        max_by("symbol", "ann_seq").alias("symbol"),
        bool_or(col("symbol") == symbols.NOISE).alias("is_noise"),
    )
    enriched = lookup_join(
        annotations,
        archive.symbols.select("symbol", "is_beat"),
        "symbol",
        "sample_index",
        how="left",
    )
    measures = {
        "from_index": Measure(F.max, when(col("is_beat"), index)),
        "last_noise": Measure(F.max, when(col("is_noise"), index)),
    }
    beats = add_cumulative_measures(
        enriched, ["record_id"], index, BEAT_SPAN, measures
    ).filter("is_beat")
    duration_samples = index - col("from_index")
    return (
        with_header(beats, archive, "fs", "patient_id")
        .filter(duration_samples > col("fs").cast("long") * MAX_INTERVAL_S)
        .select(
            "record_id",
            "from_index",
            index.alias("to_index"),
            "patient_id",
            (duration_samples / col("fs")).alias("pause_s"),
            coalesce(col("last_noise") > col("from_index"), lit(False)).alias("noisy"),
        )
    )


def rr_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each recording's RR interval series from its annotations."""
    return build_interval_series(Archive.load(spark, data_dir))


def heart_rate_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interval-based heart-rate variability metrics for every five minutes of each recording."""
    return variability(Archive.load(spark, data_dir))


def beat_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pauses of over two seconds between beats, which a 30-second average hides."""
    return find_pauses(Archive.load(spark, data_dir))
