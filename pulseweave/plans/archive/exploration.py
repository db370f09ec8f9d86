"""Exploratory analysis of recordings: size, heart rate, annotation distribution and signal strips."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from pulseweave.functions.numbers import finite_or_null, floor_div
from pulseweave.functions.symbols import RATE_BEATS
from pulseweave.operators.beats import with_header
from pulseweave.operators.chunks import (
    CHUNK_KEY,
    attach_marks,
    get_sampling_rate_range,
    explode_marked_chunks,
)
from pulseweave.operators.windows import STANDARD_WINDOW, SlidingWindowSpec
from pulseweave.sources.archive import Archive

CHARTED_SYMBOLS = 12

# Start and end of the default signal strip, in seconds.
STRIP_S = (0, 10)

# Generate empty windows in blocks of this size to spread a long recording across tasks.
_WINDOWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class ExplorationResult:
    """The results of ``explore``."""

    overview: DataFrame
    symbols: DataFrame
    heart_rates: DataFrame
    strips: DataFrame


def _window_count(spec: SlidingWindowSpec) -> Column:
    """Count a recording's windows, which start at second 0 and must end before the end of its last full second."""
    start_limit_s = floor_div(col("sig_len"), col("fs")) - spec.length_s
    return greatest(floor_div(start_limit_s + spec.slide_s - 1, spec.slide_s), lit(0))


def _count_beats_by_window(archive: Archive, spec: SlidingWindowSpec) -> DataFrame:
    """Return partial ``beats`` counts by ``record_id`` and ``window`` index, which sum to each window's total."""
    beats = (
        archive.annotations.filter(col("symbol").isin(*RATE_BEATS))
        .drop("symbol")
        .distinct()
    )
    pane_start = (
        floor_div(col("sample_index"), col("fs").cast("long") * spec.pane_s)
        * spec.pane_s
    )
    panes = (
        with_header(beats, archive, "fs", "sig_len")
        .groupBy(
            "record_id",
            pane_start.alias("second"),
            _window_count(spec).alias("window_count"),
        )
        .agg(count("*").alias("beats"))
    )
    first = greatest(floor_div(col("second") - spec.length_s, spec.slide_s) + 1, lit(0))
    last = least(floor_div(col("second"), spec.slide_s), col("window_count") - 1)
    return panes.filter(first <= last).select(
        "record_id", explode(sequence(first, last)).alias("window"), "beats"
    )


def heart_rates(
    archive: Archive, spec: SlidingWindowSpec = STANDARD_WINDOW
) -> DataFrame:
    """Compute the beat count and heart rate per recording and window, including windows with no beats."""
    last = _window_count(spec) - 1
    first = col("first")
    all_windows = (
        archive.recordings.filter(last >= 0)
        .withColumn("first", explode(sequence(lit(0), last, lit(_WINDOWS_PER_BLOCK))))
        .repartition("record_id", "first")
        .withColumn(
            "window",
            explode(sequence(first, least(first + _WINDOWS_PER_BLOCK - 1, last))),
        )
        .select("record_id", "window", lit(0).alias("beats"))
    )
    return (
        all_windows.unionByName(_count_beats_by_window(archive, spec))
        .groupBy("record_id", (col("window") * spec.slide_s).alias("time_s"))
        .agg(
            F.sum("beats").alias("beats_in"),
            (F.sum("beats") * spec.per_minute).alias("heart_rate_bpm"),
        )
    )


def overview(archive: Archive, spec: SlidingWindowSpec = STANDARD_WINDOW) -> DataFrame:
    """Return each recording's header metadata and its mean, minimum and maximum heart rate."""
    annotation_counts = archive.annotations.groupBy("record_id").agg(
        count_distinct("ann_seq").alias("annotation_count")
    )
    heart_rate_stats = (
        _count_beats_by_window(archive, spec)
        .groupBy("record_id", "window")
        .agg((F.sum("beats") * spec.per_minute).alias("rate"))
        .groupBy("record_id")
        .agg(
            count("*").alias("windows_with_beats"),
            F.sum("rate").alias("total"),
            F.min("rate").alias("lowest"),
            F.max("rate").alias("highest"),
        )
    )
    window_count = _window_count(spec)
    min_bpm = when(col("windows_with_beats") < window_count, 0.0).otherwise(
        col("lowest")
    )
    return (
        archive.recordings.join(annotation_counts, "record_id", "left")
        .join(heart_rate_stats, "record_id", "left")
        .fillna(0)
        .select(
            "record_id",
            "record_name",
            array_size("sig_name").alias("channel_count"),
            "fs",
            "sig_len",
            (col("sig_len") / col("fs") / 60).alias("duration_minutes"),
            "annotation_count",
            window_count.alias("window_count"),
            try_divide("total", window_count).alias("mean_bpm"),
            when(window_count > 0, min_bpm).alias("min_bpm"),
            when(window_count > 0, col("highest")).alias("max_bpm"),
        )
    )


def count_symbols(archive: Archive) -> DataFrame:
    """Return each annotation symbol's label, counts and rank. The global sort handles only one row per symbol."""
    counts = (
        archive.annotations.filter(col("symbol").isNotNull())
        .groupBy("symbol", "record_id")
        .agg(count_distinct("ann_seq").alias("annotations"))
        .groupBy("symbol")
        .agg(
            F.sum("annotations").alias("annotation_count"),
            count("*").alias("record_count"),
        )
    )
    rank = row_number().over(Window.orderBy(desc("annotation_count"), "symbol"))
    return counts.join(archive.symbols, "symbol", "left").select(
        "symbol",
        coalesce("short_label", "symbol").alias("label"),
        "annotation_count",
        "record_count",
        rank.alias("place"),
        (rank <= CHARTED_SYMBOLS).alias("charted"),
    )


def strips(archive: Archive, start_s: int, end_s: int) -> DataFrame:
    """Return each recording's first lead from ``start_s`` to ``end_s`` (exclusive), with all its annotations.

    An index bound based on the highest sampling rate is pushed down to the scans to skip the rest of a long recording.
    """
    fs = col("fs").cast("long")
    index = col("sample_index")
    bound = max(rate * end_s for rate in get_sampling_rate_range(archive))
    chunks = archive.chunks.filter(col("start_index") < bound)
    annotations = archive.annotations.filter(index < bound)
    archive = replace(archive, chunks=chunks, annotations=annotations)
    start, end = fs * start_s, fs * end_s
    in_strip = (index >= start) & (index < end)
    marks = (
        with_header(archive.annotations, archive, "fs")
        .filter(in_strip)
        .groupBy("record_id", "sample_index")
        .agg(
            array_join(
                sort_array(collect_set(struct("ann_seq", "symbol")))["symbol"], ","
            ).alias("mark")
        )
    )
    first_lead = chunks.withColumn("samples", col("samples.channel_0"))
    sampling_rates = with_header(
        chunks.select(*CHUNK_KEY).distinct(), archive, "fs", salt_by="start_index"
    )
    overlaps_strip = (col("start_index") < end) & (
        col("start_index") + size("samples") > start
    )
    return (
        explode_marked_chunks(
            attach_marks(first_lead, marks)
            .join(sampling_rates, CHUNK_KEY)
            .filter(overlaps_strip)
        )
        .filter(in_strip)
        .select(
            "record_id",
            (index - start).alias("strip_index"),
            ((index - start) / fs).alias("time_s"),
            finite_or_null(col("sample")).alias("channel_0"),
            coalesce("mark", lit("")).alias("symbols"),
        )
    )


def explore(
    archive: Archive,
    record_names: Sequence[str] | None = None,
    strip_s: Sequence[int] = STRIP_S,
) -> ExplorationResult:
    """Explore the named recordings, or all recordings by default. Unknown names are logged and skipped."""
    if record_names is not None:
        archive = archive.only(record_names)
    return ExplorationResult(
        overview(archive),
        count_symbols(archive),
        heart_rates(archive),
        strips(archive, *strip_s),
    )


def explore_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's metadata and its mean, minimum and maximum heart rate."""
    return overview(Archive.load(spark, data_dir))


def record_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's heart rate time series, including windows with no beats."""
    return heart_rates(Archive.load(spark, data_dir))


def annotation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, label and rank of each annotation symbol."""
    return count_symbols(Archive.load(spark, data_dir))


def signal_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten seconds of each recording's first lead with its annotations, ready for plotting."""
    return strips(Archive.load(spark, data_dir), *STRIP_S)
