"""Derive beats and RR intervals from a recording's raw annotations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, when

from pulseweave.operators.latest import get_latest_per_key
from pulseweave.operators.sequences import with_halo
from pulseweave.operators.sizing import lookup_join
from pulseweave.sources.archive import Archive

# Block size in samples for window operations on beats: 12 minutes at 360 Hz.
BEAT_SPAN = 2**18

# Longer intervals are pauses or annotation gaps and carry no rhythm information.
MAX_INTERVAL_S = 2

# Minimum and maximum plausible interval between two sinus beats.
NORMAL_INTERVAL_MS = (300, 2000)


def is_plausible_interval(interval: Column) -> Column:
    """Return whether an interval, in samples at sampling rate ``fs``, is plausible between two sinus beats."""
    return (interval * 1000).between(
        *(col("fs").cast("long") * limit for limit in NORMAL_INTERVAL_MS)
    )


def with_header(
    df: DataFrame, archive: Archive, *columns: str, salt_by: str = "sample_index"
) -> DataFrame:
    """Join the given header columns on ``record_id``, dropping rows with no matching recording."""
    return lookup_join(
        df, archive.recordings.select("record_id", *columns), "record_id", salt_by
    )


def deduplicate_annotations(annotations: DataFrame) -> DataFrame:
    """Keep the latest annotation per sample, since later entries in the annotation file correct earlier ones."""
    return get_latest_per_key(
        annotations, ["record_id", "sample_index"], "ann_seq"
    ).drop("ann_seq")


def get_all_beats(archive: Archive) -> DataFrame:
    """Return the deduplicated annotations with a beat symbol, including those of recordings without a header."""
    beat_symbols = archive.symbols.filter("is_beat").select("symbol")
    return lookup_join(
        deduplicate_annotations(archive.annotations),
        beat_symbols,
        "symbol",
        salt_by="sample_index",
    )


def get_beats_with_header(archive: Archive, *header_columns: str) -> DataFrame:
    """Return the beats of recordings that have a header, with ``fs`` and any additional header columns."""
    return with_header(get_all_beats(archive), archive, "fs", *header_columns)


def add_rr_intervals(beats: DataFrame) -> DataFrame:
    """Add the surrounding RR intervals to each beat, in samples. Intervals over two seconds are null.

    ``interval`` ends at the current beat and ``next_interval`` starts at it; ``earlier_interval`` ends at the
    previous beat. ``previous_symbol`` and ``earlier_symbol`` are the symbols of the beats that start ``interval``
    and ``earlier_interval``, respectively.
    """
    index = col("sample_index")
    max_interval = col("fs").cast("long") * MAX_INTERVAL_S
    window = Window.partitionBy("record_id", "block").orderBy(index)
    interval = index - lag(index).over(window)
    return (
        with_halo(beats, index, BEAT_SPAN, before=2 * max_interval, after=max_interval)
        .withColumns(
            {
                "interval": when(interval <= max_interval, interval),
                "previous_symbol": when(
                    interval <= max_interval, lag("symbol").over(window)
                ),
            }
        )
        .withColumns(
            {
                "earlier_interval": when(
                    col("interval").isNotNull(), lag("interval").over(window)
                ),
                "earlier_symbol": when(
                    col("interval").isNotNull(), lag("previous_symbol").over(window)
                ),
                "next_interval": lead("interval").over(window),
            }
        )
        .filter("is_own")
        .drop("block", "is_own")
    )


def get_beat_intervals(archive: Archive) -> DataFrame:
    """Return one row per pair of consecutive beats at most two seconds apart, keyed by the later beat."""
    return add_rr_intervals(get_beats_with_header(archive)).filter(
        col("interval").isNotNull()
    )
