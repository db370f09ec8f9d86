"""Operators on the stored waveform in its chunked form.

A chunk holds hundreds of samples in one row. Deduplication and annotation joins happen at chunk level,
so the waveform is shuffled as compact arrays and is exploded only after the last join.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    try_element_at,
)

from pulseweave.functions.numbers import finite_or_null, floor_div
from pulseweave.operators.beats import deduplicate_annotations, with_header
from pulseweave.operators.sizing import (
    fits_broadcast,
    lookup_join,
    estimate_partition_count,
)
from pulseweave.sources.archive import Archive

CHUNK_KEY = ["record_id", "start_index"]
BLOCK_KEY = ["record_id", "block"]

# Marks are matched to chunks with an equi-join on buckets of this many samples, about the length of a chunk.
_JOIN_BUCKET_SIZE = 1024

# Samples per block for signal filters: 45 seconds at 360 Hz.
SIGNAL_BLOCK_SIZE = 2**14
_MARGINS_PER_BLOCK = 8

# A sample takes 1-2 bytes on disk but on the order of 100 as a row. A task can sort this many rows in memory.
_UNPACKED_SAMPLES_PER_TASK = 400_000


def deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks by recording and start index."""
    return chunks.dropDuplicates(CHUNK_KEY)


def get_first_lead_chunks(archive: Archive, *header_columns: str) -> DataFrame:
    """Return chunks of known recordings, including duplicates, with ``fs`` and only ``channel_0`` in ``samples``."""
    chunks = archive.chunks.withColumn("samples", col("samples.channel_0"))
    return with_header(chunks, archive, "fs", *header_columns, salt_by="start_index")


def explode_chunks(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per sample, with its ``sample_index`` and the array element as ``sample``."""
    return (
        chunks.select("*", posexplode("samples").alias("_offset", "sample"))
        .withColumn("sample_index", col("start_index") + col("_offset"))
        .drop("samples", "_offset")
    )


def _last_index() -> Column:
    return col("start_index") + size("samples") - 1


def map_marks_to_chunks(
    chunks: DataFrame,
    marks: DataFrame,
    before: Column | int = 0,
    after: Column | int = 0,
) -> DataFrame:
    """Range-join each mark to the ``start_index`` of every chunk that has a sample within the mark's range.

    The range runs from ``before`` samples before the mark to ``after`` samples after it; both may be
    expressions over the chunks' columns. Marks with no stored sample in range are dropped.
    """
    lower_bound = col("_lowest")
    upper_bound = col("_highest")
    chunk_ranges = (
        chunks.filter(size("samples") > 0)
        .select(
            *CHUNK_KEY,
            (col("start_index") - after).alias("_lowest"),
            (_last_index() + before).alias("_highest"),
        )
        .distinct()
        .withColumn(
            "_tile",
            explode(
                sequence(
                    floor_div(lower_bound, _JOIN_BUCKET_SIZE),
                    floor_div(upper_bound, _JOIN_BUCKET_SIZE),
                )
            ),
        )
    )
    return (
        marks.withColumn("_tile", floor_div(col("sample_index"), _JOIN_BUCKET_SIZE))
        .join(chunk_ranges, ["record_id", "_tile"])
        .filter(col("sample_index").between(lower_bound, upper_bound))
        .drop("_tile", "_lowest", "_highest")
    )


def join_chunks(
    chunks: DataFrame, other_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate chunks and join them to ``other_df`` on the chunk key, reusing the same shuffle and sort."""
    return deduplicate_chunks(chunks).hint("merge").join(other_df, CHUNK_KEY, how)


def group_marks_by_chunk(chunks: DataFrame, marks: DataFrame) -> DataFrame:
    """Build ``marks``, a map from sample index to ``mark``, per marked chunk. Expects at most one mark per sample."""
    marks_map = map_from_entries(collect_list(struct("sample_index", "mark")))
    return (
        map_marks_to_chunks(chunks, marks)
        .groupBy(*CHUNK_KEY)
        .agg(marks_map.alias("marks"))
    )


def attach_marks(chunks: DataFrame, marks: DataFrame) -> DataFrame:
    """Left-join the deduplicated chunks to their ``marks`` from ``group_marks_by_chunk``."""
    return join_chunks(chunks, group_marks_by_chunk(chunks, marks), "left")


def explode_marked_chunks(chunks: DataFrame) -> DataFrame:
    """Explode chunks from ``attach_marks``; each sample gets its own ``mark``, or null."""
    return (
        explode_chunks(chunks)
        .withColumn("mark", try_element_at("marks", "sample_index"))
        .drop("marks")
    )


def get_labelled_marks(archive: Archive) -> DataFrame:
    """Return the deduplicated annotations as ``mark`` structs, with the label and flag from the symbol table."""
    symbol_lookup = archive.symbols.select("symbol", "label", "is_arrhythmia")
    labelled = lookup_join(
        deduplicate_annotations(archive.annotations),
        symbol_lookup,
        "symbol",
        "sample_index",
        how="left",
    )
    return labelled.select(
        "record_id", "sample_index", struct(*symbol_lookup.columns).alias("mark")
    )


def attach_annotations(chunks: DataFrame, archive: Archive) -> DataFrame:
    """Attach the marks from ``get_labelled_marks`` to the chunks."""
    return attach_marks(chunks, get_labelled_marks(archive))


def explode_annotated_chunks(chunks: DataFrame) -> DataFrame:
    """Explode chunks from ``attach_annotations`` into samples with the three annotation fields of a message."""
    return (
        explode_marked_chunks(chunks)
        .withColumns(
            {
                "annotation": coalesce("mark.symbol", lit("")),
                "annotation_label": coalesce("mark.label", lit("")),
                "is_arrhythmia": coalesce("mark.is_arrhythmia", lit(False)),
            }
        )
        .drop("mark")
    )


def add_surrounding_values(
    chunks: DataFrame, marks: DataFrame, centiseconds: Sequence[int]
) -> DataFrame:
    """Add ``values`` to each mark: the ``get_first_lead_chunks`` samples at the given ascending time offsets.

    Missing or non-finite values are null. Only marks whose own sample is stored are kept.
    """
    offsets = [
        floor_div(col("fs").cast("long") * offset_cs, 100) for offset_cs in centiseconds
    ]
    mark_offset = col("sample_index") - col("start_index")
    values = [
        F.max(finite_or_null(get("samples", (mark_offset + offset).cast("int"))))
        for offset in offsets
    ]
    return (
        join_chunks(
            chunks,
            map_marks_to_chunks(chunks, marks, before=-offsets[0], after=offsets[-1]),
        )
        .groupBy(*marks.columns)
        .agg(
            array(*values).alias("values"),
            bool_or(mark_offset.between(0, size("samples") - 1)).alias("_stored"),
        )
        .filter("_stored")
        .drop("_stored")
    )


def summarise_chunk_segments(
    samples: DataFrame,
    by: list[Column | str],
    counts: Mapping[str, Column],
    figures: list[Column],
) -> DataFrame:
    """Aggregate exploded chunks, including duplicates, per chunk and contiguous segment defined by ``by``.

    Returns ``sample_count``, a count for each condition in ``counts``, and the aggregates in ``figures``, which must
    be min, max or mean. Duplicate chunks leave these aggregates unchanged and multiply every count by a known
    factor. That factor is divided out here, which avoids shuffling the waveform to deduplicate it.
    """
    sample_count = F.max("sample_index") - F.min("sample_index") + 1
    duplication_factor = floor_div(count("*"), sample_count)
    return samples.groupBy(*CHUNK_KEY, *by).agg(
        sample_count.alias("sample_count"),
        *[
            floor_div(count_if(condition), duplication_factor).alias(name)
            for name, condition in counts.items()
        ],
        *figures,
    )


def get_sampling_rate_range(archive: Archive) -> tuple[int, int]:
    """Return the minimum and maximum sampling rate, for use as bounds before chunks are joined to their headers."""
    min_fs, max_fs = archive.recordings.agg(F.min("fs"), F.max("fs")).first()
    return min_fs or 1, max_fs or 1


def _get_exploded_partition_count(chunks: DataFrame) -> int:
    """Return the partition count for exploded chunks. Counts samples, as flat signals compress to almost nothing."""
    sample_count = chunks.agg(F.sum(size("samples"))).first()[0] or 0
    return max(
        estimate_partition_count(chunks),
        math.ceil(sample_count / _UNPACKED_SAMPLES_PER_TASK),
    )


def partition_signal_blocks(
    archive: Archive, margin_s: float, span: int | None = None, to_unpack: bool = False
) -> DataFrame:
    """Return the deduplicated first-lead chunks, partitioned by recording and ``block`` of ``span`` samples.

    A block is keyed by its first sample index and ends at ``block_end``. It also includes the chunks within
    ``margin_s`` of it, so filters can read across block boundaries. The waveform is shuffled once: deduplication
    reuses that partitioning, as does the header join when the headers are too large to broadcast. With
    ``to_unpack``, the partitions are small enough to sort after exploding to one row per sample.
    """
    margin = math.ceil(margin_s * get_sampling_rate_range(archive)[1])
    span = span or max(SIGNAL_BLOCK_SIZE, _MARGINS_PER_BLOCK * margin)
    first_block, last_block = (
        floor_div(bound, span) * span
        for bound in (col("start_index") - margin, _last_index() + margin)
    )
    chunks = archive.chunks.withColumn("samples", col("samples.channel_0")).filter(
        size("samples") > 0
    )
    block_chunks = chunks.withColumn(
        "block", explode(sequence(first_block, last_block, lit(span)))
    )
    num_partitions = (
        _get_exploded_partition_count(chunks)
        if to_unpack
        else estimate_partition_count(chunks)
    )
    blocks = block_chunks.repartition(num_partitions, *BLOCK_KEY).dropDuplicates(
        [*BLOCK_KEY, "start_index"]
    )
    headers = archive.recordings.select("record_id", "fs")
    if fits_broadcast(headers):
        blocks = blocks.join(broadcast(headers), "record_id")
    else:
        headers = with_header(
            block_chunks.select(*BLOCK_KEY).distinct(), archive, "fs", salt_by="block"
        )
        blocks = blocks.join(headers, BLOCK_KEY)
    return blocks.withColumn("block_end", col("block") + span)
