"""Exact substring deduplication: use suffix arrays to remove passages that occur earlier in the corpus.

A window is a substring of ``min_bytes`` bytes. Searching every shard for every other shard's windows would take
quadratic time, so windows are bucketed by an anchor that identical windows share:

1. Shuffle only the anchors first. A window whose anchor is unique in the corpus cannot have a duplicate.
2. Split the passages covering the remaining windows into fragments, one per anchor. Passages and fragments are
   deduplicated before they are shuffled, keeping the earliest. Anchors that still receive too many bytes are replaced
   by longer ones, up to the full window.
3. Split each bucket into shards in corpus order. A shard's suffix array and longest common prefixes give its distinct
   windows, which are merged with those of earlier shards by binary search.

Hashes are used only to partition windows. Window equality is always checked by comparing bytes.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from pulseweave.llm.anchors import SLICE_WINDOWS, find_anchor_runs
from pulseweave.llm.arrays import (
    flatten_binary,
    rebatch_by_bytes,
    concat_ranges,
    find_run_starts,
)
from pulseweave.llm.corpus import (
    nest_row,
    to_utf8_bytes,
    identity,
    let,
    get_partition_count,
    unnest_row,
)
from pulseweave.llm.suffix_arrays import MAX_SHARD_BYTES, find_first_window_positions
from pulseweave.sources.workspace import releasing_shuffles, materialize, staging

_DOC_FIELD = "doc struct<id: long, variant: long>"
_RANGE_SCHEMA = f"{_DOC_FIELD}, start int, end int"
_FRAGMENT_SCHEMA = f"{_DOC_FIELD}, start int, anchor long, bytes binary"
_BUCKETED_RUNS_SCHEMA = (
    "bucket int, id array<long>, variant array<long>, start array<int>, end array<int>, "
    "anchor array<long>, recurs array<boolean>"
)
_ANCHOR_BATCH_BYTES = 2**23
_FRAGMENT_BATCH_BYTES = 2**18


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_bytes: int = 2**23,
    shard_bytes: int = 2**18,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Corpus order is by document id, then byte offset; substrings never cross document boundaries.
    Adds ``removed`` (the maximal spans, as ``start`` and exclusive ``end`` in UTF-8 bytes), ``kept_bytes`` and
    ``kept_text``, where partially removed characters become U+FFFD. Each task holds about ``bucket_bytes`` of
    text and sorts ``shard_bytes`` of it at a time; neither setting affects the result.

    Null text is treated as empty, text is never truncated, and empty input returns no rows. Null ids sort last.
    Rows with the same id and text count as one document and all get its result; different texts with the same
    id are ordered by hash.
    """
    if (
        not 1 <= min_bytes <= SLICE_WINDOWS
        or not 1 <= shard_bytes <= MAX_SHARD_BYTES // 2
    ):
        raise ValueError(
            f"min_bytes must be 1 to {SLICE_WINDOWS}, and shard_bytes 1 to {MAX_SHARD_BYTES // 2}"
        )
    spark = docs.sparkSession
    texts = docs.filter(F.length(to_utf8_bytes()) >= min_bytes).select(
        identity().alias("doc"), to_utf8_bytes().alias("bytes")
    )
    with staging(spark, "passages") as stage, releasing_shuffles(spark):
        candidates = stage(
            _merge_ranges(_windows_with_shared_anchors(texts, min_bytes, bucket_bytes))
        )
        passages = stage(
            _deduplicate_by_bytes(
                _extract_passages(texts, candidates, min_bytes),
                xxhash64("bytes").alias("anchor"),
            )
        )
        fragments = _rebalance_fragments(passages, min_bytes, bucket_bytes, stage)
        first_occurrences = _find_first_occurrences(
            fragments, min_bytes, bucket_bytes, shard_bytes
        )
        candidate_ranges = candidates.select(
            "doc", inline(arrays_zip("starts", "ends"))
        ).toDF("doc", "start", "end")
        duplicates = _merge_ranges(
            candidate_ranges.union(first_occurrences.select("doc", "end", "start"))
        ).filter(size("starts") > 0)
        spans = materialize(
            duplicates.select("doc", _covered_byte_spans(min_bytes).alias("removed")),
            "repeated-passages",
        )
    df = (
        nest_row(docs)
        .withColumn("doc", identity("row.doc_id", "row.text"))
        .join(spans, "doc", "left")
    )
    df = df.withColumn("removed", coalesce("removed", array()))
    df = df.withColumn(
        "kept_bytes", _remove_spans(to_utf8_bytes("row.text"), col("removed"))
    )
    df = df.withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    return unnest_row(df, "removed", "kept_bytes", "kept_text")


def _get_anchor_lengths(width: int) -> list[int]:
    """Return the anchor lengths in ascending order, from the default up to the full window width."""
    return sorted({math.ceil(width * fraction) for fraction in (0.32, 0.64, 0.9, 1)})


def _bucket_count(texts: DataFrame, bucket_bytes: int) -> int:
    return (texts.agg(F.sum(F.length("bytes"))).first()[0] or 0) // bucket_bytes + 1


def _windows_with_shared_anchors(
    texts: DataFrame, width: int, bucket_bytes: int
) -> DataFrame:
    """Return the ranges of windows whose anchor occurs more than once."""
    n_buckets = _bucket_count(texts, bucket_bytes)
    bucketed_runs = texts.mapInArrow(
        partial(_bucket_anchor_runs, width=width, buckets=n_buckets),
        _BUCKETED_RUNS_SCHEMA,
    )
    return (
        bucketed_runs.repartitionById(get_partition_count(n_buckets), "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_runs, _RANGE_SCHEMA)
    )


def _find_duplicate_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the anchors that occur more than once, and the index of one occurrence per distinct anchor."""
    order = np.argsort(anchors)
    starts = find_run_starts(anchors[order])
    counts = np.diff(starts, append=len(order))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.repeat(counts > 1, counts)
    return is_duplicate, order[starts]


def _bucket_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor runs of each batch of texts as one row per bucket.

    When runs in a batch share an anchor, only one is bucketed by that anchor. The rest are already known to recur,
    so they are bucketed by document key to avoid skew from frequent anchors.
    """
    for texts in rebatch_by_bytes(batches, "bytes", _ANCHOR_BATCH_BYTES):
        runs = find_anchor_runs(
            *flatten_binary(texts["bytes"]), width, _get_anchor_lengths(width)[0]
        )
        ids, variants = (field.to_numpy()[runs.row] for field in texts["doc"].flatten())
        is_duplicate, representatives = _find_duplicate_anchors(runs.anchor)
        bucket_ids = ((ids ^ variants) % buckets).astype(np.int32)
        bucket_ids[representatives] = runs.anchor[representatives] % buckets
        order = np.argsort(bucket_ids, kind="stable")
        starts = find_run_starts(bucket_ids[order])
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        columns = {
            "id": ids,
            "variant": variants,
            "start": runs.start.astype(np.int32),
            "end": runs.end.astype(np.int32),
            "anchor": runs.anchor,
            "recurs": runs.recurs | is_duplicate,
        }
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values[order])
            for name, values in columns.items()
        }
        yield pa.record_batch({"bucket": bucket_ids[order[starts]], **list_columns})


def _find_shared_runs(parcels: pa.Table) -> pa.Table:
    runs = pa.table(
        {
            name: pc.list_flatten(parcels[name])
            for name in parcels.column_names
            if name != "bucket"
        }
    )
    runs = runs.filter(
        _find_duplicate_anchors(runs["anchor"].to_numpy())[0]
        | runs["recurs"].to_numpy()
    )
    doc = pc.make_struct(runs["id"], runs["variant"], field_names=["id", "variant"])
    return pa.table({"doc": doc, "start": runs["start"], "end": runs["end"]})


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges into sorted ``starts`` and ``ends``, merging adjacent ranges.

    A reversed range (start and end swapped) is subtracted from the range that contains it.
    """
    starts = collect_set("start")
    ends = collect_set("end")
    return ranges.groupBy("doc").agg(
        sort_array(array_except(starts, ends)).alias("starts"),
        sort_array(array_except(ends, starts)).alias("ends"),
    )


def _extract_passages(texts: DataFrame, ranges: DataFrame, width: int) -> DataFrame:
    """Extract the bytes covered by each range of windows, splitting long ranges into slices."""

    def split_range(content: Column, start: Column, end: Column) -> Column:
        def extract_slice(offset: Column) -> Column:
            length = least(end - offset, lit(SLICE_WINDOWS)) + (width - 1)
            return struct(
                offset.alias("start"), content.substr(offset + 1, length).alias("bytes")
            )

        return transform(sequence(start, end - 1, lit(SLICE_WINDOWS)), extract_slice)

    passages = let(
        col("bytes"),
        lambda content: zip_with("starts", "ends", partial(split_range, content)),
    )
    return texts.join(ranges, "doc").select("doc", inline(flatten(passages)))


def _deduplicate_by_bytes(df: DataFrame, anchor: Column) -> DataFrame:
    """Deduplicate rows by their bytes, keeping the earliest, since later copies cannot contain a first occurrence."""
    earliest = df.groupBy(anchor, "bytes").agg(
        F.min(struct("doc", "start")).alias("place")
    )
    return earliest.select("anchor", "bytes", "place.*")


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], width: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for passages in rebatch_by_bytes(
        batches, "bytes", _FRAGMENT_BATCH_BYTES * (width - gram + 1) // width
    ):
        data, offsets = flatten_binary(passages["bytes"])
        runs = find_anchor_runs(data, offsets, width, gram)
        lengths = runs.end - runs.start + width - 1
        offsets_buffer = pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32))
        data_buffer = pa.py_buffer(
            data[concat_ranges(offsets[runs.row] + runs.start, lengths)]
        )
        fragments = pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, offsets_buffer, data_buffer]
        )
        starts = (passages["start"].to_numpy()[runs.row] + runs.start).astype(np.int32)
        yield pa.record_batch(
            {
                "doc": passages["doc"].take(runs.row),
                "start": starts,
                "anchor": runs.anchor,
                "bytes": fragments,
            }
        )


def _rebalance_fragments(
    passages: DataFrame,
    width: int,
    bucket_bytes: int,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split passages into deduplicated fragments, lengthening any anchor whose fragments total over ``bucket_bytes``."""
    balanced_dfs = []
    for anchor_length in _get_anchor_lengths(width):
        raw_fragments = passages.mapInArrow(
            partial(_split_into_fragments, width=width, gram=anchor_length),
            _FRAGMENT_SCHEMA,
        )
        fragments = stage(_deduplicate_by_bytes(raw_fragments, col("anchor")))
        bytes_per_anchor = fragments.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("load")
        )
        skewed_anchors = stage(bytes_per_anchor.filter(col("load") > bucket_bytes))
        if anchor_length == width or skewed_anchors.isEmpty():
            break
        balanced_dfs.append(fragments.join(skewed_anchors, "anchor", "left_anti"))
        passages = fragments.join(skewed_anchors, "anchor", "left_semi")
    return reduce(DataFrame.unionByName, balanced_dfs, fragments)


def _find_first_occurrences(
    fragments: DataFrame, width: int, bucket_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the ranges of windows in the fragments that have no earlier occurrence."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        sort_keys = bucket.select(["doc", "start"]).flatten()
        bucket = bucket.take(
            np.lexsort([column.to_numpy() for column in reversed(sort_keys.columns)])
        )
        data, offsets = flatten_binary(bucket["bytes"])
        positions = find_first_window_positions(data, offsets, width, shard_bytes)
        fragment_indices = np.searchsorted(offsets, positions, "right") - 1
        run_starts = find_run_starts(
            fragment_indices, positions - np.arange(len(positions))
        )
        rows = fragment_indices[run_starts]
        starts = (
            bucket["start"].to_numpy()[rows] + positions[run_starts] - offsets[rows]
        ).astype(np.int32)
        ends = starts + np.diff(run_starts, append=len(positions)).astype(np.int32)
        return pa.table({"doc": bucket["doc"].take(rows), "start": starts, "end": ends})

    n_buckets = _bucket_count(fragments, bucket_bytes)
    bucketed = fragments.select(
        pmod("anchor", lit(n_buckets)).cast("int").alias("bucket"),
        "doc",
        "start",
        "bytes",
    )
    return (
        bucketed.repartitionById(get_partition_count(n_buckets), "bucket")
        .groupBy("bucket")
        .applyInArrow(search_bucket, _RANGE_SCHEMA)
    )


def _covered_byte_spans(width: int) -> Column:
    """Return the maximal byte spans covered by the window ranges in ``starts`` and ``ends``."""
    tail_bytes = width - 1
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1) + tail_bytes)
    )
    ends = F.filter(
        "ends",
        lambda end, i: coalesce(get("starts", i + 1) > end + tail_bytes, lit(True)),
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(
            start.alias("start"), (end + tail_bytes).alias("end")
        ),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    segments = let(
        data,
        lambda content: zip_with(
            starts, ends, lambda start, end: content.substr(start + 1, end - start)
        ),
    )
    return array_join(segments.cast("array<string>"), "").cast("binary")
