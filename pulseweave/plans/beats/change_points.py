"""Splits each recording's RR intervals into segments of steady heart rate using binary segmentation.

Each segment is split recursively at the point that most reduces its sum of squares. Splitting ``n`` intervals
with sum ``s`` after the first ``k``, with sum ``t``, has a gain of ``(t n - s k)² / (n k (n - k))``, so only
cumulative sums are needed. Segments that fit in a single task are processed there. Longer ones are first
split in distributed passes, which choose the same split points, until their subsegments fit.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    pandas_udf,
    sequence,
    sort_array,
    struct,
    when,
)

from pulseweave.functions.numbers import floor_div
from pulseweave.operators.beats import BEAT_SPAN, get_beat_intervals
from pulseweave.operators.sequences import Measure, add_cumulative_measures
from pulseweave.operators.sizing import lookup_join
from pulseweave.sources.archive import Archive
from pulseweave.sources.workspace import materialize, staging

# A split must leave at least MIN_SEGMENT_INTERVALS on each side and gain more than MIN_GAIN (seconds squared).
MIN_SEGMENT_INTERVALS = 30
MIN_GAIN = 0.25

# About five days of beats.
MAX_INTERVALS_PER_TASK = 500_000

# Block size for the equi-join that matches segments to their intervals in a distributed pass.
_INTERVALS_PER_BLOCK = 4096

_SEGMENT_COLUMNS = (
    "record_id",
    "fs",
    "count_before",
    "total_before",
    "interval_count",
    "total",
)
_FINAL_SEGMENTS_SCHEMA = "array<struct<first_index: bigint, last_index: bigint, interval_count: bigint, total: bigint>>"


def _select_best_split(
    sizes: np.ndarray, subtotals: np.ndarray, count: int, total: int, fs: int
) -> int | None:
    """Return the index of the best candidate split, or None if no gain exceeds ``MIN_GAIN``.

    Candidates must be in ascending order. They are shortlisted in floating point, then compared as exact fractions.
    """
    count, total, int_dtype = (
        int(count),
        int(total),
        np.int64 if int(count) * int(total) < 2**63 else object,
    )
    sizes = sizes.astype(int_dtype)
    imbalance = subtotals.astype(int_dtype) * count - total * sizes
    weight = sizes * (count - sizes)
    if not imbalance.any():
        return None
    gains = imbalance.astype(float) ** 2 / weight.astype(float)
    shortlist = np.flatnonzero(gains >= gains.max() * (1 - 1e-12)).tolist()
    exact_gains = {
        idx: Fraction(int(imbalance[idx]) ** 2, count * int(weight[idx]))
        for idx in shortlist
    }
    best_idx = max(exact_gains, key=exact_gains.get)
    return (
        best_idx if exact_gains[best_idx] > Fraction(MIN_GAIN) * int(fs) ** 2 else None
    )


def _find_best_split(intervals: np.ndarray, fs: int) -> int | None:
    """Return the number of intervals before the best split, or None if no split qualifies."""
    sizes = np.arange(MIN_SEGMENT_INTERVALS, len(intervals) - MIN_SEGMENT_INTERVALS + 1)
    best_idx = _select_best_split(
        sizes, np.cumsum(intervals)[sizes - 1], len(intervals), intervals.sum(), fs
    )
    return None if best_idx is None else int(sizes[best_idx])


def _segment(ends: np.ndarray, intervals: np.ndarray, fs: int) -> list[dict[str, int]]:
    segments, pending = [], [(0, len(intervals))]
    while pending:
        start, stop = pending.pop()
        left_size = _find_best_split(intervals[start:stop], int(fs))
        if left_size:
            pending += [(start, start + left_size), (start + left_size, stop)]
        else:
            segments.append(
                {
                    "first_index": ends[start] - intervals[start],
                    "last_index": ends[stop - 1],
                    "interval_count": stop - start,
                    "total": intervals[start:stop].sum(),
                }
            )
    return segments


def _segment_in_tasks(intervals: DataFrame, *segment_keys: str) -> DataFrame:
    """Group intervals by recording and any ``segment_keys``, then fully segment each group in a single task."""

    @pandas_udf(_FINAL_SEGMENTS_SCHEMA)
    def segment_udf(ends: pd.Series, lengths: pd.Series, fs: pd.Series) -> pd.Series:
        return pd.Series(map(_segment, ends, lengths, fs), dtype=object)

    return (
        intervals.groupBy("record_id", "fs", *segment_keys)
        .agg(
            sort_array(collect_list(struct("sample_index", "interval"))).alias("beats")
        )
        .select(
            "record_id",
            "fs",
            inline(segment_udf("beats.sample_index", "beats.interval", "fs")),
        )
    )


def _get_segment_intervals(
    segments: DataFrame, numbered_intervals: DataFrame
) -> DataFrame:
    """Join segments to their intervals, adding the count (``size``) and ``subtotal`` of earlier ones in the segment."""
    offset = col("count_before")
    count = col("interval_count")
    blocks = sequence(
        floor_div(offset, _INTERVALS_PER_BLOCK),
        floor_div(offset + count - 1, _INTERVALS_PER_BLOCK),
    )
    return (
        numbered_intervals.withColumn(
            "block", floor_div(col("number"), _INTERVALS_PER_BLOCK)
        )
        .join(
            segments.select(*_SEGMENT_COLUMNS, explode(blocks).alias("block")),
            ["record_id", "block"],
        )
        .withColumns(
            {
                "size": col("number") - offset,
                "subtotal": col("elapsed") - col("total_before"),
            }
        )
        .where(col("size").between(0, count - 1))
    )


def _aggregate_best_splits(candidates: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the best qualifying ``cut`` and the sample index bounds, grouped by segment and any ``extra_keys``."""

    @pandas_udf("int")
    def best_split_udf(
        sizes: pd.Series,
        subtotals: pd.Series,
        count: pd.Series,
        total: pd.Series,
        fs: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            map(_select_best_split, sizes, subtotals, count, total, fs), dtype="Int32"
        )

    grouped = candidates.groupBy(*_SEGMENT_COLUMNS, *extra_keys).agg(
        sort_array(collect_list("cut")).alias("cuts"),
        F.min("first_index").alias("first_index"),
        F.max("last_index").alias("last_index"),
    )
    best_idx = best_split_udf(
        "cuts.size", "cuts.subtotal", "interval_count", "total", "fs"
    )
    return grouped.withColumn("cut", get("cuts", best_idx)).drop("cuts")


def _split_segments_once(
    segments: DataFrame, numbered_intervals: DataFrame
) -> DataFrame:
    """Split each segment in two, or leave it intact and mark it ``steady`` if no split qualifies.

    The best split is selected per block and then across blocks, using the same arithmetic as the single-task path.
    """
    count = col("interval_count")
    is_valid_split = col("size").between(
        MIN_SEGMENT_INTERVALS, count - MIN_SEGMENT_INTERVALS
    )
    candidates = _get_segment_intervals(segments, numbered_intervals).withColumns(
        {
            "cut": when(is_valid_split, struct("size", "subtotal")),
            "first_index": col("sample_index") - col("interval"),
            "last_index": col("sample_index"),
        }
    )
    best_splits = _aggregate_best_splits(
        _aggregate_best_splits(candidates, "block")
    ).withColumn("steady", col("cut").isNull())
    sides = when(col("steady"), lit([False])).otherwise(lit([False, True]))
    is_second = col("is_second")
    split = col("cut")
    child_columns = {
        "count_before": col("count_before")
        + when(is_second, split["size"]).otherwise(0),
        "total_before": col("total_before")
        + when(is_second, split["subtotal"]).otherwise(0),
        "interval_count": when(is_second, count - split["size"]).otherwise(
            coalesce(split["size"], count)
        ),
        "total": when(is_second, col("total") - split["subtotal"]).otherwise(
            coalesce(split["subtotal"], "total")
        ),
    }
    return (
        best_splits.withColumn("is_second", explode(sides))
        .withColumns(child_columns)
        .drop("cut", "is_second")
    )


def _segment_in_passes(
    segments: DataFrame, intervals: DataFrame, most_intervals: int
) -> DataFrame:
    """Segment recordings that are too long for a single task. Each distributed pass rewrites only the segment list."""
    measures = {
        "number": Measure(F.sum, lit(1)),
        "elapsed": Measure(F.sum, col("interval")),
    }
    cumulative = add_cumulative_measures(
        intervals.drop("fs"), ["record_id"], col("sample_index"), BEAT_SPAN, measures
    )
    numbered_intervals = materialize(cumulative.fillna(0), "numbered-intervals")
    is_pending = ~col("steady") & (col("interval_count") > most_intervals)
    with staging(segments.sparkSession, "cutting") as checkpoint:
        while not segments.where(is_pending).isEmpty():
            subsegments = _split_segments_once(
                segments.where(is_pending), numbered_intervals
            )
            segments = checkpoint(
                subsegments.unionByName(
                    segments.where(~is_pending), allowMissingColumns=True
                )
            )
        segments = materialize(segments, "stretches")
    task_segments = _segment_in_tasks(
        _get_segment_intervals(segments.where(~col("steady")), numbered_intervals),
        "count_before",
    )
    return task_segments.union(segments.where("steady").select(*task_segments.columns))


def find_steady_segments(
    archive: Archive, most_intervals: int = MAX_INTERVALS_PER_TASK
) -> DataFrame:
    """Return each recording's steady segments with their bounds, interval count and mean heart rate."""
    intervals = materialize(
        get_beat_intervals(archive).select(
            "record_id", "fs", "sample_index", "interval"
        ),
        "intervals",
    )
    long_recordings = (
        intervals.groupBy("record_id", "fs")
        .agg(F.count("*").alias("interval_count"), F.sum("interval").alias("total"))
        .where(col("interval_count") > most_intervals)
        .withColumns(
            {"count_before": lit(0), "total_before": lit(0), "steady": lit(False)}
        )
    )
    if long_recordings.isEmpty():
        segments = _segment_in_tasks(intervals)
    else:
        long_recordings = materialize(long_recordings, "stretches")
        single_task_intervals, distributed_intervals = (
            lookup_join(intervals, long_recordings, "record_id", "sample_index", how)
            for how in ("left_anti", "left_semi")
        )
        segments = _segment_in_tasks(single_task_intervals).union(
            _segment_in_passes(long_recordings, distributed_intervals, most_intervals)
        )
    mean_bpm = 60.0 * col("fs") * col("interval_count") / col("total")
    return segments.select(
        "record_id",
        "first_index",
        "last_index",
        "interval_count",
        mean_bpm.alias("mean_bpm"),
    )


def heart_rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each recording into segments of steady heart rate to locate change points precisely."""
    return find_steady_segments(Archive.load(spark, data_dir))
