"""Order-dependent operators for sequences that are too long for one task.

A window partitioned by patient or recording sends that key's whole history to a single task. These operators
split each key's sequence into blocks of ``span`` positions (microseconds, sample indexes or offsets), process
the blocks in parallel, and exchange only a row or two per block. Results never depend on the span.

* ``add_cumulative_measures`` has unbounded lookback and lookahead: previous values, running sums, row numbers.
* ``with_halo`` is cheaper when the range is bounded.
* ``merge_runs`` collapses runs of consecutive rows into one row each (gaps and islands).
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc_nulls_first,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from pulseweave.functions.numbers import floor_div


class Measure(NamedTuple):
    """A value and an aggregate function that can also merge its own partial results, such as sum, min or max."""

    combine: Callable[[str], Column]
    value: Column


Measures = Mapping[str, Measure]


def _get_measure_values(measures: Measures) -> dict[str, Column]:
    return {name: measure.value for name, measure in measures.items()}


def _combine_measures(measures: Measures) -> list[Column]:
    return [measure.combine(name).alias(name) for name, measure in measures.items()]


def _build_running_aggregates(
    window: WindowSpec, order_col: str, earlier: Measures, later: Measures
) -> dict[str, Column]:
    """Aggregate each measure over strictly preceding or following rows; a null ``order_col`` counts as both."""
    directions = (
        (earlier, asc_nulls_first(order_col)),
        (later, desc_nulls_first(order_col)),
    )
    return {
        name: measure.combine(name).over(
            window.orderBy(direction).rangeBetween(Window.unboundedPreceding, -1)
        )
        for measures, direction in directions
        for name, measure in measures.items()
    }


def add_cumulative_measures(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    span: int,
    earlier: Measures,
    later: Measures | None = None,
    outer_span: int | None = None,
) -> DataFrame:
    """Add measures aggregated over all of a key's rows at strictly earlier, or strictly later, positions.

    Each block gets one extra row that aggregates the blocks before and after it. A measure is null when its
    frame is empty. ``position`` must be a non-null integer; null keys form a group. A key's block summaries are
    processed in one task, unless ``outer_span`` sets how many of them form a second-level block.

    The input is read twice, once for the summaries, so stage it first if it is expensive to compute.
    """
    later = later or {}
    measures = {**earlier, **later}
    block_rows = df.withColumns(
        {
            "_position": position,
            "_block": floor_div(position, span),
            **_get_measure_values(measures),
        }
    )
    summaries = block_rows.groupBy(*keys, "_block").agg(*_combine_measures(measures))
    if outer_span is None:
        other_blocks = summaries.withColumns(
            _build_running_aggregates(
                Window.partitionBy(*keys), "_block", earlier, later
            )
        )
    else:
        outer_measures = (
            {
                name: Measure(measure.combine, col(name))
                for name, measure in side.items()
            }
            for side in (earlier, later)
        )
        inner_summaries = summaries.withColumnRenamed("_block", "_inner")
        other_blocks = add_cumulative_measures(
            inner_summaries, keys, col("_inner"), outer_span, *outer_measures
        )
        other_blocks = other_blocks.withColumnRenamed("_inner", "_block")
    return (
        block_rows.unionByName(other_blocks, allowMissingColumns=True)
        .withColumns(
            _build_running_aggregates(
                Window.partitionBy(*keys, "_block"), "_position", earlier, later
            )
        )
        .filter(col("_position").isNotNull())
        .drop("_position", "_block")
    )


def with_halo(
    df: DataFrame,
    position: Column,
    span: int,
    before: Column | int = 0,
    after: Column | int = 0,
) -> DataFrame:
    """Assign each row to its ``block``, and replicate it to other blocks that need it as context.

    In a window partitioned by key and ``block``, every ``is_own`` row can then access all rows from ``before``
    positions before it to ``after`` positions after it. Filter on ``is_own`` afterwards.
    """
    blocks = sequence(
        floor_div(position - after, span), floor_div(position + before, span)
    )
    replicated = df.withColumn("block", explode(blocks))
    return replicated.withColumn("is_own", col("block") == floor_div(position, span))


def moving_count(
    condition: Column, ordered_window: WindowSpec, first: int, last: int
) -> Column:
    """Count the rows that meet ``condition`` at integer offsets ``first`` to ``last`` from the current position.

    Spark recomputes a sliding frame for every row. The difference of two running counts has a constant cost per
    row, regardless of frame width.
    """
    upper, lower = (
        count_if(condition).over(
            ordered_window.rangeBetween(Window.unboundedPreceding, bound)
        )
        for bound in (last, first - 1)
    )
    return upper - lower


def with_moving_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    values: Mapping[str, Column],
    first: int,
    last: int,
) -> DataFrame:
    """Add per-key moving sums of ``values`` over offsets ``first`` to ``last`` from the current position.

    With a difference of running sums, one huge double would cause precision loss in frames that exclude it. Positions
    are instead split into frame-sized segments, so a frame is a suffix of one segment plus a prefix of the next:
    nothing is subtracted, and the cost per row is still constant. Partition the input by ``keys`` beforehand.
    """
    frame_width = last - first
    current_position = col("_at")
    segment = col("_piece")

    def get_segment_start(row_position: Column) -> Column:
        return row_position - pmod(row_position, lit(frame_width))

    def build_running_window(
        window: WindowSpec, order: Column, bound: int = Window.currentRow
    ) -> WindowSpec:
        return window.orderBy(order).rangeBetween(Window.unboundedPreceding, bound)

    summed = df.withColumns(
        {"_at": position, "_piece": get_segment_start(position), **values}
    )
    for side, order, bound in (
        ("_head", current_position.asc(), last),
        ("_tail", current_position.desc(), -first),
    ):
        segment_window = build_running_window(Window.partitionBy(*keys, segment), order)
        sums = struct(
            segment, *(F.sum(name).over(segment_window).alias(name) for name in values)
        )
        boundary_sums = F.last(side).over(
            build_running_window(Window.partitionBy(*keys), order, bound)
        )
        summed = summed.withColumn(side, sums).withColumn(side, boundary_sums)
    prefix_sums = when(col("_head._piece") > current_position + first, col("_head"))
    suffix_sums = when(col("_tail._piece") <= current_position + first, col("_tail"))
    totals = {
        name: coalesce(suffix_sums[name], lit(0)) + coalesce(prefix_sums[name], lit(0))
        for name in values
    }
    return summed.withColumns(totals).drop("_at", "_piece", "_head", "_tail")


def merge_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    span: int,
    linked: Callable[[Column], Column] = isnotnull,
    label: Column | None = None,
    measures: Measures | None = None,
) -> DataFrame:
    """Return one row per run: a maximal sequence of a key's consecutive rows that share a label and pass ``linked``.

    ``linked`` is a predicate on the gap between consecutive rows; by default it accepts any gap. Positions must be
    unique within a key. The result contains the keys, ``label``, the ``first`` and ``last`` position, the
    ``size`` in rows and the measures. Runs are detected within blocks, and only each block's first and last
    runs are merged across blocks.
    """
    measures = {"size": Measure(F.sum, lit(1)), **(measures or {})}
    aggregates = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *_combine_measures(measures),
    ]

    def compute_run_id(window: WindowSpec, can_merge: Column) -> Column:
        gap = col("first") - lag("last").over(window)
        continues_run = (
            can_merge & linked(gap) & col("label").eqNullSafe(lag("label").over(window))
        )
        return F.sum(when(continues_run, 0).otherwise(1)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    block_rows = df.withColumns(
        {
            "first": position,
            "last": position,
            "label": lit(True) if label is None else label,
            "_block": floor_div(position, span),
            **_get_measure_values(measures),
        }
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("first")
    is_boundary_row = (
        lag("first").over(block_window).isNull()
        | lead("first").over(block_window).isNull()
    )
    partial_runs = (
        block_rows.withColumns(
            {
                "_run": compute_run_id(block_window, lit(True)),
                "_outermost": is_boundary_row,
            }
        )
        .groupBy(*keys, "_block", "_run", "label")
        .agg(*aggregates, when(~F.max("_outermost"), col("_block")).alias("_lane"))
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first")
    return (
        partial_runs.withColumn(
            "_run",
            compute_run_id(
                merge_window, col("_block") != lag("_block").over(merge_window)
            ),
        )
        .groupBy(*keys, "_lane", "_run", "label")
        .agg(*aggregates)
        .drop("_lane", "_run")
    )
