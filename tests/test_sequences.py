"""Tests that the block-wise operators match a single pass over each key's full sequence for any block span."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pulseweave import schemas
from pulseweave.operators.numbering import assign_row_ids
from pulseweave.operators.sequences import (
    Measure,
    add_cumulative_measures,
    merge_runs,
    moving_count,
    with_halo,
    with_moving_sums,
)
from tests.builders import make_df
from tests.compare import assert_rows, collect_tuples

SCHEMA = schemas.build_schema(
    key=schemas.STRING, position=schemas.BIGINT, value=schemas.BIGINT
)
POSITION, VALUE = "position", "value"

parametrize_span = pytest.mark.parametrize("span", [1, 7, 10**6])


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(3)
    sizes = {"hot": 120, "single": 1, None: 25}
    return {
        key: [
            (position, rng.choice([1, 1, 1, 2]))
            for position in sorted(rng.sample(range(-90, 90), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, sequences):
    records = [
        dict(zip(SCHEMA.names, (key, *item)))
        for key, items in sequences.items()
        for item in items
    ]
    return make_df(spark, SCHEMA, records)


@parametrize_span
def test_cumulative_measures_cover_all_preceding_and_following_rows(
    rows, sequences, span
):
    preceding = {"before": Measure(F.sum, col(VALUE))}
    following = {"next": Measure(F.min, col(POSITION))}
    expected = [
        (
            key,
            position,
            value,
            sum(
                other_value
                for other_position, other_value in items
                if other_position < position
            )
            or None,
            min(
                (
                    other_position
                    for other_position, _ in items
                    if other_position > position
                ),
                default=None,
            ),
        )
        for key, items in sequences.items()
        for position, value in items
    ]
    assert_rows(
        add_cumulative_measures(
            rows, ["key"], col(POSITION), span, preceding, following
        ),
        expected,
    )
    assert_rows(
        add_cumulative_measures(
            rows, ["key"], col(POSITION), span, preceding, following, outer_span=3
        ),
        expected,
    )


@parametrize_span
def test_halo_rows_complete_window_frames_across_blocks(rows, sequences, span):
    window_spec = Window.partitionBy("key", "block").orderBy(POSITION)
    blocks_df = with_halo(rows, col(POSITION), span, before=10, after=3)
    actual_df = (
        with_moving_sums(
            blocks_df,
            ["key", "block"],
            col(POSITION),
            {"nearby": col(VALUE)},
            first=-10,
            last=3,
        )
        .withColumn(
            "twos", moving_count(col(VALUE) == 2, window_spec, first=-10, last=3)
        )
        .filter("is_own")
    )
    frames = [
        (
            key,
            position,
            [
                value
                for other_position, value in items
                if -10 <= other_position - position <= 3
            ],
        )
        for key, items in sequences.items()
        for position, _ in items
    ]
    expected = [
        (key, position, sum(values), values.count(2))
        for key, position, values in frames
    ]
    assert_rows(actual_df.select("key", POSITION, "nearby", "twos"), expected)


@parametrize_span
def test_runs_are_merged_across_blocks(rows, sequences, span):
    expected = []
    for key, items in sequences.items():
        runs = []
        for position, value in items:
            if runs and runs[-1][0] == value and position - runs[-1][1][-1] <= 2:
                runs[-1][1].append(position)
            else:
                runs.append((value, [position]))
        expected += [
            (key, value, positions[0], positions[-1], len(positions))
            for value, positions in runs
        ]
    assert_rows(
        merge_runs(
            rows, ["key"], col(POSITION), span, lambda gap: gap <= 2, col(VALUE)
        ),
        expected,
    )


def test_row_ids_are_consecutive_and_independent_of_partitioning(rows):
    numbered_df, row_count = assign_row_ids(rows, ["key", POSITION], "id", after=1000)
    assert sorted(collect_tuples(numbered_df, "id")) == [
        (1000 + i,) for i in range(1, row_count + 1)
    ]
    assert_rows(
        assign_row_ids(rows.repartition(5), ["key", POSITION], "id", after=1000)[0],
        collect_tuples(numbered_df),
    )
