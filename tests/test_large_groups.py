"""Tests that iterative jobs converge to the same result in single-task and distributed execution."""

import random
from itertools import accumulate

from pulseweave import schemas
from pulseweave.plans.beats.change_points import find_steady_segments
from pulseweave.plans.lake.typical_rate import compute_typical_rates
from tests.builders import archive, make_df, marks, recording, window
from tests.compare import assert_rows, collect_tuples


def test_distributed_change_points_match_single_task(spark):
    rng = random.Random(5)
    segments_by_record = {
        1: [(300, 70), (200, 45), (330, 5000), (250, 60)],
        2: [(280, 35), (180, 35)],
        3: [(300, 200)],
    }
    annotations = []
    for record_id, segments in segments_by_record.items():
        intervals = [
            base_interval + rng.randint(-3, 3)
            for base_interval, count in segments
            for _ in range(count)
        ]
        annotations += marks(
            record_id, [(index, "N") for index in accumulate([0, *intervals])]
        )
    beat_archive = archive(
        spark, map(recording, segments_by_record), annotations=annotations
    )

    single_task_rows = collect_tuples(find_steady_segments(beat_archive))
    assert [row[3] for row in sorted(single_task_rows)] == [
        count for segments in segments_by_record.values() for _, count in segments
    ]
    assert_rows(
        find_steady_segments(beat_archive, most_intervals=100), single_task_rows
    )


def test_distributed_typical_rates_match_single_task(spark):
    rng = random.Random(5)
    baseline_rates = [rng.uniform(68, 72) for _ in range(60)]
    rates_by_patient = {
        "hot": [*baseline_rates, 90.0, 200.0],
        "steady": [70.0] * 9 + [20.0],
        "one": [64.0],
    }
    rows = [
        window(5 * i, patient, heart_rate_bpm=rate)
        for patient in rates_by_patient
        for i, rate in enumerate(rates_by_patient[patient])
    ]
    lake_df = make_df(spark, schemas.LAKE_WINDOW, rows)

    single_task_rows = collect_tuples(compute_typical_rates(lake_df))
    assert sorted(row[:4] for row in single_task_rows) == [
        ("hot", 62, 60, 2),
        ("one", 1, 1, 0),
        ("steady", 10, 9, 1),
    ]
    assert_rows(compute_typical_rates(lake_df, most_bins=1), single_task_rows)


def test_removed_outlier_does_not_affect_stddev(spark):
    rates = [60.0] * 50 + [70.0] + [80.0] * 50 + [1e15]
    lake_df = make_df(
        spark,
        schemas.LAKE_WINDOW,
        [window(5 * i, heart_rate_bpm=rate) for i, rate in enumerate(rates)],
    )
    for max_bins in (1, 10):
        assert_rows(
            compute_typical_rates(lake_df, max_bins), [("a", 102, 101, 1, 70.0, 10.0)]
        )


def test_segmentation_picks_earliest_tied_split_and_rejects_gain_at_threshold(spark):
    # Splits after intervals 30 and 50 have equal gain. In the second recording, the best gain is 25 * 0.1 ** 2 = 0.25.
    intervals = {1: [300] * 30 + [600] * 20 + [300] * 30, 2: [300] * 50 + [336] * 50}
    annotations = [
        row
        for record_id in intervals
        for row in marks(
            record_id,
            [(index, "N") for index in accumulate([0, *intervals[record_id]])],
        )
    ]
    beat_archive = archive(spark, map(recording, intervals), annotations=annotations)
    for max_intervals in (60, 1000):
        segments_df = find_steady_segments(beat_archive, max_intervals).select(
            "record_id", "first_index", "interval_count"
        )
        assert_rows(segments_df, [(1, 0, 30), (1, 9000, 50), (2, 0, 100)])
