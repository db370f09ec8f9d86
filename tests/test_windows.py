"""Tests that window metrics merged from panes match those computed directly from each window's samples."""

import random
import statistics
from collections import defaultdict

import pytest

from pulseweave import schemas
from pulseweave.operators.windows import SlidingWindowSpec, compute_window_metrics
from tests.builders import at, make_df
from tests.compare import assert_rows, collect_tuples


def compute_reference_stats(samples: list[dict], length_s: int) -> tuple:
    values = [
        sample["channel_0"] for sample in samples if sample["channel_0"] is not None
    ]
    stddev = statistics.stdev(values) if len(values) > 1 else None
    beat_count = sum(bool(sample["annotation"]) for sample in samples)
    arrhythmia_annotations = [
        sample["annotation"] for sample in samples if sample["is_arrhythmia"]
    ]
    return (
        len(samples),
        statistics.mean(values) if values else None,
        stddev,
        min(values, default=None),
        max(values, default=None),
        beat_count,
        len(arrhythmia_annotations),
        ",".join(sorted(set(arrhythmia_annotations) - {None})),
        round(beat_count * 60 / length_s, 1),
        stddev and round(stddev * 100, 2),
    )


@pytest.mark.parametrize("length_s, slide_s", [(30, 5), (10, 10), (9, 6)])
def test_window_metrics_match_reference_for_any_length_and_slide(
    spark, length_s, slide_s
):
    rng = random.Random(length_s)
    samples = []
    samples_by_window = defaultdict(list)
    for _ in range(300):
        second = rng.randrange(-200, 200) / 2
        sample = {
            "patient_id": rng.choice(["a", "a", "A", None]),
            "event_time": at(second),
            "channel_0": rng.choice([rng.gauss(0, 1), rng.gauss(3, 1), None]),
            "annotation": rng.choice(["", "", "N", "V", "a", None]),
            "is_arrhythmia": rng.choice([False, False, True, None]),
        }
        samples.append(sample)
        for start in range(-300, 300, slide_s):
            if start <= second < start + length_s:
                samples_by_window[
                    sample["patient_id"], at(start), at(start + length_s)
                ].append(sample)
    actual = compute_window_metrics(
        make_df(spark, schemas.SAMPLE, samples),
        shape=SlidingWindowSpec(length_s, slide_s),
    )
    assert_rows(
        actual,
        [
            (*key, *compute_reference_stats(rows, length_s))
            for key, rows in samples_by_window.items()
        ],
    )


@pytest.mark.parametrize(
    "values, deviation", [([0.1] * 3, 0.0), ([1e9, 1e9 + 1, 1e9 + 2], 1.0)]
)
def test_merging_panes_preserves_precision(spark, values, deviation):
    samples = [
        {"event_time": at(5 * pane), "channel_0": value}
        for pane, value in enumerate(values)
    ]
    full_windows = compute_window_metrics(
        make_df(spark, schemas.SAMPLE, samples)
    ).filter("sample_count = 3")
    assert set(collect_tuples(full_windows, "std_channel_0")) == {(deviation,)}


@pytest.mark.parametrize("slide_s", [0, -5, 31])
def test_window_spec_rejects_out_of_range_slide(slide_s):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindowSpec(30, slide_s)
