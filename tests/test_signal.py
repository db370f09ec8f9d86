"""Tests for beat detection jobs, using synthetic signals with known beats and stored recordings."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, transform

from pulseweave import schemas
from pulseweave.functions.peaks import find_peaks
from pulseweave.operators.inference import infer_annotations
from pulseweave.operators.windows import classify
from pulseweave.plans.beats.fibrillation import fibrillation_episodes
from pulseweave.plans.messages.detection import detect_without_annotations, window_stats
from pulseweave.plans.waveform.hum import hum_levels
from pulseweave.plans.waveform.r_peaks import (
    PeakAccuracy,
    detect_r_peaks,
    compute_peak_accuracy,
    r_peaks,
)
from pulseweave.sources.archive import Archive
from tests.builders import (
    archive,
    at,
    chunks,
    make_df,
    marks,
    messages,
    payload,
    recording,
    make_waveform,
    write_tables,
)
from tests.compare import assert_rows, collect_tuples


def make_steady_beats(bpm: int, duration_s: int) -> list[tuple[float, str]]:
    return [(second, "N") for second in np.arange(0.2, duration_s - 0.2, 60 / bpm)]


@pytest.mark.parametrize("fs, gain", [(128, 1), (360, 1), (360, -1), (250, 0.18)])
def test_peak_detection_handles_gaps_duplicates_invalid_values_and_block_boundaries(
    spark, fs, gain
):
    beats = [
        (second, "V" if i % 7 == 3 else "N")
        for i, (second, _) in enumerate(make_steady_beats(75, 40))
    ]
    values = (gain * make_waveform(beats, fs, 40)).tolist()
    values[int(1.4 * fs) : int(1.4 * fs) + 4] = [None, math.nan, math.inf, -math.inf]
    signal = (
        chunks(1, values[: 12 * fs], size=100) * 2
        + chunks(1, values[20 * fs :], 20 * fs)
        + chunks(9, values)
    )
    ecg_archive = archive(
        spark,
        [recording(1, fs), recording(2, fs)],
        signal + chunks(2, [0.5] * 500 + [None] * 900),
    )

    peaks = sorted(collect_tuples(r_peaks(ecg_archive)))
    expected = [second for second, _ in beats if not 12 <= second < 20]
    assert {record_id for record_id, _ in peaks} == {1}
    assert [index / fs for _, index in peaks] == pytest.approx(expected, abs=0.02)
    assert_rows(r_peaks(ecg_archive, span=fs), peaks)


def test_accuracy_matches_peaks_to_beats_one_to_one(spark):
    annotations = [
        (100, "N"),
        (110, "V"),
        (500, "N"),
        (900, "N"),
        (1200, "~"),
        (5000, "N"),
    ]
    ecg_archive = archive(
        spark, [recording(1)], chunks(1, [0.0] * 1440), marks(1, annotations)
    )
    peaks_df = make_df(
        spark,
        schemas.ANNOTATION,
        marks(1, [(105, None), (554, None), (955, None), (1200, None)]),
    )
    accuracy = compute_peak_accuracy(
        peaks_df.select("record_id", "sample_index"), ecg_archive
    )
    assert accuracy == PeakAccuracy(annotated=4, found=4, missed=2, false=2)


def test_peaks_in_stored_recordings_match_annotations(spark, medium_data, job_log):
    accuracy = compute_peak_accuracy(
        detect_r_peaks(spark, medium_data), Archive.load(spark, medium_data)
    )
    assert (
        accuracy.missed < 0.1 * accuracy.annotated
        and accuracy.false < 0.1 * accuracy.found
    )
    assert str(accuracy) in job_log.text


@pytest.mark.parametrize("gain", [-1.0, 0.2])
def test_inverted_and_low_amplitude_leads_stay_within_error_bound(
    spark, medium_data, gain
):
    ecg_archive = Archive.load(spark, medium_data)
    scaled = transform(
        "samples", lambda sample: sample.withField("channel_0", sample.channel_0 * gain)
    )
    accuracy = compute_peak_accuracy(
        r_peaks(
            replace(
                ecg_archive, chunks=ecg_archive.chunks.withColumn("samples", scaled)
            )
        ),
        ecg_archive,
    )
    assert (
        accuracy.missed < 0.1 * accuracy.annotated
        and accuracy.false < 0.1 * accuracy.found
    )


def test_no_peaks_are_detected_in_pure_noise():
    assert not len(
        find_peaks(
            np.arange(21_600), np.random.default_rng(0).normal(0, 0.02, 21_600), 360
        )
    )


@pytest.mark.parametrize("gain", [1, -0.2])
def test_beats_are_classified_by_morphology_and_timing_for_any_block_span(spark, gain):
    beats = [(second + 0.5, "N") for second in range(30)]
    beats[9], beats[20] = (9.1, "A"), (20.2, "V")
    signal = gain * make_waveform(beats, 200, 30)
    rows = [
        {"patient_id": "a", "event_time": at(index / 200), "channel_0": mv}
        for index, mv in enumerate(signal)
    ]
    samples_df = make_df(
        spark, schemas.SAMPLE, [*rows, *rows[:999], {"event_time": at(0)}]
    )
    for span in (3_000_000, 10**9):
        annotated_df = (
            infer_annotations(samples_df, span)
            .filter("annotation != ''")
            .orderBy("event_time")
        )
        assert collect_tuples(annotated_df, "annotation") == [
            (symbol,) for _, symbol in beats
        ]


def test_raw_signals_produce_expected_classifications(spark, tmp_path):
    bpm_by_rhythm = {"Bradycardia": 36, "Normal": 74, "Tachycardia": 120}
    payloads = [
        payload(index / 100, rhythm, channel_0=mv, annotation=None, is_arrhythmia=None)
        for rhythm, bpm in bpm_by_rhythm.items()
        for index, mv in enumerate(make_waveform(make_steady_beats(bpm, 30), 100, 30))
    ]
    windows_df = detect_without_annotations(
        spark, write_tables(tmp_path, sample_messages=messages([*payloads, None]))
    )
    full_windows_df = windows_df.filter("sample_count = 3000").select(
        "patient_id", "arrhythmia_type", "heart_rate_bpm"
    )
    assert_rows(
        full_windows_df,
        [(rhythm, rhythm, float(bpm)) for rhythm, bpm in bpm_by_rhythm.items()],
    )


def test_inferred_heart_rates_match_annotated_heart_rates(spark, medium_data):
    def collect_rates(df) -> dict:
        return {
            row[:2]: row[2]
            for row in collect_tuples(
                df, "patient_id", "window_start", "heart_rate_bpm"
            )
        }

    annotated = collect_rates(window_stats(spark, medium_data))
    inferred = collect_rates(detect_without_annotations(spark, medium_data))
    assert inferred.keys() == annotated.keys()
    assert (
        np.mean(
            [
                abs(inferred[key] - rate) <= max(4, 0.1 * rate)
                for key, rate in annotated.items()
            ]
        )
        > 0.8
    )


def test_raw_signal_detection_meets_minimum_recall_per_class(spark, large_data):
    join_keys = ["patient_id", "window_start"]
    annotated_df = classify(window_stats(spark, large_data)).select(
        *join_keys, col("arrhythmia_type").alias("finding")
    )
    joined_df = annotated_df.join(
        detect_without_annotations(spark, large_data), join_keys
    )
    recall = dict(
        joined_df.groupBy("finding")
        .agg(expr("avg(int(finding = arrhythmia_type))"))
        .collect()
    )
    assert (
        len(recall) == 7
        and recall.pop("Atrial_Premature_Beat") > 0.6
        and min(recall.values()) > 0.7
    ), recall


def test_mains_hum_is_detected_only_at_injected_frequency(spark):
    values = 0.3 + 0.05 * np.sin(2 * np.pi * 60 * np.arange(900) / 250 + 1)
    levels_df = hum_levels(
        archive(spark, [recording(1, 250)], chunks(1, values.tolist(), size=333) * 2)
    )
    assert_rows(levels_df, [(1, 50, 3, 0, 0.0, 0.0), (1, 60, 3, 3, 0.05, 0.05)])


def test_detected_episodes_are_mostly_in_recordings_labelled_as_fibrillation(
    spark, large_data
):
    labels_df = (
        Archive.load(spark, large_data)
        .recordings.select("record_id", "rhythm_label")
        .dropna()
    )
    episodes_df = fibrillation_episodes(spark, large_data).join(labels_df, "record_id")
    durations = dict(
        episodes_df.selectExpr("rhythm_label", "end_s - start_s")
        .groupBy("rhythm_label")
        .sum()
        .collect()
    )
    assert durations["fibrillation"] > 0.8 * sum(durations.values())
