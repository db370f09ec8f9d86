"""Small test cases with hand-calculated expected results."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pulseweave import schemas
from pulseweave.operators.decoding import to_samples
from pulseweave.plans.archive.capture import QUARANTINE_TABLE, capture
from pulseweave.plans.archive.integrity import check_archive
from pulseweave.plans.beats.turbulence import compute_turbulence
from pulseweave.plans.erasure import PATIENT_TABLES, erase, load_patient_tables
from pulseweave.plans.lake.rate_trends import compare_to_baseline
from pulseweave.plans.learning.early_warning import onset_examples
from pulseweave.plans.messages.lateness import detect_clock_skew
from pulseweave.plans.waveform.conditioning import without_drift
from pulseweave.plans.waveform.samples import get_annotated_samples
from pulseweave.sinks.folders import read_folder
from pulseweave.sources.tables import table_path
from tests.builders import (
    SYMBOLS,
    archive,
    at,
    chunks,
    make_df,
    marks,
    messages,
    payload,
    recording,
    window,
    write_tables,
)
from tests.compare import assert_rows, collect_tuples


def test_outlier_sample_affects_only_nearby_baselines(spark):
    values = [0.1, 0.3, 0.2, 0.5, 0.4] * 40
    values[20] = 1e18
    rows = collect_tuples(
        without_drift(archive(spark, [recording(1, fs=4)], chunks(1, values))),
        "sample_index",
        "baseline_mv",
    )
    expected = [2e17 if 18 <= index <= 22 else 0.3 for index in range(2, 198)]
    assert [baseline for _, baseline in sorted(rows)[2:-2]] == pytest.approx(
        expected, rel=1e-12
    )


def test_constant_offset_does_not_change_corrected_signal(spark):
    values = np.random.default_rng(0).normal(0, 1, 5000)
    ecg_archive = archive(
        spark,
        [recording(1), recording(2)],
        chunks(1, values.tolist()) + chunks(2, list(values + 1e6)),
    )
    corrected = np.array(
        sorted(
            collect_tuples(
                without_drift(ecg_archive), "record_id", "sample_index", "corrected_mv"
            )
        )
    )[:, 2]
    assert np.abs(corrected[:5000] - corrected[5000:]).max() < 1e-9


def test_outlier_rate_has_no_effect_after_leaving_baseline_window(spark):
    later_windows = [window(25 * 3600 + 30 * step) for step in range(13)]
    lake = make_df(
        spark, schemas.LAKE_WINDOW, [window(0, heart_rate_bpm=1e20), *later_windows]
    )
    assert_rows(
        compare_to_baseline(lake).dropna().select("baseline_windows", "baseline_bpm"),
        [(12, 70.0)],
    )
    lake = make_df(
        spark,
        schemas.LAKE_WINDOW,
        [window(0, heart_rate_bpm=1e20), window(4000), window(4005)],
    )
    assert_rows(onset_examples(lake).select("past_rate"), [(-1.0,), (-1.0,), (70.0,)])


def test_turbulence_risk_class_requires_five_valid_ventricular_beats(spark):
    def make_beats(record_id, post_intervals, repeats):
        beats = [
            (800, "N"),
            (800, "N"),
            (800, "N"),
            (500, "V"),
            (1100, "N"),
            *((rr_ms, "N") for rr_ms in post_intervals),
        ] * repeats
        return marks(
            record_id,
            zip(
                accumulate(rr_ms for rr_ms, _ in beats), (symbol for _, symbol in beats)
            ),
        )

    # A drop from 800 ms to 760 ms gives a turbulence onset of -5%. The steepest five-interval slope is 10 ms per beat.
    healthy = [760, 760, 770, 780, 790] + [800] * 10
    blunted = [808] * 15
    abrupt_change = [700, 901] + [800] * 13
    out_of_range = [800, 900, 961, 900] + [800] * 11
    cases = {
        1: (healthy, 5),
        2: (blunted, 5),
        3: (blunted, 4),
        4: (abrupt_change, 5),
        5: (out_of_range, 5),
    }
    annotations = [
        row for record_id, case in cases.items() for row in make_beats(record_id, *case)
    ]
    ecg_archive = archive(
        spark,
        [recording(record_id, fs=1000) for record_id in cases],
        annotations=annotations,
    )
    assert_rows(
        compute_turbulence(ecg_archive),
        [(1, 5, -5.0, 10.0, 0), (2, 5, 1.0, 0.0, 2), (3, 4, 1.0, 0.0, None)],
    )


def test_check_archive_counts_integrity_violations(spark):
    signal = (
        chunks(1, [0.0] * 10, size=5)
        + chunks(1, [0.0] * 5, start=20) * 3
        + chunks(9, [0.0] * 2)
    )
    annotations = marks(
        1, [(3, "N"), (3, "V"), (-1, "N"), (100, "N"), (7, "?"), (8, None)]
    )
    ecg_archive = archive(
        spark,
        [recording(1, sig_len=100), recording(2)],
        signal,
        annotations + annotations[:1],
    )
    expected = [
        (1, True, 15, 1, 2, 6, 2, 2, 1),
        (2, True, 0, 0, 0, 0, 0, 0, 0),
        (9, False, 2, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(check_archive(ecg_archive), expected)


def test_clock_skew_is_classified_by_minimum_delay(spark):
    event_times = {
        "fast": [101.5, 90],
        "on the limit": [101, 85, 84],
        "slow": [84.5, 40],
    }
    payloads = [
        payload(second, device_id=device)
        for device, seconds in event_times.items()
        for second in seconds
    ]
    clock_skew = detect_clock_skew(
        to_samples(make_df(spark, schemas.MESSAGE, messages(payloads, arrived=100)))
    )
    expected = [
        ("fast", 2, 0, -1.5, 10.0, "ahead"),
        ("on the limit", 3, 1, -1.0, 16.0, "in_step"),
        ("slow", 2, 2, 15.5, 60.0, "behind"),
    ]
    assert_rows(clock_skew.drop("arrival_date"), expected)


def test_capture_builds_archive_from_messages_and_overwrites_on_rerun(spark, tmp_path):
    readings = [
        (59, 5, 0.1),
        (60, 6, 0.2),
        (660, 9, 0.3),
        (661, 9, 0.4),
        (1261.000001, 10, 0.5),
        (1, -1, 0),
        (2, None, 0),
    ]
    payloads = [
        payload(second, sample_index=index, channel_0=mv, channel_1=-mv)
        for second, index, mv in readings
    ]
    payloads += [
        payload(60, sample_index=6, channel_0=0.25, annotation="V", sampling_rate=50),
        payload(0, None),
    ]
    samples = to_samples(make_df(spark, schemas.MESSAGE, messages(payloads)))
    for _ in range(2):
        ecg_archive = capture(
            samples, make_df(spark, schemas.SYMBOL, SYMBOLS), str(tmp_path)
        )

    assert (
        len({*collect_tuples(ecg_archive.recordings, "record_id")})
        == len({*collect_tuples(ecg_archive.recordings, "record_name")})
        == 3
    )
    annotated_samples = get_annotated_samples(ecg_archive).join(
        ecg_archive.recordings, "record_id"
    )
    assert_rows(
        annotated_samples.select(
            "started_at",
            "fs",
            "sig_len",
            "sample_index",
            "channel_0",
            "channel_1",
            "annotation",
        ),
        [
            (at(59), 50, 5, 0, 0.1, -0.1, ""),
            (at(59), 50, 5, 1, 0.25, None, "V"),
            (at(59), 50, 5, 4, 0.3, -0.3, ""),
            (at(661), 360, 1, 0, 0.4, -0.4, ""),
            (at(1261.000001), 360, 1, 0, 0.5, -0.5, ""),
        ],
    )
    reasons = read_folder(
        spark,
        table_path(tmp_path, QUARANTINE_TABLE),
        schemas.build_schema(reason=schemas.STRING),
    )
    assert_rows(reasons, [("negative_index",), ("no_index",), ("no_patient",)])


def test_erase_removes_only_target_patient_from_all_tables(spark, tmp_path):
    erased_payloads = [
        payload(0, "gone", timestamp=None),
        payload(0, "gone").replace(b"gone", rb"gone"),
    ]
    retained_payloads = [payload(0, "Gone"), payload(0, "gone")[:-1], None]
    source = write_tables(
        tmp_path / "source",
        sample_messages=messages([b"junk"], key="gone")
        + messages(erased_payloads + retained_payloads, key=None),
        window_history=[window(0, "gone"), window(0, None), window(0, "gone ")],
        daily_reports=[
            {"top_patient": "gone", "total_alerts": 3},
            {"top_patient": "a"},
        ],
        recordings=[recording(1, patient_id="gone"), recording(2)],
        signal_chunks=chunks(1, [0.0]) * 2 + chunks(2, [0.0]) * 2 + chunks(3, [0.0]),
        long_recordings=[recording(2, patient_id="gone")],
        rhythm_changes=marks(1, [(0, None)]) + marks(2, [(0, None)]),
    )
    tables = load_patient_tables(spark, source)
    tables["recordings"] = tables["recordings"].withColumn("ward", lit("B"))
    expected = dict.fromkeys(PATIENT_TABLES, (0, 0, 0, 0)) | {
        "sample_messages": (6, 3, 0, 3),
        "window_history": (3, 1, 0, 2),
        "daily_reports": (2, 0, 1, 2),
        "recordings": (2, 1, 0, 1),
        "signal_chunks": (5, 2, 0, 3),
        "long_recordings": (1, 1, 0, 0),
        "rhythm_changes": (2, 1, 0, 1),
    }
    assert_rows(
        erase(["gone"], tables, str(tmp_path / "once")),
        [(name, *row) for name, row in expected.items()],
    )

    cleaned = load_patient_tables(spark, str(tmp_path / "once"))
    assert_rows(
        cleaned["daily_reports"].select("top_patient", "total_alerts"),
        [(None, 3), ("a", None)],
    )
    assert_rows(cleaned["recordings"].select("record_id", "ward"), [(2, "B")])
    expected_on_rerun = [(name, row[3], 0, 0, row[3]) for name, row in expected.items()]
    assert_rows(erase(["gone"], cleaned, str(tmp_path / "once")), expected_on_rerun)
