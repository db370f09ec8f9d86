"""A small, seeded, synthetic dataset covering the edge cases that the tables allow.

It includes values exactly on thresholds, sequences that cross the operators' block boundaries, a skewed key,
unevenly sized chunks, and nulls in every nullable column.
"""

import datetime as dt
import math
import random
from pathlib import Path

from pulseweave.operators.beats import BEAT_SPAN
from tests.builders import (
    alert,
    at,
    chunks,
    marks,
    payload,
    recording,
    window,
    write_tables,
)

NAN, INF = math.nan, math.inf
MICROSECOND_S = 1e-6
PATIENTS = [
    "hot",
    "hot",
    "hot",
    "Hot",
    "b ",
    "Süd",
    "😀",
    "Ｚ",
    "",
    "a-name-that-is-far-too-long",
]
ARRHYTHMIA_TYPES = [
    "Normal",
    "Bradycardia",
    "Bradycardia",
    "Tachycardia",
    "Possible_AFib",
    "bradycardia",
]
SEVERITIES = ["Low", "Medium", "High", "Critical", "Critical", "CRITICAL", "High "]
HEART_RATES = [
    0.0,
    39.9,
    40.0,
    59.9,
    60.0,
    72.25,
    72.75,
    100.0,
    100.1,
    150.0,
    150.1,
    NAN,
    INF,
    -INF,
]
SYMBOL_LISTS = ["", "", "", "", "V", "e", "A,V", "e, V", "v", "VT", ",j"]
FILE_NAMES = [
    "r0.dat",
    "r0.hea",
    "r0.atr",
    "r1.DAT",
    "r1.hea",
    "r2.atr.tmp",
    "r2.dat\n",
    " r3.hea",
    "r4.atr",
    ".dat",
]

# Synthetic payloads that are deliberately malformed.
INVALID_DATE_PAYLOAD = b'{"timestamp": "2026-02-30T00:00:00"}'
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"ok",
    b"[1]",
    b"{}",
    b"null",
    b'{"a": 1',
    b"\xff{}",
    INVALID_DATE_PAYLOAD,
]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows, offsets = [], [0, 2**18 - 50, 10**12]
    for patient in [*PATIENTS, None]:
        send_time_s = rng.choice([-400, -100, 86_000, 2 * 86_400 - 100])
        for index in range(rng.randint(100, 200)):
            send_time_s += rng.choices(
                [
                    0,
                    0.5,
                    1,
                    1.5,
                    15,
                    30,
                    30 + MICROSECOND_S,
                    60,
                    600,
                    600 + MICROSECOND_S,
                ],
                [5, 90, 30, 9, *[1] * 6],
            )[0]
            event_time_s = (
                send_time_s
                - rng.choices([0, 15, 15 + MICROSECOND_S, 40, 5000], [60, 2, 2, 2, 1])[
                    0
                ]
            )
            for copy_index in range(rng.choices([1, 2, 3], [20, 2, 1])[0]):
                value = payload(
                    event_time_s,
                    patient,
                    sample_index=rng.choice([index] * 9 + [None, "7"]),
                    channel_0=rng.choice([rng.gauss(0, 0.8)] * 9 + [None, "NaN"]),
                    sampling_rate=rng.choice([1, 1, 2, 2, 0, -5, None]),
                    annotation=rng.choices(
                        ["", "N", "V", "a", "e", "~", None], [40, 60, 1, 1, 1, 2, 2]
                    )[0],
                    is_arrhythmia=rng.choices(
                        [False, True, None, "true"], [6, 3, 1, 1]
                    )[0],
                )
                partition = rng.randrange(3)
                offsets[partition] += rng.choices([1, 2, 2**19], [50, 2, 1])[0]
                rows.append(
                    {
                        "topic_partition": partition,
                        "log_offset": offsets[partition],
                        "arrived_at": at(
                            math.ceil(send_time_s / 2) * 2
                            + copy_index * rng.choice([0, 20, 90_000])
                        ),
                        "msg_key": patient if rng.random() < 0.95 else None,
                        "msg_value": (
                            value
                            if rng.random() < 0.96
                            else rng.choice(
                                [*MALFORMED_PAYLOADS, value + b" x", value * 2]
                            )
                        ),
                    }
                )
    return rows


def _generate_archive(rng: random.Random) -> dict[str, list[dict]]:
    recordings, signal, annotations = [], [], []
    for record_id, fs in enumerate([360, 128, 250, 7, 1, 100, 360, 360]):
        header = {
            "patient_id": rng.choice(PATIENTS[2:6]),
            "started_at": at(rng.choice([-40, 0]) * 86_400 - rng.random()),
            "sig_len": [
                BEAT_SPAN + 9000,
                40 * fs,
                31 * fs - 1,
                BEAT_SPAN,
                30_000,
                0,
                99_999,
                5,
            ][record_id],
            "sig_name": rng.choice([["I", "II"], [None], [], None]),
            "rhythm_label": rng.choice(["sinus", "fibrillation", None]),
        }
        if record_id != 7:
            recordings.append(recording(record_id, fs, **header))
        if record_id == 6:
            continue
        for centre in (300, BEAT_SPAN):
            start = centre - 1500
            while start < centre + 3500:
                size = rng.choice([1, 35, 720, 720, 2500])
                edge_values = rng.choice([[], [None, NAN, INF, -INF], [5.115, -5.12]])
                values = [
                    (
                        rng.choice(edge_values)
                        if edge_values and rng.random() < 0.01
                        else rng.gauss(0, 1)
                    )
                    for _ in range(size)
                ]
                signal += chunks(
                    record_id, rng.choice([values, values, [0.1] * size]), start, size
                ) * rng.randint(1, 3)
                start += size + rng.choice([0, 0, 0, 1, 400])
            signal.append(
                {
                    "record_id": record_id,
                    "start_index": start,
                    "samples": rng.choice([[], [None]]),
                }
            )

        indexed_symbols = []
        for index in (-2 * fs, BEAT_SPAN - 20 * fs, 3 * BEAT_SPAN - 9 * fs):
            for _ in range(14):
                rr_interval_s = rng.choice([0.3, 0.6, 0.6, 1])
                for symbol in rng.choice(
                    [
                        "N" * 25,
                        "NLR" * 4,
                        "VEFV",
                        "NVNVNVNNVNNV",
                        "V~VV",
                        "AaJ/|",
                        [None],
                    ]
                ):
                    rr_samples = round(rr_interval_s * fs) + rng.randint(0, fs // 10)
                    index += rng.choices(
                        [rr_samples, 0, 2 * fs, 2 * fs + 1], [40, 1, 1, 1]
                    )[0]
                    indexed_symbols.append((index, symbol))
        # Add an isolated premature beat on a block's last sample, with a rhythm that slows after the compensatory pause.
        premature_index = 5 * BEAT_SPAN - 1
        beat_offsets_s = [
            -2.5,
            -1.5,
            -0.5,
            *(1.5 + 0.9 * beat + 0.01 * beat**2 for beat in range(16)),
        ]
        indexed_symbols += [
            (premature_index, "V"),
            *(
                (premature_index + round(offset_s * fs), "N")
                for offset_s in beat_offsets_s
            ),
        ]
        record_annotations = marks(record_id, indexed_symbols)
        annotations += record_annotations + rng.sample(record_annotations, 20)

    record_names = ["r0"] * 9 + ["r1", "r3", "r5", "r6", "r7", "R0", " r1", None]
    requests = [
        {
            "request_id": request_id,
            "record_name": name,
            "max_samples": max_samples,
            "requested_at": at(rng.random()),
        }
        for request_id, (name, max_samples) in enumerate(
            zip(record_names, [None, 0, 1, -3, 721, BEAT_SPAN + 5] * 3)
        )
    ]
    files = [
        {
            "file_name": name,
            "size_bytes": rng.choice([0, 256, 768, 1280, 99_999]),
            "modified_at": at(0),
        }
        for name in FILE_NAMES
    ]
    return {
        "recordings": recordings,
        "signal_chunks": signal,
        "beat_annotations": annotations,
        "replay_requests": requests,
        "raw_files": files,
    }


def _generate_lake_windows(rng: random.Random) -> list[dict]:
    rows = {}
    for patient in [*PATIENTS, None]:
        start_s = rng.choice([-20, -3, -2, -1]) * 86_400 - 60
        for _ in range(12):
            start_s += rng.choice(
                [0, 0, 0, 2, 25, 30, 295, 3600 - start_s % 3600 - 20, 86_400 - 30]
            )
            segment_columns = {
                "heart_rate_bpm": rng.choice(
                    [*HEART_RATES, 50.0, 50.0, 70.0, 72.0, 120.0]
                ),
                "arrhythmia_type": rng.choice([*ARRHYTHMIA_TYPES, None]),
                "requires_alert": rng.choice([True, True, False, False, None]),
            }
            for _ in range(rng.choice([1, 6, 7, 15])):
                start_s += 5
                for delay in rng.choices(
                    [[50], [50, 50 + MICROSECOND_S], [50, 400, 90_000]], [30, 1, 1]
                )[0]:
                    rows[patient, start_s, delay] = window(
                        start_s,
                        patient,
                        processing_ts=at(start_s + delay),
                        sample_count=rng.choices(
                            [10800, 9720, 9719, 5400, 0], [40, 9, 1, 1, 1]
                        )[0],
                        beat_count=rng.choices([27, 15, 3, 2], [20, 20, 9, 1])[0],
                        mean_channel_0=rng.choice([rng.gauss(0, 1)] * 9 + [None, NAN]),
                        std_channel_0=rng.random(),
                        rr_std_ms=rng.choice(
                            [20.0, 50.0, 100.0, 100.01, 150.01, None, NAN]
                        ),
                        arrhythmia_types=rng.choice(SYMBOL_LISTS),
                        severity=rng.choice([*SEVERITIES[:4], None]),
                        **segment_columns,
                    )
    return list(rows.values())


def _generate_alerts(rng: random.Random, lake_windows: list[dict]) -> list[dict]:
    rows = []
    alert_ids = iter(rng.sample(range(10**6), 3 * len(lake_windows)))
    for window_row in lake_windows:
        num_alerts = rng.choices(
            [0, 1, 3], [1, 8, 1] if window_row["requires_alert"] else [9, 1, 0]
        )[0]
        for _ in range(num_alerts if window_row["patient_id"] is not None else 0):
            delay = dt.timedelta(
                seconds=rng.choice(
                    [-MICROSECOND_S, 0, 3, 3, 59, 60, 60 + MICROSECOND_S]
                )
            )
            non_null_columns = {
                name: value for name, value in window_row.items() if value is not None
            }
            manual_edits = {
                "severity": rng.choice(SEVERITIES),
                "window_end": window_row["window_start"],
                "confidence": rng.choice([None, NAN, 1.0, 1.5]),
                "heart_rate_bpm": None,
                "beat_count": rng.choice([None, -1]),
                "created_at": None,
            }
            overrides = dict(
                rng.sample(sorted(manual_edits.items()), rng.choice([0, 0, 0, 1, 2]))
            )
            rows.append(
                alert(next(alert_ids), 0)
                | non_null_columns
                | {"created_at": window_row["processing_ts"] + delay}
                | overrides
            )
    return rows


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write every table in random row order across several files, and return the data directory."""
    rng = random.Random(seed)
    lake_windows = _generate_lake_windows(rng)
    metrics = [
        row | {"metric_id": metric_id} for metric_id, row in enumerate(lake_windows)
    ]
    metrics += [
        metrics[0],
        metrics[1] | {"metric_id": -1, "beat_count": None, "arrhythmia_types": None},
    ]
    reports = [
        {
            "summary_id": 50 + day,
            "report_date": at(day * 86_400).date(),
            "total_alerts": rng.choice([None, 5]),
            "generated_at": [None, at(day * 86_400 + 100), at(10**7)][day % 3],
        }
        for day in (-30, -20, -19, -4, -3, -2, 0)
    ]
    tables = {
        "sample_messages": _generate_messages(rng),
        "window_history": lake_windows,
        "window_metrics": metrics,
        "alert_log": _generate_alerts(rng, lake_windows),
        "daily_reports": reports,
        **_generate_archive(rng),
    }
    return write_tables(
        data_dir,
        files=3,
        **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()},
    )
