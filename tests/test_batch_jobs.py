"""Tests for batch job output, reporting and safe reruns."""

import json
import math
import sys
import threading

from pyspark.sql.functions import assert_true, lit

from pulseweave import schemas
from pulseweave.operators.decoding import to_samples
from pulseweave.operators.windows import (
    SlidingWindowSpec,
    classify,
    compute_window_metrics,
)
from pulseweave.plans.alerts.integrity import repair_copy
from pulseweave.plans.archive.exploration import explore, heart_rates
from pulseweave.plans.archive.files import check_files, list_files, log_check_results
from pulseweave.plans.archive.publishing import publish, build_requests
from pulseweave.plans.lake.dashboard import LiveDashboard, refresh_dashboard
from pulseweave.plans.lake.upkeep import compact
from pulseweave.plans.messages.detection import reprocess
from pulseweave.plans.messages.transport import audit_offsets
from pulseweave.plans.waveform.samples import classify_recording_windows
from pulseweave.sinks.folders import read_folder
from pulseweave.sources.topic import FolderTopic
from tests.builders import (
    UTC_START,
    alert,
    make_alerting_window,
    archive,
    at,
    chunks,
    make_df,
    make_heartbeat_payloads,
    marks,
    messages,
    recording,
    window,
)
from tests.compare import assert_rows, collect_tuples


def test_reprocessing_overwrites_previous_run_and_populates_dashboard(spark, tmp_path):
    lake_path = str(tmp_path / "lake")
    alerts_path = str(tmp_path / "alerts")
    for payloads in (
        make_heartbeat_payloads(86_400, 86_460, "first"),
        make_heartbeat_payloads(0, 119, "second", every_s=2),
    ):
        lake_df = reprocess(
            to_samples(make_df(spark, schemas.MESSAGE, messages(payloads))),
            lake_path,
            alerts_path,
        )
    alerts_df = read_folder(spark, alerts_path, schemas.STORED_ALERT)
    assert (
        collect_tuples(read_folder(spark, lake_path, schemas.LAKE_WINDOW), "patient_id")
        == [("second",)] * 29
    )
    assert_rows(
        alerts_df.select("window_start"),
        collect_tuples(lake_df.filter("requires_alert"), "window_start"),
    )

    dashboard = refresh_dashboard(
        spark, lake_path, alerts_path, window_limit=10, alert_limit=9
    )
    expected_kpis = [("windows", 10), ("patients", 1), ("alerts", 9), ("critical", 9)]
    assert_rows(
        dashboard.panels.filter("panel = 'kpi'").drop("panel"),
        [(*row, "00:01:55") for row in expected_kpis],
    )
    assert (dashboard.heart_rates.count(), dashboard.displayed_alerts.count()) == (
        10,
        8,
    )


def test_dashboard_shows_zeros_when_tables_are_missing(spark, tmp_path):
    panels_df = refresh_dashboard(spark, str(tmp_path / "absent"), str(tmp_path)).panels
    assert_rows(
        panels_df,
        [
            ("kpi", metric, 0, "—")
            for metric in ("windows", "patients", "alerts", "critical")
        ],
    )


def test_dashboard_passes_alert_limit_and_retries_failed_read(spark):
    lake_df = make_df(spark, schemas.LAKE_WINDOW, [window(0)])
    alerts_df = make_df(spark, schemas.STORED_ALERT, [alert(1, 0)])
    requested_limits = []
    stop_event = threading.Event()

    def read_alerts(limit):
        requested_limits.append(limit)
        if len(requested_limits) == 3:
            stop_event.set()
        return alerts_df.filter(assert_true(lit(len(requested_limits) != 2)).isNull())

    snapshots = LiveDashboard(spark, lambda _: lake_df, read_alerts).refreshes(
        stop_event, every_s=0
    )
    outcomes = [
        (
            snapshot.lake_ok,
            snapshot.alerts_ok,
            snapshot.heart_rates.count(),
            snapshot.displayed_alerts.count(),
        )
        for snapshot in snapshots
    ]
    assert (
        outcomes == [(True, True, 1, 1), (True, False, 1, 0), (True, True, 1, 1)]
        and requested_limits == [200] * 3
    )


def test_compaction_keeps_latest_rows_intact_and_is_idempotent(spark, tmp_path):
    latest_rows = [
        window(-5, None, processing_ts=at(99), sample_count=7),
        make_alerting_window(0, processing_ts=at(99)),
    ]
    lake_df = make_df(
        spark, schemas.LAKE_WINDOW, [window(-5, None), window(0), *latest_rows]
    )
    assert (
        collect_tuples(compact(lake_df, str(tmp_path)), "rows_before", "rows_after")
        == [(2, 1)] * 2
    )
    assert len(list(tmp_path.glob("*/window_date=*"))) == 2

    compacted_df = read_folder(spark, str(tmp_path), schemas.LAKE_WINDOW)
    assert_rows(
        compacted_df.drop("window_date"),
        collect_tuples(make_df(spark, schemas.LAKE_WINDOW, latest_rows)),
    )
    assert (
        collect_tuples(
            compact(compacted_df, str(tmp_path)), "rows_before", "rows_after"
        )
        == [(1, 1)] * 2
    )


def test_repair_assigns_unused_ids_and_is_idempotent(spark, tmp_path):
    lake_df = make_df(
        spark,
        schemas.LAKE_WINDOW,
        [make_alerting_window(start_s) for start_s in (0, 5, 10, 15)],
    )
    alerts = [alert(1, 0), alert(7, 0), alert(3, 5, severity="Low"), alert(4, 500)]
    repaired_df = repair_copy(
        make_df(spark, schemas.STORED_ALERT, alerts), lake_df, str(tmp_path)
    )
    expected_actions = {
        3: "updated",
        4: "unmatched",
        7: "kept",
        8: "inserted",
        9: "inserted",
    }
    assert dict(collect_tuples(repaired_df, "alert_id", "action")) == expected_actions
    rerun_df = repair_copy(repaired_df, lake_df, str(tmp_path))
    assert dict(collect_tuples(rerun_df, "alert_id", "action")) == dict.fromkeys(
        expected_actions, "kept"
    ) | {4: "unmatched"}


def test_publish_includes_all_fields_and_reports_unknown_recordings(
    spark, tmp_path, job_log
):
    source_archive = archive(
        spark,
        [recording(1)],
        chunks(1, [math.nan, math.inf, None, 0.5]),
        marks(1, [(1, "N"), (1, "V")]),
    )
    topic = FolderTopic(str(tmp_path))
    requests_df = build_requests(spark, ["r1", "R1"], UTC_START, max_samples=3)
    summary_df = publish(requests_df, source_archive, topic)
    assert_rows(
        summary_df.select("record_name", "status", "published"),
        [("r1", "ready", 3), ("R1", "not_found", 0)],
    )
    assert "published 3 samples" in job_log.text and "'R1'" in job_log.text

    keys, values = zip(
        *collect_tuples(
            topic.read(spark).orderBy("topic_partition", "log_offset"),
            "msg_key",
            "msg_value",
        )
    )
    payloads = [json.loads(value) for value in values]
    assert keys == ("a",) * 3 and [payload["channel_0"] for payload in payloads] == [
        0,
        sys.float_info.max,
        None,
    ]
    assert payloads[1] == {
        "patient_id": "a",
        "device_id": "wearable_a",
        "timestamp": "2026-03-01T00:00:00.002778+00:00",
        "sample_index": 1,
        "channel_0": sys.float_info.max,
        "channel_1": -sys.float_info.max,
        "sampling_rate": 360,
        "annotation": "V",
        "annotation_label": "label of V",
        "is_arrhythmia": True,
    }

    publish(requests_df, source_archive, topic)
    assert collect_tuples(
        audit_offsets(topic.read(spark)), "message_count", "lost_offsets"
    ) == [(6, 0)]


def test_published_and_archived_recordings_produce_same_windows(spark, tmp_path):
    beats = [(index, "V" if index == 1500 else "N") for index in range(0, 4200, 50)]
    signal = chunks(1, [math.sin(index / 9) for index in range(4200)])
    source_archive = archive(spark, [recording(1, fs=70)], signal, marks(1, beats))
    topic = FolderTopic(str(tmp_path))
    publish(build_requests(spark, ["r1"], UTC_START), source_archive, topic)
    topic_windows_df = classify(compute_window_metrics(to_samples(topic.read(spark))))
    assert_rows(
        topic_windows_df.drop("patient_id"),
        collect_tuples(classify_recording_windows(source_archive).drop("record_id")),
    )


def test_explore_skips_unknown_recording_names(spark, job_log):
    headers = [recording(record_id, fs=2, sig_len=80) for record_id in (1, 2)]
    signal = chunks(1, [0.0, 0.1, 0.2, math.nan, 0.4]) + chunks(2, [9.0] * 5)
    source_archive = archive(
        spark,
        headers,
        signal,
        marks(1, [(3, "N"), (3, "~"), (65, "N")]) + marks(2, [(3, "V")]),
    )
    result = explore(source_archive, ["r1", "absent"], strip_s=(1, 2))
    assert "'absent'" in job_log.text
    assert_rows(
        result.overview.select("record_name", "annotation_count", "mean_bpm"),
        [("r1", 3, 2.0)],
    )
    assert_rows(
        result.symbols.select("label", "annotation_count"),
        [("short N", 2), ("short ~", 1)],
    )
    assert_rows(result.heart_rates, [(1, 0, 1, 2.0), (1, 5, 1, 2.0)])
    assert_rows(result.strips, [(1, 0, 0.0, 0.2, ""), (1, 1, 0.5, None, "N,~")])


def test_heart_rates_use_sliding_window_spec(spark):
    source_archive = archive(
        spark,
        [recording(1, fs=1, sig_len=25)],
        annotations=marks(1, [(5, "N"), (6, "N"), (9, "N")]),
    )
    assert_rows(
        heart_rates(source_archive, SlidingWindowSpec(10, 6)),
        [(1, 0, 3, 18.0), (1, 6, 2, 12.0), (1, 12, 0, 0.0)],
    )


def test_check_files_reports_missing_files_from_directory_listing(
    spark, tmp_path, job_log
):
    for name in ("r1.dat", "r1.hea", "r1.atr", "r 2.hea", "r 2.DAT"):
        (tmp_path / name).write_bytes(bytes(0 if name == "r1.atr" else 512))
    recordings_df = make_df(
        spark, schemas.RECORDING, [recording(1), recording(2, record_name="r 2")]
    )
    checks_df = check_files(recordings_df, list_files(spark, str(tmp_path)))
    assert_rows(
        checks_df,
        [
            (1, "r1", True, "", 0.5, 0.5, 0.0),
            (2, "r 2", False, "dat,atr", None, 0.5, None),
        ],
    )
    assert (
        log_check_results(checks_df) == (1, 1)
        and "1 recordings passed, 1 failed" in job_log.text
    )
