"""Tests for the monitor stream: restarts, crashes, sink outages, late data and graceful shutdown."""

import datetime as dt
import re
import sys
import threading
from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from pulseweave import schemas
from pulseweave.functions.rules import Thresholds
from pulseweave.operators.decoding import to_samples
from pulseweave.operators.inference import infer_annotations
from pulseweave.operators.windows import (
    SlidingWindowSpec,
    classify,
    compute_window_metrics,
)
from pulseweave.plans.messages.detection import detect_without_annotations
from pulseweave.sinks.alert_stores import FolderAlertStore
from pulseweave.sinks.delivery import AlertDelivery
from pulseweave.sources.topic import FolderTopic, load_samples
from pulseweave.streaming.event_clock import with_stream_time
from pulseweave.streaming.monitor import (
    DEFAULT_SETTINGS,
    Monitor,
    MonitorOutputs,
    MonitorSettings,
)
from pulseweave.streaming.monitor_runs import (
    catch_up,
    read_lake_with_alert_counts,
    stream_progress_report,
    stream_raw_signal_monitor,
)
from pulseweave.streaming.windowing import AnnotatedWindowing
from tests.builders import (
    add_file,
    at,
    make_heartbeat_payloads,
    messages,
    payload,
    make_waveform,
    write_tables,
)
from tests.compare import assert_rows, get_physical_plan, collect_tuples, wait_until

pytestmark = pytest.mark.usefixtures("two_partitions")


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def send(tmp_path):
    return lambda payloads: add_file(
        tmp_path / "topic", schemas.MESSAGE, messages(payloads)
    )


@pytest.fixture
def outputs(tmp_path):
    return MonitorOutputs(
        str(tmp_path / "monitor"), progress_path=str(tmp_path / "progress")
    )


def assert_equals_batch_run(spark, monitor, topic, closed_s, settings=DEFAULT_SETTINGS):
    """Assert that the lake matches the closed windows of a batch run, with one alert per alerting window."""
    samples_df = to_samples(topic.read(spark))
    annotated_df = infer_annotations(samples_df) if settings.infer_beats else samples_df
    batch_df = classify(
        compute_window_metrics(annotated_df, shape=settings.shape), settings.limits
    )
    expected = [
        (*row, int(row[-1]))
        for row in collect_tuples(batch_df)
        if row[2] <= at(closed_s)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        read_lake_with_alert_counts(monitor).select(*batch_df.columns, "alert_rows"),
        expected,
    )


def test_restart_recovers_open_windows_and_is_idempotent(spark, topic, send, outputs):
    send(
        [
            *make_heartbeat_payloads(0, 52),
            *make_heartbeat_payloads(0, 52, None),
            b"not a sample",
        ]
    )
    assert_equals_batch_run(spark, catch_up(spark, topic, outputs), topic, closed_s=37)
    send(make_heartbeat_payloads(53, 120, every_s=2))
    catch_up(spark, topic, outputs)
    monitor = catch_up(spark, topic, outputs)
    assert_equals_batch_run(spark, monitor, topic, closed_s=104)
    alert_ids = collect_tuples(monitor.alerts.store.read(), "alert_id")
    assert len(set(alert_ids)) == len(alert_ids)
    assert sorted(
        collect_tuples(monitor.progress.read(), "batch_id", "messages_read")
    ) == [(0, 107), (1, 0), (2, 34), (3, 0)]


@pytest.mark.parametrize("alerts_were_written", [False, True])
def test_crash_after_lake_write_causes_no_data_loss_or_duplicates(
    spark, topic, send, outputs, monkeypatch, alerts_were_written
):
    original_screen_and_send = AlertDelivery.screen_and_send

    def simulate_crash(*args):
        if alerts_were_written:
            original_screen_and_send(*args)
        raise RuntimeError("power cut")

    send(make_heartbeat_payloads(0, 60) + make_heartbeat_payloads(0, 60, "x" * 21))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AlertDelivery, "screen_and_send", simulate_crash)
        catch_up(spark, topic, outputs)
    assert_equals_batch_run(spark, catch_up(spark, topic, outputs), topic, closed_s=45)


def test_micro_batch_is_recomputed_after_cache_loss(
    spark, topic, send, outputs, monkeypatch
):
    monkeypatch.setattr("pulseweave.streaming.monitor.cached", nullcontext)
    send(make_heartbeat_payloads(0, 60))
    catch_up(spark, topic, outputs)
    send(make_heartbeat_payloads(61, 70))
    assert_equals_batch_run(spark, catch_up(spark, topic, outputs), topic, closed_s=55)


def test_alert_store_failure_does_not_stop_stream(
    spark, topic, send, outputs, monkeypatch
):
    def raise_disk_full(store, alerts):
        raise OSError("disk full")

    send(make_heartbeat_payloads(0, 60))
    with monkeypatch.context() as patch:
        patch.setattr(FolderAlertStore, "add", raise_disk_full)
        monitor = catch_up(spark, topic, outputs)
    assert max(
        collect_tuples(
            monitor.progress.read(),
            "windows_written",
            "alerts_written",
            "alerts_parked",
        )
    ) == (9, 0, 5)
    assert monitor.alerts.replay() == 5
    assert_equals_batch_run(spark, monitor, topic, closed_s=45)


def test_extreme_but_valid_messages_do_not_stop_stream(spark, topic, send, outputs):
    # Synthetic readings from a malfunctioning device.
    outliers = [
        payload(second, "b", channel_0=sys.float_info.max * sign)
        for second in (1, 2, 7)
        for sign in (1, 1, -1)
    ]
    outliers += [
        payload(0, "b", timestamp=ts)
        for ts in ("0001-01-01T00:00:00+18:00", "9999-12-31T23:59:59-18:00")
    ]
    send(make_heartbeat_payloads(0, 60) + outliers)
    monitor = catch_up(spark, topic, outputs)
    assert dict(collect_tuples(monitor.lake.read().groupBy("patient_id").count())) == {
        "a": 18,
        "b": 7 + 6,
    }
    assert monitor.progress.read().filter("year(watermark) = 10000").count() == 1


def test_max_lead_prevents_future_timestamps_from_closing_windows(
    spark, topic, send, outputs
):
    send([*make_heartbeat_payloads(0, 60), payload(10**8, "ahead")])
    monitor = catch_up(spark, topic, outputs, MonitorSettings(max_lead_s=60))
    assert_equals_batch_run(spark, monitor, topic, closed_s=45)
    assert sorted(
        collect_tuples(monitor.progress.read(), "batch_id", "samples_too_far_ahead")
    ) == [(0, 1), (1, 0)]


def test_pre_epoch_timestamps_produce_windows(spark, topic, send, outputs):
    send(
        [
            payload(0, "reset", timestamp="1970-01-01T00:00:00+05:30"),
            *make_heartbeat_payloads(0, 60),
        ]
    )
    settings = MonitorSettings(SlidingWindowSpec(33, 11))
    monitor = catch_up(spark, topic, outputs, settings)
    starts_df = (
        monitor.lake.read()
        .filter("patient_id = 'reset'")
        .selectExpr("unix_seconds(window_start)")
    )
    assert_rows(starts_df, [(-19_822,), (-19_811,), (-19_800,)])
    assert_equals_batch_run(spark, monitor, topic, closed_s=45, settings=settings)


def test_samples_are_aggregated_into_panes_before_window_expansion(spark, topic, send):
    send(make_heartbeat_payloads(0, 1))
    samples_df = with_stream_time(to_samples(topic.stream(spark)), lateness_s=15)
    plan = get_physical_plan(
        AnnotatedWindowing(SlidingWindowSpec()).aggregate(samples_df)
    )
    operators = re.findall(r"\) (Expand|StateStoreSave)", plan)
    assert operators == ["StateStoreSave", "Expand", "StateStoreSave"]


@pytest.mark.parametrize(
    "count_stragglers, warned", [(False, []), (True, [20, 25, 30])]
)
def test_late_sample_counts_in_open_windows_only_when_enabled(
    spark, topic, send, outputs, count_stragglers, warned
):
    # The watermark is 45s when the beat at 32.5s arrives. Of its six windows, those starting at 20s or later are open.
    late_beat = payload(32.5, annotation="V", is_arrhythmia=True)
    for payloads in (
        make_heartbeat_payloads(0, 60),
        [late_beat, *make_heartbeat_payloads(61, 80)],
    ):
        send(payloads)
        monitor = catch_up(
            spark, topic, outputs, MonitorSettings(count_stragglers=count_stragglers)
        )
    expected = [
        (at(start), min(start + 30, 30) + (start in warned))
        for start in range(-25, 40, 5)
    ]
    assert_rows(monitor.lake.read().select("window_start", "beat_count"), expected)
    ventricular_df = monitor.alerts.store.read().filter(
        "arrhythmia_type = 'Ventricular_Premature_Contraction'"
    )
    assert sorted(collect_tuples(ventricular_df, "window_start")) == [
        (at(start),) for start in warned
    ]


def test_settings_reject_count_stragglers_with_infer_beats():
    with pytest.raises(ValueError, match="stragglers"):
        MonitorSettings(infer_beats=True, count_stragglers=True)


def test_window_spec_lateness_thresholds_and_rate_limit_are_configurable(
    spark, topic, send, outputs
):
    settings = MonitorSettings(
        SlidingWindowSpec(10, 4),
        lateness_s=2,
        limits=Thresholds(fast_bpm=55.0, slow_bpm=45.0),
    )
    send(make_heartbeat_payloads(0, 30))
    send(make_heartbeat_payloads(0, 30, "b"))
    monitor = catch_up(
        spark, FolderTopic(topic.path, max_files_per_batch=1), outputs, settings
    )
    assert_equals_batch_run(spark, monitor, topic, closed_s=28, settings=settings)
    input_metrics = collect_tuples(
        monitor.progress.read().orderBy("batch_id"), "messages_read", "backlog_messages"
    )
    assert input_metrics == [(31, 31), (31, 0)]


def test_beats_are_inferred_across_batches_gaps_and_restarts(
    spark, topic, send, outputs
):
    beats = [(0.8 * i + 0.4, "V" if i in (50, 170) else "N") for i in range(200)]
    signal = [
        payload(index / 100, channel_0=mv)
        for index, mv in enumerate(make_waveform(beats, 100, 160))
    ]
    settings = MonitorSettings(infer_beats=True)
    for payloads in (
        signal[:6000],
        signal[5500:9002] + signal[10_038:12_000],
        signal[12_000:],
    ):
        send(payloads[::-1])
        monitor = catch_up(spark, topic, outputs, settings)
    assert_equals_batch_run(spark, monitor, topic, closed_s=130, settings=settings)
    ventricular_df = monitor.alerts.store.read().filter(
        "arrhythmia_type = 'Ventricular_Premature_Contraction'"
    )
    assert_rows(
        ventricular_df.select("window_start"),
        [(at(start),) for start in range(15, 45, 5)],
    )


def test_streaming_windows_match_batch_for_stored_raw_signals(spark, medium_data):
    stream_df = stream_raw_signal_monitor(spark, medium_data)
    batch_rows = collect_tuples(detect_without_annotations(spark, medium_data))
    [(max_event_time,)] = collect_tuples(
        load_samples(spark, medium_data, ()).selectExpr("max(event_time)")
    )
    # A window is emitted only after the watermark delay plus two panes have passed since its end.
    assert_rows(
        stream_df,
        [
            row
            for row in batch_rows
            if row[2] <= max_event_time - dt.timedelta(seconds=15 + 10)
        ],
    )


def test_final_windows_of_idle_device_are_emitted(spark, topic, send, outputs):
    waveform = make_waveform([(0.5 * i + 0.25, "N") for i in range(120)], 100, 60)
    send(
        [
            *(payload(index / 100, channel_0=mv) for index, mv in enumerate(waveform)),
            payload(3600, "b"),
        ]
    )
    lake_df = catch_up(
        spark, topic, outputs, MonitorSettings(infer_beats=True)
    ).lake.read()
    expected = [
        (at(start), 2 * (min(start + 30, 60) - max(start, 0)))
        for start in range(-25, 60, 5)
    ]
    assert_rows(lake_df.select("window_start", "beat_count"), expected)


def test_running_monitor_consumes_new_messages_and_stops_on_request(
    spark, topic, send, outputs, job_log
):
    monitor = Monitor.on_topic(spark, topic, outputs, MonitorSettings(trigger_s=1))
    monitor_thread = threading.Thread(target=monitor.run)
    monitor_thread.start()
    try:
        send(make_heartbeat_payloads(0, 60))
        wait_until(lambda: "alerts_written=5" in job_log.text)
    finally:
        monitor.stop()
        monitor_thread.join(120)
    assert not monitor_thread.is_alive() and not spark.streams.active
    assert_equals_batch_run(spark, monitor, topic, closed_s=45)


def test_progress_report_accounts_for_every_message(spark, tmp_path):
    batches = [
        make_heartbeat_payloads(0, 59),
        make_heartbeat_payloads(60, 119),
        [None, *make_heartbeat_payloads(0, 58, "late")],
    ]
    rows = [
        row
        for day, batch in enumerate(batches)
        for row in messages(batch, day * 86_400, first_offset=60 * day)
    ]
    report_df = stream_progress_report(
        spark, write_tables(tmp_path, sample_messages=rows)
    ).orderBy("batch_id")

    input_metrics = collect_tuples(
        report_df.filter("messages_read > 0"),
        "messages_read",
        "backlog_messages",
        "watermark",
    )
    assert input_metrics == [(60, 120, None), (60, 60, at(44)), (60, 0, at(104))]
    dropped, windows, alerts = zip(
        *collect_tuples(
            report_df, "late_rows_dropped", "windows_written", "alerts_written"
        )
    )
    assert dropped[-1] > 0 and not any(dropped[:-1])
    assert (sum(windows), sum(alerts)) == (20, 5)
