"""Tests for the remaining streaming jobs. Each is restarted after every delivery and must still match its SQL spec."""

import math
import random
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from pulseweave import schemas
from pulseweave.functions.clock import SECOND
from pulseweave.operators.decoding import to_samples
from pulseweave.sinks.alert_stores import FolderAlertStore
from pulseweave.sinks.delivery import AlertDelivery
from pulseweave.sources.replay import Replay, assign_balanced_deliveries
from pulseweave.sources.tables import table_path
from pulseweave.sources.topic import load_samples
from pulseweave.sql_specs import load_sql
from pulseweave.streaming.boards import start_daily_counts, start_ward_board
from pulseweave.streaming.carried_state import KeyedStateStore
from pulseweave.streaming.cooldown import start_notifications
from pulseweave.streaming.delivery_watch import TICK_SCHEMA, start_delivery_watch
from pulseweave.streaming.forwarding import start_forwarding
from pulseweave.streaming.ingest import (
    count_outcomes,
    read_ingest_outputs,
    start_ingest,
)
from pulseweave.streaming.own_clock import start_own_clock_windows
from pulseweave.streaming.rate_windows import (
    start_deduplicated_windows,
    stream_deduplicated_windows,
    stream_late_data_cutoff,
)
from pulseweave.streaming.runner import start_file_sink
from pulseweave.streaming.sessions import (
    start_silence_alarms,
    start_wearing_sessions,
    stream_monitoring_sessions,
)
from tests.builders import (
    Inbox,
    alert,
    make_alerting_window,
    at,
    make_df,
    make_heartbeat_payloads,
    messages,
    payload,
    write_tables,
)
from tests.compare import assert_rows, assert_same_table, run_sql, collect_tuples

pytestmark = pytest.mark.usefixtures("two_partitions")

# Job name -> (start function, source table, columns used to order deliveries).
JOBS = {
    "stream_alert_cooldown": (
        start_notifications,
        "alert_log",
        ["window_start", "alert_id"],
    ),
    "stream_daily_counts": (start_daily_counts, "alert_log", []),
    "stream_patient_status": (start_ward_board, "window_history", []),
    "stream_silent_devices": (start_silence_alarms, "sample_messages", ["arrived_at"]),
    "stream_deduplicated_windows": (
        start_deduplicated_windows,
        "samples",
        ["event_time"],
    ),
    "stream_monitoring_sessions": (start_wearing_sessions, "samples", ["event_time"]),
    "stream_per_patient_lateness": (start_own_clock_windows, "samples", ["arrived_at"]),
}


def delete_last_commit(job_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def split_into_thirds(rows: list[dict], sort_columns: list[str]) -> list[list[dict]]:
    rows = sorted(rows, key=lambda row: [row[name] for name in sort_columns])
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def state_rows(job) -> int:
    return sum(
        operator["numRowsTotal"]
        for operator in job.query.lastProgress["stateOperators"]
    )


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_across_batch_splits_restarts_and_retries(
    spark, awkward_data, tmp_path, name
):
    start_job, table, sort_columns = JOBS[name]
    if table == "samples":
        schema = schemas.SAMPLE
        rows = load_samples(spark, awkward_data).toArrow()
    else:
        schema = schemas.TABLE_SCHEMAS[table]
        rows = pq.read_table(table_path(awkward_data, table))
    inbox = Inbox(spark, tmp_path / "inbox", schema)
    for index, delivery in enumerate(split_into_thirds(rows.to_pylist(), sort_columns)):
        inbox.add(delivery)
        job = start_job(inbox.stream, str(tmp_path), None).wait()
        if index == 1:
            delete_last_commit(tmp_path)
    assert_same_table(job.read(), run_sql(load_sql(name), awkward_data))


def test_ingest_writes_each_message_exactly_once(spark, awkward_data, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", schemas.MESSAGE)
    message_rows = pq.read_table(
        table_path(awkward_data, "sample_messages")
    ).to_pylist()
    for delivery in split_into_thirds(message_rows, []):
        inbox.add(delivery)
        start_ingest(inbox.stream, str(tmp_path), None).wait()
        delete_last_commit(tmp_path)
    outputs = read_ingest_outputs(spark, str(tmp_path))
    assert_same_table(
        count_outcomes(outputs),
        run_sql(load_sql("stream_ingest_samples"), awkward_data),
    )
    assert_rows(
        outputs.samples.drop("arrival_date"),
        collect_tuples(load_samples(spark, awkward_data), *schemas.SAMPLE.names),
    )
    sent = {
        (row["topic_partition"], row["log_offset"], row["msg_value"])
        for row in message_rows
    }
    assert (
        set(
            collect_tuples(
                outputs.quarantine, "topic_partition", "log_offset", "msg_value"
            )
        )
        <= sent
    )


@pytest.mark.parametrize("span_s", [100, 1000])
def test_cooldown_matches_sequential_processing_at_high_alert_volume(
    spark, tmp_path, span_s
):
    rng = random.Random(span_s)
    seconds = list(
        accumulate(
            rng.choices([0, 5, 7, 299, 300, 2000], [30, 200, 30, 1, 1, 1], k=1500)
        )
    )
    expected = []
    cooldown_end = -math.inf
    suppressed_count = 0
    for alert_id, second in enumerate(seconds):
        if second >= cooldown_end:
            expected.append((alert_id, suppressed_count))
            cooldown_end, suppressed_count = second + 300, 0
        else:
            suppressed_count += 1

    inbox = Inbox(spark, tmp_path / "inbox", schemas.STORED_ALERT)
    for delivery in split_into_thirds(
        [alert(alert_id, second) for alert_id, second in enumerate(seconds)], []
    ):
        inbox.add(delivery[::-1])
        job = start_notifications(
            inbox.stream, str(tmp_path), None, span=span_s * SECOND
        ).wait()
    assert_rows(job.read().select("alert_id", "held_before"), expected)


@pytest.mark.parametrize("year", [1, 1969, 2300, 9999])
def test_sessions_close_with_microsecond_precision_in_any_year(spark, tmp_path, year):
    times = {
        "a": [
            "01T00:00:00",
            "01T00:00:30",
            "01T00:01:00.000001",
            "02T00:00:00",
            "03T00:00:45.000500",
        ],
        "just ended": ["03T00:00:00.000500"],
        "not yet": ["03T00:00:00.000501"],
    }
    payloads = [
        payload(0, patient, timestamp=f"{year:04}-06-{time}")
        for patient in times
        for time in times[patient]
    ]
    sessions = stream_monitoring_sessions(
        spark, write_tables(tmp_path, sample_messages=messages(payloads))
    )
    assert_rows(
        sessions.select("patient_id", "sample_count"),
        [("a", 2), ("a", 1), ("a", 1), ("just ended", 1)],
    )


def test_rate_windows_include_pre_epoch_timestamps(spark, tmp_path):
    payloads = [payload(0, timestamp="1970-01-01T00:00:00+05:30")] * 2 + [payload(0)]
    windows = stream_deduplicated_windows(
        spark, write_tables(tmp_path, sample_messages=messages(payloads))
    )
    expected = [(-19_800 - 5 * step, 1) for step in range(6)]
    assert_rows(
        windows.selectExpr("unix_seconds(window_start)", "sample_count"), expected
    )


def test_keyed_state_saves_deltas_and_compacts_periodically(spark, tmp_path):
    schema = schemas.build_schema(key=schemas.STRING, batch=schemas.INT)
    state = KeyedStateStore(spark, str(tmp_path), schema, ["key"], fold=2)
    for batch_id, keys in enumerate(["abc", "a", "b", "", "a", "d", "a"]):
        state.save(
            batch_id,
            make_df(spark, schema, [{"key": key, "batch": batch_id} for key in keys]),
        )
    lookup_keys = make_df(spark, schema, [{"key": key} for key in "aacdz"]).select(
        "key"
    )
    assert_rows(state.after(6), [("a", 6)])
    assert_rows(state.before(7, lookup_keys), [("a", 6), ("c", 0), ("d", 5)])
    assert_rows(state.before(6, lookup_keys), [("a", 4), ("c", 0), ("d", 5)])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0-3", "4-5", "6"]


def test_alert_batch_preserves_cooldowns_of_other_patients(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", schemas.STORED_ALERT)
    for alerts in (
        [alert(1, 0, "a"), alert(2, 0, "b")],
        [alert(3, 5, "a")],
        [alert(4, 10, "b")],
    ):
        inbox.add(alerts)
        job = start_notifications(inbox.stream, str(tmp_path), None).wait()
    assert_rows(job.read().select("alert_id"), [(1,), (2,)])
    assert set(
        collect_tuples(spark.read.parquet(f"{tmp_path}/waits/1/*"), "patient_id")
    ) == {("a",)}


def test_duplicate_in_later_batch_counts_once_but_can_add_beat_annotation(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path / "inbox", schemas.MESSAGE)
    originals = [payload(1, sample_index=1), payload(1, sample_index=2), payload(2)]
    for payloads in (
        originals,
        [*originals, payload(1, sample_index=1, annotation="N")],
        [payload(500)],
    ):
        inbox.add(messages(payloads))
        job = start_deduplicated_windows(
            to_samples(inbox.stream), str(tmp_path), None
        ).wait()
    assert collect_tuples(job.read(), "sample_count", "beat_count") == [(3, 1)] * 6
    assert state_rows(job) == 1


def test_packet_split_across_batches_is_not_treated_as_late(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", schemas.MESSAGE)
    for delivery in (
        messages([payload(1), payload(100)]),
        messages([payload(2)]) + messages([payload(3)], arrived=1),
    ):
        inbox.add(delivery)
        job = start_own_clock_windows(
            to_samples(inbox.stream), str(tmp_path), None
        ).wait()
    assert_rows(
        job.read().select("window_start", "sample_count"),
        [(at(start), 2) for start in range(-25, 5, 5)],
    )


def test_each_delivery_logs_watermark_and_dropped_late_data(spark, tmp_path, job_log):
    message_rows = messages(make_heartbeat_payloads(0, 100)) + messages(
        [payload(0), payload(200)], arrived=86_400, first_offset=200
    )
    stream_late_data_cutoff(spark, write_tables(tmp_path, sample_messages=message_rows))
    assert [line for line in job_log.messages if line.startswith("delivery done")] == [
        "delivery done: watermark=2026-03-01T00:01:25.000Z late_data_dropped=False",
        "delivery done: watermark=2026-03-01T00:03:05.000Z late_data_dropped=True",
    ]


def test_delivery_watch_retains_state_across_batches_then_evicts_it(spark, tmp_path):
    input_schemas = {
        "lake": schemas.LAKE_WINDOW,
        "alerts": schemas.STORED_ALERT,
        "ticks": TICK_SCHEMA,
    }
    lake, alerts, ticks = (
        Inbox(spark, tmp_path / name, schema) for name, schema in input_schemas.items()
    )

    def run_delivery_watch():
        return start_delivery_watch(
            lake.stream, alerts.stream, ticks.stream, str(tmp_path), None
        ).wait()

    lake.add(
        [
            make_alerting_window(0, patient)
            for patient in ("in time", "too late", "never")
        ]
    )
    assert run_delivery_watch().read().isEmpty()
    alerts.add(
        [
            alert(1, 0, "in time", created_at=at(110)),
            alert(2, 0, "too late", created_at=at(110.000001)),
        ]
    )
    ticks.add([{"at": at(1000)}])
    job = run_delivery_watch()
    assert_rows(job.read().select("patient_id"), [("too late",), ("never",)])
    assert state_rows(job) <= 2


def test_forwarding_keeps_latest_version_when_store_has_one_alert_per_window(
    spark, tmp_path
):
    lake = Inbox(spark, tmp_path / "lake", schemas.LAKE_WINDOW)
    lake.add(
        [
            make_alerting_window(0),
            make_alerting_window(0, processing_ts=at(99), severity="Critical"),
        ]
    )
    delivery = AlertDelivery(
        spark, FolderAlertStore(spark, str(tmp_path / "alerts")), str(tmp_path)
    )
    assert collect_tuples(
        start_forwarding(lake.stream, delivery, str(tmp_path), None).finish(),
        "severity",
    ) == [("Critical",)]


def test_replay_delivers_all_rows_in_order_and_groups_equal_timestamps(spark, tmp_path):
    ticks = make_df(
        spark, TICK_SCHEMA, [{"at": at(second // 3)} for second in range(30)]
    )
    replay = Replay(ticks, assign_balanced_deliveries(ticks, "at", most_rows=10))
    snapshots = []
    for _ in replay:
        snapshots.append(
            sorted(
                collect_tuples(
                    start_file_sink(replay.stream(), str(tmp_path), None).finish()
                )
            )
        )
    assert [len(rows) for rows in snapshots] == [12, 21, 30]
    assert all(rows == snapshots[-1][: len(rows)] for rows in snapshots)
