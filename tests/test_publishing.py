"""Tests for publishing recordings to a topic: message ordering, parallelism and receipt accuracy."""

import json
import re

import pytest
from pyspark.sql.functions import col

from pulseweave import schemas
from pulseweave.plans.archive.publishing import publish, build_requests, to_messages
from pulseweave.sinks.folders import read_folder
from pulseweave.sources.topic import FolderTopic, KafkaTopic
from pulseweave.streaming.monitor import MonitorOutputs
from pulseweave.streaming.monitor_runs import (
    read_lake_with_alert_counts,
    publish_then_monitor,
    replay_to_alerts,
)
from pulseweave.streaming.runner import start_file_sink
from tests.builders import (
    UTC_START,
    add_file,
    archive,
    at,
    chunks,
    make_df,
    marks,
    messages,
    recording,
    write_tables,
)
from tests.compare import assert_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("two_partitions")


def test_full_length_recording_has_no_data_loss_under_rate_limit(spark, tmp_path):
    num_samples = 650_000
    beats = marks(1, [(index, "N") for index in range(0, num_samples, 300)])
    ecg_archive = archive(
        spark,
        [recording(1, sig_len=num_samples)],
        chunks(1, [0.1] * num_samples),
        beats,
    )
    topic = FolderTopic(str(tmp_path / "topic"), max_files_per_batch=1)
    outputs = MonitorOutputs(str(tmp_path / "job"))
    monitor = publish_then_monitor(
        build_requests(spark, ["r1"], UTC_START, max_samples=0),
        ecg_archive,
        topic,
        outputs,
    )

    sample_counts = {
        start: min(360 * (start + 30), num_samples) - max(360 * start, 0)
        for start in range(-25, 1810, 5)
    }
    # Partial windows at the edges with 3 to 29 beats are classified as bradycardia.
    expected = [
        (at(start), count, int(600 < count <= 8700))
        for start, count in sample_counts.items()
    ]
    assert_rows(
        read_lake_with_alert_counts(monitor).select(
            "window_start", "sample_count", "alert_rows"
        ),
        expected[:358],
    )
    partition_sizes = collect_tuples(
        topic.read(spark).groupBy("topic_partition").count(), "count"
    )
    assert max(partition_sizes) < (num_samples / 3,)


def test_topic_with_many_files_is_replayed_in_few_batches(
    spark, tmp_path, monkeypatch, job_log
):
    monkeypatch.setattr("pulseweave.plans.archive.publishing._MESSAGES_PER_TASK", 50)
    request = {"request_id": 1, "record_name": "r1", "requested_at": at(0)}
    tables = {
        "recordings": [recording(1, fs=10)],
        "signal_chunks": chunks(1, [0.1] * 1000),
    }
    lake_df = replay_to_alerts(
        spark, write_tables(tmp_path, replay_requests=[request], **tables)
    )
    expected = [(at(start), 10 * min(start + 30, 30)) for start in range(-25, 55, 5)]
    assert_rows(lake_df.select("window_start", "sample_count"), expected)
    batch_sizes = [
        int(count) for count in re.findall(r"messages_read=([1-9]\d*)", job_log.text)
    ]
    assert (len(batch_sizes), sum(batch_sizes)) == (4, 1000)


@pytest.mark.parametrize(
    "most_files, expected", [(None, [3, 2]), (4, [3, 2]), (2, [2, 2, 1])]
)
def test_topic_applies_stricter_of_two_rate_limits(
    spark, tmp_path, most_files, expected
):
    for offset in range(5):
        add_file(
            tmp_path / "topic", schemas.MESSAGE, messages([None], first_offset=offset)
        )
    topic = FolderTopic(str(tmp_path / "topic"), most_files, max_share_per_batch=0.5)
    job = start_file_sink(topic.stream(spark), str(tmp_path / "job"), None).wait()
    assert [
        progress["numInputRows"] for progress in job.query.recentProgress
    ] == expected


def test_receipt_counts_written_messages_and_lists_all_unknown_recordings(
    spark, tmp_path, job_log
):
    class LossyTopic(FolderTopic):
        def write(self, df):
            return super().write(
                df.filter(
                    ~col("msg_value").cast("string").contains('"sample_index":2,')
                )
            )

    unknown_names = [f"x{i}" for i in range(70)]
    ecg_archive = archive(spark, [recording(1)], chunks(1, [0.0] * 5))
    requests_df = build_requests(
        spark, ["r1", *unknown_names], UTC_START, max_samples=5
    )
    receipt_df = publish(
        requests_df,
        ecg_archive,
        LossyTopic(str(tmp_path / "topic")),
        str(tmp_path / "receipt"),
    )
    saved_df = read_folder(spark, str(tmp_path / "receipt"), receipt_df.schema).select(
        "record_name", "status", "published"
    )
    assert_rows(
        saved_df,
        [("r1", "partial", 4), *((name, "not_found", 0) for name in unknown_names)],
    )
    assert "published 4 samples" in job_log.text and all(
        f"'{name}'" in job_log.text for name in unknown_names
    )


def test_overlapping_requests_are_sent_to_kafka_in_time_order_per_patient(
    spark, monkeypatch
):
    sent_records = []
    monkeypatch.setattr(
        KafkaTopic,
        "_send",
        lambda topic, records: sent_records.extend(collect_tuples(records)),
    )
    recordings = [recording(1, fs=7), recording(2, fs=3, patient_id="b")]
    ecg_archive = archive(
        spark, recordings, chunks(1, [0.0] * 300, size=50) + chunks(2, [0.0] * 90)
    )
    requests = [("r1", 0), ("r1", 10.3), ("r2", 5)]
    rows = [
        {"request_id": i, "record_name": name, "requested_at": at(start)}
        for i, (name, start) in enumerate(requests)
    ]
    publish(
        make_df(spark, schemas.REPLAY_REQUEST, rows),
        ecg_archive,
        KafkaTopic("nowhere", "samples"),
    )
    for patient_id, expected_count in ((b"a", 600), (b"b", 90)):
        timestamps = [
            json.loads(value)["timestamp"]
            for key, value in sent_records
            if key == patient_id
        ]
        assert len(timestamps) == expected_count and timestamps == sorted(timestamps)


def test_salting_hot_recording_preserves_message_count_per_request(spark, monkeypatch):
    monkeypatch.setattr("pulseweave.plans.archive.publishing._REQUESTS_PER_LANE", 2)
    ecg_archive = archive(
        spark,
        [recording(1), recording(2)],
        chunks(1, [0.0] * 9, size=4) * 2 + chunks(2, [0.0] * 3),
    )
    messages_df = to_messages(
        build_requests(spark, ["r1"] * 7 + ["r2"], UTC_START), ecg_archive
    )
    assert_rows(
        messages_df.groupBy("request_id").count(),
        [*((request_id, 9) for request_id in range(1, 8)), (8, 3)],
    )


def test_backlog_reads_each_topic_file_once(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    add_file(tmp_path, schemas.MESSAGE, messages([None] * 5))
    assert topic.backlog(spark, {}, consumed=2) == 3
    # Corrupt the file so that a second read would fail.
    next(tmp_path.glob("*.parquet")).write_bytes(b"no longer Parquet")
    add_file(tmp_path, schemas.MESSAGE, messages([None] * 4))
    assert topic.backlog(spark, {}, consumed=5) == 4
