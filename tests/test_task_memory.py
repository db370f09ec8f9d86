"""Tests that write task memory does not grow with the number of rows or partitions."""

import json
from collections.abc import Callable

import pytest

from pulseweave import schemas
from pulseweave.sinks.folders import DatePartitionedTable
from pulseweave.sources.replay import Replay
from pulseweave.sources.workspace import allow_unsorted_writes
from pulseweave.streaming.ingest import read_ingest_outputs, start_ingest
from pulseweave.streaming.runner import NO_PAUSE, start_file_sink
from tests.builders import Inbox, messages, payload

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def peak_bytes(spark, tmp_path_factory):
    """Return a function that runs an action and reads the highest per-task peak execution memory from its event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def measure(action: Callable[[], object]) -> int:
        log_dir = tmp_path_factory.mktemp("events")
        log_conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "work").read_text().splitlines())
        return max(
            event["Task Metrics"]["Peak Execution Memory"]
            for event in events
            if "Task Metrics" in event
        )

    return measure


@pytest.fixture
def many_partitions(spark):
    """Use many shuffle partitions without AQE coalescing, as in a stateful streaming micro-batch."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_small_batch_is_not_deduplicated_against_stored_rows_in_single_task(
    spark, tmp_path, many_partitions, peak_bytes
):
    df = spark.range(2000).selectExpr("id", "timestamp_seconds(id) AS window_start")
    table = DatePartitionedTable(spark, str(tmp_path), df.schema, ["id"])
    table.append(df.filter("id % 2 = 0"), 1000)
    single_partition_bytes = peak_bytes(table.unstored(df).count)
    assert peak_bytes(lambda: table.append(df, 2000)) < 2 * single_partition_bytes
    assert (table.read().count(), len(table.read().inputFiles())) == (2000, 2)


def test_replay_partitions_rows_into_deliveries_without_buffering(spark, peak_bytes):
    df = spark.range(1000)
    assert peak_bytes(lambda: Replay(df, df.id % 9)) == 0
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "32"


def test_replay_preserves_all_rows_when_deliveries_exceed_max_file_writers(
    spark, tmp_path
):
    df = spark.range(400, numPartitions=1)
    replay = Replay(df, df.id % 40)
    assert list(replay) == list(range(40))
    delivered = start_file_sink(replay.stream(), str(tmp_path), None).finish()
    assert sorted(row.id for row in delivered.collect()) == list(range(400))


def test_ingest_does_not_buffer_messages_after_another_ingest_stops(
    spark, tmp_path, peak_bytes
):
    inbox = Inbox(spark, tmp_path / "inbox", schemas.MESSAGE)
    other_job, job = (
        start_ingest(inbox.stream, str(tmp_path / name), NO_PAUSE)
        for name in ("other", "job")
    )
    other_job.query.stop()

    def ingest_two_days():
        inbox.add(
            messages([payload(0), None])
            + messages([payload(1)], arrived=86_400, first_offset=2)
        )
        job.query.processAllAvailable()

    try:
        assert peak_bytes(ingest_two_days) == 0
    finally:
        job.query.stop()
    assert [df.count() for df in read_ingest_outputs(spark, str(tmp_path / "job"))] == [
        2,
        1,
    ]
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "32"


def test_allow_unsorted_writes_preserves_configured_max_file_writers(spark):
    session = spark.newSession()
    session.conf.set(MAX_FILE_WRITERS_KEY, "3")
    allow_unsorted_writes(session)
    assert session.conf.get(MAX_FILE_WRITERS_KEY) == "3"
