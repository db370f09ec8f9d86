"""Monitor pipelines over a stored topic: single run, restart recovery, arrival-order replay and daily reporting."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct, unix_seconds

from pulseweave import schemas
from pulseweave.functions.numbers import floor_div
from pulseweave.operators.decoding import to_samples
from pulseweave.operators.latest import WINDOW_KEY
from pulseweave.operators.windows import WINDOW_FIELDS
from pulseweave.plans.archive.publishing import publish
from pulseweave.plans.reports.daily import backfill_reports, get_date_range
from pulseweave.session import session_default
from pulseweave.sinks.report_stores import FolderReportStore, ReportStore
from pulseweave.sources.archive import Archive
from pulseweave.sources.replay import Replay, assign_balanced_deliveries
from pulseweave.sources.tables import load_table
from pulseweave.sources.topic import (
    FolderTopic,
    Topic,
    get_archived_topic,
    load_samples,
)
from pulseweave.sources.workspace import create_scratch_path, materialize
from pulseweave.streaming.monitor import (
    DEFAULT_SETTINGS,
    Monitor,
    MonitorOutputs,
    MonitorSettings,
)
from pulseweave.streaming.progress import ProgressTable
from pulseweave.streaming.runner import NO_PAUSE

# Each batch incurs state, lake and alert commit overhead, so batch size scales with topic size, up to a limit.
_BATCHES_PER_REPLAY = 4
_MOST_FILES_PER_CORE = 32

# Payloads compress well but are slow to parse. With one scan task per core, a straggler would leave the rest idle.
_SCAN_TASKS_PER_CORE = 4


def catch_up(
    spark: SparkSession,
    topic: Topic,
    outputs: MonitorOutputs,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> Monitor:
    """Process all available messages in the topic and return the stopped monitor, which exposes the outputs."""
    monitor = Monitor.on_topic(spark, topic, outputs, replace(settings, trigger_s=None))
    monitor.run()
    return monitor


def stream_then_report(
    spark: SparkSession,
    topic: Topic,
    outputs: MonitorOutputs,
    report_store: ReportStore,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> None:
    """Stream the topic to the lake and alert store, then backfill daily reports over its arrival date range."""
    alerts = catch_up(spark, topic, outputs, settings).alerts.store.read()
    backfill_reports(
        alerts, report_store, *get_date_range(topic.read(spark), "arrived_at")
    )


def publish_then_monitor(
    requests: DataFrame,
    archive: Archive,
    topic: Topic,
    outputs: MonitorOutputs,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> Monitor:
    """Run the main pipeline: publish recordings, then consume them with the monitor under the topic's rate limit.

    The publish receipt is written to ``receipt`` under ``outputs.folder``.
    """
    spark = requests.sparkSession
    publish(requests, archive, topic, f"{outputs.folder}/receipt")
    min_partitions = _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with session_default(spark, "spark.sql.files.minPartitionNum", min_partitions):
        return catch_up(spark, topic, outputs, settings)


def read_lake_with_alert_counts(monitor: Monitor) -> DataFrame:
    """Read the monitor's lake and add the total number of stored and quarantined alert rows for each window."""
    stored_df = monitor.alerts.store.read()
    quarantined_df = monitor.alerts.set_aside.read()
    alert_counts = (
        stored_df.select(*WINDOW_KEY)
        .union(quarantined_df.select(*WINDOW_KEY))
        .groupBy(struct(*WINDOW_KEY).alias("key"))
        .agg(count("*").alias("alert_rows"))
    )
    # A struct join key makes the join null-safe, so null patient IDs match.
    lake_df = monitor.lake.read().withColumn("key", struct(*WINDOW_KEY))
    return (
        lake_df.join(alert_counts, "key", "left").drop("key").fillna({"alert_rows": 0})
    )


def _create_scratch_outputs(spark: SparkSession) -> MonitorOutputs:
    return MonitorOutputs(create_scratch_path(spark, "monitor"))


def stream_arrhythmia_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the device messages into classified windows and alerts, and return the lake.

    Windows that end after the final watermark (latest event time minus allowed lateness) are still open and excluded.
    """
    lake_df = catch_up(
        spark, get_archived_topic(data_dir), _create_scratch_outputs(spark)
    ).lake.read()
    return lake_df.select(*schemas.WINDOW_STATS.names, *schemas.CLASSIFICATION.names)


def replay_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the requested recordings and stream them into windows and alerts, rate-limited and without data loss."""
    max_files = _MOST_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    topic = FolderTopic(
        create_scratch_path(spark, "published"),
        max_files,
        max_share_per_batch=1 / _BATCHES_PER_REPLAY,
    )
    requests = load_table(spark, data_dir, "replay_requests")
    archive = Archive.load(spark, data_dir)
    return read_lake_with_alert_counts(
        publish_then_monitor(requests, archive, topic, _create_scratch_outputs(spark))
    ).select(
        *(
            *WINDOW_KEY,
            "sample_count",
            "beat_count",
            "arrhythmia_count",
            "heart_rate_bpm",
        ),
        *("arrhythmia_type", "severity", "requires_alert", "alert_rows"),
    )


def stream_raw_signal_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the device messages into windows and alerts, ignoring their annotations, and return the lake."""
    monitor = catch_up(
        spark,
        get_archived_topic(data_dir),
        _create_scratch_outputs(spark),
        MonitorSettings(infer_beats=True),
    )
    return monitor.lake.read().select(
        *schemas.WINDOW_STATS.names, *schemas.CLASSIFICATION.names
    )


def stream_alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the device messages and return the alert table, which holds only alerts that meet its constraints."""
    monitor = catch_up(
        spark, get_archived_topic(data_dir), _create_scratch_outputs(spark)
    )
    return monitor.alerts.store.read().select(*schemas.ALERT.names)


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the monitor halfway through the event times, restart it, and return the lake with alert counts.

    Each delivery is processed by a new monitor, which recovers solely from the checkpoint and the existing outputs.
    """
    samples = materialize(
        load_samples(spark, data_dir, WINDOW_FIELDS).select(
            "event_time", *WINDOW_FIELDS
        ),
        "samples",
    )
    replay = Replay(samples, assign_balanced_deliveries(samples, "event_time"))
    outputs = _create_scratch_outputs(spark)

    def create_monitor() -> Monitor:
        return Monitor(replay.stream(), outputs, MonitorSettings(trigger_s=None))

    for _ in replay:
        create_monitor().run()
    return read_lake_with_alert_counts(create_monitor()).select(
        *WINDOW_KEY,
        "sample_count",
        "beat_count",
        "arrhythmia_type",
        "severity",
        "requires_alert",
        "alert_rows",
    )


def stream_progress_report(
    spark: SparkSession, data_dir: str, delivery_s: int = 86_400
) -> DataFrame:
    """Replay messages in arrival order and return per-batch input, backlog, watermark, dropped-row and alert metrics.

    Lateness depends on batch boundaries, so each batch covers ``delivery_s`` of arrival time, by default a UTC day.
    """
    message_count = load_table(spark, data_dir, "sample_messages").count()
    outputs = _create_scratch_outputs(spark)
    replay = Replay(
        get_archived_topic(data_dir).read(spark),
        floor_div(unix_seconds("arrived_at"), delivery_s),
    )
    progress = ProgressTable(
        spark,
        f"{outputs.folder}/progress",
        backlog=lambda _, consumed: message_count - consumed,
    )
    samples = to_samples(replay.stream(), WINDOW_FIELDS)
    monitor = Monitor(samples, outputs, MonitorSettings(trigger_s=NO_PAUSE), progress)
    monitor.start().feed(replay, after_each=monitor.report)
    return progress.read()


def messages_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming and batch layers end to end: generate alerts from device messages, then build daily reports."""
    outputs = _create_scratch_outputs(spark)
    report_store = FolderReportStore(spark, f"{outputs.folder}/reports")
    stream_then_report(spark, get_archived_topic(data_dir), outputs, report_store)
    return report_store.read().select(*schemas.REPORT.names)
