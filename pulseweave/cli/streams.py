"""CLI commands for streaming jobs. Each runs until stopped, or with ``--once`` until the backlog is processed."""

import threading
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from pulseweave import schemas
from pulseweave.cli import options
from pulseweave.cli.options import (
    ALERT_TABLE,
    ALERTS,
    LAKE,
    LIMITS,
    REPORT_TABLE,
    TOPIC,
    WINDOW_OPTIONS,
    Command,
    option,
)
from pulseweave.operators.decoding import to_samples
from pulseweave.operators.windows import LATENESS_S
from pulseweave.sinks.alert_stores import AlertStore
from pulseweave.sinks.delivery import AlertDelivery
from pulseweave.sinks.folders import read_folder, stream_folder
from pulseweave.streaming.boards import start_daily_counts, start_ward_board
from pulseweave.streaming.cooldown import COOLDOWN_S, start_notifications
from pulseweave.streaming.delivery_watch import (
    DEADLINE_S,
    stream_clock_ticks,
    stream_final_tick,
    start_delivery_watch,
)
from pulseweave.streaming.forwarding import StoreWithDowntime, start_forwarding
from pulseweave.streaming.ingest import start_ingest
from pulseweave.streaming.monitor import Monitor, MonitorOutputs, MonitorSettings
from pulseweave.streaming.monitor_runs import stream_then_report
from pulseweave.streaming.own_clock import start_own_clock_windows
from pulseweave.streaming.rate_windows import (
    start_deduplicated_windows,
    start_rate_windows,
)
from pulseweave.streaming.runner import TRIGGER_S, StreamJob
from pulseweave.streaming.sessions import (
    SESSION_GAP_S,
    SILENCE_S,
    start_silence_alarms,
    start_wearing_sessions,
)

_RATE_JOBS_BY_MODE = {
    "plain": start_rate_windows,
    "no-copies": start_deduplicated_windows,
    "own-clock": start_own_clock_windows,
}


def _get_trigger_interval(arguments: Namespace) -> int | None:
    return None if arguments.once else arguments.trigger


def _read_message_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return options.open_topic(arguments.topic, arguments.max_per_batch).stream(spark)


def _open_alert_store(spark: SparkSession, arguments: Namespace) -> AlertStore:
    return options.open_alerts(
        spark, arguments.alerts or f"{arguments.output}/alerts", arguments.alert_table
    )


def _build_monitor_outputs(spark: SparkSession, arguments: Namespace) -> MonitorOutputs:
    progress_path = f"{arguments.output}/progress"
    store = _open_alert_store(spark, arguments)
    return MonitorOutputs(
        arguments.output, arguments.lake, arguments.lake_format, store, progress_path
    )


def _build_monitor_settings(
    arguments: Namespace, trigger_s: int | None
) -> MonitorSettings:
    return MonitorSettings(
        shape=options.get_window_shape(arguments),
        lateness_s=arguments.lateness,
        limits=options.get_rule_thresholds(arguments),
        trigger_s=trigger_s,
        infer_beats=arguments.infer_beats,
        max_lead_s=arguments.max_lead,
        count_stragglers=arguments.count_stragglers,
    )


def _await_termination(job: StreamJob) -> None:
    stop_event = threading.Event()
    with options.on_stop_signal(stop_event.set):
        job.wait(stop_event)


def _monitor(spark: SparkSession, arguments: Namespace) -> None:
    """Aggregate device messages into classified windows in the lake, and raise alerts for abnormal windows."""
    topic = options.open_topic(arguments.topic, arguments.max_per_batch)
    settings = _build_monitor_settings(arguments, _get_trigger_interval(arguments))
    monitor = Monitor.on_topic(
        spark, topic, _build_monitor_outputs(spark, arguments), settings
    )
    with options.on_stop_signal(monitor.stop):
        monitor.run()


def _catch_up(spark: SparkSession, arguments: Namespace) -> None:
    """Run the monitor over the topic's backlog, then upsert the daily reports from its alerts."""
    topic = options.open_topic(arguments.topic, arguments.max_per_batch)
    report_store = options.open_reports(
        spark,
        arguments.reports or f"{arguments.output}/reports",
        arguments.report_table,
    )
    stream_then_report(
        spark,
        topic,
        _build_monitor_outputs(spark, arguments),
        report_store,
        _build_monitor_settings(arguments, None),
    )


def _replay_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Replay the alerts that a stream queued while the alert table was unavailable."""
    AlertDelivery(spark, _open_alert_store(spark, arguments), arguments.output).replay()


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest device messages into a typed sample table and quarantine invalid ones."""
    _await_termination(
        start_ingest(
            _read_message_stream(spark, arguments),
            arguments.output,
            _get_trigger_interval(arguments),
        )
    )


def _rates(spark: SparkSession, arguments: Namespace) -> None:
    """Write only the heart rate per window, optionally with deduplication or per-patient watermarks."""
    samples = to_samples(
        _read_message_stream(spark, arguments),
        ("patient_id", "sample_index", "annotation"),
    )
    start_job = _RATE_JOBS_BY_MODE[arguments.counting]
    window_spec = options.get_window_shape(arguments)
    _await_termination(
        start_job(
            samples,
            arguments.output,
            _get_trigger_interval(arguments),
            window_spec,
            arguments.lateness,
        )
    )


def _sessions(spark: SparkSession, arguments: Namespace) -> None:
    """Write each patient's device wear sessions as they close."""
    samples = to_samples(
        _read_message_stream(spark, arguments),
        ("patient_id", "annotation", "is_arrhythmia"),
    )
    job = start_wearing_sessions(
        samples,
        arguments.output,
        _get_trigger_interval(arguments),
        arguments.gap,
        arguments.lateness,
    )
    _await_termination(job)


def _silences(spark: SparkSession, arguments: Namespace) -> None:
    """Write an alarm when a device stops sending messages."""
    messages = _read_message_stream(spark, arguments)
    _await_termination(
        start_silence_alarms(
            messages,
            arguments.output,
            _get_trigger_interval(arguments),
            arguments.silence,
        )
    )


def _ward_board(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain one row per patient with the latest classification from the lake."""
    windows = stream_folder(
        spark, arguments.lake, schemas.LAKE_WINDOW, arguments.output
    )
    _await_termination(
        start_ward_board(windows, arguments.output, _get_trigger_interval(arguments))
    )


def _forward_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Forward alerts from the lake to an additional alert table, queuing failed writes for replay."""
    windows = stream_folder(
        spark, arguments.lake, schemas.LAKE_WINDOW, arguments.output
    )
    store = _open_alert_store(spark, arguments)
    if arguments.downtime is not None:
        store = StoreWithDowntime(store, arguments.downtime)
    delivery = AlertDelivery(spark, store, arguments.output)
    _await_termination(
        start_forwarding(
            windows,
            delivery,
            arguments.output,
            _get_trigger_interval(arguments),
            arguments.window,
        )
    )


def _daily_counts(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain running alert counts per day."""
    alerts = stream_folder(
        spark, arguments.alerts, schemas.STORED_ALERT, arguments.output
    )
    _await_termination(
        start_daily_counts(alerts, arguments.output, _get_trigger_interval(arguments))
    )


def _notify(spark: SparkSession, arguments: Namespace) -> None:
    """Write one notification per patient and finding, suppressing repeats during the cooldown."""
    alerts = stream_folder(
        spark, arguments.alerts, schemas.STORED_ALERT, arguments.output
    )
    _await_termination(
        start_notifications(
            alerts,
            arguments.output,
            _get_trigger_interval(arguments),
            arguments.cooldown,
        )
    )


def _watch_delivery(spark: SparkSession, arguments: Namespace) -> None:
    """Write the alerting windows whose alert is not delivered to the alert table by the deadline.

    With --once, both tables are assumed complete, so all deadlines expire. Use a separate output directory for it.
    """
    windows = stream_folder(
        spark, arguments.lake, schemas.LAKE_WINDOW, arguments.output
    )
    alerts = stream_folder(
        spark, arguments.alerts, schemas.STORED_ALERT, arguments.output
    )
    output_dir = arguments.output
    deadline_s = arguments.deadline
    if arguments.once:
        ticks = stream_final_tick(
            read_folder(spark, arguments.lake, schemas.LAKE_WINDOW),
            f"{output_dir}/ticks",
            deadline_s,
        )
    else:
        ticks = stream_clock_ticks(spark)
    _await_termination(
        start_delivery_watch(
            windows,
            alerts,
            ticks,
            output_dir,
            _get_trigger_interval(arguments),
            deadline_s,
        )
    )


_OUTPUT = option(
    "--output", "the job's own folder, with its checkpoint and results", required=True
)
_STREAM_OPTIONS = (
    _OUTPUT,
    option(
        "--trigger",
        "the seconds from one batch to the next",
        type=int,
        default=TRIGGER_S,
    ),
    option("--once", "work off what has arrived, then end", action="store_true"),
)
_TOPIC_OPTIONS = (
    TOPIC,
    option(
        "--max-per-batch",
        "the most messages, or files, in a batch; 0 for no cap",
        type=int,
    ),
)
_LATENESS = option(
    "--lateness", "the seconds to wait for late samples", type=int, default=LATENESS_S
)
_ALERTS_PATH = option("--alerts", "the path of the alert table", required=True)
_ALERT_SINK_OPTIONS = (
    option("--alerts", "the alert table, if not OUTPUT/alerts: a path or a JDBC URL"),
    ALERT_TABLE,
)
_MONITOR_OPTIONS = (
    *_TOPIC_OPTIONS,
    option("--lake", "the path of the lake, if not OUTPUT/lake"),
    option(
        "--lake-format",
        "the lake's table format",
        choices=["parquet", "delta"],
        default="parquet",
    ),
    *_ALERT_SINK_OPTIONS,
    *WINDOW_OPTIONS,
    _LATENESS,
    option(
        "--max-lead",
        "skip and count samples dated over this many seconds after their arrival",
        type=int,
    ),
    option(
        "--count-stragglers",
        "count a late sample in its windows that are still open",
        action="store_true",
    ),
    LIMITS,
    options.INFER_BEATS,
)
_REPORT_SINK_OPTIONS = (
    option(
        "--reports", "the report table, if not OUTPUT/reports: a path or a JDBC URL"
    ),
    REPORT_TABLE,
)
_COUNTING = option(
    "--counting",
    "which samples count",
    choices=list(_RATE_JOBS_BY_MODE),
    default="plain",
)
_GAP = option(
    "--gap",
    "the longest break within a session, in seconds",
    type=int,
    default=SESSION_GAP_S,
)
_SILENCE = option(
    "--silence",
    "the seconds without a message that raise an alarm",
    type=int,
    default=SILENCE_S,
)
_COOLDOWN = option(
    "--cooldown",
    "the seconds for which repeats are held back",
    type=int,
    default=COOLDOWN_S,
)
_DOWNTIME = option(
    "--downtime",
    "a UTC hour in which the table is closed",
    type=int,
    choices=range(24),
    metavar="HOUR",
)
_DEADLINE = option(
    "--deadline",
    "the seconds within which an alert is due",
    type=int,
    default=DEADLINE_S,
)

COMMANDS = {
    "monitor": Command(_monitor, [*_MONITOR_OPTIONS, *_STREAM_OPTIONS]),
    "catch-up": Command(_catch_up, [*_MONITOR_OPTIONS, _OUTPUT, *_REPORT_SINK_OPTIONS]),
    "replay-alerts": Command(_replay_alerts, [_OUTPUT, *_ALERT_SINK_OPTIONS]),
    "ingest": Command(_ingest, [*_TOPIC_OPTIONS, *_STREAM_OPTIONS]),
    "rates": Command(
        _rates,
        [*_TOPIC_OPTIONS, *_STREAM_OPTIONS, *WINDOW_OPTIONS, _LATENESS, _COUNTING],
    ),
    "sessions": Command(
        _sessions, [*_TOPIC_OPTIONS, *_STREAM_OPTIONS, _GAP, _LATENESS]
    ),
    "silences": Command(_silences, [*_TOPIC_OPTIONS, *_STREAM_OPTIONS, _SILENCE]),
    "ward-board": Command(_ward_board, [LAKE, *_STREAM_OPTIONS]),
    "forward-alerts": Command(
        _forward_alerts,
        [LAKE, ALERTS, ALERT_TABLE, *_STREAM_OPTIONS, options.WINDOW, _DOWNTIME],
    ),
    "daily-counts": Command(_daily_counts, [_ALERTS_PATH, *_STREAM_OPTIONS]),
    "notify": Command(_notify, [_ALERTS_PATH, *_STREAM_OPTIONS, _COOLDOWN]),
    "watch-delivery": Command(
        _watch_delivery, [LAKE, _ALERTS_PATH, *_STREAM_OPTIONS, _DEADLINE]
    ),
}
