"""Main streaming job: writes classified windows from device messages to the lake and alerts on abnormal windows.

A single stream feeds both sinks, so they always see the same windows. Each micro-batch finalizes the closed
windows, appends them to the lake and then delivers their alerts. Both writes are idempotent, so the job can be
stopped at any time.
"""

import logging
import threading
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, unix_micros

from pulseweave import schemas
from pulseweave.functions.clock import MIN_TIMESTAMP_MICROS, SECOND, add_micros
from pulseweave.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from pulseweave.operators.decoding import to_samples
from pulseweave.operators.latest import WINDOW_KEY
from pulseweave.operators.sizing import cached
from pulseweave.operators.windows import (
    LATENESS_S,
    STANDARD_WINDOW,
    WINDOW_FIELDS,
    SlidingWindowSpec,
    classify,
)
from pulseweave.sinks.alert_stores import (
    AlertStore,
    FolderAlertStore,
    build_outgoing_alerts,
)
from pulseweave.sinks.delivery import AlertDelivery, DeliveryResult
from pulseweave.sinks.folders import DatePartitionedTable
from pulseweave.sources.topic import Topic
from pulseweave.streaming.event_clock import with_stream_time
from pulseweave.streaming.progress import (
    INTAKE_OBSERVATION,
    BatchProgressTracker,
    ProgressTable,
    extract_batch_metrics,
)
from pulseweave.streaming.runner import (
    POLL_S,
    TRIGGER_S,
    MicroBatch,
    StreamJob,
    start_foreach_batch,
)
from pulseweave.streaming.windowing import (
    AnnotatedWindowing,
    RawSignalWindowing,
    Windowing,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonitorSettings:
    """Window, lateness, classification and trigger settings. With ``trigger_s=None``, the job stops once caught up.

    ``infer_beats`` ignores annotations and detects beats from the raw signal. ``count_stragglers`` counts a late
    sample whose pane has closed in any of its windows that are still open, at the cost of aggregating every sample
    once per window. Neither these flags nor ``shape`` can be changed for an existing checkpoint. ``max_lead_s``
    drops and counts samples whose event time is more than that many seconds after their arrival time; without it,
    a single device clock set years ahead would advance the watermark and close every window up to that time.
    """

    shape: SlidingWindowSpec = STANDARD_WINDOW
    lateness_s: int = LATENESS_S
    limits: Thresholds = DEFAULT_THRESHOLDS
    trigger_s: int | None = TRIGGER_S
    infer_beats: bool = False
    max_lead_s: int | None = None
    count_stragglers: bool = False

    def __post_init__(self) -> None:
        if self.infer_beats and self.count_stragglers:
            raise ValueError(
                "beats are inferred from closed panes, so stragglers cannot be counted as well"
            )


DEFAULT_SETTINGS = MonitorSettings()


@dataclass(frozen=True)
class MonitorOutputs:
    """Output locations for the monitor.

    ``folder`` holds the checkpoint and the quarantined and parked alerts. It is also the default location of the
    lake and the alert table. Progress is always logged, and is also persisted if ``progress_path`` is set.
    """

    folder: str
    lake_path: str | None = None
    lake_format: str = "parquet"
    alert_store: AlertStore | None = None
    progress_path: str | None = None


class Monitor:
    """Arrhythmia monitor for a sample stream. A new instance with the same outputs resumes from the checkpoint."""

    def __init__(
        self,
        samples: DataFrame,
        outputs: MonitorOutputs,
        settings: MonitorSettings = DEFAULT_SETTINGS,
        progress: ProgressTable | None = None,
    ) -> None:
        spark = samples.sparkSession
        lake_path = outputs.lake_path or f"{outputs.folder}/lake"
        alert_store = outputs.alert_store or FolderAlertStore(
            spark, f"{outputs.folder}/alerts"
        )
        self.lake = DatePartitionedTable(
            spark,
            lake_path,
            schemas.LAKE_WINDOW,
            WINDOW_KEY,
            file_format=outputs.lake_format,
        )
        self.alerts = AlertDelivery(spark, alert_store, outputs.folder)
        self.progress = progress
        self._samples = samples
        self._folder = outputs.folder
        self._settings = settings
        self._watcher: BatchProgressTracker | None = None
        self._unreported: dict[int, dict[str, int]] = {}
        self._stop_requested = threading.Event()
        self._stored_until = MIN_TIMESTAMP_MICROS

    @classmethod
    def on_topic(
        cls,
        spark: SparkSession,
        topic: Topic,
        outputs: MonitorOutputs,
        settings: MonitorSettings = DEFAULT_SETTINGS,
    ) -> "Monitor":
        """Create a monitor that parses a topic from the beginning, skipping malformed messages without failing."""
        progress = None
        if outputs.progress_path:
            progress = ProgressTable(
                spark, outputs.progress_path, partial(topic.backlog, spark)
            )
        return cls(
            to_samples(topic.stream(spark), WINDOW_FIELDS), outputs, settings, progress
        )

    def start(self) -> StreamJob:
        """Start the streaming query without blocking. The returned job reads its output from the lake."""
        self.alerts.prepare()
        # After a crash or a batch run, the lake may contain windows that this checkpoint has not recorded.
        self._stored_until = self.lake.newest_time()
        windowing = self._windowing()
        aggregated_df = windowing.aggregate(self._timely_samples())
        query = start_foreach_batch(
            aggregated_df,
            partial(self._write, windowing),
            self._folder,
            self._settings.trigger_s,
        )
        self._watcher = BatchProgressTracker(query)
        return StreamJob(query, self.lake.read)

    def run(self) -> None:
        """Run until the stream has caught up or ``stop`` is called, reporting progress for each batch."""
        query = self.start().query
        try:
            while not query.awaitTermination(POLL_S):
                batch_completed = self.report()
                if self._stop_requested.is_set() and (
                    batch_completed or not query.status["isTriggerActive"]
                ):
                    break
        finally:
            query.stop()
            self.report()

    def stop(self) -> None:
        """Signal ``run`` to exit once the current batch has been written to both sinks. Thread-safe."""
        self._stop_requested.set()

    def report(self) -> bool:
        """Log and record metrics for batches completed since the last call. Return whether there were any."""
        batches = [
            (
                entry,
                extract_batch_metrics(entry)
                | self._unreported.pop(entry["batchId"], {}),
            )
            for entry in (self._watcher.newly_finished() if self._unreported else [])
        ]
        for _, metrics in batches:
            log.info(
                "%s", " ".join(f"{name}={value}" for name, value in metrics.items())
            )
        if batches and self.progress:
            self.progress.record(batches)
        return bool(batches)

    def _timely_samples(self) -> DataFrame:
        samples = self._samples
        max_lead_s = self._settings.max_lead_s
        if max_lead_s is not None:
            exceeds_lead = col("event_time") > add_micros(
                "arrived_at", max_lead_s * SECOND
            )
            samples = samples.observe(
                INTAKE_OBSERVATION, count_if(exceeds_lead).alias("too_far_ahead")
            ).filter(~exceeds_lead)
        return with_stream_time(
            samples.select("event_time", *WINDOW_FIELDS), self._settings.lateness_s
        )

    def _windowing(self) -> Windowing:
        if self._settings.infer_beats:
            return RawSignalWindowing(
                self._samples.sparkSession, self._settings.shape, self._folder
            )
        return AnnotatedWindowing(self._settings.shape, self._settings.count_stragglers)

    def _write(self, windowing: Windowing, batch: MicroBatch) -> None:
        window_spec = self._settings.shape
        delivery_result = DeliveryResult()
        classified_df = classify(windowing.finish(batch), self._settings.limits)
        with cached(
            classified_df.withColumn("processing_ts", current_timestamp())
        ) as windows:
            overlaps_lake = unix_micros(F.min("window_start")) <= self._stored_until
            totals = windows.agg(count("*"), count_if("requires_alert"), overlaps_lake)
            window_count, alert_count, maybe_stored = totals.first()
            self.lake.append(windows, window_count, maybe_stored)
            if alert_count:
                delivery_result = self.alerts.screen_and_send(
                    build_outgoing_alerts(windows), window_spec.length_s
                )
        self._unreported[batch.number] = {
            "windows_written": window_count,
            "alerts_written": delivery_result.written,
            "alerts_set_aside": delivery_result.set_aside,
            "alerts_parked": delivery_result.parked,
        }
