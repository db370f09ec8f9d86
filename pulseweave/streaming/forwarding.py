"""Forwards alerting windows from the data lake to an alert store, tolerating the store's nightly downtime."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if

from pulseweave.functions.clock import utc_date, utc_hour
from pulseweave.operators.latest import WINDOW_KEY, get_latest_per_key
from pulseweave.operators.sizing import cached
from pulseweave.sinks.alert_stores import (
    AlertsRejectedError,
    AlertStore,
    FolderAlertStore,
    build_outgoing_alerts,
)
from pulseweave.sinks.delivery import AlertDelivery
from pulseweave.sources.tables import stream_table
from pulseweave.sources.workspace import create_scratch_path
from pulseweave.streaming.runner import (
    TRIGGER_S,
    MicroBatch,
    StreamJob,
    start_foreach_batch,
)

# This key treats each version of a window as a separate alert.
VERSION_KEY = (*WINDOW_KEY, "processing_ts")


@dataclass(frozen=True)
class StoreWithDowntime:
    """An alert store wrapper that rejects alerts raised during a daily maintenance hour (UTC)."""

    store: AlertStore
    hour: int = 0

    @property
    def key(self) -> Sequence[str]:
        return self.store.key

    def create(self) -> None:
        self.store.create()

    def read(self) -> DataFrame:
        return self.store.read()

    def read_newest(self, count: int) -> DataFrame:
        return self.store.read_newest(count)

    def add(self, alerts: DataFrame) -> int:
        in_downtime = utc_hour("processing_ts") == self.hour
        written_count = self.store.add(alerts.filter(~in_downtime))
        rejected_df = alerts.filter(in_downtime)
        if not rejected_df.isEmpty():
            raise AlertsRejectedError(
                f"the store is down for an hour from {self.hour:02d}:00 UTC",
                rejected_df,
                written_count,
            )
        return written_count


def start_forwarding(
    windows: DataFrame,
    delivery: AlertDelivery,
    folder: str,
    trigger_s: int | None = TRIGGER_S,
    window_s: int | None = None,
) -> StreamJob:
    """Send an alert for each alerting window with a patient ID. Rejected alerts go to the dead-letter queue.

    If the store's key does not distinguish window versions, each batch is deduplicated to the latest version.
    If the window length ``window_s`` is given, alerts are first validated against the alert table's constraints.
    """
    key = delivery.store.key

    def send_batch(batch: MicroBatch) -> None:
        deduplicated_df = (
            batch.rows
            if "processing_ts" in key
            else get_latest_per_key(batch.rows, key, "processing_ts")
        )
        with cached(deduplicated_df) as alerts:
            if window_s is None:
                delivery.send(alerts)
            else:
                delivery.screen_and_send(alerts, window_s)

    delivery.prepare()
    alerts = build_outgoing_alerts(windows.filter(col("patient_id").isNotNull()))
    return StreamJob(
        start_foreach_batch(alerts, send_batch, folder, trigger_s), delivery.store.read
    )


def alert_dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward alerts to a store with nightly downtime, replay dead letters, and count direct and replayed alerts by day.

    The replay runs twice to simulate an operator retry. It is idempotent, so the second run adds no rows.
    """
    folder = create_scratch_path(spark, "forwarding")
    store = FolderAlertStore(spark, f"{folder}/alerts", VERSION_KEY)
    downtime_delivery = AlertDelivery(spark, StoreWithDowntime(store), folder)
    start_forwarding(
        stream_table(spark, data_dir, "window_history"),
        downtime_delivery,
        folder,
        trigger_s=None,
    ).finish()

    recovered_delivery = AlertDelivery(spark, store, folder)
    recovered_delivery.replay()
    recovered_delivery.replay()
    return (
        store.read()
        .groupBy(utc_date("window_start").alias("report_date"))
        .agg(
            count_if(~col("replayed")).alias("direct_alerts"),
            count_if("replayed").alias("replayed_alerts"),
            count_distinct("patient_id").alias("patient_count"),
        )
    )
