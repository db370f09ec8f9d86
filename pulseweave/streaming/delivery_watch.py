"""Monitors the data lake and the alert table, and reports windows whose alert misses the delivery deadline.

A stream-stream join would pair every version of a window with every duplicate of its alert. Instead, time is split
into buckets as long as the deadline. A window counts as delivered if the last alert in its bucket is no earlier than
its write time, or the first alert in the next bucket is within the deadline. Two timestamps thus summarize any
number of alerts. That summary and each window version get their own small state row, and are joined once the
watermark passes their buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from pulseweave import schemas
from pulseweave.functions.clock import SECOND, add_micros
from pulseweave.operators.latest import WINDOW_KEY
from pulseweave.operators.windows import LATENESS_S, SlidingWindowSpec
from pulseweave.sinks.folders import DatePartitionedTable
from pulseweave.sources.tables import load_table, stream_files, stream_table
from pulseweave.sources.workspace import create_scratch_path, staging
from pulseweave.streaming.runner import (
    TRIGGER_S,
    MicroBatch,
    StreamJob,
    start_foreach_batch,
)

DEADLINE_S = 60

TICK_SCHEMA = schemas.build_schema(at=schemas.TIMESTAMP)
UNDELIVERED_ALERT_SCHEMA = schemas.build_schema(
    patient_id=schemas.STRING,
    window_start=schemas.TIMESTAMP,
    processing_ts=schemas.TIMESTAMP,
    arrhythmia_type=schemas.STRING,
    severity=schemas.STRING,
)

_DELIVERY_KEY = [*WINDOW_KEY, "window"]


def start_delivery_watch(
    windows: DataFrame,
    alerts: DataFrame,
    ticks: DataFrame,
    folder: str,
    trigger_s: int | None = TRIGGER_S,
    deadline_s: int = DEADLINE_S,
    lateness_s: int = LATENESS_S,
) -> StreamJob:
    """Write each data lake row whose required alert was not stored by the deadline, and evict its state.

    ``ticks`` is a stream of timestamps ``at`` up to which both tables are known to be complete. It advances the
    watermark even when no alerts arrive, which is when monitoring matters most.
    """
    expected_alerts = windows.filter(
        col("requires_alert") & col("patient_id").isNotNull()
    ).select(
        *WINDOW_KEY,
        col("processing_ts").alias("at"),
        struct("processing_ts", "arrhythmia_type", "severity").alias("due"),
    )
    stored_alerts = alerts.filter(col("created_at").isNotNull()).select(
        *WINDOW_KEY, col("created_at").alias("at")
    )
    expected_alerts, stored_alerts = (
        df.unionByName(ticks, allowMissingColumns=True).withWatermark(
            "at", f"{lateness_s} seconds"
        )
        for df in (expected_alerts, stored_alerts)
    )

    event_time = col("at")
    deadline = deadline_s * SECOND
    is_alert = col("due").isNull()
    in_first_bucket = event_time < add_micros("window.start", deadline)
    is_delivered = (col("last_alert") >= col("processing_ts")) | (
        col("next_alert") <= add_micros("processing_ts", deadline)
    )
    buckets = (
        expected_alerts.unionByName(stored_alerts, allowMissingColumns=True)
        .select("*", SlidingWindowSpec(2 * deadline_s, deadline_s).covering("at"))
        .filter(is_alert | in_first_bucket)
        .groupBy(*_DELIVERY_KEY, "due")
        .agg(
            F.max(when(in_first_bucket, event_time)).alias("last_alert"),
            F.min(when(~in_first_bucket, event_time)).alias("next_alert"),
        )
    )
    output = DatePartitionedTable(
        windows.sparkSession,
        f"{folder}/rows",
        UNDELIVERED_ALERT_SCHEMA,
        [*WINDOW_KEY, "processing_ts"],
    )

    def report_undelivered(batch: MicroBatch) -> None:
        with staging(windows.sparkSession, "passed-slots") as materialize:
            closed_buckets = materialize(batch.rows)
            joined_df = (
                closed_buckets.filter(~is_alert)
                .select(*_DELIVERY_KEY, "due.*")
                .join(closed_buckets.filter(is_alert), _DELIVERY_KEY, "left")
            )
            undelivered = joined_df.filter(~coalesce(is_delivered, lit(False)))
            output.append(undelivered, undelivered.count(), batch.maybe_repeated)

    return StreamJob(
        start_foreach_batch(buckets, report_undelivered, folder, trigger_s),
        lambda: output.read().select(*UNDELIVERED_ALERT_SCHEMA.names),
    )


def stream_clock_ticks(spark: SparkSession, lag_s: int = DEADLINE_S) -> DataFrame:
    """Emit one tick per second, for live tables whose rows become visible within ``lag_s`` seconds."""
    rate_df = spark.readStream.format("rate").option("numPartitions", 1).load()
    return rate_df.select(add_micros("timestamp", -lag_s * SECOND).alias("at"))


def stream_final_tick(
    windows: DataFrame,
    path: str,
    deadline_s: int = DEADLINE_S,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Emit a single tick that advances the watermark past every deadline, for tables that receive no more data."""
    last_tick = add_micros(
        F.max("processing_ts"), (2 * deadline_s + lateness_s) * SECOND
    )
    windows.agg(last_tick.alias("at")).dropna().write.parquet(path, mode="append")
    return stream_files(windows.sparkSession, path, TICK_SCHEMA)


def stream_undelivered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerting windows whose alert did not arrive within a minute."""
    folder = create_scratch_path(spark, "delivery-watch")
    ticks = stream_final_tick(
        load_table(spark, data_dir, "window_history"), f"{folder}/ticks"
    )
    windows = stream_table(spark, data_dir, "window_history")
    alerts = stream_table(spark, data_dir, "alert_log")
    return start_delivery_watch(windows, alerts, ticks, folder, trigger_s=None).finish()
