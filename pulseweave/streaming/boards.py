"""Tables maintained by streaming jobs: the ward board and the running daily counts.

Totals are kept in streaming state and each batch upserts full values rather than deltas, so retries are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from pulseweave import schemas
from pulseweave.functions.rules import finding_or_unknown
from pulseweave.plans.reports.daily import SEVERITY_COUNTERS, count_per_patient_day
from pulseweave.sinks.folders import VersionedTable
from pulseweave.sources.tables import stream_table
from pulseweave.sources.workspace import create_scratch_path
from pulseweave.streaming.carried_state import KeyedStateStore
from pulseweave.streaming.runner import (
    TRIGGER_S,
    MicroBatch,
    StreamJob,
    start_foreach_batch,
)

_COUNTERS = ("total_alerts", *SEVERITY_COUNTERS)
_DAILY_COUNTS_SCHEMA = schemas.build_schema(
    report_date=schemas.DATE,
    **dict.fromkeys((*_COUNTERS, "unique_patients"), schemas.BIGINT),
)


def start_ward_board(
    windows: DataFrame, folder: str, trigger_s: int | None = TRIGGER_S
) -> StreamJob:
    """Maintain one row per patient with the latest classification, even if windows arrive out of order."""
    status_struct = struct(
        "window_start",
        "processing_ts",
        "heart_rate_bpm",
        finding_or_unknown().alias("arrhythmia_type"),
        "severity",
    )
    status = (
        windows.filter(col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.max(status_struct).alias("newest"),
            F.max(when(col("requires_alert"), col("window_start"))).alias(
                "last_alert_start"
            ),
            count("*").alias("rows_seen"),
        )
        .select("patient_id", "newest.*", "last_alert_start", "rows_seen")
        .drop("processing_ts")
    )
    board = VersionedTable(
        windows.sparkSession, f"{folder}/status", status.schema, key=["patient_id"]
    )
    query = start_foreach_batch(
        status, lambda batch: board.upsert(batch.rows), folder, trigger_s, mode="update"
    )
    return StreamJob(query, board.read)


def start_daily_counts(
    alerts: DataFrame, folder: str, trigger_s: int | None = TRIGGER_S
) -> StreamJob:
    """Maintain daily alert counts and exact distinct patient counts, including arbitrarily late alerts.

    State is keyed by date and patient so that the current date does not become a hot key. State never expires.
    """
    spark = alerts.sparkSession
    key = ["report_date", "patient_id"]
    running_counts = count_per_patient_day(alerts).select(*key, *_COUNTERS)
    state_store = KeyedStateStore(
        spark, f"{folder}/patient_days", running_counts.schema, key
    )
    daily_table = VersionedTable(
        spark, f"{folder}/days", _DAILY_COUNTS_SCHEMA, key=["report_date"]
    )

    def upsert_batch(batch: MicroBatch) -> None:
        state_store.save(batch.number, batch.rows)
        changed_dates = state_store.after(batch.number).select("report_date")
        # Use the earliest changed date as a literal so that predicate pushdown can skip older data.
        min_date = lit(
            changed_dates.agg(F.min("report_date").cast("string")).first()[0]
        ).cast("date")
        daily_table.upsert(
            state_store.before(batch.number + 1, changed_dates)
            .filter(col("report_date") >= min_date)
            .groupBy("report_date")
            .agg(
                *[F.sum(name).alias(name) for name in _COUNTERS],
                count("patient_id").alias("unique_patients"),
            )
        )

    return StreamJob(
        start_foreach_batch(
            running_counts, upsert_batch, folder, trigger_s, mode="update"
        ),
        daily_table.read,
    )


def stream_patient_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the data lake into a ward board with the latest classification for each patient."""
    windows = stream_table(spark, data_dir, "window_history")
    return start_ward_board(
        windows, create_scratch_path(spark, "ward-board"), trigger_s=None
    ).finish()


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily alert counts incrementally as alerts arrive, instead of waiting for the morning report."""
    alerts = stream_table(spark, data_dir, "alert_log")
    return start_daily_counts(
        alerts, create_scratch_path(spark, "daily-counts"), trigger_s=None
    ).finish()
