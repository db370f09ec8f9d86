"""Data for the live dashboard: KPIs, breakdowns, heart-rate series and the latest alerts."""

import logging
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

from pulseweave import schemas
from pulseweave.functions.clock import format_utc_time
from pulseweave.functions.rules import CRITICAL, finding_or_unknown
from pulseweave.sinks.folders import read_newest
from pulseweave.sources.tables import load_table, create_empty_df, table_path

log = logging.getLogger(__name__)

WINDOW_LIMIT = 600
ALERT_LIMIT = 200
DISPLAYED_ALERTS = 8
REFRESH_S = 10

_NO_WINDOW_PLACEHOLDER = "—"


@dataclass(frozen=True)
class DashboardSnapshot:
    """The result of one refresh. All three DataFrames derive from the same read of the available stores."""

    panels: DataFrame
    heart_rates: DataFrame
    displayed_alerts: DataFrame
    lake_ok: bool
    alerts_ok: bool


def newest_windows(lake: DataFrame, limit: int = WINDOW_LIMIT) -> DataFrame:
    """Return the latest windows in the lake. Runs as a per-partition top-N, which avoids a global sort."""
    windows = lake.select(
        "patient_id",
        "window_start",
        "processing_ts",
        "heart_rate_bpm",
        "arrhythmia_type",
    )
    sort_keys = [
        desc("window_start"),
        asc_nulls_last("patient_id"),
        desc("processing_ts"),
    ]
    return windows.orderBy(*sort_keys).limit(limit)


def newest_alerts(alerts: DataFrame, limit: int = ALERT_LIMIT) -> DataFrame:
    """Return the latest alerts with their rank (``place``), flagging the top ``DISPLAYED_ALERTS`` as ``displayed``."""
    sort_keys = [desc("window_start"), "patient_id", "alert_id"]
    rank = row_number().over(Window.orderBy(*sort_keys))
    return (
        alerts.orderBy(*sort_keys)
        .limit(limit)
        .select(
            rank.alias("place"),
            *(
                "alert_id",
                "patient_id",
                "window_start",
                "arrhythmia_type",
                "severity",
                "triggered_rule",
            ),
            bround("heart_rate_bpm", 1).alias("heart_rate_bpm"),
            *("beat_count", "arrhythmia_count"),
            (rank <= DISPLAYED_ALERTS).alias("displayed"),
        )
    )


def build_heart_rate_series(windows: DataFrame) -> DataFrame:
    """Convert the output of ``newest_windows`` into one numbered time series per patient."""
    point_number = row_number().over(
        Window.partitionBy("patient_id").orderBy("window_start", "processing_ts")
    )
    return windows.filter(col("patient_id").isNotNull()).select(
        "patient_id",
        point_number.alias("point"),
        "window_start",
        "heart_rate_bpm",
        finding_or_unknown().alias("arrhythmia_type"),
    )


def _compute_kpis(df: DataFrame, **metrics: Column) -> DataFrame:
    totals = df.agg(*[metric.alias(name) for name, metric in metrics.items()])
    return totals.withColumn("panel", lit("kpi")).unpivot(
        "panel", list(metrics), "item", "amount"
    )


def _compute_breakdown(df: DataFrame, panel: str, column: str) -> DataFrame:
    non_null_rows = df.filter(col(column).isNotNull())
    return non_null_rows.groupBy(
        lit(panel).alias("panel"), col(column).alias("item")
    ).agg(count("*").alias("amount"))


def panels(windows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute KPIs, window counts by arrhythmia type and alert counts by severity, each with the latest window time."""
    last_window = windows.agg(
        coalesce(format_utc_time(F.max("window_start")), lit(_NO_WINDOW_PLACEHOLDER))
    ).scalar()
    return (
        _compute_kpis(
            windows, windows=count("*"), patients=count_distinct("patient_id")
        )
        .union(
            _compute_kpis(
                alerts,
                alerts=count("*"),
                critical=count_if(col("severity") == CRITICAL),
            )
        )
        .union(_compute_breakdown(windows, "type", "arrhythmia_type"))
        .union(_compute_breakdown(alerts, "severity", "severity"))
        .withColumn("last_window", last_window)
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Collect a row-limited DataFrame to the driver so that a growing table is scanned only once per refresh."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema).coalesce(1)


@dataclass(frozen=True)
class LiveDashboard:
    """A dashboard backed by the lake and the alert store.

    Each reader takes a limit N and returns enough of its store to include the latest N rows.
    If a read fails, the error is logged, the store is shown as empty, and the next refresh retries it.
    """

    spark: SparkSession
    read_lake: Callable[[int], DataFrame]
    read_alerts: Callable[[int], DataFrame]
    window_limit: int = WINDOW_LIMIT
    alert_limit: int = ALERT_LIMIT

    def refresh(self) -> DashboardSnapshot:
        """Build a snapshot from the current contents of the stores without writing to them."""
        windows, lake_ok = self._fetch(
            "lake",
            self.read_lake,
            newest_windows,
            self.window_limit,
            schemas.LAKE_WINDOW,
        )
        alerts, alerts_ok = self._fetch(
            "alert store",
            self.read_alerts,
            newest_alerts,
            self.alert_limit,
            schemas.STORED_ALERT,
        )
        sections = (
            panels(windows, alerts),
            build_heart_rate_series(windows),
            alerts.filter("displayed"),
        )
        return DashboardSnapshot(*sections, lake_ok, alerts_ok)

    def refreshes(
        self, stop_event: threading.Event, every_s: float = REFRESH_S
    ) -> Iterator[DashboardSnapshot]:
        """Yield a snapshot immediately, then another after each ``every_s`` wait until ``stop_event`` is set."""
        yield self.refresh()
        while not stop_event.wait(every_s):
            yield self.refresh()

    def _fetch(
        self,
        store_name: str,
        read: Callable[[int], DataFrame],
        select_latest: Callable,
        limit: int,
        schema: StructType,
    ) -> tuple[DataFrame, bool]:
        try:
            return _materialize(select_latest(read(limit), limit)), True
        except Exception as error:
            log.error(
                "the %s could not be read and shows as empty: %s", store_name, error
            )
            return select_latest(create_empty_df(self.spark, schema), limit), False


def refresh_dashboard(
    spark: SparkSession,
    lake_path: str,
    alerts_path: str,
    window_limit: int = WINDOW_LIMIT,
    alert_limit: int = ALERT_LIMIT,
) -> DashboardSnapshot:
    """Build a snapshot from the lake and alert table paths. A missing or empty table is shown as empty."""
    read_lake = partial(read_newest, spark, lake_path, schemas.LAKE_WINDOW)
    read_alerts = partial(read_newest, spark, alerts_path, schemas.STORED_ALERT)
    return LiveDashboard(
        spark, read_lake, read_alerts, window_limit, alert_limit
    ).refresh()


def monitor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs and breakdowns over the latest 600 windows and 200 alerts."""
    return refresh_dashboard(
        spark, table_path(data_dir, "window_history"), table_path(data_dir, "alert_log")
    ).panels


def heart_rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 600 windows as one time-ordered heart-rate series per patient."""
    return build_heart_rate_series(
        newest_windows(load_table(spark, data_dir, "window_history"))
    )


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 alerts, flagging the eight that the dashboard displays."""
    return newest_alerts(load_table(spark, data_dir, "alert_log"))
