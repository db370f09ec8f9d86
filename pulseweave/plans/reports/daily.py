"""Build one report per UTC date, with alert counts by severity and finding and the highest-risk patient."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    lit,
    row_number,
    struct,
    when,
)

from pulseweave import schemas
from pulseweave.functions import rules
from pulseweave.functions.clock import in_date_range, utc_date
from pulseweave.operators.sizing import lookup_join
from pulseweave.sinks.report_stores import FolderReportStore, ReportStore
from pulseweave.sources.tables import load_table
from pulseweave.sources.workspace import create_scratch_path, materialize

# Map each report counter to the severity or finding that it counts.
SEVERITY_COUNTERS = {
    "critical_alerts": rules.CRITICAL,
    "high_alerts": rules.HIGH,
    "medium_alerts": rules.MEDIUM,
}
FINDING_COUNTERS = {
    "bradycardia_count": rules.BRADYCARDIA,
    "tachycardia_count": rules.TACHYCARDIA,
    "afib_count": rules.POSSIBLE_AFIB,
    "vpc_count": rules.VENTRICULAR_BEAT,
    "apc_count": rules.ATRIAL_BEAT,
}

# Value of ``top_patient`` when no patient had an urgent alert.
NO_PATIENT_PLACEHOLDER = "None"
TOP_PATIENTS = 10


def alert_counters() -> dict[str, Column]:
    """Return aggregate expressions that count alerts in total, by severity and by finding."""
    return {
        "total_alerts": count("*"),
        **{
            name: count_if(col("severity") == value)
            for name, value in SEVERITY_COUNTERS.items()
        },
        **{
            name: count_if(col("arrhythmia_type") == value)
            for name, value in FINDING_COUNTERS.items()
        },
    }


def count_per_patient_day(alerts: DataFrame) -> DataFrame:
    """Count alerts per date and patient, using the UTC date of each alert's window start."""
    by_day = alerts.groupBy(utc_date("window_start").alias("report_date"), "patient_id")
    return by_day.agg(
        *[counter.alias(name) for name, counter in alert_counters().items()]
    )


def _urgent_alert_count() -> Column:
    return col("critical_alerts") + col("high_alerts")


def build_reports(alerts: DataFrame, dates: DataFrame) -> DataFrame:
    """Build a report for each ``report_date`` in ``dates`` in one pass, with zero counts for dates without alerts.

    Alerts with a null ``patient_id`` are counted, but excluded from ``unique_patients`` and ``top_patient``.
    """
    is_at_risk = col("patient_id").isNotNull() & (_urgent_alert_count() > 0)
    risk_sort_key = when(
        is_at_risk, struct((-_urgent_alert_count()).alias("risk"), "patient_id")
    )
    totals = (
        count_per_patient_day(alerts)
        .groupBy("report_date")
        .agg(
            *[F.sum(name).cast("int").alias(name) for name in alert_counters()],
            count("patient_id").cast("int").alias("unique_patients"),
            F.min(risk_sort_key)["patient_id"].alias("top_patient"),
        )
    )
    reports = dates.select("report_date").join(totals, "report_date", "left")
    return (
        reports.fillna(0).fillna(NO_PATIENT_PLACEHOLDER).select(*schemas.REPORT.names)
    )


def as_date(value: dt.date | str) -> dt.date:
    """Coerce a date or ISO date string to a date. Any other type, including a datetime, raises ``TypeError``."""
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime) or not isinstance(value, dt.date):
        raise TypeError(f"not a calendar date: {value!r}")
    return value


def get_date_range(
    df: DataFrame, timestamp_col: str
) -> tuple[dt.date | None, dt.date | None]:
    """Return the earliest and latest UTC dates in ``timestamp_col``, or ``(None, None)`` if ``df`` is empty."""
    min_date, max_date = df.agg(
        utc_date(F.min(timestamp_col)), utc_date(F.max(timestamp_col))
    ).first()
    return min_date, max_date


def filter_alerts_by_date(alerts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Filter alerts to an inclusive date range, using partition pruning and predicate pushdown."""
    if "window_date" in alerts.columns:
        alerts = alerts.filter(col("window_date").between(start, end))
    return alerts.filter(in_date_range(col("window_start"), start, end))


def backfill_reports(
    alerts: DataFrame,
    store: ReportStore,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> None:
    """Upsert a report for every date from ``start`` to ``end`` inclusive, defaulting to the full alert history."""
    if start is None or end is None:
        earliest, latest = get_date_range(alerts, "window_start")
        start, end = start or earliest, end or latest
    if start is None or end is None:
        return
    start, end = as_date(start), as_date(end)
    if end < start:
        raise ValueError(
            f"the range of dates ends on {end}, before it begins on {start}"
        )
    days = alerts.sparkSession.range((end - start).days + 1, numPartitions=1)
    dates = days.select(
        date_add(lit(start), col("id").cast("int")).alias("report_date")
    )
    store.upsert(build_reports(filter_alerts_by_date(alerts, start, end), dates))


def report_day(alerts: DataFrame, store: ReportStore, date: dt.date | str) -> None:
    """Upsert the report for one date, reading only that date's alerts. This daily job is idempotent."""
    backfill_reports(alerts, store, as_date(date), as_date(date))


def stale_dates(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the dates that have alerts but no report, or alerts created after the report was generated."""
    stored_reports = reports.select(
        "report_date", "generated_at", col("total_alerts").alias("stored_total")
    )
    dated_alerts = alerts.withColumn("report_date", utc_date("window_start"))
    late_alerts = count_if(col("created_at") > col("generated_at"))
    reason = when(F.max("generated_at").isNull(), "never_reported").when(
        late_alerts > 0, "late_alerts"
    )
    return (
        lookup_join(
            dated_alerts, stored_reports, "report_date", salt_by="alert_id", how="left"
        )
        .groupBy("report_date")
        .agg(
            reason.alias("reason"),
            late_alerts.alias("late_alerts"),
            F.max("stored_total").alias("stored_total"),
            count("*").cast("int").alias("total_alerts"),
        )
        .filter(col("reason").isNotNull())
    )


def refresh_stale_reports(alerts: DataFrame, store: ReportStore) -> DataFrame:
    """Upsert new reports for the stale dates only, and return those dates with the reason each was stale."""
    stale = materialize(stale_dates(alerts, store.read()), "stale-dates")
    start, end = stale.agg(F.min("report_date"), F.max("report_date")).first()
    if start is not None:
        store.upsert(build_reports(filter_alerts_by_date(alerts, start, end), stale))
    return stale


def get_top_risk_patients(alerts: DataFrame, top_n: int = TOP_PATIENTS) -> DataFrame:
    """Return each day's ``top_n`` patients by Critical and High alert count, breaking ties by lowest patient ID."""
    risk_window = Window.partitionBy("report_date").orderBy(
        _urgent_alert_count().desc(), "patient_id"
    )
    is_urgent = col("severity").isin(rules.CRITICAL, rules.HIGH)
    return (
        count_per_patient_day(alerts.filter(is_urgent & col("patient_id").isNotNull()))
        .select(
            "report_date",
            row_number().over(risk_window).alias("place"),
            "patient_id",
            _urgent_alert_count().alias("alert_count"),
            col("critical_alerts").alias("critical_count"),
        )
        .filter(col("place") <= top_n)
    )


def _copy_report_store(spark: SparkSession, data_dir: str) -> FolderReportStore:
    return FolderReportStore.copy_of(
        load_table(spark, data_dir, "daily_reports"),
        create_scratch_path(spark, "reports"),
    )


def daily_report_upsert(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[str] = ("2026-02-27", "2026-02-28", "2026-02-28"),
) -> DataFrame:
    """Run the daily job for each date on a copy of the report table; the default dates include a rerun."""
    alerts = load_table(spark, data_dir, "alert_log")
    store = _copy_report_store(spark, data_dir)
    for date in dates:
        report_day(alerts, store, date)
    return store.read().select(*schemas.REPORT.names)


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill reports for the full alert history in one run, including days without alerts."""
    store = FolderReportStore(spark, create_scratch_path(spark, "reports"))
    backfill_reports(load_table(spark, data_dir, "alert_log"), store)
    return store.read().select(*schemas.REPORT.names)


def stale_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the reports that are missing or were made stale by late-arriving alerts."""
    return refresh_stale_reports(
        load_table(spark, data_dir, "alert_log"), _copy_report_store(spark, data_dir)
    )


def daily_top_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk patients for each day."""
    return get_top_risk_patients(load_table(spark, data_dir, "alert_log"))
