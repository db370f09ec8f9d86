"""Validates the alert table's constraints, reconciles it with the lake, and repairs it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from pulseweave import schemas
from pulseweave.functions.constraints import alert_violations
from pulseweave.operators.latest import (
    WINDOW_KEY,
    get_latest_windows,
    deduplicate_alerts,
)
from pulseweave.operators.windows import STANDARD_WINDOW
from pulseweave.sinks.alert_stores import alert_columns, assign_alert_ids
from pulseweave.sinks.folders import VersionedTable, overwrite_partitioned_by_date
from pulseweave.sources.tables import load_table
from pulseweave.sources.workspace import create_scratch_path, materialize

REPAIRED_ALERT = schemas.build_schema(schemas.STORED_ALERT, action=schemas.STRING)

# An alert needs an update if it differs from its window in any of these columns.
_COMPARED_COLUMNS = (
    "arrhythmia_type",
    "severity",
    "triggered_rule",
    "heart_rate_bpm",
    "confidence",
)


def check_constraints(
    alerts: DataFrame, window_s: int = STANDARD_WINDOW.length_s
) -> DataFrame:
    """Return each check's violation count and first failing alert id. ``repeated`` checks natural key uniqueness."""

    def build_result(name: str, violations: Column, failed: Column) -> Column:
        first_id = F.min(when(failed, col("alert_id")))
        return struct(
            lit(name).alias("check_name"),
            violations.alias("violations"),
            first_id.alias("first_alert_id"),
        )

    results = [
        build_result(name, count_if(failed), failed)
        for name, failed in alert_violations(window_s).items()
    ]
    row_checks = alerts.agg(array(*results).alias("outcomes")).select(
        inline("outcomes")
    )

    # Only the first two alerts per key are needed, so each task drops the rest before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*WINDOW_KEY).orderBy("alert_id")
    )
    key_check = (
        alerts.withColumn("copy", row_number)
        .filter(col("copy") <= 2)
        .agg(
            count_if(col("copy") == 1).alias("keys"),
            F.min(when(col("copy") == 2, col("alert_id"))).alias("first_alert_id"),
        )
        .select(
            lit("repeated"),
            alerts.agg(count("*")).scalar() - col("keys"),
            "first_alert_id",
        )
    )
    return row_checks.union(key_check)


def _pack_join_side(df: DataFrame, alias: str) -> DataFrame:
    """Pack the non-key columns into a struct, which is null after an outer join if this side has no match."""
    return df.select(*WINDOW_KEY, struct(*df.drop(*WINDOW_KEY).columns).alias(alias))


def _get_expected_alerts(lake: DataFrame) -> DataFrame:
    return get_latest_windows(lake).filter("requires_alert").select(*alert_columns())


def reconcile(alerts: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the windows whose alert is missing, unexpected, mismatched or duplicated."""
    finding = struct("arrhythmia_type", "severity")
    expected = _get_expected_alerts(lake).select(*WINDOW_KEY, finding.alias("due"))
    stored = alerts.groupBy(*WINDOW_KEY).agg(
        count("*").alias("alert_rows"),
        F.max("alert_id").alias("last_alert_id"),
        max_by(finding, "alert_id").alias("stored"),
    )
    problem = (
        when(col("stored").isNull(), "lost")
        .when(col("due").isNull(), "unexpected")
        .when(col("due") != col("stored"), "different")
        .when(col("alert_rows") > 1, "repeated")
    )
    return (
        expected.join(stored, list(WINDOW_KEY), "full")
        .select(*WINDOW_KEY, problem.alias("problem"), "alert_rows", "last_alert_id")
        .filter(col("problem").isNotNull())
        .fillna({"alert_rows": 0})
    )


def repair(table: VersionedTable, lake: DataFrame) -> None:
    """Upsert the lake's alerting windows into an alert table, deduplicating to one alert per window.

    Missing alerts are inserted with new ids, mismatched alerts are updated, and alerts with no matching window are
    left unchanged. The ``action`` column records the outcome for each row.
    """
    alerts = table.read()
    expected, stored = col("due"), col("stored")
    differs = struct(*[expected[name] for name in _COMPARED_COLUMNS]) != struct(
        *[stored[name] for name in _COMPARED_COLUMNS]
    )
    action = (
        when(stored.isNull(), "inserted")
        .when(expected.isNull(), "unmatched")
        .when(differs, "updated")
    )
    value_cols = [
        when(expected.isNotNull(), expected[name]).otherwise(stored[name]).alias(name)
        for name in schemas.ALERT.names
        if name not in WINDOW_KEY
    ]
    merged = materialize(
        _pack_join_side(_get_expected_alerts(lake), "due")
        .join(
            _pack_join_side(deduplicate_alerts(alerts), "stored"),
            list(WINDOW_KEY),
            "full",
        )
        .withColumn("action", action.otherwise("kept"))
        .select(
            "stored.alert_id", *WINDOW_KEY, *value_cols, "stored.created_at", "action"
        ),
        "merged-alerts",
    )
    is_new = col("alert_id").isNull()
    max_id = alerts.agg(F.max("alert_id")).first()[0] or 0
    inserted, _ = assign_alert_ids(merged.filter(is_new), WINDOW_KEY, after=max_id)
    overwrite_partitioned_by_date(table, merged.filter(~is_new).unionByName(inserted))


def repair_copy(alerts: DataFrame, lake: DataFrame, target_path: str) -> DataFrame:
    """Copy an alert table to ``target_path``, repair the copy and return it. The pre-repair version is retained.

    The repaired table is partitioned by date, so it stays compatible with the monitor and all readers.
    """
    table = VersionedTable(alerts.sparkSession, target_path, REPAIRED_ALERT)
    table.replace(alerts.withColumn("action", lit(None).cast("string")))
    repair(table, lake)
    return table.read()


def alert_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the alert table against its constraints, allowed values and natural key."""
    return check_constraints(load_table(spark, data_dir, "alert_log"))


def lake_alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the alert table with the lake and list missing, unexpected, mismatched or duplicate alerts."""
    return reconcile(
        load_table(spark, data_dir, "alert_log"),
        load_table(spark, data_dir, "window_history"),
    )


def alert_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the alert table from the lake: insert missing alerts, update mismatches and deduplicate."""
    alerts = load_table(spark, data_dir, "alert_log")
    lake = load_table(spark, data_dir, "window_history")
    repaired = repair_copy(alerts, lake, create_scratch_path(spark, "repaired-alerts"))
    source_id = when(col("action") != "inserted", col("alert_id"))
    return repaired.select(
        *WINDOW_KEY, "action", source_id.alias("source_alert_id"), *_COMPARED_COLUMNS
    )
