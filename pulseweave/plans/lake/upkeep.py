"""Lake maintenance for windows written more than once: deduplication and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unix_micros,
)

from pulseweave import schemas
from pulseweave.functions.clock import MINUTE, utc_date
from pulseweave.operators.latest import WINDOW_KEY, get_latest_per_key
from pulseweave.operators.sequences import Measure, add_cumulative_measures
from pulseweave.operators.sizing import lookup_join
from pulseweave.sinks.folders import VersionedTable, overwrite_partitioned_by_date
from pulseweave.sources.tables import load_table
from pulseweave.sources.workspace import create_scratch_path, materialize


def compact(lake: DataFrame, target_path: str) -> DataFrame:
    """Write the latest version of each window to a new date-partitioned lake and return per-date statistics.

    The source is not modified. The new lake only becomes visible once complete, so an interrupted run is safe to retry.
    """
    target = VersionedTable(lake.sparkSession, target_path, schemas.LAKE_WINDOW)
    overwrite_partitioned_by_date(
        target, get_latest_per_key(lake, WINDOW_KEY, "processing_ts")
    )
    source_stats = lake.groupBy(utc_date("window_start").alias("window_date")).agg(
        count("*").alias("rows_before")
    )
    target_stats = (
        target.read()
        .groupBy(utc_date("window_start").alias("window_date"))
        .agg(
            count("*").alias("rows_after"),
            count_distinct("patient_id").alias("patient_count"),
            F.sum("sample_count").alias("sample_total"),
            count_if("requires_alert").alias("alert_windows"),
        )
    )
    return source_stats.join(target_stats, "window_date")


def build_version_history(lake: DataFrame) -> DataFrame:
    """Return each version of every rewritten window, with its validity range and whether the classification changed."""
    duplicate_keys = materialize(
        lake.groupBy(*WINDOW_KEY).count().filter(col("count") > 1), "rewritten-windows"
    )
    processing_ts = col("processing_ts")
    classification = struct("arrhythmia_type", "severity")
    versions = add_cumulative_measures(
        lookup_join(
            lake, duplicate_keys, WINDOW_KEY, salt_by="processing_ts", how="left_semi"
        ),
        WINDOW_KEY,
        unix_micros(processing_ts),
        MINUTE,
        earlier={
            "older": Measure(F.sum, lit(1)),
            "previous": Measure(
                F.max, struct(processing_ts, classification.alias("outcome"))
            ),
        },
        later={"valid_to": Measure(F.min, processing_ts)},
    )
    return versions.select(
        *WINDOW_KEY,
        (coalesce("older", lit(0)) + 1).cast("int").alias("version"),
        processing_ts.alias("valid_from"),
        "valid_to",
        "sample_count",
        "arrhythmia_type",
        "severity",
        coalesce(classification != col("previous.outcome"), lit(False)).alias(
            "verdict_changed"
        ),
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake and rewrite it partitioned by date so readers can load individual days."""
    return compact(
        load_table(spark, data_dir, "window_history"),
        create_scratch_path(spark, "compacted-lake"),
    )


def window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of rewritten windows, with the validity range of each classification."""
    return build_version_history(load_table(spark, data_dir, "window_history"))
