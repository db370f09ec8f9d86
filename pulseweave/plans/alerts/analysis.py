"""Alert analytics: rollups, episodes, lookback metrics, latency, and samples for clinical audit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    row_number,
    unix_micros,
    when,
    xxhash64,
)

from pulseweave.functions.clock import HOUR, MINUTE, SECOND, utc_date
from pulseweave.functions.numbers import finite_or_null, floor_div
from pulseweave.functions.rules import CRITICAL, NORMAL, SEVERITIES
from pulseweave.operators.episodes import merge_overlapping_windows
from pulseweave.operators.latest import (
    WINDOW_KEY,
    get_latest_windows,
    deduplicate_alerts,
)
from pulseweave.operators.percentiles import compute_percentiles
from pulseweave.operators.sequences import Measure, add_cumulative_measures, with_halo
from pulseweave.sources.tables import load_table

LOOKBACK = 5 * MINUTE
LATENCY_PERCENTS = (50, 95, 99)
SAMPLE_SIZE = 25


def roll_up_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts, distinct windows and distinct patients for every grouping set of day, type and severity.

    A cube with two distinct counts would expand each alert into 24 rows. Aggregating by window and then by patient
    expands it into only four, and later stages work on pre-aggregated rows.
    """
    dimensions = ["arrhythmia_type", "severity"]
    subsets = [dimensions, dimensions[:1], dimensions[1:], []]
    per_window = (
        alerts.groupingSets(
            [[*WINDOW_KEY, *subset] for subset in subsets], *WINDOW_KEY, *dimensions
        )
        .agg(count("*").alias("alerts"))
        .withColumn("report_date", utc_date("window_start"))
    )
    patient_cols = ["patient_id", *dimensions]
    per_patient = per_window.groupingSets(
        [[*patient_cols, "report_date"], patient_cols], *patient_cols, "report_date"
    ).agg(F.sum("alerts").alias("alerts"), count("*").alias("windows"))
    return per_patient.groupBy("report_date", *dimensions).agg(
        F.sum("alerts").alias("alert_count"),
        F.sum("windows").alias("window_count"),
        count("*").alias("patient_count"),
    )


def merge_into_episodes(alerts: DataFrame) -> DataFrame:
    """Merge overlapping alerts with the same patient and arrhythmia type into one row per episode."""
    severities = lit(list(SEVERITIES))
    heart_rate = finite_or_null(col("heart_rate_bpm"))
    measures = {
        "urgency": Measure(
            F.max, array_position(severities, col("severity")).cast("int")
        ),
        "min_bpm": Measure(F.min, heart_rate),
        "max_bpm": Measure(F.max, heart_rate),
    }
    return merge_overlapping_windows(deduplicate_alerts(alerts), measures).select(
        *("patient_id", "arrhythmia_type", "episode_start", "episode_end"),
        col("window_count").alias("alert_count"),
        get(severities, col("urgency") - 1).alias("worst_severity"),
        *("min_bpm", "max_bpm"),
    )


def add_lookback_metrics(alerts: DataFrame, lake: DataFrame) -> DataFrame:
    """Return each alert with metrics for the preceding five minutes and the patient's last normal window."""
    windows = get_latest_windows(lake)
    start = unix_micros("window_start")
    normal_windows = windows.filter(col("arrhythmia_type") == NORMAL).select(
        *WINDOW_KEY
    )
    timeline = alerts.select("alert_id", *WINDOW_KEY).unionByName(
        normal_windows, allowMissingColumns=True
    )
    last_normal = {
        "last_normal_start": Measure(
            F.max, when(col("alert_id").isNull(), col("window_start"))
        )
    }
    enriched = add_cumulative_measures(
        timeline, ["patient_id"], start, HOUR, last_normal
    ).filter(col("alert_id").isNotNull())

    # Bin the range join so an alert is only compared with windows in its own five-minute block and the previous one.
    prior_windows = windows.select(
        col("patient_id").alias("prior_patient"),
        floor_div(start, LOOKBACK).alias("prior_block"),
        start.alias("prior_start"),
        finite_or_null(col("heart_rate_bpm")).alias("rate"),
        "requires_alert",
    )
    join_conditions = [
        col("prior_patient") == col("patient_id"),
        col("prior_block") == col("block"),
        col("prior_start").between(start - LOOKBACK, start - 1),
    ]
    return (
        with_halo(enriched, start, LOOKBACK, after=LOOKBACK)
        .join(prior_windows, join_conditions, "left")
        .groupBy("alert_id", *WINDOW_KEY)
        .agg(
            count("prior_start").alias("prior_windows"),
            count_if("requires_alert").alias("prior_alert_windows"),
            F.min("rate").alias("prior_min_bpm"),
            F.max("rate").alias("prior_max_bpm"),
            F.max("last_normal_start").alias("last_normal_start"),
        )
    )


def compute_latency_percentiles(
    alerts: DataFrame, percents: Sequence[int] = LATENCY_PERCENTS
) -> DataFrame:
    """Compute approximate daily percentiles of the latency in seconds from window end to alert creation."""
    by_day = (
        alerts.filter(col("created_at").isNotNull())
        .withColumn(
            "latency_s",
            (unix_micros("created_at") - unix_micros("window_end")) / SECOND,
        )
        .groupBy(utc_date("window_start").alias("report_date"))
    )
    exact_aggs = [
        count("*").alias("alert_count"),
        F.max("latency_s").alias("max_latency_s"),
    ]
    percentiles = compute_percentiles(by_day, "latency_s", percents, *exact_aggs)
    return percentiles.select(
        "report_date", "percent", "alert_count", "max_latency_s", "latency_s"
    )


def sample_per_rule(
    alerts: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of up to ``size`` distinct alerts per rule, with sampling weights.

    Alerts are ranked by a seeded hash of their id, so the result is independent of input order and retries. Each
    task shuffles only its top ``size`` alerts per rule.
    """
    deduplicated = deduplicate_alerts(alerts)
    window_spec = Window.partitionBy("triggered_rule").orderBy(
        xxhash64(lit(seed), "alert_id"), "alert_id"
    )
    stratum_sizes = deduplicated.groupBy("triggered_rule").agg(
        count("alert_id").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return (
        deduplicated.withColumn("draw", row_number().over(window_spec))
        .filter(col("draw") <= size)
        .join(stratum_sizes, "triggered_rule")
        .select(
            "triggered_rule",
            "draw",
            "stratum_size",
            weight.alias("weight"),
            "alert_id",
            *WINDOW_KEY,
        )
    )


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and patients for every combination of day, type and severity, with all subtotals."""
    return roll_up_alerts(load_table(spark, data_dir, "alert_log"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge alerts from overlapping windows into episodes by patient and arrhythmia type."""
    return merge_into_episodes(load_table(spark, data_dir, "alert_log"))


def alert_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each Critical alert with lookback metrics from the lake."""
    critical_alerts = deduplicate_alerts(
        load_table(spark, data_dir, "alert_log")
    ).filter(col("severity") == CRITICAL)
    return add_lookback_metrics(
        critical_alerts, load_table(spark, data_dir, "window_history")
    )


def approx_alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the latency from window end to alert creation."""
    return compute_latency_percentiles(load_table(spark, data_dir, "alert_log"))


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of alerts, stratified by rule, for clinical audit."""
    return sample_per_rule(load_table(spark, data_dir, "alert_log"))
