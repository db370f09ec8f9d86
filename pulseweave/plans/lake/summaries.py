"""Lake-wide aggregations: finding counts, daily patient metrics, transitions, active patients and rate percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    median,
    mode,
    row_number,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from pulseweave.functions.clock import HOUR, SECOND, utc_date, utc_hour
from pulseweave.functions.rules import finding_or_unknown
from pulseweave.operators.latest import (
    get_latest_windows,
    is_usable,
    get_usable_windows,
)
from pulseweave.operators.percentiles import compute_percentiles
from pulseweave.operators.sequences import with_halo
from pulseweave.operators.windows import STANDARD_WINDOW
from pulseweave.sources.tables import load_table

RATE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# An HLL sketch with 2**15 registers uses at most 32 KB and has a standard error of about 0.5%.
_SKETCH_BITS = 15
_DAYS_IN_WEEK = 7


def count_findings(lake: DataFrame) -> DataFrame:
    """Count windows, alerts and patients per finding, and add its share and rank by window count."""
    window_count = col("window_count")
    return (
        lake.filter(col("arrhythmia_type").isNotNull())
        .groupBy("arrhythmia_type")
        .agg(
            F.count("*").alias("window_count"),
            count_if("requires_alert").alias("alert_windows"),
            count_distinct("patient_id").alias("patient_count"),
        )
        .withColumn(
            "share", window_count / F.sum(window_count).over(Window.partitionBy())
        )
        .withColumn(
            "place",
            row_number().over(Window.orderBy(window_count.desc(), "arrhythmia_type")),
        )
    )


def patient_days(lake: DataFrame) -> DataFrame:
    """Aggregate monitored time, alert share, heart-rate range and top alert finding per patient and UTC day.

    Median and mode buffer one count per distinct value within a patient-day, not the individual rows.
    """
    usable_rate = when(is_usable(), col("heart_rate_bpm"))
    alert_finding = when(col("requires_alert"), col("arrhythmia_type"))
    window_count = F.count("*")
    alert_count = count_if("requires_alert")
    return (
        get_latest_windows(lake)
        .groupBy("patient_id", utc_date("window_start").alias("report_date"))
        .agg(
            window_count.alias("window_count"),
            (window_count * STANDARD_WINDOW.slide_s).alias("monitored_seconds"),
            alert_count.alias("alert_windows"),
            (alert_count / window_count).alias("alert_share"),
            F.min(usable_rate).alias("min_bpm"),
            median(usable_rate).alias("median_bpm"),
            F.max(usable_rate).alias("max_bpm"),
            mode(alert_finding, deterministic=True).alias("leading_type"),
        )
    )


def count_transitions(lake: DataFrame) -> DataFrame:
    """Count transitions and distinct patients for each pair of findings in consecutive windows."""
    slide_us = STANDARD_WINDOW.slide_s * SECOND
    windows = get_latest_windows(lake).select(
        "patient_id",
        unix_micros("window_start").alias("at"),
        finding_or_unknown().alias("to_type"),
    )
    previous_slide_frame = (
        Window.partitionBy("patient_id", "block")
        .orderBy("at")
        .rangeBetween(-slide_us, -slide_us)
    )
    count = col("transition_count")
    return (
        with_halo(windows, col("at"), HOUR, before=slide_us)
        .withColumn("from_type", first("to_type").over(previous_slide_frame))
        .filter(col("is_own") & col("from_type").isNotNull())
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("transition_count"),
            count_distinct("patient_id").alias("patient_count"),
        )
        .withColumn(
            "probability", count / F.sum(count).over(Window.partitionBy("from_type"))
        )
    )


def estimate_active_patients(lake: DataFrame) -> DataFrame:
    """Estimate distinct patients per day and trailing week. Weekly counts reuse the daily HLL sketches."""
    daily_sketches = (
        lake.filter(col("patient_id").isNotNull())
        .groupBy(utc_date("window_start").alias("day"))
        .agg(
            F.count("*").alias("windows"),
            hll_sketch_agg(xxhash64("patient_id"), _SKETCH_BITS).alias("patients"),
        )
    )
    is_report_date = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(_DAYS_IN_WEEK - 1)))
        )
        .groupBy(date_add("day", "age").alias("report_date"))
        .agg(
            F.max(when(is_report_date, col("windows"))).alias("window_count"),
            F.max(when(is_report_date, hll_sketch_estimate("patients"))).alias(
                "daily_patients"
            ),
            hll_sketch_estimate(hll_union_agg("patients")).alias("weekly_patients"),
        )
        .filter(col("window_count").isNotNull())
    )


def compute_rate_percentiles(
    lake: DataFrame, percents: Sequence[int] = RATE_PERCENTS
) -> DataFrame:
    """Compute approximate heart-rate percentiles over usable windows, per UTC hour of day."""
    by_hour = get_usable_windows(lake).groupBy(
        utc_hour("window_start").alias("hour_of_day")
    )
    percentiles = compute_percentiles(
        by_hour, "heart_rate_bpm", percents, F.count("*").alias("window_count")
    )
    return percentiles.select(
        "hour_of_day", "percent", "window_count", "heart_rate_bpm"
    )


def detection_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report window count, patient count and share per arrhythmia type across the lake."""
    return count_findings(load_table(spark, data_dir, "window_history"))


def patient_daily_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monitored time, alert share, heart-rate range and top alert finding per patient and day."""
    return patient_days(load_table(spark, data_dir, "window_history"))


def rhythm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions between consecutive windows to show which findings persist and which are transient."""
    return count_transitions(load_table(spark, data_dir, "window_history"))


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active patients."""
    return estimate_active_patients(load_table(spark, data_dir, "window_history"))


def approx_heart_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heart-rate percentiles by hour of day, for evaluating the fixed rate thresholds."""
    return compute_rate_percentiles(load_table(spark, data_dir, "window_history"))
