"""Backtests the classification rules and windowing against the window history they produced."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    signum,
    struct,
    unix_micros,
    when,
)

from pulseweave.functions.clock import SECOND
from pulseweave.functions.rules import (
    BRADYCARDIA,
    DEFAULT_THRESHOLDS,
    Thresholds,
    requires_alert,
)
from pulseweave.operators.episodes import merge_overlapping_windows
from pulseweave.operators.latest import (
    FULL_WINDOW_SAMPLES,
    WINDOW_KEY,
    get_latest_windows,
)
from pulseweave.operators.sequences import Measure
from pulseweave.operators.windows import STANDARD_WINDOW, classify
from pulseweave.sources.tables import load_table

_VERDICT_FIELDS = {
    "type": "arrhythmia_type",
    "severity": "severity",
    "alert": "requires_alert",
}


def find_changed_verdicts(
    lake: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return rows whose classification changes under the current rules, with the stored and new values."""
    stored_names = {
        column: f"stored_{suffix}" for suffix, column in _VERDICT_FIELDS.items()
    }
    new_names = {column: f"new_{suffix}" for suffix, column in _VERDICT_FIELDS.items()}
    return (
        classify(lake.withColumnsRenamed(stored_names), thresholds)
        .withColumnsRenamed(new_names)
        .filter(struct(*stored_names.values()) != struct(*new_names.values()))
        .select(
            *WINDOW_KEY, "processing_ts", *stored_names.values(), *new_names.values()
        )
    )


def _group_equivalent_windows(
    windows: DataFrame,
    rate_thresholds: Iterable[float],
    variability_thresholds: Iterable[float],
    min_beats: int,
) -> DataFrame:
    """Collapse a patient's windows that compare identically against every threshold into one row with a count."""
    thresholds = {
        "heart_rate_bpm": rate_thresholds,
        "rr_std_ms": variability_thresholds,
        "beat_count": [min_beats],
    }
    signs = [
        signum(col(metric) - threshold)
        for metric, values in thresholds.items()
        for threshold in sorted(set(values))
    ]
    return (
        windows.groupBy("patient_id", "arrhythmia_types", *signs)
        .agg(
            count("*").alias("windows"),
            *[F.min(metric).alias(metric) for metric in thresholds],
        )
        .select("patient_id", "arrhythmia_types", "windows", *thresholds)
    )


def simulate_alert_load(
    lake: DataFrame,
    slow_bpm: Sequence[int] = (45, 50, 55, 60),
    fast_bpm: Sequence[int] = (100, 110, 120),
    rr_limit: Sequence[int] = (100, 150),
    baseline: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count alerting windows, alerted patients and suppressed ``baseline`` alerts for each threshold combination."""
    threshold_grid = {"slow_bpm": slow_bpm, "fast_bpm": fast_bpm, "rr_limit": rr_limit}

    def with_combinations(df: DataFrame) -> DataFrame:
        for name, values in threshold_grid.items():
            df = df.withColumn(name, explode(lit(list(values))))
        return df

    grouped_windows = _group_equivalent_windows(
        get_latest_windows(lake),
        [
            *slow_bpm,
            *fast_bpm,
            baseline.very_slow_bpm,
            baseline.slow_bpm,
            baseline.fast_bpm,
            baseline.very_fast_bpm,
        ],
        [*rr_limit, baseline.very_irregular_ms],
        baseline.min_beats,
    )
    candidate_thresholds = replace(
        baseline,
        slow_bpm=col("slow_bpm"),
        fast_bpm=col("fast_bpm"),
        very_irregular_ms=col("rr_limit"),
    )
    would_alert = col("would_alert")
    window_count = col("windows")
    alert_load = (
        with_combinations(
            grouped_windows.withColumn("alerts_today", requires_alert(baseline))
        )
        .withColumn("would_alert", requires_alert(candidate_thresholds))
        .groupBy(*threshold_grid)
        .agg(
            F.sum(when(would_alert, window_count)).alias("alert_windows"),
            count_distinct(when(would_alert, col("patient_id"))).alias(
                "alerted_patients"
            ),
            F.sum(when(col("alerts_today") & ~would_alert, window_count)).alias(
                "silenced_windows"
            ),
        )
    )
    combinations = with_combinations(lake.sparkSession.range(1)).drop("id")
    return combinations.join(alert_load, list(threshold_grid), "left").fillna(0)


def find_partial_window_alerts(
    lake: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return bradycardia alerts on partial windows, with the heart rate corrected for sample coverage."""
    sample_count = col("sample_count")
    samples_per_minute = FULL_WINDOW_SAMPLES * 60 / STANDARD_WINDOW.length_s
    scaled_beats = col("beat_count") * samples_per_minute
    return (
        get_latest_windows(lake)
        .filter(col("requires_alert") & (col("arrhythmia_type") == BRADYCARDIA))
        .filter(sample_count.between(1, FULL_WINDOW_SAMPLES - 1))
        .select(
            *WINDOW_KEY,
            "severity",
            "heart_rate_bpm",
            (sample_count / FULL_WINDOW_SAMPLES).alias("coverage"),
            (scaled_beats / sample_count).alias("corrected_bpm"),
            (scaled_beats >= sample_count * thresholds.slow_bpm).alias("spurious"),
        )
    )


def find_tumbling_window_misses(lake: DataFrame) -> DataFrame:
    """Count, per arrhythmia type, the episodes missed by the tumbling subset of the sliding windows."""
    alert_windows = get_latest_windows(lake).filter(
        col("requires_alert") & col("arrhythmia_type").isNotNull()
    )
    is_tumbling = unix_micros("window_start") % (STANDARD_WINDOW.length_s * SECOND) == 0
    is_missed = ~col("caught")
    return (
        merge_overlapping_windows(
            alert_windows, {"caught": Measure(F.max, is_tumbling)}
        )
        .groupBy("arrhythmia_type")
        .agg(
            count("*").alias("episode_count"),
            count_if(is_missed).alias("missed_episodes"),
            (count_if(is_missed) / count("*")).alias("missed_share"),
            count_distinct(when(is_missed, col("patient_id"))).alias(
                "affected_patients"
            ),
        )
    )


def verdict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify the lake with the current rules and list the windows whose stored classification differs."""
    return find_changed_verdicts(load_table(spark, data_dir, "window_history"))


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the alert load would change under other thresholds."""
    return simulate_alert_load(load_table(spark, data_dir, "window_history"))


def partial_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bradycardia alerts on partial windows and flag those that are spurious after correcting for coverage."""
    return find_partial_window_alerts(load_table(spark, data_dir, "window_history"))


def tumbling_window_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the benefit of sliding windows by counting the episodes that tumbling windows would have missed."""
    return find_tumbling_window_misses(load_table(spark, data_dir, "window_history"))
