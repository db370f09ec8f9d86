"""Heart-rate trends across windows: sustained abnormal rates and deviation from the patient's baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, unix_micros, when

from pulseweave.functions.clock import DAY, SECOND
from pulseweave.functions.rules import (
    BRADYCARDIA,
    DEFAULT_THRESHOLDS,
    TACHYCARDIA,
    Thresholds,
)
from pulseweave.operators.episodes import merge_consecutive_windows
from pulseweave.operators.latest import WINDOW_KEY, get_usable_windows
from pulseweave.operators.sequences import Measure, with_halo, with_moving_sums
from pulseweave.operators.windows import STANDARD_WINDOW
from pulseweave.sources.tables import load_table

# Seven consecutive windows cover one minute.
SUSTAINED_WINDOWS = 7
MIN_BASELINE_WINDOWS = 12


def find_sustained_rate_episodes(
    lake: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return bradycardia or tachycardia episodes that span at least one minute of consecutive usable windows."""
    rate = col("heart_rate_bpm")
    kind = when(rate < thresholds.slow_bpm, BRADYCARDIA).when(
        rate > thresholds.fast_bpm, TACHYCARDIA
    )
    abnormal_windows = (
        get_usable_windows(lake)
        .withColumn("kind", kind)
        .filter(col("kind").isNotNull())
    )
    episodes = merge_consecutive_windows(
        abnormal_windows,
        "kind",
        {"lowest": Measure(F.min, rate), "highest": Measure(F.max, rate)},
    )
    extreme_bpm = when(col("kind") == BRADYCARDIA, col("lowest")).otherwise(
        col("highest")
    )
    return episodes.filter(col("window_count") >= SUSTAINED_WINDOWS).select(
        *("patient_id", "episode_start", "episode_end", "kind", "window_count"),
        extreme_bpm.alias("extreme_bpm"),
        (
            ~extreme_bpm.between(thresholds.very_slow_bpm, thresholds.very_fast_bpm)
        ).alias("severe"),
    )


def compare_to_baseline(lake: DataFrame) -> DataFrame:
    """Compare each usable window's heart rate with the patient's mean over the preceding 24 hours."""
    start = unix_micros("window_start")
    rate = col("heart_rate_bpm")
    baseline_count = col("baseline_windows")
    partition_keys = ["patient_id", "block"]
    baseline = when(
        baseline_count >= MIN_BASELINE_WINDOWS,
        try_divide("baseline_sum", baseline_count),
    )
    blocks = with_halo(get_usable_windows(lake), start, DAY, before=DAY).repartition(
        *partition_keys
    )
    sum_columns = {"baseline_windows": lit(1), "baseline_sum": rate}
    return (
        with_moving_sums(
            blocks,
            partition_keys,
            start,
            sum_columns,
            first=-DAY,
            last=-STANDARD_WINDOW.length_s * SECOND,
        )
        .filter("is_own")
        .select(
            *WINDOW_KEY,
            rate,
            baseline_count,
            baseline.alias("baseline_bpm"),
            try_divide(rate, baseline).alias("rate_ratio"),
        )
    )


def sustained_rate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slow or fast heart rates that last a minute or more in windows with sufficient sample coverage."""
    return find_sustained_rate_episodes(load_table(spark, data_dir, "window_history"))


def heart_rate_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's heart rate with the same patient's trailing 24-hour baseline."""
    return compare_to_baseline(load_table(spark, data_dir, "window_history"))
