"""Estimates each patient's typical heart rate by iterative outlier trimming (sigma clipping).

Windows are first aggregated into a heart-rate histogram per patient, which rarely exceeds a hundred bins. Each
histogram is trimmed to convergence within a single task. Patients with too many distinct rates fall back to
iterative distributed passes, which give the same result.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from pulseweave import schemas
from pulseweave.operators.latest import get_latest_windows, has_valid_heart_rate
from pulseweave.operators.sizing import lookup_join
from pulseweave.sources.tables import load_table
from pulseweave.sources.workspace import materialize, staging

# A rate is an outlier beyond this many standard deviations from the mean, plus a margin for rounding errors.
OUTLIER_DEVIATIONS = 2.5
OUTLIER_MARGIN = 1e-6

MAX_BINS_PER_TASK = 10_000

_TRIM_RESULT_SCHEMA = schemas.build_schema(
    kept_windows=schemas.BIGINT,
    rounds=schemas.INT,
    typical_bpm=schemas.DOUBLE,
    spread_bpm=schemas.DOUBLE,
)


def _trim_outliers(
    rates: np.ndarray, windows: np.ndarray
) -> tuple[int, int, float, float | None]:
    iterations = 0
    while True:
        count = int(windows.sum())
        mean = float(rates @ windows / count)
        if count < 2:
            return count, iterations, mean, None
        stddev = float(np.sqrt((rates - mean) ** 2 @ windows / (count - 1)))
        is_outlier = np.abs(rates - mean) > OUTLIER_DEVIATIONS * stddev + OUTLIER_MARGIN
        if not is_outlier.any():
            return count, iterations, mean, stddev
        rates = rates[~is_outlier]
        windows = windows[~is_outlier]
        iterations = iterations + 1


def _trim_in_tasks(bins: DataFrame) -> DataFrame:
    @pandas_udf(_TRIM_RESULT_SCHEMA)
    def trim_udf(rates: pd.Series, windows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_trim_outliers, rates, windows), columns=_TRIM_RESULT_SCHEMA.names
        )

    return (
        bins.groupBy("patient_id")
        .agg(sort_array(collect_list(struct("rate", "windows"))).alias("bins"))
        .select("patient_id", trim_udf("bins.rate", "bins.windows").alias("trimmed"))
        .select("patient_id", "trimmed.*")
    )


def _compute_moments(
    bins: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute count, mean and standard deviation per patient, using two-pass variance to match ``_trim_outliers``."""
    rate, windows = col("rate"), col("windows")
    means = bins.groupBy("patient_id").agg(
        F.sum(windows).alias("kept_windows"),
        (F.sum(rate * windows) / F.sum(windows)).alias("typical_bpm"),
        F.min(rate).alias("lowest"),
        F.max(rate).alias("highest"),
    )
    sum_of_squares = F.sum((rate - col("typical_bpm")) ** 2 * windows)
    by_patient = lookup_join(
        bins, checkpoint(means), "patient_id", salt_by="rate"
    ).groupBy(*means.columns)
    return by_patient.agg(
        sqrt(try_divide(sum_of_squares, col("kept_windows") - 1)).alias("spread_bpm")
    )


def _trim_in_passes(bins: DataFrame) -> DataFrame:
    mean = col("typical_bpm")
    columns = ("patient_id", "rate", "windows")
    max_deviation = (
        OUTLIER_DEVIATIONS * coalesce("spread_bpm", lit(float("inf"))) + OUTLIER_MARGIN
    )
    has_outlier = greatest(col("highest") - mean, mean - col("lowest")) > max_deviation
    results: list[DataFrame] = []
    with staging(bins.sparkSession, "trimming") as checkpoint:
        while not (bins := checkpoint(bins.select(*columns))).isEmpty():
            moments = checkpoint(_compute_moments(bins, checkpoint))
            converged = moments.where(~has_outlier).withColumn(
                "rounds", lit(len(results))
            )
            results.append(converged.select("patient_id", *_TRIM_RESULT_SCHEMA.names))
            unconverged_bins = lookup_join(
                bins, moments.where(has_outlier), "patient_id", salt_by="rate"
            )
            bins = unconverged_bins.where(F.abs(col("rate") - mean) <= max_deviation)
        return materialize(reduce(DataFrame.union, results), "trimmed")


def compute_typical_rates(
    lake: DataFrame, most_bins: int = MAX_BINS_PER_TASK
) -> DataFrame:
    """Return each patient's trimmed mean rate, standard deviation and number of passes that removed outliers."""
    bins = materialize(
        get_latest_windows(lake)
        .where(has_valid_heart_rate())
        .groupBy("patient_id", col("heart_rate_bpm").alias("rate"))
        .agg(F.count("*").alias("windows")),
        "rate-bins",
    )
    patient_counts = bins.groupBy("patient_id").agg(
        F.sum("windows").alias("window_count"), F.count("*").alias("bins")
    )
    if patient_counts.where(col("bins") > most_bins).isEmpty():
        trimmed = _trim_in_tasks(bins)
    else:
        joined = lookup_join(bins, patient_counts, "patient_id", salt_by="rate")
        fits_in_task = col("bins") <= most_bins
        trimmed = _trim_in_tasks(joined.where(fits_in_task)).unionByName(
            _trim_in_passes(joined.where(~fits_in_task))
        )
    return patient_counts.select("patient_id", "window_count").join(
        trimmed, "patient_id"
    )


def typical_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each patient's typical heart rate by removing outlier windows until none remain."""
    return compute_typical_rates(load_table(spark, data_dir, "window_history"))
