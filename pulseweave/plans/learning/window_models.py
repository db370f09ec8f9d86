"""Interpretable forecasting and anomaly models for lake windows, each fitted from a single-pass covariance matrix."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, first, forall, lit, sqrt, unix_micros

from pulseweave.functions.clock import HOUR, SECOND, utc_day_start
from pulseweave.functions.numbers import is_finite
from pulseweave.functions.rules import NORMAL
from pulseweave.operators.latest import WINDOW_KEY, get_usable_windows
from pulseweave.operators.sequences import with_halo
from pulseweave.plans.learning.fitting import (
    HELD_OUT_FROM,
    Moments,
    weighted_deviation,
    compute_whitening_matrix,
)
from pulseweave.sources.tables import load_table
from pulseweave.sources.workspace import materialize

log = logging.getLogger(__name__)

# Lag features for the forecast: heart rates of the windows that start this many seconds earlier.
RATE_LAGS_S = {"bpm_30_s_ago": 30, "bpm_60_s_ago": 60, "bpm_90_s_ago": 90}

ANOMALY_FEATURES = ("heart_rate_bpm", "mean_channel_0", "std_channel_0")


def forecast_cases(
    lake: DataFrame, held_out_from: dt.date = HELD_OUT_FROM
) -> DataFrame:
    """Return the current and three lagged rates for each usable window whose lagged windows are also usable."""
    start_us = unix_micros("window_start")
    rate = col("heart_rate_bpm")
    window_spec = Window.partitionBy("patient_id", "block").orderBy(start_us)
    lag_features = {
        name: first(rate).over(
            window_spec.rangeBetween(-lag_s * SECOND, -lag_s * SECOND)
        )
        for name, lag_s in RATE_LAGS_S.items()
    }
    is_held_out = col("window_start") >= utc_day_start(held_out_from)
    return (
        with_halo(
            get_usable_windows(lake),
            start_us,
            HOUR,
            before=max(RATE_LAGS_S.values()) * SECOND,
        )
        .withColumns(lag_features)
        .filter("is_own")
        .select(
            *WINDOW_KEY,
            rate.alias("actual_bpm"),
            is_held_out.alias("held_out"),
            *lag_features
        )
        .dropna()
    )


def _least_squares_forecast(train_df: DataFrame) -> Column:
    """Fit ordinary least squares and return the prediction expression, which is null if the fit is not unique."""
    features = list(RATE_LAGS_S)
    means, covariance = Moments.of(train_df, [*features, "actual_bpm"])
    whitening_matrix = compute_whitening_matrix(covariance[:-1, :-1])
    if whitening_matrix is None:
        log.warning("the heart-rate forecast has no unique fit")
        return lit(None).cast("double")
    weights = whitening_matrix.T @ whitening_matrix @ covariance[:-1, -1]
    log.info(
        "intercept %s, coefficients %s",
        means[-1] - weights @ means[:-1],
        dict(zip(features, weights.tolist())),
    )
    return float(means[-1]) + weighted_deviation(features, means[:-1], weights)


def forecast(lake: DataFrame, held_out_from: dt.date = HELD_OUT_FROM) -> DataFrame:
    """Fit a linear model on data before the cutoff, log coefficients and held-out RMSE, and forecast all examples."""
    examples = materialize(forecast_cases(lake, held_out_from), "forecast-cases")
    prediction = _least_squares_forecast(examples.filter(~col("held_out")))
    forecasts = examples.withColumn("forecast_bpm", prediction).drop(*RATE_LAGS_S)
    rmse = sqrt(avg((col("forecast_bpm") - col("actual_bpm")) ** 2))
    log.info(
        "held-out root mean squared error: %s bpm",
        forecasts.filter("held_out").agg(rmse).first()[0],
    )
    return forecasts


def compute_anomaly_scores(lake: DataFrame) -> DataFrame:
    """Score usable windows by Mahalanobis distance from the normal windows; null if their covariance is singular."""
    windows = get_usable_windows(lake).filter(
        forall(array(*ANOMALY_FEATURES), is_finite)
    )
    means, covariance = Moments.of(
        windows.filter(col("arrhythmia_type") == NORMAL), ANOMALY_FEATURES
    )
    whitening_matrix = compute_whitening_matrix(covariance)
    if whitening_matrix is None:
        score = lit(None).cast("double")
    else:
        score = sqrt(
            sum(
                weighted_deviation(ANOMALY_FEATURES, means, weights) ** 2
                for weights in whitening_matrix
            )
        )
    return windows.select(*WINDOW_KEY, "arrhythmia_type", score.alias("score"))


def forecast_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 30 seconds' heart rate from the previous 90 seconds with a single interpretable model."""
    return forecast(load_table(spark, data_dir, "window_history"))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window's distance from the normal windows to surface anomalies that no rule covers."""
    return compute_anomaly_scores(load_table(spark, data_dir, "window_history"))
