"""Predicts the probability that a patient with no current alert will need one within the next minute."""

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, unix_micros

from pulseweave.functions.clock import HOUR, MINUTE, SECOND, utc_day_start
from pulseweave.functions.numbers import finite_or_null
from pulseweave.operators.latest import WINDOW_KEY, get_usable_windows
from pulseweave.operators.sequences import moving_count, with_halo, with_moving_sums
from pulseweave.plans.learning.fitting import HELD_OUT_FROM, fit_forest, add_probability
from pulseweave.sources.tables import load_table
from pulseweave.sources.workspace import create_scratch_path, materialize

log = logging.getLogger(__name__)

# Prediction horizon: a window is labelled positive if an alerting window starts within this range after it.
SOONEST, LATEST = 5 * SECOND, MINUTE

_RECENT, _HISTORY, _SPAN = MINUTE, HOUR, 6 * HOUR
_NON_FEATURE_COLUMNS = (*WINDOW_KEY, "alert_follows", "held_out")
_MISSING_VALUE = -1.0


def onset_examples(
    lake: DataFrame, held_out_from: dt.date = HELD_OUT_FROM
) -> DataFrame:
    """Label each usable non-alerting window with whether an alert follows, and add current and past-hour features."""
    start_us = unix_micros("window_start")
    rate = col("heart_rate_bpm")
    partition_cols = ["patient_id", "block"]
    is_alert = col("requires_alert")
    window_spec = Window.partitionBy(*partition_cols).orderBy(start_us)
    df = with_halo(
        get_usable_windows(lake), start_us, _SPAN, before=_HISTORY, after=LATEST
    ).repartition(*partition_cols)
    metrics = {
        "windows": lit(1),
        "rates": rate,
        "alerts": is_alert.cast("int"),
        "ectopic": col("arrhythmia_count"),
    }
    for period, lookback_us in (("recent", _RECENT), ("past", _HISTORY)):
        period_metrics = {f"{period}_{name}": value for name, value in metrics.items()}
        df = with_moving_sums(
            df, partition_cols, start_us, period_metrics, first=1 - lookback_us, last=-1
        )

    def moving_average(period: str, name: str) -> Column:
        return try_divide(f"{period}_{name}", f"{period}_windows")

    features = {
        "rate": rate,
        "variability": col("rr_std_ms"),
        "recent_rate_ratio": try_divide(rate, moving_average("recent", "rates")),
        "recent_alert_share": moving_average("recent", "alerts"),
        "past_rate": moving_average("past", "rates"),
        "past_alert_share": moving_average("past", "alerts"),
        "past_ectopic_beats": moving_average("past", "ectopic"),
    }
    return (
        df.withColumns(
            {
                "alert_follows": moving_count(is_alert, window_spec, SOONEST, LATEST)
                > 0,
                "held_out": col("window_start") >= utc_day_start(held_out_from),
                **features,
            }
        )
        .filter(col("is_own") & ~col("requires_alert"))
        .select(
            *_NON_FEATURE_COLUMNS,
            *[finite_or_null(col(name)).alias(name) for name in features],
        )
        .fillna(_MISSING_VALUE)
    )


def score_onset(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return each window's ``risk`` using a fitted model, e.g. one from ``PipelineModel.load``."""
    return add_probability(model, examples, "true", "risk").select(
        *_NON_FEATURE_COLUMNS, "risk"
    )


def compute_roc_auc(scored: DataFrame) -> float | None:
    """The area under the ROC curve of the held-out windows; None unless both outcomes occur among them."""
    held_out = scored.filter("held_out").select(
        "risk", col("alert_follows").cast("double").alias("label")
    )
    if held_out.agg(F.max("label") - F.min("label")).first()[0] != 1:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(held_out)


def train_onset_model(
    lake: DataFrame, model_path: str, held_out_from: dt.date = HELD_OUT_FROM
) -> DataFrame:
    """Train on windows before the cutoff, save the model, log held-out ROC AUC and score all examples."""
    examples = materialize(onset_examples(lake, held_out_from), "onset-examples")
    features = examples.drop(*_NON_FEATURE_COLUMNS).columns
    model = fit_forest(
        examples.filter(~col("held_out")),
        WINDOW_KEY,
        features,
        "alert_follows",
        depth=5,
        leaf_size=25,
    )
    if model:
        model.save(model_path)
    scored = score_onset(model, examples)
    log.info("held-out area under the ROC curve: %s", compute_roc_auc(scored))
    return scored


def predict_alert_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a patient with no current alert will need one within the next minute."""
    lake = load_table(spark, data_dir, "window_history")
    return train_onset_model(lake, f"{create_scratch_path(spark, 'onset-model')}/model")
