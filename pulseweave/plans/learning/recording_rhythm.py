"""Uses clinicians' rhythm labels to tune a fibrillation variability threshold and train a recording classifier."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    forall,
    greatest,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from pulseweave.functions import symbols
from pulseweave.functions.clock import utc_day_start
from pulseweave.operators.beats import (
    get_beat_intervals,
    get_beats_with_header,
    add_rr_intervals,
)
from pulseweave.plans.learning.fitting import HELD_OUT_FROM, fit_forest, predict
from pulseweave.sources.archive import Archive
from pulseweave.sources.workspace import materialize

log = logging.getLogger(__name__)

FIBRILLATION = "fibrillation"
CANDIDATE_THRESHOLDS_MS = range(10, 301, 10)
MIN_INTERVALS = 10

_NON_FEATURE_COLUMNS = ("record_id", "rhythm_label", "held_out")
_MISSING_VALUE = -1.0


def sweep_thresholds(
    archive: Archive, thresholds_ms: Sequence[int] = CANDIDATE_THRESHOLDS_MS
) -> DataFrame:
    """Compute a fibrillation confusion matrix per RR standard deviation threshold and flag the best as ``chosen``."""
    rr_stats = (
        get_beat_intervals(archive)
        .groupBy("record_id")
        .agg(
            count("*").alias("intervals"),
            stddev_samp(col("interval") * 1000 / col("fs")).alias("sd_ms"),
        )
        .filter(col("intervals") >= MIN_INTERVALS)
    )
    threshold_col = explode(lit(list(thresholds_ms))).alias("threshold_ms")
    actual = col("rhythm_label") == FIBRILLATION
    predicted = col("sd_ms") > col("threshold_ms")
    counts = (
        archive.recordings.join(rr_stats, "record_id")
        .select("rhythm_label", "sd_ms", threshold_col)
        .unionByName(
            archive.recordings.sparkSession.range(1).select(threshold_col),
            allowMissingColumns=True,
        )
        .groupBy("threshold_ms")
        .agg(
            count_if(predicted & actual).alias("true_positives"),
            count_if(predicted & ~actual).alias("false_positives"),
            count_if(~predicted & actual).alias("false_negatives"),
            count_if(~predicted & ~actual).alias("true_negatives"),
        )
    )
    # Scale sensitivity + specificity by their common denominator so that ties are compared exactly, as integers.
    positives = greatest(col("true_positives") + col("false_negatives"), lit(1))
    negatives = greatest(col("true_negatives") + col("false_positives"), lit(1))
    score = col("true_positives") * negatives + col("true_negatives") * positives
    return counts.withColumn(
        "chosen", row_number().over(Window.orderBy(score.desc(), "threshold_ms")) == 1
    )


def recording_examples(
    archive: Archive, held_out_from: dt.date = HELD_OUT_FROM
) -> DataFrame:
    """Build one example per recording, with its label, beat-type shares and sinus rhythm irregularity features."""

    def beat_share(beat_symbols: Sequence[str]) -> Column:
        return avg(col("symbol").isin(*beat_symbols).cast("double"))

    is_sinus_triplet = forall(
        array("earlier_symbol", "previous_symbol", "symbol"),
        lambda symbol: symbol.isin(*symbols.SINUS),
    )
    rr_change = when(
        is_sinus_triplet, F.abs(F.log(try_divide("interval", "earlier_interval")))
    )
    features = (
        add_rr_intervals(get_beats_with_header(archive))
        .groupBy("record_id")
        .agg(
            beat_share(symbols.VENTRICULAR).alias("ventricular_share"),
            beat_share(symbols.VENTRICULAR + symbols.ATRIAL).alias("ectopic_share"),
            beat_share(symbols.PACED).alias("paced_share"),
            avg(rr_change).alias("mean_change"),
            avg((rr_change > 0.1).cast("double")).alias("large_change_share"),
            try_divide(stddev_samp("interval"), avg("interval")).alias(
                "relative_deviation"
            ),
        )
    )
    is_held_out = col("rhythm_label").isNull() | (
        col("started_at") >= utc_day_start(held_out_from)
    )
    labels = archive.recordings.select(
        "record_id", "rhythm_label", is_held_out.alias("held_out")
    )
    return labels.join(features, "record_id", "left").fillna(
        _MISSING_VALUE, features.columns[1:]
    )


def predict_rhythm_labels(
    archive: Archive, held_out_from: dt.date = HELD_OUT_FROM
) -> DataFrame:
    """Train on the earlier labelled recordings, log the held-out accuracy and predict a label for all."""
    examples = materialize(
        recording_examples(archive, held_out_from), "recording-examples"
    )
    features = examples.drop(*_NON_FEATURE_COLUMNS).columns
    model = fit_forest(
        examples.filter(~col("held_out")),
        ["record_id"],
        features,
        "rhythm_label",
        depth=4,
    )
    scored = predict(model, examples, "predicted_label").select(
        *_NON_FEATURE_COLUMNS, "predicted_label"
    )
    is_correct = (col("predicted_label") == col("rhythm_label")).cast("double")
    accuracy, num_evaluated = (
        scored.filter("held_out").agg(avg(is_correct), count(is_correct)).first()
    )
    log.info(
        "held-out accuracy over %d labelled recordings: %s", num_evaluated, accuracy
    )
    return scored


def learn_fibrillation_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the variability threshold for possible fibrillation on labelled data, keeping the rule interpretable."""
    return sweep_thresholds(Archive.load(spark, data_dir))


def classify_recording_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rhythm classifier on beat features and predict labels for all recordings, including unlabelled ones."""
    return predict_rhythm_labels(Archive.load(spark, data_dir))
