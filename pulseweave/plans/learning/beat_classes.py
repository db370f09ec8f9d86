"""Trains a classifier for ventricular and atrial ectopic beats using waveform and timing features."""

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count_if, lit, try_divide, when

from pulseweave.functions import symbols
from pulseweave.functions.clock import utc_day_start
from pulseweave.functions.numbers import finite_or_null
from pulseweave.operators.beats import get_beats_with_header, add_rr_intervals
from pulseweave.operators.chunks import get_first_lead_chunks, add_surrounding_values
from pulseweave.plans.learning.fitting import HELD_OUT_FROM, fit_forest, predict
from pulseweave.sources.archive import Archive
from pulseweave.sources.workspace import create_scratch_path, materialize

log = logging.getLogger(__name__)

CLASSES = VENTRICULAR, ATRIAL, OTHER = ("ventricular", "atrial", "other")

# Waveform sample offsets in centiseconds from the beat, covering the P wave, baseline, QRS complex and T wave.
_SAMPLE_OFFSETS_CS = (-20, -16, -10, -5, -3, 0, 3, 5, 10, 20, 28)
_BASELINE_OFFSET_CS = -10

_BEAT_KEY = ("record_id", "sample_index")
_NON_FEATURE_COLUMNS = (*_BEAT_KEY, "actual_class", "held_out")


def beat_examples(
    archive: Archive, held_out_from: dt.date = HELD_OUT_FROM
) -> DataFrame:
    """Build one labelled example per stored beat, with amplitude-normalised shape features and RR timing features."""
    value_at = {
        offset: F.col("values")[index]
        for index, offset in enumerate(_SAMPLE_OFFSETS_CS)
    }
    amplitude = value_at[0] - value_at[_BASELINE_OFFSET_CS]
    shape = {
        f"shape_{index}": try_divide(
            value_at[offset] - value_at[_BASELINE_OFFSET_CS], amplitude
        )
        for index, offset in enumerate(_SAMPLE_OFFSETS_CS)
        if offset not in (0, _BASELINE_OFFSET_CS)
    }
    timing = {
        "earliness": 1 - try_divide("interval", "earlier_interval"),
        "pause": try_divide("next_interval", "interval") - 1,
    }
    symbol = F.col("symbol")
    label = when(symbol.isin(*symbols.VENTRICULAR), VENTRICULAR).when(
        symbol.isin(*symbols.ATRIAL), ATRIAL
    )
    beats = add_rr_intervals(get_beats_with_header(archive, "started_at")).select(
        *_BEAT_KEY,
        label.otherwise(OTHER).alias("actual_class"),
        (F.col("started_at") >= utc_day_start(held_out_from)).alias("held_out"),
        *("earlier_interval", "interval", "next_interval"),
    )
    return add_surrounding_values(
        get_first_lead_chunks(archive), beats, _SAMPLE_OFFSETS_CS
    ).select(
        *_NON_FEATURE_COLUMNS,
        *[
            coalesce(finite_or_null(feature), lit(0.0)).alias(name)
            for name, feature in (shape | timing).items()
        ],
    )


def score_beats(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return each beat's ``predicted_class`` using a fitted model, e.g. one from ``PipelineModel.load``."""
    return predict(model, examples, "predicted_class", default=OTHER).select(
        *_NON_FEATURE_COLUMNS, "predicted_class"
    )


def compute_precision_recall(
    scored: DataFrame,
) -> dict[str, tuple[float | None, float | None]]:
    """Compute per-class precision and recall on the held-out beats. Undefined metrics are None."""

    def build_metrics(label: str) -> Column:
        actual = F.col("actual_class") == label
        predicted = F.col("predicted_class") == label
        return array(
            *[
                try_divide(count_if(actual & predicted), count_if(col))
                for col in (predicted, actual)
            ]
        )

    return dict(
        zip(
            CLASSES,
            map(
                tuple,
                scored.filter("held_out").agg(*map(build_metrics, CLASSES)).first(),
            ),
        )
    )


def train_beat_classifier(
    archive: Archive, model_path: str, held_out_from: dt.date = HELD_OUT_FROM
) -> DataFrame:
    """Train on recordings before the cutoff, save the model, log held-out metrics and score all beats."""
    examples = materialize(beat_examples(archive, held_out_from), "beat-examples")
    features = examples.drop(*_NON_FEATURE_COLUMNS).columns
    model = fit_forest(
        examples.filter(~F.col("held_out")),
        _BEAT_KEY,
        features,
        "actual_class",
        depth=6,
    )
    if model:
        model.save(model_path)
    scored = score_beats(model, examples)
    log.info("held-out precision and recall: %s", compute_precision_recall(scored))
    return scored


def classify_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply an ectopic beat classifier so the detection rules can run without expert annotations."""
    return train_beat_classifier(
        Archive.load(spark, data_dir),
        f"{create_scratch_path(spark, 'beat-classifier')}/model",
    )
