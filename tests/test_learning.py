"""Model tests: closed-form fits are compared with NumPy, and other models are evaluated on held-out data."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from pulseweave import schemas
from pulseweave.plans.learning.beat_classes import (
    beat_examples,
    classify_beats,
    score_beats,
    train_beat_classifier,
)
from pulseweave.plans.learning.beat_families import beat_shape_clusters
from pulseweave.plans.learning.early_warning import (
    onset_examples,
    predict_alert_onset,
    score_onset,
    train_onset_model,
)
from pulseweave.plans.learning.recording_rhythm import (
    classify_recording_rhythm,
    predict_rhythm_labels,
)
from pulseweave.plans.learning.window_models import (
    forecast_heart_rate,
    window_anomaly_scores,
)
from tests.builders import (
    archive,
    at,
    chunks,
    make_df,
    marks,
    recording,
    make_waveform,
    window,
    write_tables,
)
from tests.compare import assert_rows, collect_tuples

# Offsets in seconds: the start of the held-out period, and a time well inside the training period.
SPLIT_S = int((dt.datetime(2026, 2, 15) - at(0)).total_seconds())
EARLY_S = SPLIT_S - 86_400


def make_mixed_beats(seed: int, count: int = 70) -> list[tuple[float, str]]:
    """Generate a steady rhythm with occasional, non-adjacent premature ectopic beats."""
    rng = random.Random(seed)
    symbols = [rng.choice("VA") if i % 5 == 3 else "N" for i in range(count)]
    return [
        (0.5 + 0.8 * i - (0.25 if symbol != "N" else 0), symbol)
        for i, symbol in enumerate(symbols)
    ]


def make_recording_rows(
    record_id: int, beats: list[tuple[float, str]], fs: int
) -> tuple[list[dict], list[dict]]:
    values = make_waveform(beats, fs, math.ceil(beats[-1][0]) + 1, record_id).tolist()
    values[fs // 2 + 1 : fs // 2 + 4] = [None, math.nan, math.inf]
    return chunks(record_id, values), marks(
        record_id, [(round(second * fs), symbol) for second, symbol in beats]
    )


def test_forecast_matches_least_squares_fit(spark, tmp_path, job_log):
    rng = random.Random(1)
    rates = {
        (p, SPLIT_S + s): rng.gauss(70, 9)
        for p in "ab"
        for s in range(-900, 300, 15)
        if rng.random() < 0.9
    }
    rows = [
        window(second, patient, heart_rate_bpm=rate)
        for (patient, second), rate in rates.items()
    ]
    rows += [
        window(SPLIT_S + 300, sample_count=10),
        window(SPLIT_S + 315, heart_rate_bpm=math.nan),
        window(0, None),
    ]
    example_keys = [
        (p, s) for p, s in rates if all((p, s - lag) in rates for lag in (30, 60, 90))
    ]
    features = np.array(
        [[1, *(rates[p, s - lag] for lag in (30, 60, 90))] for p, s in example_keys]
    )
    targets = np.array([rates[key] for key in example_keys])
    train_mask = np.array([s < SPLIT_S for _, s in example_keys])
    predictions = (
        features @ np.linalg.lstsq(features[train_mask], targets[train_mask])[0]
    )

    expected = [
        (p, at(s), rates[p, s], s >= SPLIT_S, float(value))
        for (p, s), value in zip(example_keys, predictions)
    ]
    assert_rows(
        forecast_heart_rate(spark, write_tables(tmp_path, window_history=rows)),
        expected,
    )
    assert "coefficients" in job_log.text and "held-out" in job_log.text


def test_anomaly_scores_are_mahalanobis_distances(spark, tmp_path):
    features = np.random.default_rng(1).normal(size=(60, 3)) @ [
        [9, 0, 1e-6],
        [3, 1, 0],
        [0, 1, 2e-6],
    ] + [70, 0, 0.2]
    labels = ["Normal"] * 50 + ["Bradycardia", None] * 5
    rows = [
        window(
            5 * i,
            heart_rate_bpm=rate,
            mean_channel_0=mean,
            std_channel_0=stddev,
            arrhythmia_type=label,
        )
        for i, ((rate, mean, stddev), label) in enumerate(zip(features, labels))
    ]
    rows += [window(-5, mean_channel_0=None), window(-10, std_channel_0=math.inf)]
    scaled = (features - features[:50].mean(axis=0)) / features.std(axis=0)
    scores = np.sqrt(
        np.sum(scaled @ np.linalg.inv(np.cov(scaled[:50].T)) * scaled, axis=1)
    )

    expected = [
        ("a", at(5 * i), labels[i], float(score)) for i, score in enumerate(scores)
    ]
    assert_rows(
        window_anomaly_scores(spark, write_tables(tmp_path, window_history=rows)),
        expected,
    )


def test_linear_models_return_null_without_unique_fit(spark, tmp_path):
    collinear_rows = [
        window(EARLY_S + 30 * step, heart_rate_bpm=60.0 + step, mean_channel_0=step / 7)
        for step in range(20)
    ]
    data_dir = write_tables(tmp_path, window_history=collinear_rows)
    assert (
        collect_tuples(forecast_heart_rate(spark, data_dir), "forecast_bpm")
        == [(None,)] * 17
    )
    assert (
        collect_tuples(window_anomaly_scores(spark, data_dir), "score")
        == [(None,)] * 20
    )


def test_beat_shape_clusters_converge(spark, tmp_path):
    signal, annotations = make_recording_rows(1, make_mixed_beats(1, 200), 250)
    data_dir = write_tables(
        tmp_path,
        recordings=[recording(1, 250)],
        signal_chunks=signal,
        beat_annotations=annotations,
    )
    values = np.array(
        [sample["channel_0"] for chunk in signal for sample in chunk["samples"]],
        dtype=float,
    )
    offsets = np.arange(-8, 17) * 250 // 100
    raw_shapes = {
        annotation["sample_index"]: values[annotation["sample_index"] + offsets]
        for annotation in annotations
    }
    shapes = {
        index: shape - shape.mean()
        for index, shape in raw_shapes.items()
        if np.isfinite(shape).all()
    }

    cluster_by_index = dict(
        collect_tuples(beat_shape_clusters(spark, data_dir), "sample_index", "cluster")
    )
    assert cluster_by_index.keys() == shapes.keys() and len(shapes) < len(raw_shapes)
    assert set(cluster_by_index.values()) == set(range(8))
    points = np.array(list(shapes.values()))
    assignments = np.array([cluster_by_index[index] for index in shapes])
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(8)]
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            == assignments
        )
        >= 0.99
    )


def test_assigns_one_cluster_per_shape_when_fewer_shapes_than_clusters(spark, tmp_path):
    amplitudes = [1.0, 2.0, 1.0, 1.0, 3.0, 2.0]
    values = [
        amplitude if offset == 50 else 0.0
        for amplitude in amplitudes
        for offset in range(100)
    ]
    annotations = marks(1, [(100 * i + 50, "N") for i in range(len(amplitudes))])
    tables = {
        "recordings": [recording(1, 100)],
        "signal_chunks": chunks(1, values),
        "beat_annotations": annotations,
    }
    clusters = collect_tuples(
        beat_shape_clusters(spark, write_tables(tmp_path, **tables)).orderBy(
            "sample_index"
        ),
        "cluster",
    )
    assert len(set(clusters)) == len(set(zip(clusters, amplitudes))) == 3


def test_beat_classifier_learns_from_shape_and_timing_and_can_be_reloaded(
    spark, tmp_path, job_log
):
    headers = [
        recording(1, 360, started_at=at(EARLY_S)),
        recording(2, 250, started_at=at(SPLIT_S)),
    ]
    (train_signal, train_annotations), (test_signal, test_annotations) = (
        make_recording_rows(1, make_mixed_beats(1), 360),
        make_recording_rows(2, make_mixed_beats(2), 250),
    )
    original_archive = archive(
        spark, headers, train_signal + test_signal, train_annotations + test_annotations
    )
    scored_df = train_beat_classifier(original_archive, str(tmp_path / "model"))
    predictions = collect_tuples(
        scored_df.filter("held_out"), "actual_class", "predicted_class"
    )
    assert (
        len(predictions) == len(test_annotations)
        and np.mean([actual == predicted for actual, predicted in predictions]) > 0.95
    )
    assert "precision and recall" in job_log.text

    columns = ["record_id", "sample_index", "predicted_class"]
    rescored_df = score_beats(
        PipelineModel.load(str(tmp_path / "model")), beat_examples(original_archive)
    )
    assert_rows(rescored_df.select(columns), collect_tuples(scored_df, *columns))
    relabelled_archive = archive(
        spark,
        headers,
        train_signal + test_signal,
        train_annotations + [row | {"symbol": "V"} for row in test_annotations],
    )
    assert_rows(
        train_beat_classifier(relabelled_archive, str(tmp_path / "other")).select(
            columns
        ),
        collect_tuples(scored_df, *columns),
    )


def test_ventricular_beat_precision_and_recall_on_stored_recordings(spark, large_data):
    predictions = collect_tuples(
        classify_beats(spark, large_data).filter("held_out"),
        "actual_class",
        "predicted_class",
    )
    actual, predicted = (
        np.array(column) == "ventricular" for column in zip(*predictions)
    )
    assert (
        actual.sum() >= 30
        and actual[predicted].mean() > 0.8
        and predicted[actual].mean() > 0.8
    )


def test_rhythm_prediction_does_not_leak_held_out_labels(spark):
    rng = random.Random(1)
    headers = []
    annotations = []
    rhythms = ["sinus", "fibrillation", "paced"] * 12
    for record_id, rhythm in enumerate(rhythms):
        intervals = [
            rng.randint(150, 450) if rhythm == "fibrillation" else rng.randint(295, 305)
            for _ in range(40)
        ]
        annotations += (
            marks(
                record_id,
                [
                    (index, "/" if rhythm == "paced" else "N")
                    for index in np.cumsum(intervals)
                ],
            )
            * 2
        )
        label, start_s = (
            (rhythm, EARLY_S)
            if record_id < 30
            else rng.choice([(None, EARLY_S), ("wrong", SPLIT_S)])
        )
        headers.append(recording(record_id, rhythm_label=label, started_at=at(start_s)))

    predictions_df = predict_rhythm_labels(
        archive(spark, [*headers, recording(99)], annotations=annotations)
    )
    *annotated_rows, unannotated_row = collect_tuples(
        predictions_df.orderBy("record_id"), "held_out", "predicted_label"
    )
    assert annotated_rows == [
        (record_id >= 30, rhythm) for record_id, rhythm in enumerate(rhythms)
    ]
    assert unannotated_row[1] in rhythms


def test_rhythm_classifier_outperforms_majority_class_baseline(
    spark, large_data, job_log
):
    rows = collect_tuples(
        classify_recording_rhythm(spark, large_data).dropna(),
        "rhythm_label",
        "held_out",
        "predicted_label",
    )
    train_labels = [label for label, held_out, _ in rows if not held_out]
    majority_label = max(set(train_labels), key=train_labels.count)
    test_rows = [(label, predicted) for label, held_out, predicted in rows if held_out]
    assert 2 * sum(label != predicted for label, predicted in test_rows) <= sum(
        label != majority_label for label, _ in test_rows
    )
    assert "held-out accuracy" in job_log.text


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    signal, annotations = make_recording_rows(1, make_mixed_beats(1, 5), 360)
    tables = {
        "recordings": [recording(1)],
        "signal_chunks": signal,
        "beat_annotations": annotations,
    }
    data_dir = write_tables(tmp_path, window_history=[window(0)], **tables)
    assert (
        collect_tuples(classify_beats(spark, data_dir), "predicted_class")
        == [("other",)] * 5
    )
    assert collect_tuples(
        classify_recording_rhythm(spark, data_dir), "predicted_label"
    ) == [(None,)]
    assert collect_tuples(predict_alert_onset(spark, data_dir), "risk") == [(0.0,)]


@pytest.fixture(scope="module")
def warning_signs():
    """Return windows with an elevated heart rate during the minute before each alert."""
    rng = random.Random(1)
    return [
        window(
            SPLIT_S + second,
            heart_rate_bpm=rng.gauss(90 if second % 300 >= 240 else 70, 3),
            requires_alert=None if second == 100 else second % 300 == 0,
            rr_std_ms=rng.choice([20.0, math.nan, None]),
        )
        for second in range(-3000, 1505, 5)
    ]


def test_onset_model_learns_warning_sign_and_can_be_reloaded(
    spark, tmp_path, warning_signs
):
    lake_df = make_df(spark, schemas.LAKE_WINDOW, warning_signs)
    scored_rows = collect_tuples(train_onset_model(lake_df, str(tmp_path / "model")))
    non_alert_offsets = [
        second for second in range(-3000, 1500, 5) if second % 300 and second != 100
    ]
    assert sorted(row[1:4] for row in scored_rows) == [
        (at(SPLIT_S + s), s % 300 >= 240, s >= 0) for s in non_alert_offsets
    ]
    assert (
        np.mean(
            [
                (risk > 0.5) == alert_follows
                for *_, alert_follows, held_out, risk in scored_rows
                if held_out
            ]
        )
        > 0.95
    )
    assert_rows(
        score_onset(
            PipelineModel.load(str(tmp_path / "model")), onset_examples(lake_df)
        ),
        scored_rows,
    )


def test_onset_features_do_not_leak_future_windows(spark, warning_signs):
    def build_training_features(rows: list[dict]):
        return (
            onset_examples(make_df(spark, schemas.LAKE_WINDOW, rows))
            .filter("NOT held_out")
            .drop("alert_follows")
        )

    assert_rows(
        build_training_features(warning_signs[:600]),
        collect_tuples(build_training_features(warning_signs)),
    )


def test_onset_model_roc_auc_exceeds_threshold_on_stored_lake(
    spark, large_data, job_log
):
    predictions = np.array(
        collect_tuples(
            predict_alert_onset(spark, large_data).filter("held_out"),
            "alert_follows",
            "risk",
        )
    )
    positive_scores, negative_scores = (
        predictions[predictions[:, 0] == label, 1] for label in (1, 0)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.6
    assert "area under the ROC curve" in job_log.text
