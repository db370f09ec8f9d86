"""Boundary tests for the detection rule thresholds."""

import math

import pytest

from pulseweave import schemas
from pulseweave.functions.rules import Thresholds
from pulseweave.operators.windows import classify
from tests.builders import make_df
from tests.compare import collect_tuples

POOR_SIGNAL = (
    "Poor_Signal_Quality",
    "Low",
    "insufficient_beats_for_analysis",
    0.3,
    False,
)
VENTRICULAR = (
    "Ventricular_Premature_Contraction",
    "High",
    "annotation_ventricular_ectopic_V_E_F",
    0.95,
    True,
)
ATRIAL = (
    "Atrial_Premature_Beat",
    "Medium",
    "annotation_atrial_ectopic_A_a_J_S",
    0.9,
    True,
)
SEVERE_BRADYCARDIA = ("Bradycardia", "Critical", "hr_below_40.0_bpm_severe", 0.85, True)
BRADYCARDIA = ("Bradycardia", "Medium", "hr_below_60.0_bpm", 0.8, True)
SEVERE_TACHYCARDIA = (
    "Tachycardia",
    "Critical",
    "hr_above_150.0_bpm_severe",
    0.85,
    True,
)
TACHYCARDIA = ("Tachycardia", "Medium", "hr_above_100.0_bpm", 0.8, True)
AFIB_HIGH = ("Possible_AFib", "High", "rr_sdnn_above_100.0ms_high", 0.65, True)
AFIB_MEDIUM = ("Possible_AFib", "Medium", "rr_sdnn_above_50.0ms", 0.55, False)
NORMAL = ("Normal", "Low", "all_thresholds_within_normal_range", 0.9, False)

BASELINE_METRICS = {
    "heart_rate_bpm": 70.0,
    "rr_std_ms": 10.0,
    "beat_count": 35,
    "arrhythmia_types": "",
}

CASES = [
    ({}, NORMAL),
    ({"beat_count": 2, "arrhythmia_types": "V"}, POOR_SIGNAL),
    ({"beat_count": None}, POOR_SIGNAL),
    ({"beat_count": 3}, NORMAL),
    *[
        ({"arrhythmia_types": types, "heart_rate_bpm": 200.0}, VENTRICULAR)
        for types in ("V", "E", "F", "A,V")
    ],
    *[
        ({"arrhythmia_types": types, "heart_rate_bpm": 30.0}, ATRIAL)
        for types in ("A", "a", "J", "S", "e,j")
    ],
    *[
        ({"arrhythmia_types": types}, NORMAL)
        for types in ("e", "v", "VT", "e, V", None)
    ],
    ({"heart_rate_bpm": 39.9}, SEVERE_BRADYCARDIA),
    ({"heart_rate_bpm": 40.0}, BRADYCARDIA),
    ({"heart_rate_bpm": 59.9, "rr_std_ms": 500.0}, BRADYCARDIA),
    ({"heart_rate_bpm": 60.0}, NORMAL),
    ({"heart_rate_bpm": 100.0}, NORMAL),
    ({"heart_rate_bpm": 100.1}, TACHYCARDIA),
    ({"heart_rate_bpm": 150.0}, TACHYCARDIA),
    ({"heart_rate_bpm": 150.1}, SEVERE_TACHYCARDIA),
    ({"rr_std_ms": 50.0}, NORMAL),
    ({"rr_std_ms": 50.01}, AFIB_MEDIUM),
    ({"rr_std_ms": 100.0}, AFIB_MEDIUM),
    ({"rr_std_ms": 100.01}, AFIB_HIGH),
    ({"heart_rate_bpm": None, "rr_std_ms": 120.0}, AFIB_HIGH),
    ({"heart_rate_bpm": math.nan, "rr_std_ms": math.nan}, NORMAL),
    ({"rr_std_ms": None}, NORMAL),
]


def collect_classifications(
    spark, metric_overrides: list[dict], thresholds: Thresholds
) -> list[tuple]:
    rows = [
        BASELINE_METRICS | overrides | {"metric_id": i}
        for i, overrides in enumerate(metric_overrides)
    ]
    classified_df = classify(make_df(spark, schemas.WINDOW_METRIC, rows), thresholds)
    return collect_tuples(
        classified_df.orderBy("metric_id"), *schemas.CLASSIFICATION.names
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return collect_classifications(
        spark, [overrides for overrides, _ in CASES], Thresholds()
    )


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[str(overrides) for overrides, _ in CASES]
)
def test_first_matching_rule_determines_classification(verdicts, number):
    assert verdicts[number] == CASES[number][1]


def test_custom_threshold_is_applied_and_appears_in_rule_name(spark):
    actual = collect_classifications(
        spark,
        [{"heart_rate_bpm": 49.0}, {"heart_rate_bpm": 55.0}],
        Thresholds(slow_bpm=50.0),
    )
    assert actual == [("Bradycardia", "Medium", "hr_below_50.0_bpm", 0.8, True), NORMAL]
