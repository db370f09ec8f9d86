"""Prioritized detection rules. One rule table defines all five classification fields, keeping them consistent."""

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, find_in_set, from_json, lit, when
from pyspark.sql.types import ArrayType

from pulseweave import schemas
from pulseweave.functions import symbols
from pulseweave.functions.numbers import nan_to_null

# Findings and severities (in ascending order of urgency), as stored in the data lake and the alert table.
NORMAL = "Normal"
BRADYCARDIA = "Bradycardia"
TACHYCARDIA = "Tachycardia"
POSSIBLE_AFIB = "Possible_AFib"
VENTRICULAR_BEAT = "Ventricular_Premature_Contraction"
ATRIAL_BEAT = "Atrial_Premature_Beat"
POOR_SIGNAL = "Poor_Signal_Quality"
FINDINGS = (
    NORMAL,
    BRADYCARDIA,
    TACHYCARDIA,
    POSSIBLE_AFIB,
    VENTRICULAR_BEAT,
    ATRIAL_BEAT,
    POOR_SIGNAL,
)
SEVERITIES = LOW, MEDIUM, HIGH, CRITICAL = ("Low", "Medium", "High", "Critical")

# Placeholder for a missing finding.
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Thresholds:
    """Detection rule thresholds. A value equal to a threshold does not trigger the rule."""

    min_beats: int = 3
    very_slow_bpm: float = 40.0
    slow_bpm: float = 60.0
    fast_bpm: float = 100.0
    very_fast_bpm: float = 150.0
    irregular_ms: float = 50.0
    very_irregular_ms: float = 100.0


DEFAULT_THRESHOLDS = Thresholds()


class Classification(NamedTuple):
    """A rule's result for a window. ``triggered_rule`` may contain format placeholders for ``Thresholds`` fields."""

    arrhythmia_type: str
    severity: str
    triggered_rule: str
    confidence: float
    requires_alert: bool


def _has_any_symbol(symbol_group: Sequence[str]) -> Column:
    """Check whether any of the symbols exactly matches an entry in the comma-separated ``arrhythmia_types``."""
    return reduce(
        operator.or_,
        [find_in_set(lit(symbol), "arrhythmia_types") > 0 for symbol in symbol_group],
    )


def _build_rules(thresholds: Thresholds) -> list[tuple[Column, Classification]]:
    """Return the ``(condition, classification)`` pairs in priority order."""
    heart_rate = nan_to_null(col("heart_rate_bpm"))
    rr_std = nan_to_null(col("rr_std_ms"))
    return [
        (
            coalesce("beat_count", lit(0)) < thresholds.min_beats,
            Classification(
                POOR_SIGNAL, LOW, "insufficient_beats_for_analysis", 0.3, False
            ),
        ),
        (
            _has_any_symbol(symbols.VENTRICULAR),
            Classification(
                VENTRICULAR_BEAT,
                HIGH,
                "annotation_ventricular_ectopic_V_E_F",
                0.95,
                True,
            ),
        ),
        (
            _has_any_symbol(symbols.ATRIAL),
            Classification(
                ATRIAL_BEAT, MEDIUM, "annotation_atrial_ectopic_A_a_J_S", 0.9, True
            ),
        ),
        (
            heart_rate < thresholds.very_slow_bpm,
            Classification(
                BRADYCARDIA, CRITICAL, "hr_below_{very_slow_bpm}_bpm_severe", 0.85, True
            ),
        ),
        (
            heart_rate < thresholds.slow_bpm,
            Classification(BRADYCARDIA, MEDIUM, "hr_below_{slow_bpm}_bpm", 0.8, True),
        ),
        (
            heart_rate > thresholds.very_fast_bpm,
            Classification(
                TACHYCARDIA, CRITICAL, "hr_above_{very_fast_bpm}_bpm_severe", 0.85, True
            ),
        ),
        (
            heart_rate > thresholds.fast_bpm,
            Classification(TACHYCARDIA, MEDIUM, "hr_above_{fast_bpm}_bpm", 0.8, True),
        ),
        (
            rr_std > thresholds.very_irregular_ms,
            Classification(
                POSSIBLE_AFIB,
                HIGH,
                "rr_sdnn_above_{very_irregular_ms}ms_high",
                0.65,
                True,
            ),
        ),
        (
            rr_std > thresholds.irregular_ms,
            Classification(
                POSSIBLE_AFIB, MEDIUM, "rr_sdnn_above_{irregular_ms}ms", 0.55, False
            ),
        ),
        (
            lit(True),
            Classification(
                NORMAL, LOW, "all_thresholds_within_normal_range", 0.9, False
            ),
        ),
    ]


def first_match(cases: list[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or null if none match."""
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def verdict(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the classification of the first matching rule as a struct.

    Requires the columns ``beat_count``, ``heart_rate_bpm``, ``rr_std_ms`` and ``arrhythmia_types``.
    """
    rules = _build_rules(thresholds)
    results = [
        result._replace(
            triggered_rule=result.triggered_rule.format(**vars(thresholds))
        )._asdict()
        for _, result in rules
    ]
    # The optimizer constant-folds this array, so each window needs only a lookup instead of building a struct.
    lookup = from_json(lit(json.dumps(results)), ArrayType(schemas.CLASSIFICATION))
    return lookup[
        first_match([(condition, index) for index, (condition, _) in enumerate(rules)])
    ]


def requires_alert(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Check whether the first matching rule raises an alert. Also accepts columns as threshold values."""
    return first_match(
        [
            (condition, result.requires_alert)
            for condition, result in _build_rules(thresholds)
        ]
    )


def finding_or_unknown() -> Column:
    """Return ``arrhythmia_type``, defaulting to ``UNKNOWN`` where no classification was stored."""
    return coalesce("arrhythmia_type", lit(UNKNOWN))
