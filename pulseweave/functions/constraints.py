"""Row-level constraints for the alert table."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, length, unix_micros

from pulseweave.functions.clock import SECOND
from pulseweave.functions.rules import FINDINGS, SEVERITIES, first_match

# The alert table's NOT NULL columns and the maximum lengths of its string columns, in characters.
REQUIRED_COLUMNS = (
    "patient_id",
    "window_start",
    "window_end",
    "arrhythmia_type",
    "severity",
    "triggered_rule",
)
MAX_LENGTHS = {
    "patient_id": 20,
    "arrhythmia_type": 60,
    "severity": 20,
    "triggered_rule": 150,
}


def alert_violations(window_s: int) -> dict[str, Column]:
    """Map each constraint name to its violation condition. Nulls violate only ``required``."""
    return {
        "required": reduce(
            operator.or_, [col(name).isNull() for name in REQUIRED_COLUMNS]
        ),
        "length": reduce(
            operator.or_,
            [length(name) > max_length for name, max_length in MAX_LENGTHS.items()],
        ),
        "type": ~col("arrhythmia_type").isin(*FINDINGS),
        "severity": ~col("severity").isin(*SEVERITIES),
        "window": unix_micros("window_end") - unix_micros("window_start")
        != window_s * SECOND,
        "confidence": ~col("confidence").between(0.0, 1.0),
        "counts": (col("beat_count") < 0) | (col("arrhythmia_count") < 0),
    }


def first_violation(window_s: int) -> Column:
    """Return the name of the first violated constraint, or null if the alert is valid."""
    return first_match(
        [
            (is_violated, name)
            for name, is_violated in alert_violations(window_s).items()
        ]
    )
