"""Heart-rate turbulence: the sinus rhythm's response to an isolated premature ventricular contraction (PVC).

A healthy heart speeds up for a few beats and then slows down again; a blunted response indicates elevated risk.
The metrics and thresholds follow Schmidt et al., The Lancet 353 (1999).
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lead, least, when

from pulseweave.functions import symbols
from pulseweave.operators.beats import (
    BEAT_SPAN,
    MAX_INTERVAL_S,
    is_plausible_interval,
    get_beats_with_header,
)
from pulseweave.operators.sequences import with_halo
from pulseweave.sources.archive import Archive

# Number of sinus intervals required after the compensatory pause, and of consecutive intervals per slope fit.
INTERVALS_AFTER = 15
SLOPE_INTERVALS = 5

# Maximum coupling interval and minimum pause, as percentages of the mean of the two preceding sinus intervals.
PREMATURE_PERCENT = 80
PAUSE_PERCENT = 120
MAX_PAUSE_S = 4

# A sinus interval that differs by more than this from its neighbour or that mean indicates an artefact or missed beat.
MAX_JUMP_MS = 200
MAX_DEVIATION_PERCENT = 20

# With fewer PVCs than this, normal variability masks the response, so no risk class is assigned.
MIN_BEATS = 5

# The response is normal if the onset is below the first threshold and the slope is above the second.
NORMAL_ONSET_PERCENT = 0.0
NORMAL_SLOPE_MS = 2.5

_AFTER_COLUMNS = [f"after_{number}" for number in range(1, INTERVALS_AFTER + 1)]


def find_isolated_beats(archive: Archive) -> DataFrame:
    """Return PVCs that occur during steady sinus rhythm, with the surrounding intervals in samples."""
    index = col("sample_index")
    fs = col("fs").cast("long")
    window_spec = Window.partitionBy("record_id", "block").orderBy(index)

    def get_sinus_index(offset: int) -> Column:
        return lead("sinus_index", offset).over(window_spec)

    intervals = {
        "before_2": get_sinus_index(-2) - get_sinus_index(-3),
        "before_1": get_sinus_index(-1) - get_sinus_index(-2),
        **{
            name: get_sinus_index(offset + 1) - get_sinus_index(offset)
            for offset, name in enumerate(_AFTER_COLUMNS, 1)
        },
    }
    reference_sum = col("before_2") + col("before_1")
    pause = col("pause")
    adjacent_pairs = [("before_2", "before_1"), *pairwise(_AFTER_COLUMNS)]
    max_jump = greatest(
        *(F.abs(col(left) - col(right)) for left, right in adjacent_pairs)
    )
    deviation = greatest(
        2 * greatest(*intervals) - reference_sum, reference_sum - 2 * least(*intervals)
    )
    lookback_s = 3 * MAX_INTERVAL_S
    lookahead_s = MAX_PAUSE_S + INTERVALS_AFTER * MAX_INTERVAL_S
    return (
        with_halo(
            get_beats_with_header(archive),
            index,
            BEAT_SPAN,
            before=fs * lookback_s,
            after=fs * lookahead_s,
        )
        .withColumn("sinus_index", when(col("symbol").isin(*symbols.SINUS), index))
        .withColumns(
            {
                "coupling": index - get_sinus_index(-1),
                "pause": get_sinus_index(1) - index,
                **intervals,
            }
        )
        .filter(col("is_own") & (col("symbol") == symbols.PREMATURE_VENTRICULAR))
        .dropna(subset=list(intervals))
        .filter(
            is_plausible_interval(least(*intervals))
            & is_plausible_interval(greatest(*intervals))
        )
        .filter(
            (max_jump * 1000 <= fs * MAX_JUMP_MS)
            & (deviation * 100 <= reference_sum * MAX_DEVIATION_PERCENT)
        )
        .filter(col("coupling") * 200 <= reference_sum * PREMATURE_PERCENT)
        .filter(
            (pause * 200 >= reference_sum * PAUSE_PERCENT) & (pause <= fs * MAX_PAUSE_S)
        )
        .select("record_id", "fs", index, *intervals)
    )


def compute_turbulence(archive: Archive) -> DataFrame:
    """Compute turbulence onset, slope and ``risk_class`` for each recording with isolated PVCs.

    The onset is the mean relative change from the two intervals before a PVC to the two after its pause. The
    slope, in milliseconds per beat, is the maximum regression slope of the averaged intervals after the pause.
    ``risk_class`` counts how many of the two are abnormal, and is null with fewer than ``MIN_BEATS`` PVCs.
    """
    onset = (
        (col("after_1") + col("after_2")) / (col("before_2") + col("before_1")) - 1
    ) * 100
    weights = [offset - (SLOPE_INTERVALS - 1) / 2 for offset in range(SLOPE_INTERVALS)]
    weighted_sums = [
        sum(col(name) * weight for name, weight in zip(_AFTER_COLUMNS[start:], weights))
        for start in range(INTERVALS_AFTER - SLOPE_INTERVALS + 1)
    ]
    slope = (
        greatest(*weighted_sums)
        / col("premature_beats")
        / sum(weight**2 for weight in weights)
        * 1000
        / col("fs")
    )
    abnormal_flags = [
        col("onset_percent") >= NORMAL_ONSET_PERCENT,
        col("slope_ms") <= NORMAL_SLOPE_MS,
    ]
    risk_class = when(
        col("premature_beats") >= MIN_BEATS,
        sum(flag.cast("int") for flag in abnormal_flags),
    )
    totals = [F.sum(name).alias(name) for name in _AFTER_COLUMNS]
    return (
        find_isolated_beats(archive)
        .groupBy("record_id", "fs")
        .agg(
            count("*").alias("premature_beats"),
            avg(onset).alias("onset_percent"),
            *totals,
        )
        .select(
            "record_id", "premature_beats", "onset_percent", slope.alias("slope_ms")
        )
        .withColumn("risk_class", risk_class)
    )


def heart_rate_turbulence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each recording's rhythm recovers from premature ventricular beats, a marker of risk."""
    return compute_turbulence(Archive.load(spark, data_dir))
