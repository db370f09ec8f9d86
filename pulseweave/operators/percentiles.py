"""Computes approximate percentiles in long format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrays_zip, inline, lit, percentile_approx

# The relative rank error of a reported value is at most 1 / _ACCURACY.
_ACCURACY = 2_000


def compute_percentiles(
    groups: GroupedData, value_col: str, percents: Sequence[int], *exact_aggs: Column
) -> DataFrame:
    """Return one row per group and ``percent``, with the percentile (an observed value) and the ``exact_aggs``.

    Only fixed-size sketches are shuffled, regardless of group size.
    """
    percentiles = percentile_approx(
        value_col, [percent / 100 for percent in percents], _ACCURACY
    )
    summary = groups.agg(
        *exact_aggs, lit(list(percents)).alias("percent"), percentiles.alias(value_col)
    )
    passthrough_cols = [
        name for name in summary.columns if name not in ("percent", value_col)
    ]
    return summary.select(*passthrough_cols, inline(arrays_zip("percent", value_col)))
