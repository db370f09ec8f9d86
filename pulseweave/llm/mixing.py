"""Mixes sources to target weights, using full copies plus Pareto order sampling (Rosén) for the remainder.

Sources are never sorted or collected. Each source's rank cutoff is found by refining histograms, and documents are
then lookup-joined to their source's row, so the only texts shuffled are those tied at a cutoff. Only the
summary table, with one row per source, is sorted in a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pulseweave.llm.corpus import WORD_PATTERN, nest_row, to_valid_text, unnest_row
from pulseweave.operators.sequences import Measure, add_cumulative_measures
from pulseweave.operators.sizing import lookup_join
from pulseweave.sources.workspace import materialize, staging

# A rank is the fixed-point logarithm of the Pareto quotient. Each histogram pass resolves eight more bits.
_RANK_SCALE = 2.0**42
_HISTOGRAM_SHIFTS = range(40, -1, -8)
_TIES_PER_BLOCK = 2**14


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Build a ``plan_mix`` weight expression that looks up weights by source name."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``plan_mix`` weights round-robin to the sources in code-point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def favour_longer(row: Column, size: Column) -> Column:
    """Return a sampling weight that mildly favours longer documents, which give more context per document boundary."""
    return log(size + 2.0)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.5,
    max_copies: int = 2,
    preference: Callable[[Column, Column], Column] = favour_longer,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target``, ``copies`` and ``taken`` (words selected).

    A budget of ``share`` times the total word count is allocated by ``weight``, an expression over a table with one
    row per ``source``. Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by
    weight. Every document gets as many full copies as its source's target allows. Documents are sampled for one extra
    copy by ranking on random odds divided by inclusion odds, which are proportional to ``preference(row, size)``
    (must be positive). The cutoff is where the word count is closest to the target, so within half a document of it.

    Sampling depends only on seed, id and text, so it is reproducible on any cluster. Rows with the same id and text
    tie. If the cutoff falls within a tie, only as many rows as the target needs are selected, in storage order. Null
    ids and sources are treated as ordinary values, null text has zero words, and texts are never truncated. Sources
    with no words or no weight get zero copies. Empty input produces empty output.
    """
    result_cols = "size", "source_size", "target", "copies", "taken"
    return unnest_row(
        _build_mix_plan(docs, weight, share, max_copies, preference, seed), *result_cols
    )


def mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.5,
    max_copies: int = 2,
    preference: Callable[[Column, Column], Column] = favour_longer,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated ``copies`` times as computed by ``plan_mix``."""
    plan = _build_mix_plan(docs, weight, share, max_copies, preference, seed)
    return unnest_row(
        plan.select(explode(array_repeat("row", col("copies"))).alias("row"))
    )


def _build_mix_plan(
    docs: DataFrame,
    weight: Column,
    share: float,
    max_copies: int,
    preference: Callable,
    seed: int,
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    df = nest_row(docs).withColumns(
        {
            "stratum": struct(col("row.source").cast("string").alias("source")),
            "size": regexp_count(to_valid_text("row.text"), lit(WORD_PATTERN)).cast(
                "long"
            ),
            "draw": xxhash64(lit(seed), "row.doc_id", "row.text"),
        }
    )
    df = df.withColumn(
        "rank", _pareto_rank(col("draw"), preference(col("row"), col("size")))
    )
    with staging(docs.sparkSession, "mixing") as checkpoint:
        ranked = checkpoint(df.select("stratum", "size", "rank"))
        sizes = ranked.groupBy("stratum").agg(F.sum("size").alias("source_size"))
        targets = checkpoint(_compute_source_targets(sizes, weight, share, max_copies))
        sources = materialize(
            targets.join(
                _find_rank_cutoffs(ranked, targets, checkpoint), "stratum", "left"
            ),
            "mixing-targets",
        )
    df = lookup_join(df, sources, "stratum", salt_by="draw")
    if not sources.filter("is_tied").isEmpty():
        is_tied_at_cutoff = col("rank").eqNullSafe(col("cut")) & col("is_tied")
        df = df.filter(~is_tied_at_cutoff).unionByName(
            _resolve_ties(df.filter(is_tied_at_cutoff))
        )
    include_at_cutoff = (col("rank") == col("cut")) & (
        2 * col("still_wanted") >= col("size")
    )
    is_sampled = coalesce((col("rank") < col("cut")) | include_at_cutoff, lit(False))
    df = df.withColumn("copies", (col("whole") + is_sampled.cast("int")).cast("int"))
    return df.withColumn("taken", col("copies") * col("size"))


def _resolve_ties(ties: DataFrame) -> DataFrame:
    """Subtract the words of preceding tied rows from each row's ``still_wanted``, using a blockwise running sum."""
    indexed = materialize(
        ties.withColumn("place", monotonically_increasing_id()), "mixing-ties"
    )
    measures = {"before": Measure(F.sum, col("size"))}
    cumulative = add_cumulative_measures(
        indexed, ["stratum"], col("place"), _TIES_PER_BLOCK, earlier=measures
    )
    return cumulative.withColumn(
        "still_wanted", col("still_wanted") - zeroifnull("before")
    ).select(ties.columns)


def _pareto_rank(row_hash: Column, preference: Column) -> Column:
    """Rank by random odds / inclusion odds. Per-source normalization is omitted, as it cannot change the order."""
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    inclusion_odds = least(greatest(preference.cast("double"), lit(1e-100)), lit(1e100))
    return floor(log(uniform / (1 - uniform) / inclusion_odds) * _RANK_SCALE)


def _compute_source_targets(
    sizes: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, its number of full copies (``whole``) and the words left to sample (``wanted``).

    Uses water-filling: sources reach their cap in order of cap / weight. Whichever sources are assumed to be capped,
    the remaining words per unit of weight never exceed the true level, so that level is the maximum of the candidates.
    """
    size = col("source_size")
    cap = col("source_size") * float(max_copies)
    sources = sizes.select("*", "stratum.source").withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    )
    ordered_window = Window.orderBy(
        try_divide(cap, col("weight")).asc_nulls_last(), "stratum"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = (
        share * F.sum(size).over(full_window) - F.sum(cap).over(running_window) + cap
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    sources = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    level = coalesce(F.max("level").over(full_window), lit(0.0))
    sources = sources.withColumn("target", least(cap, level * col("weight")))
    full_copies = coalesce(floor(try_divide("target", size)), lit(0))
    remainder = col("target") - full_copies * size
    return sources.select(
        "stratum",
        "source_size",
        "target",
        full_copies.alias("whole"),
        remainder.alias("wanted"),
    )


def _find_rank_cutoffs(
    ranked: DataFrame, targets: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find the cutoff rank (``cut``) at which each source with words left to sample reaches its target.

    ``still_wanted`` is the word budget left after all lower ranks, and ``is_tied`` flags multiple rows at the cutoff.
    """
    cutoff_bins = targets.filter(col("wanted") > 0).select("stratum", "wanted")
    in_cutoff_bin = lit(True)
    for shift in _HISTOGRAM_SHIFTS:
        candidates = lookup_join(ranked, cutoff_bins, "stratum", salt_by="rank").filter(
            in_cutoff_bin
        )
        bins = candidates.groupBy(
            "stratum", "wanted", shiftright("rank", shift).alias("border")
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("stratum").orderBy("border")
        ) - col("words")
        bins = bins.agg(
            F.sum("size").alias("words"),
            F.min("rank").alias("lowest"),
            F.max("rank").alias("highest"),
            (count("*") > 1).alias("is_tied"),
        )
        bins = bins.withColumn("wanted", col("wanted") - preceding_words)
        cutoff_bins = checkpoint(
            bins.filter((col("wanted") > 0) & (col("wanted") <= col("words")))
        )
        if cutoff_bins.filter(col("lowest") < col("highest")).isEmpty():
            break
        in_cutoff_bin = shiftright("rank", shift) == col("border")
    return cutoff_bins.select(
        "stratum",
        col("lowest").alias("cut"),
        col("wanted").alias("still_wanted"),
        "is_tied",
    )
