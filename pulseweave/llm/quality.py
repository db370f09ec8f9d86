"""Quality rules backed by a ledger: metrics are computed once, and policies and ablations use only the failure bitmask.

Uses only built-in expressions. Building the ledger needs no shuffle, and an ablation shuffles one row per
distinct combination of failed rules.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pulseweave.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    nest_row,
    let,
    to_valid_text,
    unnest_row,
)

# Failure predicate for each rule. Append only: a rule's index is its bit position in stored ledgers.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
    "long_words": lambda m: m.word_chars > 15 * m.n_words,
    "few_letters": lambda m: 100 * m.n_letters < 50 * m.word_chars,
    "mostly_repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "some_repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "bullet_lines": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "cut_off_lines": lambda m: 100 * m.n_cut_off_lines > 30 * m.n_lines,
    "many_words": lambda m: m.n_words > 100_000,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_lines",
    "n_bullet_lines",
    "n_cut_off_lines",
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject a document, stored as a mask over the failure bits."""

    version: int = 0
    mask: int = 0

    def next_version(self, *rules: str) -> "Policy":
        """Return the next policy version, which also enforces the given rules."""
        return Policy(
            self.version + 1, self.mask | sum(RULE_BITS[name] for name in set(rules))
        )

    def violations(self) -> Column:
        """Return a ledger row's failure bits, masked to the rules this policy enforces."""
        return col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = Policy().next_version("few_words", "repeated_phrases")
STANDARD_POLICY = BASE_POLICY.next_version(
    "symbols", "short_words", "long_words", "few_letters", "mostly_repeated_lines"
)
STRICT_POLICY = STANDARD_POLICY.next_version(
    "some_repeated_lines", "bullet_lines", "cut_off_lines", "many_words"
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS``, computed over the full text, and ``failure_bits``, a bitmask of the failed rules.

    Rows are evaluated independently, so ids are ignored and duplicate rows get identical results. Null or empty text
    has all-zero metrics and fails ``few_words``. A value exactly at a threshold passes. Empty input returns no rows.
    Runs in O(n log n) time for a text of n words.
    """
    return unnest_row(_with_metrics(nest_row(docs)), *METRIC_COLUMNS, "failure_bits")


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to a ledger without reading the text."""
    return ledger.withColumns(
        {"kept": policy.violations() == 0, "policy_version": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged."""
    return unnest_row(
        apply_policy(_with_metrics(nest_row(docs)), policy).filter("kept")
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute how toggling each rule would change the policy's results. An empty ledger returns no rows.

    ``n_docs_changed`` and ``n_words_changed`` count what disabling an enforced rule would restore, or what enabling
    an unenforced rule would drop. ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failure bits
    across the rule's ``n_failed`` documents.
    """
    failure_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = create_map(*(lit(part) for entry in RULE_BITS.items() for part in entry))
    is_enforced = col("bit").bitwiseAND(policy.mask) != 0
    fails_rule = col("failure_bits").bitwiseAND(col("bit")) != 0
    changes_outcome = fails_rule & (
        policy.violations().bitwiseAND(bitwise_not("bit")) == 0
    )
    return (
        failure_counts.select("*", explode(rules).alias("rule", "bit"))
        .groupBy("rule", "bit", is_enforced.alias("enforced"))
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("n_failed"),
            F.sum(when(changes_outcome, col("docs")).otherwise(0)).alias(
                "n_docs_changed"
            ),
            F.sum(when(changes_outcome, col("words")).otherwise(0)).alias(
                "n_words_changed"
            ),
            bit_and(when(fails_rule, col("failure_bits"))).alias("always_with"),
            bit_or(when(fails_rule, col("failure_bits"))).alias("ever_with"),
        )
    )


def _with_metrics(df: DataFrame) -> DataFrame:
    # Emit the metrics from a generator so the optimizer cannot inline them into each rule or a downstream filter.
    df = df.select(
        "row",
        explode_outer(
            array(let(to_valid_text("row.text"), _compute_text_metrics))
        ).alias("measured"),
    )
    bits = (
        when(predicate(col("measured")), RULE_BITS[name]).otherwise(0)
        for name, predicate in RULES.items()
    )
    failure_bits = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return df.select(
        "row", "measured.*", failure_bits.cast("long").alias("failure_bits")
    )


def _compute_text_metrics(text: Column) -> Column:
    def length_without(pattern: str) -> Column:
        return length(regexp_replace(text, pattern, ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length_without("[^#*$%&|<>]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_letters": length_without(r"[^\p{L}\p{M}]+"),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]\s"))
            ),
            "n_cut_off_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(
            *(metrics[name].cast("long").alias(name) for name in METRIC_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values with equal keys must be adjacent when sorted."""

    def keep_duplicates(ordered: Column, keys: Column) -> Column:
        return F.filter(
            ordered,
            lambda _, i: (keys[i] == get(keys, i - 1)) | (keys[i] == get(keys, i + 1)),
        )

    return let(
        sort_array(values),
        lambda ordered: let(transform(ordered, key), partial(keep_duplicates, ordered)),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash and position are packed into a long, which sorts quickly and leaves few candidates to compare
    by their text.
    """

    def encode_trigram(pos: Column) -> Column:
        return shiftleft(xxhash64(words[pos], words[pos + 1], words[pos + 2]), 32) + pos

    def decode_trigram(code: Column) -> Column:
        pos = code.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("phrase"),
            pos.alias("at"),
        )

    codes = transform(sequence(lit(0), size(words) - 3), encode_trigram)
    candidates = _filter_to_duplicates(codes, lambda code: shiftright(code, 32))
    repeated = _filter_to_duplicates(
        transform(candidates, decode_trigram), lambda trigram: trigram.phrase
    )
    positions = transform(
        repeated, lambda trigram: sequence(trigram.at, trigram.at + 2)
    )
    return when(size(words) > 3, size(array_distinct(flatten(positions)))).otherwise(0)
