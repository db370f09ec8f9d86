import re
from collections import Counter

from pulseweave.llm import quality
from pulseweave.llm.queries import quality_ledger
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_row_counts,
    documents,
    generate_text,
    read_document_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_MEASUREMENTS = quality.METRIC_COLUMNS[:5]
CLEAN_TEXT = generate_text(60).replace("\n", " ")
SAMPLES = {
    CLEAN_TEXT: set(),
    generate_text(50): set(),
    generate_text(49): {"few_words"},
    f"{CLEAN_TEXT} {CLEAN_TEXT}": {"repeated_phrases"},
    CLEAN_TEXT.replace(" ", "# ", 7): {"symbols"},
    CLEAN_TEXT.replace(" ", "# ", 6): set(),
    " ".join(str(1000 + i) for i in range(60)): {"few_letters"},
    " ".join(word * 4 for word in CLEAN_TEXT.split()): {"long_words"},
    "• " + CLEAN_TEXT.replace(" ", "\n• ", 20): {"bullet_lines"},
    CLEAN_TEXT.replace(" ", "...\n", 5): {"cut_off_lines"},
    "ok# " * 3: {"few_words", "symbols"},
}


def compute_reference_measurements(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference_implementation(spark, medium_data):
    metrics_df = quality_ledger(spark, medium_data)
    reference_rows = [
        (doc_id, *compute_reference_measurements(text))
        for doc_id, text, _ in read_document_rows(medium_data)
    ]
    expected = Counter(
        (*row, row[1] < 50 or 2 * row[5] > row[1]) for row in reference_rows
    )
    assert (
        collect_row_counts(metrics_df, "doc_id", *BASE_MEASUREMENTS, "base_failed")
        == expected
    )


def test_filter_decisions_match_labels_when_base_rules_pass(spark, medium_data):
    labeled_df = quality_ledger(spark, medium_data).join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    decisions = collect_row_counts(labeled_df, "base_failed", "quality", "kept")
    assert {
        (quality_label, kept) for failed, quality_label, kept in decisions if not failed
    } == {(0, False), (1, True)}
    assert not any(failed and kept for failed, _, kept in decisions)


def test_handles_edge_case_rows(spark):
    metrics_df = quality.compute_quality_metrics(
        documents(spark, EDGE_CASE_ROWS, clashing=True)
    )
    expected = Counter(
        (doc_id, *compute_reference_measurements(text or ""))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert collect_row_counts(metrics_df, "doc_id", *BASE_MEASUREMENTS) == expected
    assert_extra_columns_preserved(metrics_df, "n_words")


def test_each_rule_sets_its_own_failure_bit(spark):
    metrics_df = quality.compute_quality_metrics(
        documents(spark, list(enumerate(SAMPLES)))
    )
    expected = {
        text: sum(quality.RULE_BITS[name] for name in failed_rules)
        for text, failed_rules in SAMPLES.items()
    }
    assert dict(metrics_df.select("text", "failure_bits").collect()) == expected


def test_policies_and_ablations_need_only_stored_metrics(spark, tmp_path):
    quality.compute_quality_metrics(documents(spark, list(enumerate(SAMPLES)))).drop(
        "text"
    ).write.parquet(f"{tmp_path}/ledger")
    metrics_df = spark.read.parquet(f"{tmp_path}/ledger")
    pass_counts = {
        policy.version: quality.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in (
            quality.BASE_POLICY,
            quality.STANDARD_POLICY,
            quality.STRICT_POLICY,
        )
    }
    assert pass_counts == {1: 8, 2: 5, 3: 3}
    ablations = {
        row.rule: row for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    rule_stats = {
        rule: (row.enforced, row.n_failed, row.n_docs_changed, row.n_words_changed)
        for rule, row in ablations.items()
    }
    assert rule_stats["few_words"] == (True, 2, 1, 49)
    assert rule_stats["cut_off_lines"] == (False, 1, 1, 60)
    assert rule_stats["many_words"] == (False, 0, 0, 0)
    symbols_bit = quality.RULE_BITS["symbols"]
    few_words_bit = quality.RULE_BITS["few_words"]
    assert (ablations["symbols"].always_with, ablations["symbols"].ever_with) == (
        symbols_bit,
        symbols_bit | few_words_bit,
    )


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(filtered_df))
    assert get_physical_plan(filtered_df).count("regexp_extract_all") == 1


def test_empty_input_returns_no_rows(spark):
    metrics_df = quality.compute_quality_metrics(documents(spark, []))
    assert (metrics_df.count(), quality.compute_rule_ablations(metrics_df).count()) == (
        0,
        0,
    )
