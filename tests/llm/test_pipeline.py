from collections import Counter

import corpus_pipeline
from pulseweave.llm.secret_scan import scan
from pulseweave.sources.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_row_counts,
    documents,
)
from tests.llm.test_mixing import compute_reference_targets
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_quality import compute_reference_measurements
from tests.llm.test_simhash import compute_reference_groups


def test_each_stage_transforms_previous_stage_output(spark, medium_data):
    tables = [spark.read.parquet(f"{medium_data}/documents.parquet")]
    for name, stage_fn in corpus_pipeline.STAGES:
        tables.append(materialize(stage_fn(spark, tables[-1], medium_data), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduplicated, masked, mixed, plan = (
        table.collect() for table in tables
    )

    assert set(filtered) < set(raw) and all(
        compute_reference_measurements(row.text)[0] >= 50 for row in filtered
    )
    assert set(deduplicated) < set(filtered)
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {canonical_id for _, _, canonical_id in compute_reference_groups(filtered)}
    )

    ids_with_secrets = {row.doc_id for row in deduplicated if scan(row.text)}
    assert (
        ids_with_secrets
        and {row.doc_id for row in set(deduplicated) ^ set(masked)} == ids_with_secrets
    )
    assert len(masked) == len(deduplicated) and not any(
        scan(row.text) or row.n_chars != len(row.text) for row in masked
    )

    input_sizes, mixed_sizes = Counter(), Counter()
    for word_counts, rows in ((input_sizes, masked), (mixed_sizes, mixed)):
        for row in rows:
            word_counts[row.source] += len(row.text.split())
    max_doc_words = max(len(row.text.split()) for row in masked)
    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 2
    assert all(
        abs(mixed_sizes[source] - target) <= max_doc_words / 2
        for source, target in compute_reference_targets(input_sizes).items()
    )
    assert (
        validate_and_count_sequences(plan, mixed, 4096)
        <= 1.005 * sum(row.length for row in plan) / 4096 + 1
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    filtered, deduplicated, masked, mixed, plan = (
        stage_fn(spark, docs, "") for _, stage_fn in corpus_pipeline.STAGES
    )
    assert collect_row_counts(filtered, "doc_id") == Counter(
        (doc_id,) for doc_id in (6, 6, 7, 8, 8, None, -9)
    )
    assert deduplicated.count() == 11
    assert collect_row_counts(masked) == collect_row_counts(docs)
    assert set(collect_row_counts(mixed, "doc_id", "text", "source")) == set(
        EDGE_CASE_ROWS
    )
    assert validate_and_count_sequences(plan.collect(), EDGE_CASE_ROWS, 4096) > 1
    for result in (filtered, deduplicated, masked, mixed):
        assert_extra_columns_preserved(result)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
