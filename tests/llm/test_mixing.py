import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, when

from pulseweave.llm.mixing import mix, named_weights, plan_mix, round_robin_weights
from pulseweave.llm.queries import source_mix
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_row_counts,
    documents,
    read_document_rows,
)


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source in targets if targets[source] > 2 * sizes[source]
            ]
        ):
            return targets | capped_targets
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows, input_rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in input_rows:
        sizes[source] += len((text or "").encode().split())
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    assert len(plan_rows) == len(input_rows)
    for source, target in compute_reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row["size"] and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_source_mix_is_within_half_a_document_of_each_target(spark, medium_data):
    plan_df = source_mix(spark, medium_data)
    assert "hashpartitioning" not in get_physical_plan(plan_df)
    assert_meets_targets(plan_df.collect(), read_document_rows(medium_data))


def test_handles_edge_case_rows(spark):
    plan_df = plan_mix(
        documents(spark, EDGE_CASE_ROWS, clashing=True), round_robin_weights([5, 2, 1])
    )
    assert_meets_targets(plan_df.drop("text").collect(), EDGE_CASE_ROWS)
    assert_extra_columns_preserved(plan_df, "size", "copies")


def test_cutoff_breaks_ties_between_duplicate_rows_to_meet_target(spark, monkeypatch):
    monkeypatch.setattr("pulseweave.llm.mixing._TIES_PER_BLOCK", 64)
    rows = (
        [(7, "two words", "a")] * 1000
        + [(None, "here are four words", None)] * 500
        + [(1, "w " * 2000, "b")]
    )
    weight = named_weights({"a": 3000, None: 2401, "b": 3599})
    plan_df = plan_mix(documents(spark, [*rows, (2, None, "c")], clashing=True), weight)
    expected = {
        ("a", 1): 500,
        ("a", 2): 500,
        (None, 1): 400,
        (None, 2): 100,
        ("b", 2): 1,
        ("c", 0): 1,
    }
    assert collect_row_counts(plan_df, "source", "copies") == expected
    assert_extra_columns_preserved(plan_df, "size", "copies")


def test_inclusion_odds_are_proportional_to_preference(spark):
    docs = documents(spark, [(doc_id, "word", "only") for doc_id in range(6000)])
    plan_df = plan_mix(
        docs,
        lit(1),
        share=0.5,
        preference=lambda row, _: when(row.doc_id < 3000, 9).otherwise(1),
    )
    sampled_ids = [row.doc_id for row in plan_df.filter("copies = 1").collect()]
    # Inclusion odds of 3 and 1/3 have a 9:1 ratio and together sample half of the documents.
    assert len(sampled_ids) == 3000
    assert sum(doc_id < 3000 for doc_id in sampled_ids) / 3000 == pytest.approx(
        0.75, abs=0.02
    )


def test_mix_matches_plan_with_reordered_input_and_broadcast_disabled(spark):
    rows = [
        (doc_id, "word " * (doc_id % 17), "hhhabc"[doc_id % 6] if doc_id % 50 else None)
        for doc_id in range(600)
    ]
    weight = named_weights({"h": 3, "a": 1, None: 5, "c": 0}, default=0.5)
    plan_rows = plan_mix(documents(spark, rows), weight, share=1.0).collect()
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    mixed_df = mix(
        documents(no_broadcast_session, random.Random(0).sample(rows, 600)).repartition(
            7
        ),
        weight,
        share=1.0,
    )
    assert collect_row_counts(mixed_df) == +Counter(
        {(row.doc_id, row.text, row.source): row.copies for row in plan_rows}
    )
    assert {
        (row.source, row.copies) for row in plan_rows if row.source in (None, "c")
    } == {(None, 2), ("c", 0)}


def test_empty_input_returns_no_rows(spark):
    assert mix(documents(spark, []), round_robin_weights([1])).count() == 0
