import math
import operator
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pulseweave.llm.queries import top_inner_products
from pulseweave.llm.top_k import SortedLists, quantize, search_shard, top_k
from pulseweave.sql_specs import load_sql
from tests.compare import assert_same_table, get_physical_plan
from tests.llm.corpora import collect_row_counts

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def compute_reference_top_k(vectors, queries, k):
    results = Counter()
    for query_id, query in queries:
        scores = [
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )
    return results


def test_query_matches_brute_force(spark, large_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_data}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(load_sql("top_inner_products")).to_arrow_table()
    result_df = top_inner_products(spark, large_data)
    assert_same_table(result_df, expected)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


@pytest.mark.parametrize("magnitude", [1, 30, 10**5, 10**9])
@pytest.mark.parametrize("size, k", [(1, 3), (4, 9), (150, 1), (150, 7)])
def test_search_shard_returns_exact_top_k_with_ties_and_large_values(
    magnitude, size, k
):
    vectors = np.random.default_rng(size).integers(-magnitude, magnitude + 1, (size, 5))
    ids = np.arange(size)
    rows = list(enumerate(vectors.tolist()))
    actual = [
        pair
        for batch in search_shard(ids, vectors, ids[:40], vectors[:40], k)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == sorted(
        (query_id, vec_id)
        for query_id, _, vec_id, _ in compute_reference_top_k(rows, rows[:40], k)
    )


def test_search_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-3, 4, (1024, 8))
    vectors[:5] = 100
    batches = list(
        search_shard(
            np.arange(1024), vectors, np.array([-1]), np.ones((1, 8), np.int64), 5
        )
    )
    assert len(batches) == 1 < len(list(SortedLists(vectors).read()))
    assert sorted(batches[0][1]) == [0, 1, 2, 3, 4]


def test_matches_brute_force_across_shards_and_query_blocks_with_duplicate_vectors(
    spark,
):
    vectors = np.random.default_rng(2).integers(-4, 5, (120, 6))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id < 30"),
        k=5,
        shard_rows=40,
        block_queries=16,
    )
    assert collect_row_counts(result_df) == compute_reference_top_k(rows, rows[:30], 5)


def test_handles_edge_case_rows(spark):
    valid_rows = [(0, [1.0, -0.01]), (1, [0.5]), (2, []), (3, [0.5, 0.0, 2.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (9, [1e9]),
        (None, [1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, valid_rows[0], *invalid_rows],
        "vec_id long, embedding array<float>",
    )
    extra_columns = {
        name: lit("extra") for name in ("shard", "block", "score", "rank", "query_id")
    }
    vectors_df = vectors_df.withColumns(
        {"vector": quantize(col("embedding"), 64), **extra_columns}
    )
    expected = [(0, [64, -1]), (1, [32]), (2, []), (3, [32, 0, 128])]
    assert collect_row_counts(top_k(vectors_df, vectors_df)) == compute_reference_top_k(
        expected, expected, 20
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = spark.createDataFrame([(1, [1])], VECTOR_SCHEMA)
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert (
        top_k(single_df, empty_df).count(),
        top_k(empty_df, single_df).count(),
        top_k(single_df, single_df).count(),
    ) == (0, 0, 0)
