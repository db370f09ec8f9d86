import re
from collections import Counter

from pyspark.sql.functions import xxhash64

from pulseweave.llm.queries import document_shards
from pulseweave.llm.sharding import assign_shards, shard_manifest, write_shards
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_row_counts,
    documents,
    read_document_rows,
)


def compute_reference_shards(docs_df, max_bytes):
    def split_bucket(members, prefix):
        if len(members) < 2 or sum(size for _, _, size in members) <= max_bytes:
            return {doc_id: f"s{prefix}" for doc_id, _, _ in members}
        zeros, ones = (
            [member for member in members if member[1][len(prefix)] == bit]
            for bit in "01"
        )
        return split_bucket(zeros, prefix + "0") | split_bucket(ones, prefix + "1")

    hashed_rows = docs_df.select("doc_id", xxhash64("doc_id", "text"), "text").collect()
    return split_bucket(
        [
            (doc_id, f"{doc_hash % 2**64:064b}", len(text.encode()))
            for doc_id, doc_hash, text in hashed_rows
        ],
        "",
    )


def collect_shard_assignments(docs_df, max_bytes):
    return dict(assign_shards(docs_df, max_bytes).select("doc_id", "shard").collect())


def test_only_oversized_buckets_split_and_new_documents_preserve_shard_prefixes(
    spark, medium_data
):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    before = collect_shard_assignments(docs_df.filter("doc_id < 800"), 80_000)
    after = collect_shard_assignments(docs_df, 80_000)
    assert after == compute_reference_shards(docs_df, 80_000)
    assert len({len(shard) for shard in after.values()}) > 1
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_deep_buckets_continue_splitting_across_pages(spark, no_broadcasts):
    docs_df = documents(
        spark, [(doc_id, "x" * (60 + doc_id % 70)) for doc_id in range(300)]
    )
    assert collect_shard_assignments(docs_df, 100) == compute_reference_shards(
        docs_df, 100
    )


def test_shard_size_limit_holds_for_edge_case_and_duplicate_rows(spark):
    rows = [*EDGE_CASE_ROWS, *[(77, "y" * 300, "a")] * 40]
    sharded_df = assign_shards(documents(spark, rows, clashing=True), 1000)
    assert collect_row_counts(sharded_df, "doc_id", "text", "source") == Counter(rows)
    assert all(
        shard.n_bytes <= 1000 or shard.n_docs == 1
        for shard in shard_manifest(sharded_df).collect()
    )
    assert_extra_columns_preserved(sharded_df, "shard")
    assert not re.search("Python|InArrow", get_physical_plan(sharded_df))


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, small_data, tmp_path):
    written_df = write_shards(
        spark.read.parquet(f"{small_data}/documents.parquet"),
        f"{tmp_path}/shards",
        100_000,
    )
    assert collect_row_counts(written_df, "doc_id", "text", "source") == Counter(
        read_document_rows(small_data)
    )
    file_counts = Counter(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert file_counts == {
        f"shard={row.shard}": 1 for row in shard_manifest(written_df).collect()
    }


def test_query_assigns_small_table_to_single_shard(spark, small_data):
    expected = Counter(
        (doc_id, len(text.encode()), "s", 0)
        for doc_id, text, _ in read_document_rows(small_data)
    )
    assert collect_row_counts(document_shards(spark, small_data)) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/shards").count() == 0
