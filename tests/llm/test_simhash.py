import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from pulseweave.llm.components import component_roots
from pulseweave.llm.queries import simhash_groups
from pulseweave.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from pulseweave.llm.vantage_trees import (
    ShardTree,
    find_pairs_within_radius,
    label_connected_components,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_row_counts,
    documents,
    generate_text,
    read_document_rows,
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def all_close_pairs(points, radius):
    return set(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
            )
        )
    )


def find_connected_components(num_nodes, edges):
    roots = list(range(num_nodes))
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def compute_reference_groups(rows, radius=2):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    roots = find_connected_components(
        len(rows), all_close_pairs(np.array(fingerprints, np.uint64), radius)
    )
    return Counter(
        (row[0], fingerprint, rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    )


def collect_unsigned_groups(groups_df):
    return Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups_df.collect()
    )


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints mixed with their near neighbours and a dense cluster."""
    rng = np.random.default_rng(3)
    base_points = rng.integers(0, 2**64, 1200, np.uint64)
    flip_masks = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (3, 1200), np.uint64), axis=0
    )
    neighbours = base_points[:600] ^ (
        np.uint64(5) << rng.integers(0, 60, 600, np.uint64)
    )
    dense_cluster = base_points[0] ^ rng.integers(0, 2**11, 900, np.uint64)
    return rng.permutation(
        np.unique(
            np.concatenate(
                [base_points, base_points ^ flip_masks, neighbours, dense_cluster]
            )
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 64])
def test_tree_radius_search_matches_brute_force(points, radius):
    points = points[:400] if radius == 64 else points
    expected = all_close_pairs(points, radius)
    assert {
        pair
        for pairs in find_pairs_within_radius(points, radius)
        for pair in zip(*pairs)
    } == expected
    assert label_connected_components(
        points, radius
    ).tolist() == find_connected_components(len(points), expected)


def test_shard_tree_colocates_close_pairs_and_splits_dense_clusters(points):
    shards_by_point = [set() for _ in points]
    for point_indices, shards in ShardTree(points[::4], 50, radius=2).route(points):
        for point_index, shard in zip(point_indices, shards):
            shards_by_point[point_index].add(shard)
    assert all(
        shards_by_point[left] & shards_by_point[right]
        for left, right in all_close_pairs(points, 2)
    )
    assert (
        max(Counter(shard for shards in shards_by_point for shard in shards).values())
        < 500
    )


def test_query_matches_brute_force(spark, medium_data):
    groups = compute_reference_groups(read_document_rows(medium_data))
    assert any(doc_id != group_id for doc_id, _, group_id in groups)
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    )
    assert collect_row_counts(simhash_groups(spark, medium_data)) == expected


def test_incremental_edits_are_grouped_transitively_across_shards(spark):
    words = generate_text(600).split()
    rng = random.Random(4)
    texts = []
    for step in range(150):
        words[rng.randrange(600)] = f"edit{step}"
        texts += [" ".join(words), generate_text(30, step + 1)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert collect_unsigned_groups(
        find_near_duplicate_groups(documents(spark, rows), shard_size=24)
    ) == compute_reference_groups(rows)


def test_handles_edge_case_rows(spark):
    assert collect_unsigned_groups(
        find_near_duplicate_groups(documents(spark, EDGE_CASE_ROWS, clashing=True))
    ) == compute_reference_groups(EDGE_CASE_ROWS)


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, EDGE_CASE_ROWS, clashing=True)
    )
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (0, 3, 4, 5, 6, 8, 8, None, -9, 10, 2**62)
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(120), 120)
    star_edges = [(nodes[60], leaf) for leaf in nodes[61:100]]
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *star_edges,
        *zip(nodes[100:110], nodes[110:]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = Counter(
        (node, root)
        for node, root in enumerate(find_connected_components(120, edges))
        if node != root
    )
    assert collect_row_counts(component_roots(edges_df)) == expected
