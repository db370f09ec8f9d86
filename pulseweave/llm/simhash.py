"""Group near-duplicate documents by SimHash fingerprint, using a vantage-point tree for exact radius search.

Fingerprints are deduplicated before the search, and each shard emits at most one edge per fingerprint, so a
group of duplicates is never expanded into all its pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from pulseweave.llm.components import component_roots
from pulseweave.llm.corpus import (
    MAX_ID,
    nest_row,
    to_utf8_bytes,
    compact_partitions,
    identity,
    get_partition_count,
    unnest_row,
)
from pulseweave.llm.vantage_trees import ShardTree, label_connected_components
from pulseweave.llm.workers import cache_per_worker
from pulseweave.sources.workspace import materialize, staging

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE = 2**22
_MIN_SHARD_SIZE = 512


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text shorter than ``shingle_words`` words forms a single shingle, and text
    with no words returns zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 2**20,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each input row. Other columns are ignored.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Text is never truncated. Null, empty and blank texts have fingerprint zero
    and are matched like any other. Duplicate rows get identical results. Rows with a null id are also matched, and
    ``component_id`` is null only if every id in the group is null. Empty input returns no rows.

    Each task holds at most roughly ``shard_size`` fingerprints. Shards are planned from a sample of 64 fingerprints
    per shard, capped at four million in total. Neither shard size nor sample size affects the result.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, shard_size)
    component_id = when(col("root.id") < MAX_ID, col("root.id")).otherwise(
        col("doc_id")
    )
    return grouped.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 2**20,
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, from each group in ``find_near_duplicate_groups``."""
    grouped = _assign_groups(docs, shingle_words, max_distance, shard_size)
    representatives = grouped.filter(col("doc") == col("root")).select("doc").distinct()
    df = nest_row(docs).withColumn("doc", identity("row.doc_id", "row.text"))
    return unnest_row(
        df.dropDuplicates(["doc"]).join(representatives, "doc", "left_semi")
    )


def _fingerprint(text: Column, shingle_words: int) -> Column:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return compute_fingerprints(text)


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's id, fingerprint, document key (``doc``) and the smallest key in its group (``root``)."""
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError("shingle_words must be at least 1, and max_distance 0 to 64")
    fingerprint = _fingerprint(to_utf8_bytes(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", identity().alias("doc"), fingerprint), "fingerprints"
    )
    with staging(docs.sparkSession, "simhash") as stage:
        n_rows = fingerprints.count()
        nodes = stage(
            compact_partitions(
                fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("node")),
                n_rows,
            )
        )
        node_roots = nodes.join(
            component_roots(_build_edges(nodes, max_distance, shard_size)),
            "node",
            "left",
        )
        groups = materialize(
            node_roots.select("fingerprint", coalesce("root", "node").alias("root")),
            "simhash-groups",
        )
    return fingerprints.join(groups, "fingerprint")


def _fingerprints_to_numpy(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _plan_shards(nodes: DataFrame, radius: int, shard_size: int) -> ShardTree:
    n_nodes = max(nodes.count(), 1)
    nodes_per_core = n_nodes // nodes.sparkSession.sparkContext.defaultParallelism
    shard_size = min(shard_size, max(nodes_per_core, _MIN_SHARD_SIZE))
    sample_fraction = min(_SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE / n_nodes, 1.0)
    sample = nodes.select("fingerprint").sample(sample_fraction, seed=0).toArrow()
    return ShardTree(
        _fingerprints_to_numpy(sample), max(sample_fraction * shard_size, 1), radius
    )


def _build_edges(nodes: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Build edges from each node to the smallest node in its connected component within each shard.

    These edges give exactly the same connectivity as the full set of pairs within ``radius``.
    """
    tree = _plan_shards(nodes, radius, shard_size)
    get_tree = cache_per_worker(nodes.sparkSession, lambda: tree)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices, shard_ids = map(
                np.concatenate, zip(*get_tree().route(_fingerprints_to_numpy(batch)))
            )
            yield batch.take(row_indices).append_column(
                "shard", pa.array(shard_ids, pa.int32())
            )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.take(
            np.lexsort(
                [field.to_numpy() for field in reversed(shard["node"].flatten())]
            )
        )
        roots = label_connected_components(_fingerprints_to_numpy(shard), radius)
        children = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "node": shard["node"].take(children),
                "parent": shard["node"].take(roots[children]),
            }
        )

    node_type = nodes.schema["node"].dataType.simpleString()
    routed_nodes = nodes.mapInArrow(
        route_to_shards, f"fingerprint long, node {node_type}, shard int"
    )
    shards = routed_nodes.repartitionById(
        get_partition_count(tree.shard_count), "shard"
    ).groupBy("shard")
    return shards.applyInArrow(
        build_shard_edges, f"node {node_type}, parent {node_type}"
    )
