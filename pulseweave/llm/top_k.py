"""Exact top-k inner product search using the no-random-access (NRA) algorithm of Fagin, Lotem and Naor.

Vectors are hash-partitioned into shards and queries into blocks, and a task searches one shard for one block.
Each task emits only its local top k per query, and merging these across shards gives the exact result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from pulseweave.llm.corpus import get_partition_count

_MAX_SQUARED_NORM = 9.2e18
_QUERY_BATCH_SIZE = 32
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or null if that is non-finite or overflows 64 bits."""
    scaled = transform(embedding.cast("array<double>"), lambda x: x * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    shard_rows: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Rows are deduplicated, and queries that share an id share one
    ranking. Shorter vectors are zero-padded. A row is dropped if its id, vector or any component is null, or if
    its norm exceeds about three billion, where scores could overflow 64 bits. Empty input yields empty output.

    Each task holds about ``shard_rows`` vectors and ``block_queries`` queries; neither affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = vectors.count() // shard_rows + 1
    num_blocks = queries.count() // block_queries + 1

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = df.withColumn(
            bucket_col, pmod(F.hash("vec_id", "vector"), lit(num_buckets))
        )
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return df.repartition(
            get_partition_count(num_shards * num_blocks), "shard", "block"
        ).groupBy("shard", "block")

    cogrouped = replicate_and_group(
        vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(replicate_and_group(queries, "block", num_blocks, "shard", num_shards))
    hits = cogrouped.applyInArrow(
        partial(_search_query_block, k=k), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    ).distinct()


class SortedLists:
    """A shard stored as one list of (row, component) entries per dimension, sorted by descending magnitude.

    This order lets one scan serve queries of either sign: the magnitude of a list's next entry bounds the
    magnitudes of all its unread entries.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self.components = np.take_along_axis(vectors, self.rows, axis=0)

    def read(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan all lists, reading half of the remaining entries in each round.

        Yields each row's components seen so far and an upper bound on the magnitude of its unseen components.
        """
        size, dimensions = self.rows.shape
        seen = np.zeros_like(self.components)
        is_unseen = np.ones(self.rows.shape, bool)
        depth = 0
        while depth < size:
            chunk = slice(depth, depth := (depth + size + 1) // 2)
            entries = self.rows[chunk], np.arange(dimensions)
            seen[entries], is_unseen[entries] = self.components[chunk], False
            yield seen, is_unseen * np.abs(self.components[min(depth, size - 1)])


class _CandidateSet:
    """A batch of queries and the candidate rows that may still be in their top k."""

    def __init__(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        candidate_mask: np.ndarray,
        k: int,
    ) -> None:
        self.queries = queries
        self.numbers = query_indices
        self.contending = candidate_mask
        self.k = k
        self.rows = np.arange(candidate_mask.shape[1])

    def advance(
        self, seen: np.ndarray, unseen_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tighten the score bounds and return the (query, row) hits of the queries whose top k is now final."""
        partial_scores = self.queries @ seen[self.rows].T
        slack = np.abs(self.queries) @ unseen_bounds[self.rows].T
        lower_bounds = np.where(self.contending, partial_scores - slack, -np.inf)
        kth = max(len(self.rows) - self.k, 0)
        self.contending &= (
            partial_scores + slack
            >= np.partition(lower_bounds, kth, axis=1)[:, kth, None]
        )
        # More than k candidates can remain at the end only if they tie; ties are broken by row order.
        done = (self.contending.sum(axis=1) <= self.k) | ~(
            self.contending & (slack > 0)
        ).any(axis=1)
        query_idx, row_idx = np.nonzero(self.contending & done[:, None])
        order = np.lexsort(
            (-partial_scores[query_idx, row_idx].astype(np.int64), query_idx)
        )
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self.k
        ]
        hits = self.numbers[query_idx[top_idx]], self.rows[row_idx[top_idx]]
        active_rows = self.contending[~done].any(axis=0)
        self.queries, self.numbers = self.queries[~done], self.numbers[~done]
        self.rows, self.contending = self.rows[active_rows], self.contending[
            ~done
        ].compress(active_rows, axis=1)
        return hits


def search_shard(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the top-k (query, row) indices finalized in each scan round. The shard must be sorted by id."""
    dtype = _select_exact_dtype(vectors, queries)
    candidate_sets = [
        _CandidateSet(
            queries[indices].astype(dtype), indices, query_ids[indices, None] != ids, k
        )
        for indices in np.split(
            np.arange(len(queries)),
            range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE),
        )
    ]
    for seen, bounds in SortedLists(vectors.astype(dtype)).read():
        yield tuple(
            map(
                np.concatenate,
                zip(
                    *(candidates.advance(seen, bounds) for candidates in candidate_sets)
                ),
            )
        )
        candidate_sets = [
            candidates for candidates in candidate_sets if len(candidates.numbers)
        ]
        if not candidate_sets:
            return


def _select_exact_dtype(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents every score bound without rounding."""
    max_bound = (np.abs(queries).astype(float) @ np.abs(vectors).max(axis=0)).max()
    return (
        np.float32 if max_bound < 2**23 else np.float64 if max_bound < 2**52 else object
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_query_block(shard: pa.Table, block: pa.Table, *, k: int) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return _HIT_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    stacked = _to_matrix(
        pa.chunked_array(shard["vector"].chunks + block["vector"].chunks)
    )
    vectors = stacked[: len(ids)]
    queries = stacked[len(ids) :]
    query_idx, row_idx = map(
        np.concatenate, zip(*search_shard(ids, vectors, query_ids, queries, k))
    )
    scores = np.einsum("ij,ij->i", queries[query_idx], vectors[row_idx])
    return pa.table([query_ids[query_idx], ids[row_idx], scores], schema=_HIT_SCHEMA)
