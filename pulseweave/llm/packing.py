"""Packs tokenized pieces into training sequences, minimizing their number with an island-model genetic algorithm.

Pieces are hash-partitioned into pools with representative length distributions, which adds at most one sequence in
thousands. Several islands evolve packings of each pool in separate tasks, and between epochs a shuffle migrates each
island's best packing to the next island. Evolution uses only the lengths, so it does not shuffle token ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from pulseweave.llm.bin_evolution import Island
from pulseweave.llm.corpus import get_partition_count
from pulseweave.sources.workspace import materialize

PIECE_KEY = ("doc_id", "piece", "start", "length", "ids_crc32")
_POPULATION_SCHEMA = "pool int, island int, lengths array<int>, bins array<int>, n_bins int, spread double"


def plan_sequences(
    pieces: DataFrame,
    max_tokens: int = 4096,
    pool_size: int = 8192,
    islands: int = 3,
    epochs: int = 3,
    generations: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Assign ``tokenize_documents`` pieces to sequences: ``PIECE_KEY``, ``sequence_id``, ``offset`` and ``copy``.

    A sequence holds at most ``max_tokens``, contiguous from offset zero. Duplicate pieces are all assigned, with
    ``copy`` as a zero-based index. Null ids are preserved, length ties are broken by key, and empty input produces
    empty output. The plan depends on the seed, but not on the cluster or the input row order.
    """
    if min(max_tokens, pool_size, islands, epochs) < 1:
        raise ValueError("max_tokens, pool_size, islands and epochs must be at least 1")
    piece_counts = materialize(
        _with_checksum(pieces).groupBy(*PIECE_KEY).count(), "pieces"
    )
    num_pieces, max_length = piece_counts.agg(F.sum("count"), F.max("length")).first()
    if (max_length or 0) > max_tokens:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {max_tokens}"
        )
    num_pools = (num_pieces or 0) // pool_size + 1
    items = piece_counts.select(
        *PIECE_KEY, explode(sequence(lit(0), col("count") - 1)).alias("copy")
    )
    items = items.withColumn("pool", pmod(F.hash(*PIECE_KEY, "copy"), lit(num_pools)))

    lengths = sort_array(collect_list(col("length").cast("int")), asc=False)
    population = items.groupBy("pool").agg(lengths.alias("lengths"))
    population = population.withColumn(
        "island", explode(sequence(lit(0), lit(islands - 1)))
    )
    num_tasks = get_partition_count(
        max(
            num_pools,
            min(
                num_pools * islands, pieces.sparkSession.sparkContext.defaultParallelism
            ),
        )
    )
    for epoch in range(epochs):
        evolve = make_island_evolver(max_tokens, islands, generations, (seed, epoch))
        population = (
            population.repartition(num_tasks, "pool", "island")
            .groupBy("pool", "island")
            .applyInArrow(evolve, _POPULATION_SCHEMA)
        )
    best_packings = population.groupBy("pool").agg(
        F.min(struct("n_bins", "spread", "bins")).alias("best")
    )
    assignments = best_packings.select(
        "pool", posexplode("best.bins").alias("item", "bin")
    )

    item_index = (
        row_number().over(
            Window.partitionBy("pool").orderBy(desc("length"), *PIECE_KEY, "copy")
        )
        - 1
    )
    assigned_items = items.withColumn("item", item_index).join(
        assignments, ["pool", "item"]
    )
    offset = F.sum("length").over(
        Window.partitionBy("pool", "bin").orderBy("item")
    ) - col("length")
    sequence_id = col("bin").cast("long") * num_pools + col("pool")
    return assigned_items.select(
        *PIECE_KEY, sequence_id.alias("sequence_id"), offset.alias("offset"), "copy"
    )


def assemble_sequences(pieces: DataFrame, plan: DataFrame) -> DataFrame:
    """Build training sequences: ``sequence_id``, concatenated ``ids``, and the pieces' ``doc_ids`` and ``offsets``."""
    join_key = struct(*PIECE_KEY).alias("key")
    piece_tokens = (
        _with_checksum(pieces).select(join_key, "ids").dropDuplicates(["key"])
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "key.doc_id", "ids")))
    joined = plan.select(join_key, "sequence_id", "offset").join(
        piece_tokens.hint("rebalance"), "key"
    )
    return joined.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", crc32("ids"))


def make_island_evolver(
    capacity: int, islands: int, generations: int, seed: tuple[int, int]
) -> Callable[[pa.Table], pa.Table]:
    """Build a UDF that evolves one island and returns its population, plus a copy of its best for the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        island = Island(
            lengths.astype(np.int64),
            capacity,
            np.random.default_rng([*seed, pool_id, island_id]),
        )
        if "bins" in group.column_names:
            # Row order after a shuffle is nondeterministic, so sort to make task retries produce the same offspring.
            island.admit(
                sorted(
                    (bins.values.to_numpy() for bins in group["bins"]),
                    key=np.ndarray.tobytes,
                )
            )
        else:
            island.found()
        island.evolve(generations)
        indices = [*range(len(island.population)), 0]
        columns = {
            "pool": pa.array([pool_id] * len(indices), pa.int32()),
            "island": pa.array(
                [island_id] * len(island.population) + [(island_id + 1) % islands],
                pa.int32(),
            ),
            "lengths": pa.array([lengths] * len(indices), pa.list_(pa.int32())),
            "bins": pa.array(
                [island.population[i].astype(np.int32) for i in indices],
                pa.list_(pa.int32()),
            ),
            "n_bins": pa.array([island.costs[i][0] for i in indices], pa.int32()),
            "spread": pa.array([island.costs[i][1] for i in indices], pa.float64()),
        }
        return pa.table(columns)

    return evolve_island
