"""Chooses join strategies and partition counts based on input size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

_FEWEST_SALTS, _MOST_SALTS = 16, 4096

# Spark does not create input splits smaller than this, however expensive the rows are to process.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Target on-disk bytes per task for rows that expand during processing, such as chunked samples.
_STORED_BYTES_PER_TASK = 16 * 1024 * 1024
_UNKNOWN_SIZE = 2**63 - 1


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_source_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files. Unlike the optimizer's estimate, it is not inflated by joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a table is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def underutilizes_cores(rows: DataFrame) -> bool:
    """Return whether a scan is too small to be split into one task per core."""
    return (
        estimate_size_bytes(rows)
        < rows.sparkSession.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES
    )


def repartition_by_cores(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition the rows into one partition per core."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *columns)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions, defaulting to one per core."""
    spark = rows.sparkSession
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count from source file size, for rows that will expand and must not be coalesced."""
    return max(
        get_shuffle_partitions(rows),
        get_source_size_bytes(rows) // _STORED_BYTES_PER_TASK,
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_key: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows with a potentially skewed join key to a lookup table with one row per key.

    The lookup table is broadcast only if it is within the session's broadcast threshold. Otherwise both sides are
    shuffled on the join key and a salt derived from the column ``salt_by``. Salting splits hot keys and stops
    downstream steps from reusing a partitioning on the key alone, so adaptive execution can split further.
    There is one salt per task's worth of rows, as long as the replicated lookup table is no larger than the input.
    """
    join_cols = [join_key] if isinstance(join_key, str) else list(join_key)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_cols, how)
    target_salts = get_source_size_bytes(rows) // max(
        get_source_size_bytes(lookup), _STORED_BYTES_PER_TASK
    )
    num_salts = min(max(target_salts, _FEWEST_SALTS), _MOST_SALTS)
    salted = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(num_salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated_lookup, [*join_cols, "_salt"], how).drop("_salt")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
