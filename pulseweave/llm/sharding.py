"""Partition a corpus into size-bounded shards with extendible hashing, using only built-in expressions.

A bucket holds the documents that share its hash prefix, and splits on the next bit only if it is too large.
As the corpus grows, only documents in oversized shards move, and only into that shard's two children.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    lpad,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pulseweave.llm.corpus import nest_row, to_utf8_bytes, unnest_row
from pulseweave.operators.sizing import lookup_join
from pulseweave.sources.workspace import materialize, staging

SHARD_BYTES = 32 * 2**20
_HASH_BITS = 63
# The first directory page uses _SPARE_BITS more bits than an even split needs; each later page adds _PAGE_BITS.
_SPARE_BITS = 3
_PAGE_BITS = 10


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size), ``shard`` (``s`` plus the binary hash prefix) and ``depth`` (prefix length).

    A shard holds at most ``max_bytes`` of text, except that an oversized document is kept whole in its own shard.
    The hash covers id and text, so large sources and duplicate texts cause no skew, and the result is independent
    of row order. A null id is hashed like any other, and null text has zero bytes. Rows with the same id and text
    cannot be split by hash: if they exceed the limit, they go to overflow shards, named with a suffix.
    Empty input returns no rows.
    """
    n_bytes = length(to_utf8_bytes("row.text")).cast("long")
    doc_hash = shiftrightunsigned(xxhash64("row.doc_id", "row.text"), 64 - _HASH_BITS)
    df = nest_row(docs).withColumns({"hash": doc_hash, "n_bytes": n_bytes})
    pages = _build_directory(df.select("hash", "n_bytes"), max_bytes)
    for bits, page in pages.items():
        entries = page.select("slot", col("bucket").alias(f"bucket_{bits}"))
        df = lookup_join(
            df.withColumn("slot", _hash_prefix(lit(bits))),
            entries,
            "slot",
            "hash",
            "left",
        )
    df = df.select(
        "row",
        "hash",
        "n_bytes",
        coalesce(*(f"bucket_{bits}" for bits in pages)).alias("bucket"),
    )
    prefix = lpad(F.bin("hash"), _HASH_BITS, "0").substr(lit(1), col("bucket.depth"))
    df = df.withColumns(
        {"shard": concat(lit("s"), prefix), "depth": col("bucket.depth")}
    )
    if not all(page.filter("bucket.overflows").isEmpty() for page in pages.values()):
        df = df.filter("NOT bucket.overflows").unionByName(
            _assign_overflow_shards(df.filter("bucket.overflows"), max_bytes)
        )
    return unnest_row(df, "n_bytes", "shard", "depth")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the ``assign_shards`` output to a new directory, one Parquet file per ``shard=NAME``, and read it back."""
    sharded_docs = assign_shards(docs, max_bytes)
    sharded_docs.repartition("shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def shard_manifest(sharded_docs: DataFrame) -> DataFrame:
    """Return one row per shard with its depth, document count and total bytes."""
    return sharded_docs.groupBy("shard", "depth").agg(
        count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes")
    )


def _hash_prefix(bits: Column) -> Column:
    return call_function("shiftright", col("hash"), _HASH_BITS - bits)


def _build_directory(doc_sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build the directory pages, keyed by prefix length in bits. Each page maps a ``slot`` to its ``bucket``.

    One page is almost always enough. An oversized slot gets a null bucket and is split further in the next page, so
    a few deep buckets do not repeatedly double the entire directory.
    """
    with staging(doc_sizes.sparkSession, "sharding") as stage:
        pending, pages, min_depth = stage(doc_sizes), {}, 0
        total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
        bits = min((total_bytes // max_bytes).bit_length() + _SPARE_BITS, _HASH_BITS)
        while True:
            slotted_docs = pending.withColumn("slot", _hash_prefix(lit(bits)))
            pages[bits] = materialize(
                _build_directory_page(slotted_docs, min_depth, bits, max_bytes),
                "shard-directory",
            )
            oversized_slots = pages[bits].filter(col("bucket").isNull())
            if oversized_slots.isEmpty():
                return pages
            pending = stage(slotted_docs.join(oversized_slots, "slot", "left_semi"))
            min_depth, bits = bits + 1, min(bits + _PAGE_BITS, _HASH_BITS)


def _build_directory_page(
    slotted_docs: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """For each non-empty slot, find the shortest prefix whose documents fit in ``max_bytes`` or all share one hash."""
    slots = slotted_docs.groupBy("slot").agg(
        F.sum("n_bytes").alias("n_bytes"),
        count("*").alias("n_docs"),
        F.min("hash").alias("hash"),
        F.max("hash").alias("last_hash"),
    )
    prefixes = slots.withColumn("depth", explode(sequence(lit(min_depth), lit(bits))))
    prefixes = prefixes.withColumn("prefix", _hash_prefix(col("depth")))
    within_limit = F.sum("n_bytes") <= max_bytes
    buckets = prefixes.groupBy("depth", "prefix").agg(
        (within_limit | (F.min("hash") == F.max("last_hash"))).alias("is_final"),
        (~within_limit & (F.sum("n_docs") > 1)).alias("overflows"),
    )
    shallowest = F.min(when(col("is_final"), struct("depth", "overflows")))
    return (
        lookup_join(prefixes, buckets, ["depth", "prefix"], "slot")
        .groupBy("slot")
        .agg(shallowest.alias("bucket"))
    )


def _assign_overflow_shards(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Assign duplicate rows to overflow shards per input partition, so that no single task receives them all."""
    duplicates = materialize(
        duplicates.withColumn("chain", spark_partition_id()), "shard-overflow"
    )
    row_index = (
        row_number().over(Window.partitionBy("hash", "chain").orderBy("n_bytes")) - 1
    )
    shard_index = floor(
        row_index / greatest(floor(try_divide(lit(max_bytes), "n_bytes")), lit(1))
    )
    return duplicates.withColumn(
        "shard", concat_ws("-", "shard", "chain", shard_index)
    ).drop("chain")
