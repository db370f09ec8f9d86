"""Assigns consecutive ids without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from pulseweave.operators.sizing import get_shuffle_partitions


def assign_row_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, after: int
) -> tuple[DataFrame, int]:
    """Add consecutive ids starting at ``after + 1`` as ``id_col``; return the result and its row count.

    Rows are hashed by their unique key into one bucket per shuffle partition, and each bucket gets a range of
    ids. Only the bucket sizes are collected, and the ids are deterministic across task retries.
    """
    num_buckets = get_shuffle_partitions(df)
    bucketed = df.withColumn("_bucket", pmod(F.hash(*keys), lit(num_buckets)))
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(num_buckets)), initial=after
    )
    bucket_offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col("_bucket")
    ]
    row_number = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    return bucketed.withColumn(id_col, bucket_offset + row_number).drop("_bucket"), sum(
        bucket_sizes.values()
    )
