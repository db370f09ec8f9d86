"""Replays a stored table as a stream of ordered batches (deliveries) to simulate live ingestion."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size, unix_micros

from pulseweave.sources.tables import stream_files
from pulseweave.sources.workspace import allow_unsorted_writes, create_scratch_folder

# Cap the batch size, as in a live stream: larger tables are split into more deliveries.
ROWS_PER_CORE = 5_000_000


def assign_balanced_deliveries(
    df: DataFrame,
    time_column: str,
    min_deliveries: int = 2,
    most_rows: int | None = None,
) -> Column:
    """Return a delivery number column that splits rows into similarly sized batches ordered by ``time_column``.

    Rows with equal timestamps stay together. The target maximum size, ``most_rows``, defaults to ``ROWS_PER_CORE`` per core.
    """
    most_rows = (
        most_rows or ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    num_deliveries = max(min_deliveries, math.ceil(df.count() / most_rows))
    time_us = unix_micros(time_column)
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    boundaries = df.agg(percentile_approx(time_us, quantiles)).first()[0] or [0]
    return size(F.filter(lit(boundaries), lambda boundary: boundary < time_us))


class Replay:
    """Stages rows partitioned by delivery number. Iterating moves each delivery into the inbox folder in order.

    The table is read and written once, regardless of the number of deliveries. Each is published by a single rename,
    so a running stream sees it atomically. Let the stream process each delivery before advancing to the next.
    """

    def __init__(self, df: DataFrame, delivery_col: Column) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = create_scratch_folder(self._spark, "replay")
        allow_unsorted_writes(self._spark)
        df.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
            f"{self._folder.path}/due"
        )
        (self._folder / "inbox").create()

    def stream(self) -> DataFrame:
        """Read the inbox folder as a stream."""
        return stream_files(self._spark, f"{self._folder.path}/inbox", self._schema)

    def __iter__(self) -> Iterator[int]:
        for delivery_number in sorted(
            map(int, (self._folder / "due").partition_values("delivery"))
        ):
            self._folder.move_inside(
                f"due/delivery={delivery_number}", f"inbox/{delivery_number}"
            )
            yield delivery_number
