"""Table-backed state that persists across micro-batches.

Spark's built-in keyed state sends all rows for a key to a single task. Jobs that may have hot keys, and whose logic
cannot be expressed as an aggregation, can instead process each micro-batch with the batch API and store state here.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from pulseweave.sinks.folders import VersionedTable
from pulseweave.sources.filesystem import Folder, OwnedFolder
from pulseweave.sources.tables import create_empty_df


class BatchStateStore:
    """Stores one state table per batch ID, so a retried batch starts from the same state as its first attempt."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._written: dict[str, OwnedFolder] = {}

    def after(self, batch_id: int) -> DataFrame:
        """Return the state saved by a batch. The result is empty before the first batch."""
        return self._table(str(batch_id)).read()

    def save(self, batch_id: int, state: DataFrame) -> None:
        """Save a batch's state and delete tables written by this run that are no longer needed for recovery."""
        self._write(str(batch_id), state)
        self._keep_only({str(batch_id - 1), str(batch_id)})

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._folder.path}/{name}", self._schema)

    def _write(self, name: str, df: DataFrame) -> None:
        if not (self._folder / name).exists():
            self._written[name] = OwnedFolder(
                self._spark, f"{self._folder.path}/{name}"
            )
        self._table(name).replace(df)

    def _keep_only(self, retained_names: set[str]) -> None:
        for stale_name in self._written.keys() - retained_names:
            self._written.pop(stale_name).remove()


class KeyedStateStore(BatchStateStore):
    """Incremental state for a growing key space. Each batch saves the full state of only the keys it changed.

    Every ``fold`` batches are compacted into one table, every ``fold`` of those into another, and so on. This tiered
    compaction keeps the table count low and rewrites an inactive key only a few times a year. Only rows matching
    the SQL predicate ``lasting`` are visible to later batches, and every key must have at least one such row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        lasting: str = "true",
        fold: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self._key = key
        self._lasting = lasting
        self._fold = fold

    def before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the latest state retained from earlier batches for keys matching ``keys_df`` on its columns."""
        state = self._union(self._tables_before(batch_id))
        return self._newest(
            state.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def save(self, batch_id: int, state: DataFrame) -> None:
        self._write(str(batch_id), state)
        current_names = [*self._tables_before(batch_id), str(batch_id)]
        compacted_names = self._tables_before(batch_id + 1)
        if compacted_names != current_names:
            self._write(
                compacted_names[-1],
                self._newest(self._union(current_names[len(compacted_names) - 1 :])),
            )
        self._keep_only({*current_names, *compacted_names})

    def _tables_before(self, end: int) -> list[str]:
        """Return the names of the tables covering batches before ``end``, oldest first, e.g. 0-15, 16 and 17."""
        names, size = [], 1
        while end:
            while end % (size * self._fold) == 0:
                size *= self._fold
            names.insert(0, f"{end - size}-{end - 1}" if size > 1 else str(end - 1))
            end -= size
        return names

    def _union(self, names: list[str]) -> DataFrame:
        tables = [self._table(name).read() for name in names] or [
            create_empty_df(self._spark, self._schema)
        ]
        indexed_dfs = (
            df.filter(self._lasting).withColumn("_table", lit(index))
            for index, df in enumerate(tables)
        )
        return reduce(DataFrame.union, indexed_dfs)

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(*self._key).orderBy(desc("_table"))
        )
        return (
            df.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_table", "_age")
        )
