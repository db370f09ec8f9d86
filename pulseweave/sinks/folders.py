"""File-based tables. Writes only add files, so a failed or retried write cannot corrupt existing data."""

import math
import secrets
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from pulseweave import schemas
from pulseweave.functions.clock import MIN_TIMESTAMP_MICROS, utc_date
from pulseweave.operators.latest import get_latest_per_key
from pulseweave.sources.filesystem import Folder, OwnedFolder
from pulseweave.sources.layout import (
    VERSION_PATTERN,
    LayoutError,
    is_versioned,
    resolve_current_folder,
    live_versions,
    list_versions,
)
from pulseweave.sources.tables import create_empty_df, stream_files

# Target rows per write task. Each task covers a time range, which keeps streams from producing many small files.
_ROWS_PER_TASK = 100_000

_CHANGES_BETWEEN_FULL_VERSIONS = 16


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, using a null-safe anti join."""
    # Force a sort-merge join: keys compress so well that Spark's file size estimate would broadcast millions of them.
    keys_df = existing_df.select(
        *[col(name).alias(f"_stored_{name}") for name in key]
    ).hint("merge")
    return df.join(
        keys_df,
        [col(name).eqNullSafe(col(f"_stored_{name}")) for name in key],
        "left_anti",
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """An append-only table partitioned by ``date_column``, the UTC date of ``time_column``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    time_column: str = "window_start"
    date_column: str = "window_date"
    file_format: str = "parquet"

    @property
    def _folder(self) -> Folder:
        return resolve_current_folder(self.spark, self.path)

    @property
    def _dated_schema(self) -> StructType:
        return schemas.build_schema(self.schema, **{self.date_column: schemas.DATE})

    def _load(self, pattern: str = "") -> DataFrame:
        reader = self.spark.read.format(self.file_format)
        root = self._folder.path
        if self.file_format == "delta":
            # Delta resolves the schema and files from its transaction log and must be loaded from the table root.
            return reader.load(root)
        return (
            reader.schema(self._dated_schema)
            .option("basePath", root)
            .load(f"{root}/{pattern}")
        )

    def create(self) -> None:
        """Create the table's folder if it does not exist."""
        self._folder.create()

    def is_empty(self) -> bool:
        """Return whether the table's folder is missing or empty."""
        return self._folder.is_empty()

    def read(self) -> DataFrame:
        """Return all rows with the partition column, or an empty DataFrame if nothing has been written."""
        return (
            create_empty_df(self.spark, self._dated_schema)
            if self.is_empty()
            else self._load()
        )

    def read_dates(self, dates: Sequence[str]) -> DataFrame:
        """Read the partitions for the given ISO dates without listing files in other partitions."""
        pattern = f"{self.date_column}={{{','.join(dates)}}}"
        if not self._folder.holds(pattern):
            return create_empty_df(self.spark, self._dated_schema)
        date_filter = col(self.date_column).between(min(dates), max(dates))
        return self._load(pattern).filter(date_filter)

    def newest_time(self) -> int:
        """Return the latest partition's max time in epoch microseconds, or ``MIN_TIMESTAMP_MICROS`` if none exists."""
        # Years beyond 9999 are prefixed with a plus sign, which would otherwise sort first.
        dates = sorted(
            self._folder.partition_values(self.date_column),
            key=lambda date: date.startswith("+"),
        )
        if not dates:
            return MIN_TIMESTAMP_MICROS
        max_us = unix_micros(F.max(self.time_column))
        return (
            self.read_dates(dates[-1:])
            .agg(coalesce(max_us, lit(-MIN_TIMESTAMP_MICROS)))
            .first()[0]
        )

    def unstored(self, df: DataFrame) -> DataFrame:
        """Return the rows not yet in the table, scanning only the partitions and time range that they cover."""
        time_col = col(self.time_column)
        dates, min_us, max_us = df.agg(
            collect_set(utc_date(time_col).cast("string")),
            unix_micros(F.min(time_col)),
            unix_micros(F.max(time_col)),
        ).first()
        if not dates:
            return df
        time_filter = time_col.between(
            timestamp_micros(lit(min_us)), timestamp_micros(lit(max_us))
        )
        return exclude_existing_keys(
            df, self.read_dates(dates).filter(time_filter), self.key
        )

    def append(self, df: DataFrame, row_count: int, maybe_stored: bool = True) -> None:
        """Append a batch of ``row_count`` rows. If ``maybe_stored``, skip any written by an earlier attempt."""
        if not row_count:
            return
        folder = self._folder
        if folder.holds("[!_.]*.parquet"):
            raise LayoutError(
                f"{folder.path} is not divided by date; write a copy by date and add to that"
            )
        if maybe_stored and not folder.is_empty():
            df = self.unstored(df)
        num_tasks = math.ceil(row_count / _ROWS_PER_TASK)
        # Avoid coalesce, which would run the anti join and the sorts of all its partitions in the write task.
        df = (
            df.repartition(1)
            if num_tasks == 1
            else df.repartitionByRange(num_tasks, self.time_column, *self.key)
        )
        (
            df.select(
                *self.schema.names, utc_date(self.time_column).alias(self.date_column)
            )
            .write.format(self.file_format)
            # A unique attempt ID keeps this write from committing pending files left by a killed one.
            .option(
                "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
            )
            .partitionBy(self.date_column)
            .mode("append")
            .save(folder.path)
        )


class VersionedTable:
    """A table where each overwrite or upsert adds a numbered Parquet version, visible only once committed.

    Readers never see a partial write, and a job may overwrite the table it reads.
    A ``full`` version is a complete snapshot; a ``changes`` version holds rows that supersede those with the same key.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = key
        self._folder = Folder(spark, path)
        self._written: dict[str, OwnedFolder] = {}

    def live_versions(self) -> list[str]:
        """Return the committed versions that make up the current table, newest first."""
        return live_versions(self._folder)

    def _merge(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) < 2:
            return (
                dfs_newest_first[0]
                if dfs_newest_first
                else create_empty_df(self.spark, self.schema)
            )
        if not self.key:
            raise ValueError(
                f"{self._folder.path} holds upserts and cannot be read without its key"
            )
        ranked_dfs = [
            df.select(*self.schema.names, lit(-age).alias("_rank"))
            for age, df in enumerate(dfs_newest_first)
        ]
        return get_latest_per_key(
            reduce(lambda left, right: left.union(right), ranked_dfs), self.key, "_rank"
        ).drop("_rank")

    def _load(self, versions: list[str]) -> list[DataFrame]:
        return [
            self.spark.read.schema(self.schema).parquet(f"{self._folder.path}/{name}")
            for name in versions
        ]

    def _add_version(
        self, df: DataFrame, version_type: str, partition_by: Sequence[str] = ()
    ) -> None:
        existing_versions = list_versions(self._folder)
        version_number = (
            int(VERSION_PATTERN.fullmatch(existing_versions[-1])[1]) + 1
            if existing_versions
            else 1
        )
        name = f"{version_number:09d}-{version_type}"
        target = OwnedFolder(self.spark, f"{self._folder.path}/{name}")
        (
            df.select(*self.schema.names, *partition_by)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*partition_by)
            .parquet(target.path)
        )
        self._written[name] = target

    def read(self) -> DataFrame:
        """Return a snapshot that is unaffected by later writes, or an empty DataFrame if the table is missing."""
        return self._merge(self._load(self.live_versions()))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``.

        The previous snapshot stays readable. Older versions are deleted only if this instance wrote them,
        which keeps a long-running stream from accumulating them.
        """
        previous_versions = self.live_versions()
        self._add_version(df, "full", partition_by)
        for name in [
            name
            for name in self._written
            if previous_versions and name < previous_versions[-1]
        ]:
            self._written.pop(name).remove()

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, which must be unique by key. Only the changes are written, apart from periodic compaction."""
        versions = self.live_versions()
        if len(versions) > _CHANGES_BETWEEN_FULL_VERSIONS:
            self.replace(self._merge([df, *self._load(versions)]))
        else:
            self._add_version(df, "changes")


def overwrite_partitioned_by_date(table: VersionedTable, df: DataFrame) -> None:
    """Overwrite a window or alert table, partitioned by ``window_date`` and sorted by time.

    Rebalancing writes one file for a low-volume date and splits a high-volume date across many tasks.
    """
    dated_df = df.withColumn("window_date", utc_date("window_start")).hint(
        "rebalance", "window_date"
    )
    table.replace(
        dated_df.sortWithinPartitions("window_date", "window_start"),
        partition_by=["window_date"],
    )


def read_folder(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str] = ()
) -> DataFrame:
    """Read a plain Parquet, date-partitioned, versioned or Delta table. A missing or empty folder yields no rows.

    ``key`` is required only for versioned tables that contain upserts.
    """
    folder = Folder(spark, path)
    if folder.is_empty() or is_versioned(folder):
        return VersionedTable(spark, path, schema, key).read()
    if folder.holds("_delta_log"):
        return spark.read.format("delta").load(path)
    return spark.read.schema(schema).parquet(path)


def stream_folder(
    spark: SparkSession, path: str, schema: StructType, job_folder: str
) -> DataFrame:
    """Stream rows as they are appended to a plain Parquet, date-partitioned, versioned or Delta table.

    The source version is pinned in ``job_folder``, since switching to a later one would double-count its rows.
    """
    folder = resolve_current_folder(spark, path)
    if folder.holds("_delta_log"):
        return spark.readStream.format("delta").load(folder.path).select(*schema.names)
    table_root, _, version = folder.path.rpartition("/")
    if VERSION_PATTERN.fullmatch(version):
        marker_folder = Folder(
            spark, f"{job_folder}/followed/{zlib.crc32(table_root.encode()):08x}"
        )
        if marker_folder.names() not in ([], [version]):
            raise LayoutError(
                f"{path} was replaced since the job in {job_folder} read it; start in a new folder"
            )
        (marker_folder / version).create()
    return stream_files(spark, folder.path, schema)


def read_newest(
    spark: SparkSession, path: str, schema: StructType, at_least: int
) -> DataFrame:
    """Read enough of a window or alert table to include its ``at_least`` latest rows.

    For a date-partitioned table, start with the latest partition and widen the range as needed to avoid a full scan.
    """
    folder = resolve_current_folder(spark, path)
    is_date_partitioned = folder.holds("window_date=*") and not folder.holds(
        "_delta_log"
    )
    dates = folder.partition_values("window_date") if is_date_partitioned else []
    num_dates = 1
    while num_dates < len(dates):
        recent_df = DatePartitionedTable(spark, path, schema, key=()).read_dates(
            dates[-num_dates:]
        )
        if recent_df.count() >= at_least:
            return recent_df
        num_dates *= 4
    return read_folder(spark, path, schema)
