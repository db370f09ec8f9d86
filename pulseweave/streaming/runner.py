"""Starts streaming queries with a checkpoint, a trigger and state store settings that scale to many patients."""

import re
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pulseweave.sinks.folders import read_folder
from pulseweave.sources.filesystem import Folder
from pulseweave.sources.replay import Replay
from pulseweave.sources.workspace import allow_unsorted_writes

# Trigger intervals in seconds: the default, and back-to-back batches. None uses availableNow and stops once caught up.
TRIGGER_S = 10
NO_PAUSE = 0

# Polling interval for stop requests while awaiting termination.
POLL_S = 1

# A checkpoint permanently fixes the number of state partitions, but a cluster may start with just one executor.
STATE_PARTITIONS_KEY = "spark.pulseweave.statePartitions"
MIN_STATE_PARTITIONS = 200

_STATE_SETTINGS = {
    # Keep state off-heap and upload only the changelog for each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions within each partition before the shuffle, so hot keys shuffle few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted filesystem, the default manager may spawn several processes for each checkpoint file rename.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Queries copy their config from the shared session, so threads must start them one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Only the first batch after a query starts can be a retry of an interrupted one."""

    rows: DataFrame
    number: int
    maybe_repeated: bool


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a callable that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self, stop_event: threading.Event | None = None) -> "StreamJob":
        """Wait for the query to terminate, stopping it if the wait is interrupted or ``stop_event`` is set."""
        try:
            while not self.query.awaitTermination(POLL_S):
                if stop_event and stop_event.is_set():
                    break
        finally:
            self.query.stop()
        return self

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        return self.wait().read()

    def feed(
        self, replay: Replay, after_each: Callable[[], object] | None = None
    ) -> DataFrame:
        """Process a replay one delivery at a time, then stop the query and return its output."""
        try:
            for _ in replay:
                self.query.processAllAvailable()
                if after_each:
                    after_each()
        finally:
            self.query.stop()
        return self.read()


def get_checkpoint_path(folder: str) -> str:
    """Return the checkpoint location for a job folder."""
    return f"{folder}/checkpoint"


def get_state_partition_count(spark: SparkSession) -> int:
    """Return a new query's state partition count: as configured, else default parallelism (min 200 on a cluster)."""
    sc = spark.sparkContext
    configured_count = spark.conf.get(STATE_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions", None
    )
    min_partitions = (
        1 if re.fullmatch(r"local(\[.*\])?", sc.master) else MIN_STATE_PARTITIONS
    )
    return int(configured_count or max(sc.defaultParallelism, min_partitions))


@contextmanager
def _stream_defaults(spark: SparkSession, folder: str) -> Iterator[None]:
    """Temporarily set the state partition count and defaults for unset configs, so a starting query inherits them."""
    defaults = _STATE_SETTINGS | (
        _MOUNTED_FOLDER_SETTINGS if Folder(spark, folder).is_mounted() else {}
    )
    overrides = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    overrides["spark.sql.shuffle.partitions"] = str(get_state_partition_count(spark))
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger_s: int | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if trigger_s is None
        else {"processingTime": f"{trigger_s} seconds"}
    )
    with _START_LOCK, _stream_defaults(spark, folder):
        return (
            writer.option("checkpointLocation", get_checkpoint_path(folder))
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[MicroBatch], None],
    folder: str,
    trigger_s: int | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a stream that passes each micro-batch to ``handler``, which must be idempotent."""
    has_processed_batch = False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal has_processed_batch
        handler(MicroBatch(batch_df, batch_id, maybe_repeated=not has_processed_batch))
        has_processed_batch = True

    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode(mode).foreachBatch(process_batch),
        folder,
        trigger_s,
    )


def start_file_sink(
    df: DataFrame, folder: str, trigger_s: int | None, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Start a stream that appends each row exactly once to Parquet files in ``folder/rows``."""
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").option("path", f"{folder}/rows")
    if partition_by:
        allow_unsorted_writes(spark)
    query = _start_query(spark, writer.partitionBy(*partition_by), folder, trigger_s)
    return StreamJob(query, lambda: read_stream_files(spark, folder, df.schema))


def read_stream_files(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the rows that a ``start_file_sink`` query has committed to this folder."""
    return read_folder(spark, f"{folder}/rows", schema)
