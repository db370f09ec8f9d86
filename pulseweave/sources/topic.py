"""Device message topic, backed by Kafka or by a folder of archived Parquet files."""

import math
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    spark_partition_id,
    try_element_at,
)

from pulseweave import schemas
from pulseweave.functions.payload import SAMPLE_FIELDS
from pulseweave.operators.decoding import to_samples
from pulseweave.operators.sizing import underutilizes_cores, repartition_by_cores
from pulseweave.sources.filesystem import Folder, OwnedFolder
from pulseweave.sources.layout import resolve_current_folder
from pulseweave.sources.tables import (
    create_empty_df,
    read_files,
    stream_files,
    table_path,
)
from pulseweave.sources.workspace import create_scratch_folder

# Sized for about a dozen devices at the default trigger interval. Raise or disable the limit for larger deployments.
MESSAGES_PER_BATCH = 50_000

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


class Topic(Protocol):
    """A log of device messages with the ``schemas.MESSAGE`` schema."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, skipping any that are no longer available."""

    def write(self, messages: DataFrame) -> DataFrame:
        """Append messages with ``msg_key`` and ``msg_value`` columns and return the written rows.

        Partitions are encoded in parallel, but consumers receive them in partition order, with row order preserved.
        """

    def backlog(
        self, spark: SparkSession, source_progress: Mapping, consumed: int
    ) -> int:
        """Return the consumer lag in messages, given a batch's progress and the total consumed through that batch."""


def _write_ordered_files(messages: DataFrame, folder: Folder) -> list[str]:
    """Write one file per partition to a new folder and return the file names in partition order."""
    messages.write.parquet(folder.path)
    part_files = (name for name in folder.names() if name.startswith("part-"))
    return sorted(part_files, key=lambda name: int(name.split("-")[1]))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath."""

    servers: str
    name: str
    max_messages_per_batch: int | None = MESSAGES_PER_BATCH
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """Build the Kafka source options. ``minPartitions`` splits partitions skewed by a high-volume device."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return {**options, **self.options}

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema."""
        return records.select(
            col("offset").alias("log_offset"),
            col("partition").alias("topic_partition"),
            col("timestamp").alias("arrived_at"),
            col("key").cast("string").alias("msg_key"),
            col("value").alias("msg_value"),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka key/value records."""
        return messages.select(
            col("msg_key").cast("binary").alias("key"), col("msg_value").alias("value")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.read.format("kafka").options(**self.read_options(spark)).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.readStream.format("kafka").options(**self.read_options(spark)).load()
        )

    def write(self, messages: DataFrame) -> DataFrame:
        """Send partitions sequentially. Within a partition, keys are sent in parallel, preserving per-key order."""
        spark = messages.sparkSession
        indexed_df = messages.withColumn("_place", monotonically_increasing_id())
        outbox = create_scratch_folder(spark, "outbox") / "messages"
        for name in _write_ordered_files(indexed_df, outbox):
            partition_df = read_files(spark, f"{outbox.path}/{name}", indexed_df.schema)
            self._send(
                self.to_records(
                    partition_df.repartition("msg_key").sortWithinPartitions("_place")
                )
            )
        return read_files(spark, outbox.path, messages.schema)

    def _send(self, records: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.format("kafka").options(**options).save()

    def backlog(
        self, spark: SparkSession, source_progress: Mapping, consumed: int
    ) -> int:
        latest_offsets, end_offsets = (
            (source_progress.get(name) or {}).get(self.name, {})
            for name in ("latestOffset", "endOffset")
        )
        return sum(
            offset - end_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or by a folder that may receive new files.

    Each micro-batch reads at most ``max_files_per_batch`` files, and at most the fraction ``max_share_per_batch``
    (rounded up) of the files present when the stream starts. The fraction is ignored if the folder starts empty.
    """

    path: str
    max_files_per_batch: int | None = None
    max_share_per_batch: float | None = None
    _counted: dict[frozenset[str], int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def _files(self, spark: SparkSession) -> DataFrame:
        return read_files(
            spark, resolve_current_folder(spark, self.path).path, schemas.MESSAGE
        )

    def _ready_to_parse(self, messages: DataFrame, source_df: DataFrame) -> DataFrame:
        """Repartition small inputs, since payloads compress well but parse slowly. Large inputs skip the shuffle."""
        return (
            repartition_by_cores(messages, "log_offset")
            if underutilizes_cores(source_df)
            else messages
        )

    def _intake_cap(self, spark: SparkSession) -> int | None:
        limits = [self.max_files_per_batch]
        if (
            self.max_share_per_batch
            and not resolve_current_folder(spark, self.path).is_empty()
        ):
            limits.append(
                math.ceil(
                    self.max_share_per_batch * len(self._files(spark).inputFiles())
                )
            )
        return min(filter(None, limits), default=None)

    def read(self, spark: SparkSession) -> DataFrame:
        source_df = self._files(spark)
        return self._ready_to_parse(source_df, source_df)

    def stream(self, spark: SparkSession) -> DataFrame:
        folder = resolve_current_folder(spark, self.path)
        messages = stream_files(
            spark, folder.path, schemas.MESSAGE, self._intake_cap(spark), lossy=True
        )
        return (
            messages
            if folder.is_empty()
            else self._ready_to_parse(messages, self._files(spark))
        )

    def write(self, messages: DataFrame) -> DataFrame:
        """Stage files in a hidden folder, then publish them one at a time with increasing modification times.

        The streaming file source processes files in modification time order.
        """
        spark = messages.sparkSession
        run_id = uuid.uuid4().hex
        modified_ms = 0
        topic = resolve_current_folder(spark, self.path)
        pending = OwnedFolder(spark, f"{self.path}/_pending-{run_id}")
        try:
            for index, name in enumerate(
                _write_ordered_files(self._with_positions(messages), pending)
            ):
                modified_ms = max(modified_ms + 1, time.time_ns() // 10**6)
                pending.hand_over(
                    name, topic / f"{run_id}-{index:09d}.parquet", modified_ms
                )
        finally:
            pending.remove()
        if not topic.holds(f"{run_id}-*"):
            return create_empty_df(spark, messages.schema)
        return read_files(spark, f"{topic.path}/{run_id}-*", messages.schema)

    def _with_positions(self, messages: DataFrame) -> DataFrame:
        """Add broker-style metadata: each write task is a topic partition that continues from its last offset."""
        end_offsets = {}
        if not Folder(messages.sparkSession, self.path).is_empty():
            by_partition = self._files(messages.sparkSession).groupBy("topic_partition")
            end_offsets = dict(by_partition.agg(F.max("log_offset") + 1).collect())
        partition = spark_partition_id()
        end_offset = try_element_at(
            map_from_arrays(lit(list(end_offsets)), lit(list(end_offsets.values()))),
            partition,
        )
        row_index = monotonically_increasing_id() % _IDS_PER_TASK
        metadata_columns = {
            "log_offset": row_index
            + (coalesce(end_offset, lit(0)) if end_offsets else 0),
            "topic_partition": partition,
            "arrived_at": current_timestamp(),
        }
        return messages.withColumns(metadata_columns)

    def backlog(
        self, spark: SparkSession, source_progress: Mapping, consumed: int
    ) -> int:
        """Return the number of unconsumed messages, scanning only the files added since the last call."""
        if new_files := frozenset(self._files(spark).inputFiles()).difference(
            *self._counted
        ):
            self._counted[new_files] = (
                spark.read.schema(schemas.MESSAGE)
                .parquet(*map(unquote, new_files))
                .count()
            )
        return max(sum(self._counted.values()) - consumed, 0)


def get_archived_topic(data_dir: str) -> FolderTopic:
    """Return the topic archived in the ``sample_messages`` table."""
    return FolderTopic(table_path(data_dir, "sample_messages"))


def load_samples(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = SAMPLE_FIELDS
) -> DataFrame:
    """Load samples with the given payload fields from the archived topic."""
    return to_samples(get_archived_topic(data_dir).read(spark), fields)


def stream_samples(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = SAMPLE_FIELDS
) -> DataFrame:
    """Return the same samples as ``load_samples`` as a streaming DataFrame."""
    return to_samples(get_archived_topic(data_dir).stream(spark), fields)
