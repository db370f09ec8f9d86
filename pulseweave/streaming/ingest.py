"""Ingests the device stream into a typed sample table and quarantines invalid messages.

Both outputs are partitions of one file sink, ``output=samples`` and ``output=quarantine``, subpartitioned by arrival
date. Each message is therefore parsed once without caching, and both outputs are committed atomically.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pulseweave import schemas
from pulseweave.functions.clock import utc_date
from pulseweave.operators.decoding import decode
from pulseweave.sources.topic import get_archived_topic
from pulseweave.sources.workspace import create_scratch_path
from pulseweave.streaming.runner import (
    TRIGGER_S,
    StreamJob,
    read_stream_files,
    start_file_sink,
)

SAMPLES, QUARANTINE = "samples", "quarantine"

_LANDED_SCHEMA = schemas.build_schema(
    schemas.SAMPLE,
    msg_key=schemas.STRING,
    msg_value=schemas.BINARY,
    reason=schemas.STRING,
    output=schemas.STRING,
    arrival_date=schemas.DATE,
)


class IngestOutputs(NamedTuple):
    """The two outputs of the ingest job. Filtering on ``arrival_date`` enables partition pruning."""

    samples: DataFrame
    quarantine: DataFrame


def start_ingest(
    messages: DataFrame, folder: str, trigger_s: int | None = TRIGGER_S
) -> StreamJob:
    """Write each message exactly once, as a typed sample or to quarantine with its raw payload and rejection reason."""
    is_invalid = col("reason").isNotNull()
    routed_df = decode(messages).withColumns(
        {
            "msg_value": when(is_invalid, col("msg_value")),
            "output": when(is_invalid, QUARANTINE).otherwise(SAMPLES),
            "arrival_date": utc_date("arrived_at"),
        }
    )
    return start_file_sink(
        routed_df, folder, trigger_s, partition_by=["output", "arrival_date"]
    )


def read_ingest_outputs(spark: SparkSession, folder: str) -> IngestOutputs:
    """Read the samples and quarantined messages that the ingest job has committed to ``folder``."""
    df = read_stream_files(spark, folder, _LANDED_SCHEMA)
    return IngestOutputs(
        df.filter(col("output") == SAMPLES).select(
            *schemas.SAMPLE.names, "arrival_date"
        ),
        df.filter(col("output") == QUARANTINE).select(
            *schemas.REJECTED_MESSAGE.names, "arrival_date"
        ),
    )


def count_outcomes(outputs: IngestOutputs) -> DataFrame:
    """Return the message count and offset range per arrival date, topic partition and outcome."""
    metadata_columns = ["arrival_date", "topic_partition", "log_offset"]
    return (
        outputs.samples.select(*metadata_columns, lit("stored").alias("outcome"))
        .union(outputs.quarantine.select(*metadata_columns, "reason"))
        .groupBy("arrival_date", "topic_partition", "outcome")
        .agg(
            count("*").alias("message_count"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )


def stream_ingest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest device messages into the sample and quarantine outputs, and return counts by outcome."""
    folder = create_scratch_path(spark, "ingest")
    start_ingest(
        get_archived_topic(data_dir).stream(spark), folder, trigger_s=None
    ).wait()
    return count_outcomes(read_ingest_outputs(spark, folder))
