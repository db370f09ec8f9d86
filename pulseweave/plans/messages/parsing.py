"""Parse device messages, quarantine rejects, deduplicate samples and audit the flags that the rules rely on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    struct,
    when,
)

from pulseweave import schemas
from pulseweave.functions.payload import SAMPLE_FIELDS
from pulseweave.operators.decoding import decode, filter_rejected
from pulseweave.operators.sizing import lookup_join
from pulseweave.sinks.folders import VersionedTable
from pulseweave.sources.tables import load_table
from pulseweave.sources.topic import get_archived_topic, load_samples
from pulseweave.sources.workspace import create_scratch_path

SAMPLE_KEY = ("patient_id", "event_time", "sample_index")
_CORRECTABLE_FIELDS = ("channel_0", "channel_1", "annotation", "is_arrhythmia")
_ANNOTATION_FIELDS = ("annotation", "annotation_label", "is_arrhythmia")


def quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Write rejected messages to ``path`` with their raw bytes and rejection reason, and return them."""
    table = VersionedTable(messages.sparkSession, path, schemas.REJECTED_MESSAGE)
    table.replace(filter_rejected(decode(messages, fields=())).hint("rebalance"))
    return table.read()


def get_latest_samples(samples: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate samples by latest arrival, adding a ``copies`` count, a ``corrected`` flag and ``extra_aggs``."""
    content = struct(*_CORRECTABLE_FIELDS)
    deduplicated = samples.groupBy(*SAMPLE_KEY).agg(
        max_by(content, struct("arrived_at", "topic_partition", "log_offset")).alias(
            "last"
        ),
        count("*").alias("copies"),
        (F.min(content) != F.max(content)).alias("corrected"),
        *extra_aggs,
    )
    return deduplicated.select(
        *SAMPLE_KEY, "last.*", *deduplicated.drop(*SAMPLE_KEY, "last").columns
    )


def audit_flags(samples: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count the samples per annotation whose flag or label does not match the symbol lookup table."""
    expected = symbols.select(
        col("symbol").alias("annotation"),
        "label",
        col("is_arrhythmia").alias("listed_flag"),
    )
    annotation_counts = samples.groupBy(*_ANNOTATION_FIELDS).count()
    checks = {
        "wrong_flags": col("is_arrhythmia") != coalesce("listed_flag", lit(False)),
        "null_flags": col("is_arrhythmia").isNull(),
        "wrong_labels": col("annotation_label") != coalesce("label", lit("")),
    }
    return (
        lookup_join(
            annotation_counts,
            expected,
            "annotation",
            salt_by="annotation_label",
            how="left",
        )
        .groupBy("annotation", col("listed_flag").isNotNull().alias("listed"))
        .agg(
            F.sum("count").alias("sample_count"),
            *[
                F.sum(when(failed, col("count")).otherwise(0)).alias(name)
                for name, failed in checks.items()
            ],
        )
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into a typed sample with an event time."""
    return load_samples(spark, data_dir).select(
        "topic_partition", "log_offset", "event_time", *SAMPLE_FIELDS
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that fail parsing, and list them with their rejection reason and payload size."""
    rejects = quarantine(
        get_archived_topic(data_dir).read(spark),
        create_scratch_path(spark, "quarantine"),
    )
    payload_size = length("msg_value").alias("value_bytes")
    return rejects.select(
        "topic_partition", "log_offset", "arrived_at", "msg_key", "reason", payload_size
    )


def deduplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent samples, keeping the latest correction."""
    return get_latest_samples(
        load_samples(
            spark, data_dir, ("patient_id", "sample_index", *_CORRECTABLE_FIELDS)
        )
    )


def message_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate device-reported flags and labels against the symbol lookup table."""
    samples = load_samples(spark, data_dir, _ANNOTATION_FIELDS)
    return audit_flags(samples, load_table(spark, data_dir, "beat_symbols"))
