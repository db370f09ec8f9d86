"""Decodes topic messages into typed samples and rejected messages. Supports both batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from pulseweave import schemas
from pulseweave.functions.clock import parse_iso_timestamp
from pulseweave.functions.payload import (
    SAMPLE_FIELDS,
    is_single_json_object,
    get_payload_field,
    parse_payload,
)

BAD_JSON = "bad_json"
BAD_TIMESTAMP = "bad_timestamp"


def decode(messages: DataFrame, fields: Sequence[str] = SAMPLE_FIELDS) -> DataFrame:
    """Add the payload's ``fields``, ``event_time`` and ``reason`` to every message.

    Valid messages have an event time and a null reason; invalid ones have a rejection reason and a null event time.
    """
    value = col("msg_value")
    payload = col("payload")
    parsed_fields = struct(
        *[get_payload_field(payload, name).alias(name) for name in fields],
        is_single_json_object(value, payload).alias("whole"),
        parse_iso_timestamp(payload["timestamp"]).alias("instant"),
    )
    return (
        messages.withColumn("payload", parse_payload(value, fields))
        # The generator blocks predicate pushdown, so downstream filters do not repeat the expensive parsing.
        .select("*", inline(array(parsed_fields))).select(
            *messages.columns,
            when(col("whole"), col("instant")).alias("event_time"),
            *fields,
            when(~col("whole"), BAD_JSON)
            .when(col("instant").isNull(), BAD_TIMESTAMP)
            .alias("reason"),
        )
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded messages, without their raw key and value."""
    return decoded.filter(col("reason").isNull()).drop("msg_key", "msg_value", "reason")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid decoded messages, with their original bytes and the rejection reason."""
    return decoded.filter(col("reason").isNotNull()).select(
        *schemas.REJECTED_MESSAGE.names
    )


def to_samples(messages: DataFrame, fields: Sequence[str] = SAMPLE_FIELDS) -> DataFrame:
    """Return one typed sample per valid message. Malformed messages are dropped and never fail the job."""
    return filter_accepted(decode(messages, fields))
