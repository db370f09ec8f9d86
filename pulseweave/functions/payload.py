"""Parsing and serialization of the JSON payloads that devices send, one per signal sample."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    is_valid_utf8,
    json_array_length,
    json_object_keys,
    length,
    lit,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import VariantType

from pulseweave import schemas

SAMPLE_FIELDS = tuple(name for name in schemas.PAYLOAD.names if name != "timestamp")

_CORRUPT_RECORD_COLUMN = "_fault"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def _is_string_field(name: str) -> bool:
    return schemas.PAYLOAD[name].dataType == schemas.STRING


def parse_payload(value: Column, fields: Sequence[str]) -> Column:
    """Parse a payload's timestamp string and the given fields into a struct for ``get_payload_field``.

    String fields are read as variants to preserve their JSON type; the parser would otherwise coerce any value.
    """
    field_types = {
        name: (
            VariantType() if _is_string_field(name) else schemas.PAYLOAD[name].dataType
        )
        for name in fields
    }
    schema = schemas.build_schema(
        timestamp=schemas.STRING,
        **field_types,
        **{_CORRUPT_RECORD_COLUMN: schemas.STRING}
    )
    return from_json(value.cast("string"), schema, _READ_OPTIONS)


def get_payload_field(payload: Column, name: str) -> Column:
    """Extract a field from a ``parse_payload`` struct as its declared type, or null if missing or mistyped."""
    value = payload[name]
    return (
        when(schema_of_variant(value) == "STRING", value.cast("string"))
        if _is_string_field(name)
        else value
    )


def is_single_json_object(value: Column, payload: Column) -> Column:
    """Check that ``value`` is exactly one UTF-8 JSON object, given its ``parse_payload`` result ``payload``.

    Spark's JSON parser ignores anything after the first value. Nearly every message takes the fast path: it parses
    without error and ends at its first closing brace. The rest are reparsed wrapped in an array and in an object;
    with trailing content, the two cannot both have exactly one member.
    """
    text = value.cast("string")
    all_but_last_byte = substring(value, lit(1), length(value) - 1).cast("string")
    passes_fast_check = (
        payload[_CORRUPT_RECORD_COLUMN].isNull()
        & text.endswith("}")
        & ~all_but_last_byte.contains("}")
    )
    passes_strict_check = (
        text.rlike(r"\A\s*\{")
        & (payload["timestamp"].isNotNull() | try_parse_json(text).isNotNull())
        & (json_array_length(concat(lit("["), text, lit("]"))) == 1)
        & (size(json_object_keys(concat(lit('{"value":'), text, lit("}")))) == 1)
    )
    return coalesce(
        is_valid_utf8(text) & (passes_fast_check | passes_strict_check), lit(False)
    )


def serialize_payload() -> Column:
    """Serialize a sample as UTF-8 JSON with every schema field, writing ``event_time`` as ``timestamp``."""
    fields = [
        col("event_time" if name == "timestamp" else name).alias(name)
        for name in schemas.PAYLOAD.names
    ]
    return to_json(struct(*fields), _WRITE_OPTIONS).cast("binary")
