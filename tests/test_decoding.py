"""Tests for decoding messages into samples. The malformed payloads are synthetic."""

import pytest

from pulseweave import schemas
from pulseweave.operators.decoding import decode
from pulseweave.plans.messages.parsing import parse_messages, quarantine
from pulseweave.sql_specs import load_sql
from tests.builders import at, make_df, messages, payload, write_tables
from tests.compare import assert_rows, assert_same_table, run_sql, collect_tuples

VALID_PAYLOAD = payload(1)

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"plain text",
    b"null",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD + b" x",
    VALID_PAYLOAD + VALID_PAYLOAD,
    VALID_PAYLOAD + b"]",
    VALID_PAYLOAD + b"}",
    b"[" + VALID_PAYLOAD + b"]",
    VALID_PAYLOAD.replace(b'"', b"'"),
    VALID_PAYLOAD.replace(b'"a"', b'"\xff"'),
    VALID_PAYLOAD.decode().encode("utf-16"),
]
INCOMPLETE_TIMESTAMPS = [None, 5, "", "soon", "now", "2026", "2026-03-01", "00:00:01"]
INVALID_TIMESTAMPS = [
    "2026-02-30T00:00:00",
    "2026-03-01T25:00:00",
    "20260301T0061Z",
    "2026-0301T00:00Z",
]
TIMESTAMP_FORMAT_CASES = {
    "2026-03-01T00:00:01": 1,
    "2026-03-01T00:00:01Z": 1,
    "2026-03-01T00:00:01.5+00:00": 1.5,
    "2026-03-01T05:30:01.002778+05:30": 1.002778,
    "2026-02-28T23:00:01-01:00": 1,
    "2026-03-01T00:00:01.25": 1.25,
    "2026-03-01T00:01Z": 60,
    "2026-03-01T01": 3600,
    "2026-03-01T00:00:01,5Z": 1.5,
    "20260301T000001Z": 1,
    "20260301T0531+0530": 60,
}


def decode_payloads(spark, payloads: list[bytes | None], *columns: str) -> list[tuple]:
    return collect_tuples(
        decode(make_df(spark, schemas.MESSAGE, messages(payloads))).orderBy(
            "log_offset"
        ),
        *columns,
    )


def test_malformed_payload_is_flagged_as_bad_json(spark):
    assert decode_payloads(spark, MALFORMED_PAYLOADS, "reason", "event_time") == [
        ("bad_json", None)
    ] * len(MALFORMED_PAYLOADS)


def test_missing_or_invalid_timestamp_is_flagged_as_bad_timestamp(spark):
    payloads = [
        b"{}",
        *[
            payload(1, timestamp=text)
            for text in INCOMPLETE_TIMESTAMPS + INVALID_TIMESTAMPS
        ],
    ]
    assert decode_payloads(spark, payloads, "reason", "event_time") == [
        ("bad_timestamp", None)
    ] * len(payloads)


def test_timestamps_respect_time_zone_and_default_to_utc(spark):
    payloads = [payload(0, timestamp=text) for text in TIMESTAMP_FORMAT_CASES]
    assert decode_payloads(spark, payloads, "event_time") == [
        (at(seconds),) for seconds in TIMESTAMP_FORMAT_CASES.values()
    ]


@pytest.mark.parametrize(
    "value, expected",
    [
        (payload(1, channel_0="high", sample_index=7), ("a", None, 7)),
        (payload(1, None, sample_index="7"), (None, 0.0, None)),
        (
            payload(1, " Süd}", diagnostics={"notes": ["}" * 40_000]}),
            (" Süd}", 0.0, None),
        ),
        (b" \n" + VALID_PAYLOAD + b"\n", ("a", 0.0, None)),
    ],
    ids=["mistyped", "no patient", "unknown field", "white space"],
)
def test_non_fatal_payload_issues_preserve_valid_fields(spark, value, expected):
    assert decode_payloads(
        spark, [value], "event_time", "patient_id", "channel_0", "sample_index"
    ) == [(at(1), *expected)]


def test_non_string_values_in_string_fields_decode_to_null(spark):
    fields = ("patient_id", "device_id", "annotation", "annotation_label")
    non_strings = [17, 1.5, False, ["N"], {"symbol": "N"}]
    strings = ["17", "false", '["N"]', "null", "", 'é"\n']
    payloads = [
        payload(1, **dict.fromkeys(fields, value)) for value in non_strings + strings
    ]
    expected = [
        (at(1), 0.0, *[value] * 4) for value in [None] * len(non_strings) + strings
    ]
    assert (
        decode_payloads(spark, payloads, "event_time", "channel_0", *fields) == expected
    )


def test_parsing_matches_sql_for_mistyped_fields_and_rare_timestamp_formats(
    spark, tmp_path
):
    payloads = [
        payload(0, 17, annotation=False, timestamp=text)
        for text in [*TIMESTAMP_FORMAT_CASES, *INVALID_TIMESTAMPS]
    ]
    data_dir = write_tables(tmp_path, sample_messages=messages(payloads))
    assert_same_table(
        parse_messages(spark, data_dir), run_sql(load_sql("parse_messages"), data_dir)
    )


def test_quarantine_preserves_raw_bytes_and_overwrites_on_rerun(spark, tmp_path):
    messages_df = make_df(
        spark, schemas.MESSAGE, messages([VALID_PAYLOAD, b"\xff\x00", b"{}"])
    )
    quarantine(messages_df, str(tmp_path))
    quarantined_df = quarantine(messages_df, str(tmp_path))
    assert_rows(
        quarantined_df.select("msg_value", "reason"),
        [(b"\xff\x00", "bad_json"), (b"{}", "bad_timestamp")],
    )
