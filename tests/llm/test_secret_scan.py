"""All credentials in this module are fake test data."""

import base64
import bz2
import gzip
import hashlib
import json
import lzma
import re
import zlib
from collections import Counter
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseweave.llm import secret_scan
from pulseweave.llm.layers import unwrap
from pulseweave.llm.queries import secret_findings
from pulseweave.llm.secret_scan import (
    Finding,
    find_secrets,
    redact,
    redact_secrets,
    scan,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_row_counts,
    documents,
    generate_text,
    read_document_rows,
)

SECRET = "password=made-up-for-tests"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
PRIVATE_KEY = "\n".join(
    [
        "-----BEGIN RSA PRIVATE KEY-----",
        *["Made+Up/" * 8] * 3,
        "-----END RSA PRIVATE KEY-----",
    ]
)
COMPRESSORS = (
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
)
BASE_PATTERNS = (
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "base64": lambda text: encode_base64(text.encode()),
    "base64>gzip": lambda text: base64.urlsafe_b64encode(
        gzip.compress(text.encode())
    ).decode(),
    "base64>zlib": lambda text: encode_base64(zlib.compress(text.encode())),
    "base64>bzip2": lambda text: base64.encodebytes(bz2.compress(text.encode()))
    .decode()
    .strip(),
    "base64>xz": lambda text: encode_base64(lzma.compress(text.encode(), preset=0)),
    "base64>zstd": lambda text: encode_base64(zstandard.compress(text.encode())),
    "base64>unicode": lambda text: encode_base64(text.encode("utf-16-le")),
    "url>gzip": lambda text: quote(gzip.compress(text.encode())),
}


def compute_reference_base_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(BASE_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_query_matches_regex_reference(spark, medium_data, tmp_path):
    rows = [
        *read_document_rows(medium_data),
        (-1, f"😀 {ACCESS_KEY} {ACCESS_KEY[:-1]} Secret: '{ACCESS_KEY}'", None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter()
    for doc_id, text, _ in rows:
        spans = ",".join(compute_reference_base_spans(text))
        counts = (spans.count(kind) for kind, _, _ in BASE_PATTERNS)
        expected[
            doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans
        ] += 1
    assert all(any(row[column_index] for row in expected) for column_index in (1, 2, 3))
    assert collect_row_counts(secret_findings(spark, str(tmp_path))) == expected


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [
                *"=: \"'😀%",
                "Token",
                "api_KEY",
                "toKen",
                "AKIA",
                "ABCD0123",
                "abcdef012345",
                "%41",
            ]
        )
    )
)
def test_plaintext_findings_match_regex_reference(parts):
    text = "".join(parts)
    assert [
        f"{finding.kind}:{finding.start}:{finding.end}"
        for finding in scan(text)
        if not finding.layers
    ] == compute_reference_base_spans(text)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_secret_in_nested_encodings_maps_to_encoded_span(layers):
    encoded = SECRET
    for layer in reversed(layers):
        encoded = ENCODERS[layer](encoded)
    text = f"é😀 {encoded} end"
    assert ("assign", 3, 3 + len(encoded)) in [finding[:3] for finding in scan(text)]
    assert redact(text) == "é😀 [REDACTED] end"


@pytest.mark.parametrize(
    "text, finding",
    [
        ("a%20b token%3Dabcdef c", Finding("assign", 6, 20, "url")),
        ("x token%253Dabcdef", Finding("assign", 2, 18, "url>url")),
        ("x ｔｏｋｅｎ&#61;abc​def", Finding("assign", 2, 19, "unicode")),
        (r"{\"secret\": \"abcdef\"}", Finding("assign", 3, 21, "unicode")),
        (
            ENCODERS["base64>gzip"](f"{ACCESS_KEY} " * 9),
            Finding("access", 0, 52, "base64>gzip"),
        ),
        (
            f"v1/{encode_base64(ACCESS_KEY.encode())}",
            Finding("access", 0, 31, "base64"),
        ),
        ("db://user:made-up@host", Finding("url_password", 2, 18, "")),
        (
            f"-----BEGIN PRIVATE KEY-----\n{'Z' * 40}\n-----END PRIVATE KEY-----",
            Finding("private_key", 0, 94, ""),
        ),
    ],
)
def test_findings_report_encoding_layers(text, finding):
    assert scan(text) == [finding]


@pytest.mark.parametrize(
    "text, redacted",
    [
        (json.dumps({"key": PRIVATE_KEY}), '{"key": "[REDACTED]"}'),
        (
            "key: |\n  " + PRIVATE_KEY.replace("\n", "\n  ") + "\nnext: 1",
            "key: |\n  [REDACTED]\nnext: 1",
        ),
        (
            PRIVATE_KEY.replace(
                "\n", "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n", 1
            ),
            "[REDACTED]",
        ),
        (
            json.dumps(
                base64.encodebytes(b"x " * 25 + SECRET.encode()).decode().strip()
            ),
            '"[REDACTED]"',
        ),
    ],
    ids=["key in JSON", "key in YAML", "key with headers", "lines of base64 in JSON"],
)
def test_multiline_secrets_are_fully_redacted(text, redacted):
    assert redact(text) == redacted


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be", "utf-32"])
def test_decodes_utf16_and_utf32(encoding):
    encoded = encode_base64("token=abcdef".encode(encoding))
    assert scan(encoded) == [Finding("assign", 0, len(encoded), "base64>unicode")]


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_detects_secret_spanning_two_compressed_members(compress):
    encoded = encode_base64(
        compress(b"")
        + compress(b"a pass")
        + compress(b"word=made-up-for-tests")
        + b"trailing"
    )
    assert [finding[:3] for finding in scan(encoded)] == [("assign", 0, len(encoded))]


@pytest.mark.parametrize("padding", range(4))
@pytest.mark.parametrize("compress, trailer", [(gzip.compress, 8), (zlib.compress, 4)])
def test_redacts_secret_despite_invalid_or_missing_checksum(compress, trailer, padding):
    content = compress(f"{'.,;'[:padding]}{ACCESS_KEY}".encode())[:-trailer]
    assert (
        redact(f"{encode_base64(content)} {encode_base64(content + bytes(trailer))}")
        == "[REDACTED] [REDACTED]"
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [
                *" =\\n",
                "token",
                "you ",
                "us",
                "%3d",
                "%5c",
                "%20",
                PRIVATE_KEY,
                "abcdef",
            ]
        )
    )
)
def test_findings_are_independent_of_chunk_length(parts):
    text = "".join(parts)
    assert [finding[:3] for finding in scan(text, stretch_length=1)] == [
        finding[:3] for finding in scan(text)
    ]


def test_deeply_nested_escapes_in_long_text_stay_within_decode_budget():
    text = " ".join(["\\" * 128, generate_text(50_000), "token%2525252525253Dabcdef"])
    assert [finding[:3] for finding in scan(text, spare_length=10**6)] == [
        ("assign", len(text) - 26, len(text))
    ]


def test_decoded_size_stays_linear_with_many_decompression_bombs(monkeypatch):
    decoded_lengths = []

    def unwrap_spy(layer, max_length):
        for inner_layer, encoded_span in unwrap(layer, max_length):
            decoded_lengths.append(len(inner_layer.content))
            yield inner_layer, encoded_span

    monkeypatch.setattr(secret_scan, "unwrap", unwrap_spy)
    text = " ".join([encode_base64(bz2.compress(bytes(10**7)))] * 200)
    assert [finding.kind for finding in scan(text, spare_length=10**5)] == [
        "opaque"
    ] * 200
    assert sum(decoded_lengths) < 3 * (
        secret_scan.MAX_EXPANSION_RATIO * len(text) + 10**5
    )


def test_benign_and_malformed_encodings_produce_no_findings():
    assert (
        scan(
            f"100%25 \\u12 &#0; {encode_base64(b'just an ordinary sentence')} {encode_base64(b'BZh' + bytes(20))} ​"
        )
        == []
    )


def test_decompression_bomb_is_reported_as_opaque():
    bomb = encode_base64(gzip.compress(gzip.compress(bytes(10**7))))
    assert scan(f"a {bomb}", spare_length=10**5) == [
        Finding("opaque", 2, 2 + len(bomb), "base64>gzip>gzip")
    ]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "unwrap",
        lambda layer, max_length: [(layer._replace(path=("loop",)), (0, 1))],
    )
    assert scan(SECRET) == [Finding("assign", 0, len(SECRET), "")]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(40_000)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (30, f'{long_text} token = "{"0a" * 20}" {ACCESS_KEY}', None),
        ],
        clashing=True,
    )
    findings_df = find_secrets(docs_df)
    redacted_df = redact_secrets(docs_df)
    kinds = [
        (row.doc_id, [finding.kind for finding in row.secrets])
        for row in findings_df.collect()
        if row.secrets != []
    ]
    assert kinds == [(30, ["assign", "hex", "access"])]
    expected = Counter(
        [*EDGE_CASE_ROWS, (30, f'{long_text} [REDACTED]" [REDACTED]', None)]
    )
    assert collect_row_counts(redacted_df, "doc_id", "text", "source") == expected
    assert_extra_columns_preserved(findings_df, "secrets")
    assert_extra_columns_preserved(redacted_df)
    assert find_secrets(documents(spark, [])).count() == 0
