"""Detect and redact credentials, including those nested in URL, Unicode, base64 and compressed encodings."""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from pulseweave.llm.corpus import nest_row, to_valid_text, unnest_row
from pulseweave.llm.layers import Layer, unwrap

# Secret kind -> (regex, capture group holding the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f][0-9a-f]{23,}"), 0, 24),
    "private_key": (
        re.compile(
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++(?:Proc-Type|DEK-Info): \S+)*\s*+"
            r"((?:[A-Za-z0-9+/=]+|[\r\n]\s*)++)(?:-----END [A-Z ]{1,31}-----)?"
        ),
        1,
        32,
    ),
    "url_password": (re.compile(r"://[^\s:/@]{1,256}:([^\s/@]{1,256})@"), 1, 3),
}
# Kind reported for an encoded span that exceeds the decode budget and so could contain anything.
OPAQUE = "opaque"
KINDS = (*PATTERNS, OPAQUE)
REDACTION_MASK = "[REDACTED]"
MAX_EXPANSION_RATIO = 32
EXTRA_DECODE_BUDGET = 2**24

# A space between letters that cannot be part of an escape sequence. No pattern or encoding spans one, at any depth.
_WORD_GAP = re.compile("[g-z][g-z] (?=[a-z])")
_CHUNK_LENGTH = 8192

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "layers": pa.string(),
        }
    )
)


class Finding(NamedTuple):
    """A secret at code point offsets ``[start, end)``, with its encoding ``layers``, such as ``base64>gzip``."""

    kind: str
    start: int
    end: int
    layers: str


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        )


def _split_into_chunks(text: str, length: int) -> Iterator[Layer]:
    """Split the text into chunks without splitting a secret. All but the last have at least ``length`` characters."""
    start = 0
    while start < len(text):
        boundary = _WORD_GAP.search(text, start + length)
        end = boundary.end() if boundary else len(text)
        yield Layer.outermost(text, start, end)
        start = end


def scan(
    text: str,
    spare_length: int = EXTRA_DECODE_BUDGET,
    stretch_length: int = _CHUNK_LENGTH,
) -> list[Finding]:
    """Return all secrets in the text, sorted by start offset and then in ``KINDS`` order.

    Layers are decoded and scanned breadth-first, skipping any already seen at the same source span. The text is
    processed in chunks so that a single escape sequence does not trigger a rescan of a long text.
    The decode budget is ``MAX_EXPANSION_RATIO`` times the text length plus ``spare_length``. A layer that exceeds it,
    such as a decompression bomb, is reported as opaque rather than ignored. Each one halves the remaining budget,
    so the scan takes linear time even on a text full of them.
    """
    matches, budget = {}, spare_length
    for chunk in _split_into_chunks(text, stretch_length):
        worklist, seen = deque([chunk]), set()
        budget += MAX_EXPANSION_RATIO * len(chunk.content)
        while worklist:
            layer = worklist.popleft()
            if isinstance(layer.content, str):
                for kind, start, end in _find_matches(layer.content):
                    matches.setdefault((kind, *layer.origin(start, end)), layer.path)
            for decoded, encoded_span in unwrap(layer, budget + 1):
                layer_key = (
                    decoded.origin(0, len(decoded.content)),
                    type(decoded.content),
                    decoded.content,
                )
                if layer_key in seen:
                    continue
                if len(decoded.content) > budget:
                    matches.setdefault((OPAQUE, *encoded_span), decoded.path)
                    budget //= 2
                    continue
                seen.add(layer_key)
                budget -= len(decoded.content)
                worklist.append(decoded)
    findings = (Finding(*match, ">".join(path)) for match, path in matches.items())
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def redact(text: str, mask: str = REDACTION_MASK) -> str:
    """Replace each secret with ``mask``, merging overlapping secrets into a single replacement."""
    parts, cursor = [], 0
    for finding in scan(text):
        if finding.start >= cursor:
            parts += text[cursor : finding.start], mask
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of the findings in each row's full text. Requires no shuffle.

    Null or empty text has no findings. Ids are ignored, duplicate rows each get their own findings, and empty input
    returns no rows.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, layers: string>>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text.as_py()) for text in texts], _FINDINGS_TYPE)

    return unnest_row(
        nest_row(docs).withColumn("secrets", scan_batch(to_valid_text("row.text"))),
        "secrets",
    )


def redact_secrets(
    docs: DataFrame, mask: str = REDACTION_MASK, length_column: str = "n_chars"
) -> DataFrame:
    """Mask the secrets that ``find_secrets`` detects, keeping all rows and columns. Rows without secrets are unchanged.

    If ``length_column`` exists, it is updated to the new text length for each row that changed.
    """

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        pairs = (
            (text, redact(text, mask)) for text in (text.as_py() for text in texts)
        )
        return pa.array(
            [None if after == before else after for before, after in pairs], pa.string()
        )

    redacted = redact_or_null(to_valid_text())
    updates = {"text": redacted, length_column: F.length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )
