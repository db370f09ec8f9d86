"""Decodes nested encodings that can hide secrets in text, tracking the source offsets of each decoded character."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import unquote, unquote_to_bytes

import numpy as np
import zstandard

_HEX = "[0-9A-Fa-f]"
_PERCENT_ESCAPE = re.compile(f"%(?:[0-7]{_HEX}|[C-Fc-f]{_HEX}(?:%[89ABab]{_HEX})+)")
_UNICODE_ESCAPE = re.compile(
    rf"""[\\&\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e](?:
        (?<=\\)(?:u{_HEX}{{4}}|U000{_HEX}{{5}}|x{_HEX}{{2}}|["'/\\nrt])  # as in source code and JSON
        | (?<=&)(?:\#[0-9]{{1,7}}|\#[xX]{_HEX}{{1,6}}|amp|apos|quot);    # as in HTML
        | (?<![\\&])                                                     # invisible and full-width characters
    )""",
    re.VERBOSE,
)
# Matches the standard and URL-safe alphabets; a line of 60 or more characters may wrap onto the next.
_BASE64 = re.compile(
    r"[A-Za-z0-9+/_-]{16,}(?:(?<=[A-Za-z0-9+/]{60})\r?\n[A-Za-z0-9+/]+)*={0,2}"
)
_CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}
_PRINTABLE_RUN = re.compile(rb"[\t\n\r -~]{12}")
# ASCII text encoded as UTF-16 or UTF-32, in either byte order.
_WIDE_CHAR_RUN = re.compile(rb"(?:\0{1,3}[\t\n\r -~]){11}")
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "=\r\n")

# Maps each format to its magic bytes and a factory for a single-member decompressor.
_COMPRESSIONS: dict[str, tuple[tuple[bytes, ...], Callable]] = {
    "gzip": ((b"\x1f\x8b",), lambda: zlib.decompressobj(31)),
    "zlib": ((b"x\x01", b"x\x5e", b"x\x9c", b"x\xda"), zlib.decompressobj),
    "bzip2": ((b"BZh",), bz2.BZ2Decompressor),
    "xz": ((b"\xfd7zXZ",), lambda: lzma.LZMADecompressor(memlimit=2**27)),
    "zstd": (
        (b"\x28\xb5\x2f\xfd",),
        lambda: zstandard.ZstdDecompressor().decompressobj(),
    ),
}
_MAGIC_BYTES = tuple(magic for magics, _ in _COMPRESSIONS.values() for magic in magics)
# At most the size of a checksum, so all content is emitted before a checksum mismatch raises an error.
_BYTES_PER_STEP = 4


def _build_magic_pattern(magic: bytes) -> str:
    return "".join(f"(?:%(?i:{byte:02x})|{re.escape(chr(byte))})" for byte in magic)


_PERCENT_BLOB = re.compile(
    f"(?:{'|'.join(map(_build_magic_pattern, _MAGIC_BYTES))})[%A-Za-z0-9_.~/!*'()-]+"
)


class Layer(NamedTuple):
    """Content decoded by the steps in ``path``. Element i maps to ``starts[i]:ends[i]`` in the original text."""

    content: str | bytes
    path: tuple[str, ...]
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def outermost(cls, text: str, start: int, end: int) -> "Layer":
        """Create the root layer from an undecoded span of the text."""
        offsets = np.arange(start, end + 1, dtype=np.int32)
        return cls(text[start:end], (), offsets[:-1], offsets[1:])

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer back to its span in the original text."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def block(
        self, encoding: str, content: str | bytes, start: int, end: int
    ) -> "Layer":
        """Create a child layer from a span decoded as one block, mapping every element to the entire span."""
        offsets = (
            np.broadcast_to(np.int32(offset), len(content))
            for offset in self.origin(start, end)
        )
        return Layer(
            content, (*self.path, encoding) if encoding else self.path, *offsets
        )


def unwrap(layer: Layer, max_bytes: int) -> Iterator[tuple[Layer, tuple[int, int]]]:
    """Decode one level, yielding each child layer and its original span. Decompression stops at ``max_bytes``."""
    if isinstance(layer.content, bytes):
        children = _decode_binary_layer(layer, max_bytes)
        yield from ((child, layer.origin(0, 1)) for child in children if child.content)
        return
    yield from _unescape_layer(layer, "url", _PERCENT_ESCAPE, unquote)
    yield from _unescape_layer(
        layer, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape
    )
    for match in _PERCENT_BLOB.finditer(layer.content) if "%" in layer.content else ():
        if "%" in match[0]:
            yield layer.block(
                "url", unquote_to_bytes(match[0]), *match.span()
            ), layer.origin(*match.span())
    for match in _BASE64.finditer(layer.content):
        encoded = match[0].translate(_TO_STANDARD_BASE64)
        # Try all four alignments, since leading characters can shift the four-character Base64 groups.
        for shifted in (encoded[shift:] for shift in range(4)):
            data = base64.b64decode(
                shifted[: len(shifted) - (len(shifted) % 4 == 1)] + "=="
            )
            if (
                _PRINTABLE_RUN.search(data)
                or data.startswith(_MAGIC_BYTES)
                or _WIDE_CHAR_RUN.search(data)
            ):
                yield layer.block("base64", data, *match.span()), layer.origin(
                    *match.span()
                )


def _decode_binary_layer(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    for codec, (magics, _) in _COMPRESSIONS.items():
        if layer.content.startswith(magics):
            yield layer.block(codec, _decompress(layer.content, codec, max_bytes), 0, 1)
    if _WIDE_CHAR_RUN.search(layer.content):
        yield layer.block(
            "unicode", layer.content.replace(b"\0", b"").decode(errors="replace"), 0, 1
        )
    yield layer.block("", layer.content.decode(errors="replace"), 0, 1)


def _decompress(data: bytes, codec: str, max_bytes: int) -> bytes:
    """Decompress all members, returning partial output on corrupt data or once ``max_bytes`` is reached."""
    make_decoder = _COMPRESSIONS[codec][1]
    decoder = make_decoder()
    output = bytearray()
    offset = 0
    with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
        while (chunk := data[offset : offset + _BYTES_PER_STEP]) and len(
            output
        ) < max_bytes:
            # Zstandard accepts no output limit, but a chunk this small completes at most one 128 KiB block.
            output += (
                decoder.decompress(chunk)
                if codec == "zstd"
                else decoder.decompress(chunk, max_bytes - len(output))
            )
            offset += len(chunk)
            if decoder.eof:
                decoder, offset = make_decoder(), offset - len(decoder.unused_data)
    return bytes(output)


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "\\":
        return (
            chr(int(escape[2:], 16))
            if len(escape) > 2
            else _CONTROLS.get(escape[1], escape[1])
        )
    if escape[0] == "&":
        return html.unescape(escape)
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


def _unescape_layer(
    layer: Layer, encoding: str, escape: re.Pattern, decode: Callable[[str], str]
) -> Iterator[tuple[Layer, tuple[int, int]]]:
    """Yield the layer with all ``escape`` matches decoded, unless nothing matches or the result is empty."""
    replacements = []

    def decode_match(match: re.Match) -> str:
        decoded = decode(match[0])
        replacements.append((*match.span(), len(decoded)))
        return decoded

    text = escape.sub(decode_match, layer.content)
    if replacements and text:
        repeats = np.ones(len(layer.content), np.int32)
        ends = layer.ends.copy()
        for start, end, length in replacements:
            repeats[start:end], repeats[start], ends[start] = 0, length, ends[end - 1]
        child = Layer(
            text,
            (*layer.path, encoding),
            np.repeat(layer.starts, repeats),
            np.repeat(ends, repeats),
        )
        yield child, layer.origin(replacements[0][0], replacements[-1][1])
