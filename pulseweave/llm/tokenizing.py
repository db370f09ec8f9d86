"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
import struct
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

from pulseweave.llm.arrays import rebatch_by_bytes
from pulseweave.llm.corpus import to_valid_text
from pulseweave.llm.workers import BoundedCache, cache_per_worker

ID_BYTES = 4
_TEXT_BATCH_BYTES = 2**22
_PIECE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "ids": pa.binary()}
)

# A tokenizer with these normalizers and this pre-tokenizer ignores case and whitespace, never merges a letter with
# trailing punctuation, and passes a lowercase word to its model unsplit.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Lookbehind for the same letters, UTF-8 encoded, immediately before the matched punctuation mark.
_AFTER_LETTER = rb"(?:(?<=[a-z].)|(?<=\xc3[\x9f-\xb6\xb8-\xbf].))"
_PUNCTUATION_PATTERNS = {
    b" " + mark: re.compile(re.escape(mark) + _AFTER_LETTER) for mark in (b".", b",")
}


class Encoder:
    """Encodes texts as little-endian 32-bit ids matching the ``tokenizers`` library, without adding special tokens.

    If the tokenizer config shows that words are encoded independently, each distinct word is encoded once and
    cached, which is several times faster. Otherwise, each text is encoded in full.
    """

    def __init__(self, config_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise, self._words = _is_wordwise(
            json.loads(config_json)
        ), BoundedCache(self._encode_word)
        if self._is_wordwise:
            self._tokenize, pretokenize = (
                self._tokenizer.model.tokenize,
                self._tokenizer.pre_tokenizer.pre_tokenize_str,
            )
            self._spelling = {
                ord(letter): pretokenize(letter)[0][0] for letter in _LOWERCASE_LETTERS
            }

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if not self._is_wordwise:
            return [self._encode(text.decode()) for text in texts]
        words = pc.ascii_split_whitespace(
            pa.array(map(_normalize_text, texts), pa.string())
        )
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(map(self._words.__getitem__, distinct_words), pa.binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _encode(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode()
        if word.strip(_LOWERCASE_LETTERS):
            return self._encode(word)
        tokens = self._tokenize(
            word if word.isascii() else word.translate(self._spelling)
        )
        return _pack_ids([token.id for token in tokens])


def _normalize_text(text: bytes) -> bytes:
    """Normalize text to reduce the number of distinct words without changing its token ids.

    Case matters only in special tokens such as <|endoftext|>.
    """
    text = text if b"<|" in text else text.lower()
    for replacement, pattern in _PUNCTUATION_PATTERNS.items():
        text = pattern.sub(replacement, text)
    return text


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_wordwise(config: dict) -> bool:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and steps[:1] == [_WORDWISE_SPLIT]
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in steps[1:]
        )
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each document and append ``end_id``, returning ``doc_id, piece, start, length, ids``.

    Documents longer than ``max_tokens`` are split into full pieces and a remainder; ``start`` is the piece's token
    offset. Null or empty text yields only ``end_id``. Null ids are preserved, duplicate rows yield duplicate pieces,
    and other columns are ignored. The tokenizer file is only needed on the driver.
    """
    encoder = cache_per_worker(
        docs.sparkSession,
        partial(Encoder, Path(tokenizer_path).read_text(encoding="utf-8")),
    )
    end_token = struct.pack("<I", end_id)
    piece_bytes = max_tokens * ID_BYTES

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder()(batch["text"].to_pylist())
        ):
            ids += end_token
            for piece, offset in enumerate(range(0, len(ids), piece_bytes)):
                yield doc_id, piece, offset // ID_BYTES, ids[
                    offset : offset + piece_bytes
                ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
            yield pa.record_batch(list(zip(*iter_pieces(batch))), schema=_PIECE_SCHEMA)

    texts = docs.select(
        col("doc_id").cast("long"), to_valid_text().cast("binary").alias("text")
    )
    pieces = texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, ids binary"
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        (length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )
