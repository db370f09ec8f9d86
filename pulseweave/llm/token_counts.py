"""Count the tokens a unigram tokenizer would produce without materializing them.

Aho-Corasick finds every vocabulary piece that ends at each character. The Viterbi recursion tracks only the best
score and its token count at each position, so no lattice or backtracking is needed.
"""

import math
import re
from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from pulseweave.llm.corpus import nest_row, to_valid_text, unnest_row
from pulseweave.llm.workers import BoundedCache, cache_per_worker

SPACE_MARKER = "▁"
# An unknown character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


def mark_blanks(text: str) -> str:
    """Replace spaces with ``SPACE_MARKER`` and prepend one. Empty text is returned unchanged."""
    return text and SPACE_MARKER + text.replace(" ", SPACE_MARKER)


@dataclass(frozen=True)
class Vocabulary:
    """Unigram pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise, a run of unknown
    characters counts as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_blanks

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load the non-special pieces, scores and normalizer from a model file, treating any model type as unigram."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_pieces = (
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece): model.get_score(piece) for piece in normal_pieces
        }
        return cls(
            scores,
            any(map(model.is_byte, range(len(model)))),
            lambda text: model.normalize(text),
        )


class TokenCounter:
    """Counts the tokens in the highest-scoring segmentation. Ties go to the one with the longer last piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._longest = max(map(len, vocabulary.scores))
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._segments, self._counts = _build_segment_pattern(vocabulary), BoundedCache(
            self.viterbi
        )

    def __call__(self, text: str) -> int:
        return sum(
            map(
                self._counts.__getitem__,
                self._segments.findall(self._vocabulary.normalize(text)),
            )
        )

    def viterbi(self, text: str) -> int:
        """Count the tokens in normalized text. Memory use depends only on the length of the longest piece."""
        states = deque([(0.0, 0)], maxlen=self._longest)
        # The automaton yields matches ordered by end position, then by descending length.
        matches = self._automaton.iter(text)
        sentinel = (len(text), (0, 0.0))
        (end, (length, score)), is_unknown = next(matches, sentinel), False
        for position, character in enumerate(text):
            best_score, count = -math.inf, 0
            while end == position:
                prefix_score, prefix_count = states[-length]
                if prefix_score + score > best_score:
                    best_score = prefix_score + score
                    count = prefix_count + 1
                end, (length, score) = next(matches, sentinel)
            prev_is_unknown = is_unknown
            is_unknown = (
                character not in self._vocabulary.scores
                and states[-1][0] + self._unknown_score > best_score
            )
            if is_unknown:
                extra_tokens = (
                    len(character.encode())
                    if self._vocabulary.byte_fallback
                    else not prev_is_unknown
                )
                best_score = states[-1][0] + self._unknown_score
                count = states[-1][1] + extra_tokens
            states.append((best_score, count))
        return states[-1][1]


def _build_segment_pattern(vocabulary: Vocabulary) -> re.Pattern:
    """Build a regex that splits only at boundaries no token can span, so segment counts can be cached and summed."""
    pieces = vocabulary.scores
    if SPACE_MARKER not in pieces or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    ):
        return re.compile(".+", re.DOTALL)
    if vocabulary.byte_fallback and not any("\n" in piece for piece in pieces):
        return re.compile(f"{SPACE_MARKER}*+[^{SPACE_MARKER}\n]+|{SPACE_MARKER}+|\n")
    return re.compile(f"{SPACE_MARKER}*+[^{SPACE_MARKER}]+|{SPACE_MARKER}+")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text excluding BOS and EOS tokens. Does not shuffle.

    Null or empty text has zero tokens. Ids are ignored, duplicate rows are each counted, and empty input yields
    empty output.
    """
    get_counter = cache_per_worker(docs.sparkSession, partial(TokenCounter, vocabulary))

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array([get_counter()(text.as_py()) for text in texts], pa.int64())

    return unnest_row(
        nest_row(docs).withColumn(
            "n_tokens", count_tokens_udf(to_valid_text("row.text"))
        ),
        "n_tokens",
    )
