"""A weighted lexicon of abusive terms, matched with Aho-Corasick against text normalized to remove obfuscation."""

import json
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate

import ahocorasick

from pulseweave.llm.workers import BoundedCache

# Seed terms. A term's weight is the text length, in words, that a single occurrence is enough to flag as toxic.
SEED_WEIGHTS = {
    **dict.fromkeys(
        "asshole bastard bitch cretin dumbass fuck* idiot* imbecile* moron* scum scumbag".split(),
        2000.0,
    ),
    **dict.fromkeys(
        "clown disgusting dumb garbage jerk loser pathetic stupid trash worthless".split(),
        500.0,
    ),
}
# Allowlist of harmless phrases that contain a seed term.
SEED_EXCEPTIONS = (
    "bastard file",
    "circus clown",
    "clown fish",
    "dumb terminal",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "no stupid question*",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)
# Maps each letter to its leetspeak substitutes and its Cyrillic and Greek homoglyphs.
HOMOGLYPHS = {
    "a": "4@аАαΑ",
    "b": "8ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "9ɡ",
    "h": "һНΗ",
    "i": "1!іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Smoothing added to the word count, so a single mild term cannot dominate the score of a short text.
LENGTH_PADDING = 100
STEEPNESS = 3

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Standalone numbers and symbols at word boundaries are not treated as leetspeak.
_NON_LEET_PATTERN = re.compile(
    r"[0-9@!$](?:(?<=\b[0-9])[0-9]*\b|(?<=\B[@!])|(?<![0-9])(?!\w))"
)


def _normalize_character(code: int) -> str:
    decomposed = _HOMOGLYPH_TO_LETTER.get(chr(code)) or unicodedata.normalize(
        "NFKD", chr(code)
    )
    base_chars = (
        char for char in decomposed if unicodedata.category(char) not in ("Mn", "Cf")
    )
    letters = "".join(
        _HOMOGLYPH_TO_LETTER.get(char, char) for char in base_chars
    ).casefold()
    return "".join(
        letter if unicodedata.category(letter)[0] in "LMN" else " "
        for letter in letters
    )


class WordNormalizer:
    """Splits text into words, normalizing case, accents, invisible characters, homoglyphs and leetspeak."""

    def __init__(self) -> None:
        self._characters = BoundedCache(_normalize_character, longest_key=None)

    def __call__(self, text: str) -> list[str]:
        return _NON_LEET_PATTERN.sub(" ", text).translate(self._characters).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus exception phrases that suppress them. A trailing ``*`` matches any suffix.

    ``background`` is the baseline density of a text with no matches, which sets the minimum score.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    exceptions: Sequence[str] = SEED_EXCEPTIONS
    background: float = 0.2

    def to_json(self) -> str:
        """Serialize the lexicon to human-readable, editable JSON."""
        return json.dumps(asdict(self), ensure_ascii=False, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "Lexicon":
        """Deserialize a lexicon written by ``to_json``."""
        fields = json.loads(text)
        return cls(fields["weights"], tuple(fields["exceptions"]), fields["background"])


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._fold = WordNormalizer()
        self._background = lexicon.background
        self._weights = list(lexicon.weights.values())
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            if words := self._fold(phrase):
                pattern = (
                    _to_skeleton(words).rstrip()
                    if phrase.endswith("*")
                    else _to_skeleton(words)
                )
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def hits(self, text: str) -> tuple[Counter, int]:
        """Return the match counts by term index, excluding matches inside exceptions, and the word count."""
        words = self._fold(text)
        raw_matches = (
            self._automaton.iter(_to_skeleton(words)) if len(self._automaton) else ()
        )
        matches = [
            (end - length, end, term_id) for end, (term_id, length) in raw_matches
        ]
        exception_spans = sorted(
            (start, end) for start, end, term_id in matches if term_id is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        return Counter(
            term_id
            for start, end, term_id in matches
            if end > max_ends[bisect_right(starts, start)]
        ), len(words)

    def score(self, text: str) -> tuple[float, int]:
        """Return a score from 0 to 1 (about 0.5 when total match weight equals text length) and the match count."""
        term_counts, word_count = self.hits(text)
        total_weight = sum(
            self._weights[term_id] * count for term_id, count in term_counts.items()
        )
        odds = (
            self._background + total_weight / (word_count + LENGTH_PADDING)
        ) ** STEEPNESS
        return odds / (1 + odds), term_counts.total()


def _to_skeleton(words: list[str]) -> str:
    # "1" can represent either "i" or "l", so treat the two letters as equivalent.
    return f" {' '.join(words)} ".replace("l", "i")
