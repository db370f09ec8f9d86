import struct
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from pulseweave.llm.corpus import resolve_tokenizer_path
from pulseweave.llm.queries import COUNTING_VOCABULARY, unigram_token_counts
from pulseweave.llm.token_counts import TokenCounter, Vocabulary, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_row_counts,
    documents,
    read_document_rows,
)

# Appending these bytes to a SentencePiece model file overrides the model type in its trainer spec with "unigram".
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


def make_reference_token_counter(vocabulary):
    """Return a function that counts the tokens in a full text using the ``tokenizers`` Unigram model."""
    min_score = min(vocabulary.scores.values())
    pieces = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))
    return lambda text: len(tokenizer.encode(vocabulary.normalize(text or "")))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(resolve_tokenizer_path(COUNTING_VOCABULARY))


def test_viterbi_breaks_ties_by_longest_last_piece():
    tied_scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0, "c": -9.0}
    assert TokenCounter(Vocabulary(tied_scores)).viterbi("abcd") == 3
    assert TokenCounter(Vocabulary(tied_scores | {"abc": -1.5})).viterbi("abcd") == 2


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0, -30.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("aaabbb  é\n😀\x00", max_size=30),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, text
):
    vocabulary = Vocabulary(scores, byte_fallback)
    assert TokenCounter(vocabulary)(text) == make_reference_token_counter(vocabulary)(
        text
    )


def test_per_word_token_counts_match_sentencepiece_unigram_encoder(
    small_data, tmp_path
):
    # SentencePiece sums scores in float32, so the standalone space piece's score of -1e9 would round away all others.
    model_bytes = Path(resolve_tokenizer_path(COUNTING_VOCABULARY)).read_bytes()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -32_000))
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    model = SentencePieceProcessor(str(path))
    counter = TokenCounter(Vocabulary.from_sentencepiece(str(path)))
    words = sorted(
        {
            word
            for _, text, _ in read_document_rows(small_data)
            for word in text.split(" ")
        }
    )
    assert list(map(counter, words)) == list(map(len, model.encode(words)))


def test_query_matches_reference_tokenizer_on_full_texts(spark, vocabulary, small_data):
    reference_counter = make_reference_token_counter(vocabulary)
    expected = Counter(
        (doc_id, reference_counter(text))
        for doc_id, text, _ in read_document_rows(small_data)
    )
    assert collect_row_counts(unigram_token_counts(spark, small_data)) == expected


def test_handles_edge_case_rows(spark, vocabulary):
    result_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS, clashing=True), vocabulary
    )
    reference_counter = make_reference_token_counter(vocabulary)
    assert collect_row_counts(result_df, "doc_id", "n_tokens") == Counter(
        (doc_id, reference_counter(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(result_df, "n_tokens")
    assert count_tokens(documents(spark, []), vocabulary).count() == 0
