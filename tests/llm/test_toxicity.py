"""All insults in this module, plain or obfuscated, are synthetic test data."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseweave.llm.lexicon import Lexicon, LexiconMatcher
from pulseweave.llm.queries import toxicity_scores
from pulseweave.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_row_counts,
    documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
MATCHER = LexiconMatcher(Lexicon())


@pytest.mark.parametrize(
    "text",
    [
        "Idiot!",
        "you 1d10t",
        "1oser",
        "$cum",
        "tr@sh",
        "stup!d",
        "@moron",
        "mоrоn",
        "ｓｃｕｍ",
        "mo​ron",
        "ídïöts",
    ],
)
def test_matches_obfuscated_terms(text):
    score, hits = MATCHER.score(text)
    assert hits == 1 and score > 0.5


@pytest.mark.parametrize(
    "text",
    [
        "",
        "an oxymoron, a closer look",
        "empty the trash cans",
        "pond 5cum",
        "call 5 1053",
    ],
)
def test_ignores_substrings_numbers_and_allowlisted_phrases(text):
    assert (
        MATCHER.score(text) == MATCHER.score("hello") and MATCHER.score(text)[0] < 0.05
    )


def test_allowlisted_phrase_suppresses_only_matches_within_its_span():
    assert MATCHER.score("trash trash can trash")[1] == 2


def test_score_depends_on_term_weight_relative_to_word_count():
    matcher = LexiconMatcher(Lexicon({"bad egg": 300.0}, (), background=0.0))
    assert matcher.score("bad egg" + " fine" * 198) == (0.5, 1)
    assert matcher.score("bad egg" + " fine" * 498)[0] == pytest.approx(1 / 9)
    assert LexiconMatcher(Lexicon({}, ())).score("idiot")[1] == 0


def test_lexicon_json_round_trip():
    assert Lexicon.from_json(Lexicon().to_json()) == Lexicon()


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_data):
    labeled_scores_df = toxicity_scores(spark, large_data).join(
        spark.read.parquet(f"{large_data}/labels.parquet"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        labeled_scores_df.filter("held_out"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    labels = pq.read_table(f"{small_data}/labels.parquet")
    held_out_ids = {
        doc_id for doc_id in range(1000) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small_data}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scores = collect_row_counts(toxicity_scores(spark, small_data))
    assert scores == collect_row_counts(toxicity_scores(spark, str(tmp_path)))
    assert all(row[1] == (row[0] in held_out_ids) for row in scores)


def test_learns_toxic_stem_and_downweights_benign_seed_term(spark):
    last_words = [
        "clown" if i % 4 else "grubn" + "aeiouwxyzk"[i // 4 % 10] for i in range(200)
    ]
    rows = [
        (100 + i, f"{generate_text(80, i)} {last_word}")
        for i, last_word in enumerate(last_words)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (3, None),
        (0, 0),
        (6, 0),
        (6, 0),
    ]
    lexicon = learn_lexicon(
        documents(spark, [*rows, *EDGE_CASE_ROWS], clashing=True),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert set(lexicon.weights) - set(Lexicon().weights) == {"grubn*"}
    (unseen_form_score, _), (benign_score, _) = (
        LexiconMatcher(lexicon).score(f"{generate_text(80)} {word}")
        for word in ("GRU8NEST", "clown")
    )
    assert unseen_form_score > 0.9 and benign_score < 0.1


@pytest.mark.parametrize("labels", [[], [(6, 1), (8, 1)]])
def test_lexicon_is_unchanged_without_examples_of_both_classes(spark, labels):
    assert (
        learn_lexicon(
            documents(spark, EDGE_CASE_ROWS),
            spark.createDataFrame(labels, LABEL_SCHEMA),
        )
        == Lexicon()
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (30, generate_text(40_000) + " idiot" * 30, None)]
    scored_df = score_toxicity(documents(spark, rows, clashing=True))
    assert collect_row_counts(scored_df, "doc_id", "predicted") == Counter(
        (row[0], int(row[0] == 30)) for row in rows
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert_extra_columns_preserved(scored_df, "score")
    assert score_toxicity(documents(spark, [])).count() == 0
