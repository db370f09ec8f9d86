import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseweave.llm.anchors import find_anchor_runs
from pulseweave.llm.arrays import flatten_binary
from pulseweave.llm.queries import repeated_passages
from pulseweave.llm.substring_dedup import remove_repeated_passages
from pulseweave.llm.suffix_arrays import (
    build_lcp_array,
    find_first_window_positions,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_row_counts,
    documents,
    generate_text,
    read_document_rows,
)


def few_letters(min_size: int, max_size: int):
    return st.lists(
        st.sampled_from([0, 1, 200]), min_size=min_size, max_size=max_size
    ).map(bytes)


def deduplicate_brute_force(rows, width):
    """Return the removed spans and kept bytes per distinct ``(doc_id, text)``, tracking all earlier windows in a set."""

    def sort_key(row):
        text_hash = int.from_bytes(
            xxhash.xxh64_digest((row[1] or "").encode(), 42), signed=True
        )
        return row[0] is None, row[0] or 0, text_hash

    seen_windows, results = set(), {}
    for doc_id, text in sorted({row[:2] for row in rows}, key=sort_key):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen_windows:
                duplicate_mask[start : start + width] = b"\1" * width
            seen_windows.add(window)
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results[doc_id, text] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def assert_matches_brute_force(result_df, rows, width):
    actual = Counter(
        (r.doc_id, r.text, tuple(map(tuple, r.removed)), bytes(r.kept_bytes))
        for r in result_df.collect()
    )
    expected = deduplicate_brute_force(rows, width)
    assert actual == Counter((*row[:2], *expected[row[:2]]) for row in rows)


@settings(deadline=None, max_examples=200)
@given(few_letters(1, 150), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(text, max_lcp):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp_lengths = [
        len(os.path.commonprefix([text[left:], text[right:]]))
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_array, max_lcp).tolist() == [
        0,
        *(min(length, max_lcp) for length in lcp_lengths),
    ]


@settings(deadline=None)
@given(
    st.lists(few_letters(12, 40), min_size=1, max_size=8),
    st.integers(1, 12),
    st.integers(1, 100),
)
def test_finds_first_occurrence_of_each_window_across_shards(texts, width, shard_bytes):
    data, offsets = flatten_binary(pa.array(texts))
    first_positions = {}
    for text, offset in zip(texts, offsets):
        for start in range(len(text) - width + 1):
            first_positions.setdefault(text[start : start + width], offset + start)
    assert find_first_window_positions(
        data, offsets, width, shard_bytes
    ).tolist() == sorted(first_positions.values())


@settings(deadline=None)
@given(st.lists(few_letters(9, 60), min_size=1, max_size=6), st.integers(1, 9))
def test_runs_cover_each_window_once_and_identical_windows_share_anchor(
    texts, ngram_size
):
    anchor_by_window, positions = {}, []
    for row, start, end, anchor, may_repeat in zip(
        *find_anchor_runs(*flatten_binary(pa.array(texts)), 9, ngram_size)
    ):
        windows = [texts[row][offset : offset + 9] for offset in range(start, end)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        positions += [(row, offset) for offset in range(start, end)]
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 8)
    ]


def test_query_matches_brute_force(spark, small_data):
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in deduplicate_brute_force(
            read_document_rows(small_data), 100
        ).items()
    )
    assert any(row[2] for row in expected)
    assert collect_row_counts(repeated_passages(spark, small_data)) == expected


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = generate_text(60, 9).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (20, passage),
        (21, f"[{passage[:99]}]"),
        (22, f"({passage[100:200]})"),
    ]
    rows += [(23, f"é{passage[::-1]}"), (24, f"©{passage[::-1]}")]
    result_df = remove_repeated_passages(documents(spark, rows, clashing=True))
    assert_matches_brute_force(result_df, rows, 100)
    assert_extra_columns_preserved(result_df, "removed")
    kept_texts = dict(
        result_df.filter("doc_id BETWEEN 21 AND 24")
        .select("doc_id", "kept_text")
        .collect()
    )
    assert (kept_texts[21], kept_texts[22], kept_texts[24]) == (
        f"[{passage[:99]}]",
        "()",
        "�",
    )


def test_matches_brute_force_with_small_buckets_small_shards_and_skewed_anchors(spark):
    rng = random.Random(1)

    def generate_noise():
        return "".join(rng.choices("abcd", k=rng.randint(0, 25)))

    rows = [
        (
            doc_id,
            f"{generate_noise()}a very common line{generate_noise()}{'ab' * rng.randint(0, 20)}",
        )
        for doc_id in range(300)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), min_bytes=20, bucket_bytes=1500, shard_bytes=400
    )
    assert_matches_brute_force(result_df, rows, 20)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_rejects_zero_min_bytes(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), min_bytes=0)
