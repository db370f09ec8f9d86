import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulseweave.llm.bin_evolution import Island
from pulseweave.llm.corpus import resolve_tokenizer_path
from pulseweave.llm.packing import (
    PIECE_KEY,
    assemble_sequences,
    make_island_evolver,
    plan_sequences,
)
from pulseweave.llm.queries import PACKING_TOKENIZER, packed_sequences
from pulseweave.llm.tokenizing import Encoder, tokenize_documents
from pulseweave.llm.workers import BoundedCache
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    read_document_rows,
)

FRAGMENTS = [
    *"aB.,!? \n\t'séÉßàí÷1İΣ漢😀́ \x1c\x00",
    "'ll",
    "...",
    "The",
    "<|endoftext|>",
    "<|EndOfText|>",
]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def compute_reference_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    piece_counts = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = [
            ids[start : start + max_length] for start in range(0, len(ids), max_length)
        ]
        piece_counts.update(
            (
                doc_id,
                index,
                index * max_length,
                len(piece),
                zlib.crc32(pack_token_ids(piece)),
            )
            for index, piece in enumerate(pieces)
        )
    return piece_counts


def validate_and_count_sequences(plan_rows, input_rows, max_length):
    """Assert that the plan places every piece without gaps or overflow, and return the number of sequences."""
    assert Counter(
        tuple(row[name] for name in PIECE_KEY) for row in plan_rows
    ) == compute_reference_pieces(input_rows, max_length)
    sequence_lengths = defaultdict(int)
    for row in sorted(plan_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_length
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_tokenizers_library(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder([text.encode() for text in texts]) == expected


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(str.upper, capacity=10, longest_key=3)
    keys = [f"k{i}" for i in range(200)]
    assert [cache[key] for key in keys] == [key.upper() for key in keys]
    assert len(cache) <= 10 and "k0" in cache and "k199" not in cache


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60), st.integers(0, 99))
def test_offspring_are_valid_and_best_cost_never_increases(lengths, seed):
    island = Island(
        np.array(sorted(lengths, reverse=True)), 50, np.random.default_rng(seed)
    )
    island.found()
    initial_cost = island.costs[0]
    child = island.crossover(island.population[-1], island.population[0])
    island.evolve(5)
    for packing in (child, island.mutated(child), *island.population):
        assert (
            packing.min() == 0
            and 0 < island.fills(packing).min() <= island.fills(packing).max() <= 50
        )
    assert (
        island.fewest_possible() <= island.costs[0][0]
        and island.costs[0] <= initial_cost
    )


def test_evolution_improves_on_both_initial_packings_for_exact_fit_triplets():
    rng = np.random.default_rng(1)
    first_lengths = rng.integers(1560, 2000, 40)
    second_lengths = rng.integers(1030, 1060, 40)
    island = Island(
        -np.sort(
            -np.concatenate(
                [first_lengths, second_lengths, 4096 - first_lengths - second_lengths]
            )
        ),
        4096,
        rng,
    )
    island.admit([island.best_fit(np.full(120, -1))])
    best_fit_bins = island.costs[0][0]
    island.found()
    initial_cost = island.costs[0]
    island.evolve(300)
    assert (
        island.costs[0] < initial_cost
        and 40 <= island.costs[0][0] <= 42 < best_fit_bins
    )


def test_best_packings_migrate_and_reduce_bin_count_without_short_items():
    lengths = np.sort(np.random.default_rng(1).integers(1000, 2000, 300))[::-1]
    baseline_island = Island(lengths, 4096, np.random.default_rng(0))
    baseline_island.found()
    input_table = pa.table(
        {"pool": [0], "island": [2], "lengths": [lengths.astype(np.int32)]}
    )
    population = make_island_evolver(4096, islands=3, generations=75, seed=(0, 0))(
        input_table
    )
    migrants = population.filter(np.equal(population["island"], 0))
    assert (
        migrants["n_bins"].to_pylist()
        == [min(population["n_bins"].to_pylist())]
        < [baseline_island.costs[0][0] - 1]
    )
    offspring = make_island_evolver(4096, islands=3, generations=5, seed=(0, 1))(
        migrants
    )
    assert set(offspring["island"].to_pylist()) == {0, 1}
    assert min(offspring["n_bins"].to_pylist()) <= migrants["n_bins"][0].as_py()


def test_packed_sequences_reaches_sequence_count_lower_bound(spark, small_data):
    plan_rows = packed_sequences(spark, small_data).collect()
    assert validate_and_count_sequences(
        plan_rows, read_document_rows(small_data), 4096
    ) == -(-sum(row.length for row in plan_rows) // 4096)


def test_edge_case_rows_round_trip_across_multiple_pools(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(50, "the same again", "a")] * 60,
        (51, "a " * 511, "a"),
        (52, "a " * 512, "a"),
    ]
    pieces_df = tokenize_documents(
        documents(spark, rows, clashing=True),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        512,
    ).cache()
    plan_df = plan_sequences(pieces_df, 512, pool_size=100).cache()
    plan_rows = plan_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, plan_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(plan_rows, rows, 512)
    for row in plan_rows:
        sequence = sequences[row.sequence_id]
        assert (
            zlib.crc32(sequence.ids[4 * row.offset : 4 * (row.offset + row.length)])
            == row.ids_crc32
        )
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
    assert collect_row_counts(
        plan_sequences(pieces_df.repartition(5), 512, pool_size=100)
    ) == Counter(map(tuple, plan_rows))
    with pytest.raises(ValueError):
        plan_sequences(pieces_df, 511)
    spark.catalog.clearCache()


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_sequences(
            tokenize_documents(
                documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
            )
        ).count()
        == 0
    )
