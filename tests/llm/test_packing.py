"""Test packing plans against brute-force bin packing, and packed sequences against tokenizer output."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from apronworks.llm import queries
from apronworks.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packing,
)
from apronworks.llm.tokens import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_column

TOKENIZER = queries.PACKING_TOKENIZER


def get_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths, asserting that the (sequence_id, offset, length) placements are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def compute_expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenized = [
        (doc_id, brute_force.token_ids(text, TOKENIZER)) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            start // capacity,
            start,
            brute_force.pack_token_ids(ids[start : start + capacity]),
        )
        for doc_id, ids in tokenized
        for start in range(0, len(ids), capacity)
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_brute_force_packing(counts):
    piece_keys, placements = [], []
    for length, first, stop, sequence_id, offset, per_sequence in plan_packing(
        counts, 30
    ):
        piece_keys += [(length, rank) for rank in range(first, stop)]
        placements += [
            (
                sequence_id + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for i in range(stop - first)
        ]
    assert sorted(piece_keys) == [
        (length, rank) for length in sorted(counts) for rank in range(counts[length])
    ]
    assert get_sequence_lengths(placements) == brute_force.packed_sequence_lengths(
        list(Counter(counts).elements()), 30
    )


def test_plan_stays_small_for_large_corpus():
    counts = {
        length: int(10**9 * math.exp(-length / 700)) + length % 7
        for length in range(1, 2049)
    }
    plan = plan_packing(counts, 2048)
    assert sum(step.stop - step.first for step in plan) == sum(counts.values())
    assert len(plan) < 20_000


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="from 1 to 30"):
        plan_packing({31: 1}, 30)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(TOKENIZER),
        capacity=256,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS offset", "'x' AS draw"), 256
    )
    expected = compute_expected_pieces(EDGE_CASE_ROWS, 256)
    assert Counter(
        map(tuple, packed_df.select("doc_id", "piece", "start", "ids").collect())
    ) == Counter(expected)
    sequence_lengths = get_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert sequence_lengths == brute_force.packed_sequence_lengths(
        [len(ids) // 4 for *_, ids in expected], 256
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER)
        )
    ).isEmpty()


def test_sample_corpus_packs_with_high_utilization(spark, sample_source):
    packed_df = queries.packed_pieces(spark, sample_source)
    expected = compute_expected_pieces(
        read_sample_column(sample_source, "documents", "text").items(), 2048
    )
    actual = packed_df.select("doc_id", "piece", "start", "ids_crc32").collect()
    assert sorted(actual) == [
        (*piece_key, zlib.crc32(ids)) for *piece_key, ids in expected
    ]
    sequence_lengths = get_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048
    )
