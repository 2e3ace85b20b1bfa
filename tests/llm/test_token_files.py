"""Test that token IDs match the reference tokenizer and round-trip through rANS coding and token files."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from apronworks.llm import queries
from apronworks.llm.__main__ import main
from apronworks.llm.rans import PRECISION, FrequencyTable, normalize_frequencies
from apronworks.llm.token_files import read_documents, read_range, write_tokens
from apronworks.llm.tokens import FragmentTokenizer, resolve_tokenizer_path
from apronworks.session import session_settings
from apronworks.sources.tables import read_table, write_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_column,
)
from tests.support import collect_column

TOKENIZER = queries.STREAM_TOKENIZER


@pytest.mark.parametrize("name", [TOKENIZER, queries.PACKING_TOKENIZER])
@pytest.mark.parametrize("prefix", [None, "^"])
def test_cached_fragment_tokenization_matches_full_text_tokenization(name, prefix):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    if prefix:
        reference_tokenizer.normalizer = normalizers.Prepend(prefix)
    rng = random.Random(0)
    symbols = [
        *"  \n\n\t\r'sAb1.Σ\u0301\u00a0\u2028\u3000\x1f\x7f\ufeff—",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        *("".join(rng.choices(symbols, k=30)) for _ in range(2000)),
    ]
    fragment_tokenizer = FragmentTokenizer(reference_tokenizer.to_str(), capacity=500)
    for start in range(0, len(texts), 100):
        ids, offsets = fragment_tokenizer.encode(pa.array(texts)[start : start + 100])
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[start : start + 100]
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
        assert len(fragment_tokenizer.known) <= 500


def decode_tokens(table: FrequencyTable, payload: bytes, checkpoint: dict) -> list[int]:
    segment = payload[
        checkpoint["offset"] : checkpoint["offset"] + checkpoint["n_bytes"]
    ]
    return table.decode(
        segment, checkpoint["states"], checkpoint["n_tokens"], checkpoint["crc32"]
    ).tolist()


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.integers(0, 70_000), min_size=1, max_size=60),
    st.integers(1, 20),
    st.integers(1, 9),
)
def test_each_checkpoint_decodes_independently(pattern, repeats, lanes):
    ids = np.array(pattern * repeats)
    table = FrequencyTable(normalize_frequencies(np.bincount(ids)))
    payload, checkpoints = table.encode(ids, lanes, checkpoint_steps=25)
    assert sum(checkpoint["n_tokens"] for checkpoint in checkpoints) == len(ids)
    for checkpoint in reversed(checkpoints):
        assert (
            decode_tokens(table, payload, checkpoint)
            == ids[checkpoint["first"] :][: checkpoint["n_tokens"]].tolist()
        )


def test_rare_tokens_keep_nonzero_normalized_frequency():
    frequencies = normalize_frequencies(np.array([10**15, 1, 0, 3]))
    assert frequencies.tolist() == [(1 << PRECISION) - 2, 1, 0, 1]


def test_encoded_size_is_near_entropy_and_corruption_is_detected():
    ids = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    counts = np.bincount(ids)
    table = FrequencyTable(normalize_frequencies(counts))
    payload, (checkpoint,) = table.encode(ids, 256, 1000)
    assert 8 * len(payload) < 1.01 * -np.log2(counts[ids] / len(ids)).sum()
    for corrupted_payload in (
        payload[:999] + bytes([payload[999] ^ 64]) + payload[1000:],
        payload[:-400],
    ):
        with pytest.raises(ValueError, match="damaged"):
            decode_tokens(table, corrupted_payload, checkpoint)
    with pytest.raises(ValueError, match="missing"):
        table.encode(np.flatnonzero(counts == 0), 1, 1000)


def test_edge_case_rows_round_trip_in_order_and_support_range_reads(spark, tmp_path):
    tokens_dir = str(tmp_path / "tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
        write_tokens(
            documents_df,
            tokens_dir,
            resolve_tokenizer_path(TOKENIZER),
            block_tokens=500,
            lanes=64,
            checkpoint_steps=100,
        )
    rows = read_documents(spark, tokens_dir).orderBy("start").collect()
    expected = [
        (doc_id, brute_force.pack_token_ids(brute_force.token_ids(text, TOKENIZER)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(expected)
    non_null_doc_ids = [row.doc_id for row in rows[3:]]
    assert non_null_doc_ids == sorted(non_null_doc_ids)
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    block_starts = pq.read_table(f"{tokens_dir}/blocks", columns=["start"])[
        "start"
    ].to_pylist()
    assert len(block_starts) > 5 and block_starts == sorted(block_starts)

    stream = b"".join(row.ids for row in rows)
    parts = sorted(read_range(spark, tokens_dir, 700, 30_001).collect())
    assert (
        parts[0].start == 700
        and b"".join(part.ids for part in parts) == stream[4 * 700 : 4 * 30_001]
    )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, []),
        str(tmp_path / "tokens"),
        resolve_tokenizer_path(TOKENIZER),
    )
    assert read_documents(spark, str(tmp_path / "tokens")).isEmpty()


def test_sample_corpus_round_trips(spark, sample_source):
    expected, start = [], 0
    for doc_id, text in read_sample_column(sample_source, "documents", "text").items():
        ids = brute_force.token_ids(text, TOKENIZER)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(brute_force.pack_token_ids(ids)))
        )
        start += len(ids)
    assert sorted(queries.token_stream(spark, sample_source).collect()) == expected


def test_cli_overwrites_existing_token_files(spark, tmp_path):
    for rows in ([(1, "first"), (2, "run")], [(3, "second")]):
        write_table(make_documents_df(spark, rows), str(tmp_path), "documents")
        main(["token_stream", "--source", str(tmp_path), "--output", str(tmp_path)])
    assert collect_column(read_documents(spark, f"{tmp_path}/tokens"), "doc_id") == [3]
    assert collect_column(
        read_table(spark, str(tmp_path), "token_stream"), "doc_id"
    ) == [3]
