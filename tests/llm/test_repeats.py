"""Test suffix sorting and repeated span detection against brute-force references."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from apronworks.llm import queries
from apronworks.llm.repeats import find_repeats, remove_spans, remove_repeats
from apronworks.llm.suffixes import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    read_sample_column,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text("\0ab", max_size=6), st.integers(1, 30)), max_size=8),
    st.integers(1, 300),
)
def test_suffixes_are_sorted_to_requested_depth(runs, depth):
    data = "".join(pattern * count for pattern, count in runs).encode()
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    assert sorted(suffix_array) == list(range(len(data)))
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)


def test_in_place_pointer_updates_preserve_suffix_order():
    passages = [prose(seed, 30) for seed in range(20)]
    data = "".join(random.Random(0).choices(passages, k=500)).encode()
    prefixes = [
        data[start : start + 400]
        for start in sort_suffixes(np.frombuffer(data, np.uint8), 400)
    ]
    assert prefixes == sorted(prefixes)


def assert_matches_brute_force(spark, rows, width, **kwargs):
    repeats_df = find_repeats(make_documents_df(spark, rows), width, **kwargs)
    actual = repeats_df.select(
        "row.doc_id", "spans", remove_spans(col("bytes"), col("spans"))
    ).collect()
    expected = [
        (doc_id, tuple(spans), b"".join(brute_force.without_spans(text, spans)))
        for (doc_id, text), spans in zip(
            rows, brute_force.repeated_spans([text for _, text in rows], width)
        )
    ]
    assert Counter(
        (doc_id, tuple(map(tuple, spans)), remaining)
        for doc_id, spans, remaining in actual
    ) == Counter(expected)


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(spark, [*EDGE_CASE_ROWS, (60, "ab" * 150_000)], 400)


def test_repeat_must_reach_minimum_width_within_one_document(spark):
    exact_text, short_text, split_text = (
        prose(seed, 200).encode("ascii", "ignore").decode() for seed in (1, 2, 3)
    )
    texts = [
        f"<{exact_text[:400]}>",
        f"[{exact_text[:400]}]",
        f"<{short_text[:399]}>",
        f"[{short_text[:399]}]",
    ]
    texts += [
        prose(4, 100) + split_text[:200],
        split_text[200:400] + prose(5, 100),
        split_text[:400],
        "y" * 400,
        "z" * 401,
    ]
    repeats_df = find_repeats(
        make_documents_df(spark, enumerate(texts)).coalesce(1)
    ).filter("size(spans) > 0")
    assert sorted(repeats_df.select("row.doc_id", "spans").collect()) == [
        (0, [(1, 401)]),
        (1, [(1, 401)]),
        (8, [(0, 401)]),
    ]


@pytest.mark.parametrize(
    ("width", "grams", "bucket_bytes"),
    [(12, (4, 8), 10**6), (12, (4, 8), 200), (12, (), 5000), (1, (), 5000)],
)
def test_dense_repeats_match_brute_force_across_bucket_settings(
    spark, width, grams, bucket_bytes
):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("abé", [5, 5, 1], k=rng.randint(0, 90))) for _ in range(80)
    ]
    rows = [*enumerate([*texts, *texts[:5], "unique"]), (7, texts[7])]
    assert_matches_brute_force(
        spark, rows, width, grams=grams, bucket_bytes=bucket_bytes
    )


def test_handles_bucket_skew_from_frequent_passage(spark):
    frequent_passage = prose(0, 120)
    short_passage = prose(1, 60)
    texts = [
        f"{prose(100 + n, 70)}{frequent_passage if n % 3 else short_passage}{prose(300 + n, 70)}"
        for n in range(90)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 400, bucket_bytes=8000)


def test_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    # The accented letters after the passage share their first UTF-8 byte; those before it share their last.
    passage = prose(0, 120)
    rows = [
        (1, f"one ä{passage}é end"),
        (2, f"two Ť{passage}è fin"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "fine"),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = remove_repeats(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "one  end"),
        (2, "two  fin"),
        *rows[3:],
    ]


def test_counts_words_in_span_that_splits_multibyte_characters(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    documents_df = make_documents_df(
        spark,
        [
            (1, f"one ä{passage}é end"),
            (2, f"two Ť{passage}è fin"),
            (3, passage),
            (4, None),
        ],
    )
    deduplicated_df = remove_repeats(documents_df, min_words=51, grams=(40, 80))
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "one  end"),
        (2, "two  fin"),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_source):
    texts = read_sample_column(sample_source, "documents", "text")
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force.repeated_spans(list(texts.values()), 400)
    ):
        n_bytes = len(text.encode())
        remaining = b"".join(brute_force.without_spans(text, spans))
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert sorted(queries.repeated_passages(spark, sample_source).collect()) == expected


def test_reports_repeats_for_both_byte_and_word_thresholds(spark, tmp_path):
    above_threshold, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(n_words))
        for letter, n_words in (("w", 51), ("v", 50))
    )
    long_word = "-".join(map(str, range(200)))
    texts = [
        *(
            f"{prefix}{passage}{suffix}"
            for passage in (above_threshold, below_threshold, long_word)
            for prefix, suffix in ("<>", "[]")
        ),
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.repeats_by_bytes_and_words(spark, str(tmp_path)).collect())
    assert [row[:5] for row in rows] == sorted(
        queries.repeated_passages(spark, str(tmp_path)).collect()
    )
    expected = (
        [(0, len(above_threshold), 1)] * 2
        + [(0, 0, 0)] * 2
        + [(len(long_word), len(long_word), 1)] * 2
        + [(0, 0, 0)]
    )
    assert [
        (row.n_removed, row.n_passage_bytes, row.n_passages) for row in rows
    ] == expected
