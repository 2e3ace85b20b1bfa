"""Tests for Merkle tree hashing, similarity and diffs."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from apronworks.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    diff_fingerprints,
    merkle_tree,
)
from apronworks.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import physical_plan

PARAGRAPHS = [f"Paragraph number {i}." for i in range(60)]


def compute_merkle_root(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        leaves = [
            digest("sentence", sentence)
            for sentence in re.split("(?<=[.!?] )", f"{paragraph}\n")
        ]
        sections[-1].append(digest("paragraph", *leaves))
        if not paragraph or sections[-1][-1] < "4":
            sections.append([])
    return digest(
        "text", *(digest("section", *leaves) for leaves in sections if leaves)
    )


def test_edge_case_root_hashes_match_reference_without_python_udfs(spark):
    rows = [*EDGE_CASE_ROWS, (60, "\n" * 20_000)]
    trees_df = fingerprint_documents(
        make_documents_df(spark, rows).repartition(2)
    ).select("doc_id", "hash")
    assert Counter(map(tuple, trees_df.collect())) == Counter(
        (doc_id, compute_merkle_root(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(trees_df))


@pytest.mark.parametrize(
    ("one", "other", "expected"),
    [
        (None, "", 1),
        ("abc", "abd", 0),
        ("aaaaa\nb", "aaaaa\nc", 0.75),
        ("aaa\nbbb", "bbb\naaa\naaa", 1),
        ("aaa", "aaa\nbbb\nccc", 0.5),
        ("One. Two! Six.", "One. Ten? Six.", 2 / 3),
    ],
)
def test_similarity_is_fraction_of_characters_in_shared_sentences(
    spark, one, other, expected
):
    pair_df = create_literal_df(spark, [(one, other)], "one string, other string")
    assert (
        pair_df.select(
            tree_similarity(merkle_tree(col("one")), merkle_tree(col("other")))
        ).first()[0]
        == expected
    )


def test_inserting_paragraph_changes_at_most_one_section_hash(spark):
    texts = [
        "\n".join(PARAGRAPHS),
        "\n".join([*PARAGRAPHS[:3], "New.", *PARAGRAPHS[3:]]),
    ]
    trees_df = fingerprint_documents(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    old_hashes, new_hashes = (
        set(row.hash) for row in trees_df.select("sections.hash").collect()
    )
    assert len(old_hashes) > 8 and len(old_hashes - new_hashes) <= 1


def test_diff_reports_added_and_removed_paragraphs(spark):
    text = "\n".join(PARAGRAPHS)
    edited_text = "\n".join(
        ["Title", *PARAGRAPHS[:20], "Changed.", *PARAGRAPHS[21:40], *PARAGRAPHS[41:]]
    )
    old_rows = [(1, text), (1, text), (2, text), (3, "gone"), (None, None)]
    new_rows = [(1, edited_text), (2, text), (None, "\nnew")]
    diff_df = diff_fingerprints(
        *(
            fingerprint_documents(make_documents_df(spark, rows))
            for rows in (old_rows, new_rows)
        )
    )
    assert diff_df.drop("section").orderBy(
        "doc_id", "change", "paragraph"
    ).collect() == [
        (None, "added", 1, 4),
        (1, "added", 0, 6),
        (1, "added", 21, 9),
        (1, "removed", 20, 21),
        (1, "removed", 40, 21),
        (3, "removed", 0, 5),
    ]


def test_empty_input_returns_empty_diff(spark):
    trees_df = fingerprint_documents(make_documents_df(spark, []))
    assert diff_fingerprints(trees_df, trees_df).isEmpty()
