"""Test text statistics against SQL and brute-force references, and the label model against known accuracies."""

import numpy as np
import pytest

from apronworks.llm import queries
from apronworks.llm.quality_rules import (
    RULES,
    STATISTICS,
    LabelModel,
    classify_quality,
    text_statistics,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    run_corpus_sql,
    read_sample_column,
)
from tests.support import assert_same, collect_column


def test_edge_case_statistics_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, "a b"),
        (61, "c a b"),
        (62, "c a b c"),
        (63, "a a a a"),
    ]
    stats_df = text_statistics(make_documents_df(spark, rows).coalesce(1)).select(
        "doc_id", *STATISTICS[:5]
    )
    assert_same(
        stats_df,
        [
            {"doc_id": doc_id} | brute_force.compute_text_stats(text)
            for doc_id, text in rows
        ],
    )


def test_sample_corpus_matches_reference_sql_and_labels(spark, sample_source):
    classified_df = queries.rule_verdicts(spark, sample_source)
    assert_same(
        classified_df.drop("kept", "quality"),
        run_corpus_sql(sample_source, "text_statistics"),
    )
    assert classified_df.filter("base_failed AND kept").isEmpty()
    true_labels = read_sample_column(sample_source, "labels", "quality")
    labeled_rows = [
        row
        for row in classified_df.filter("NOT base_failed").collect()
        if row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in labeled_rows
                    if true_labels[row.doc_id] == label
                ]
            )
            > 0.95
        )


def test_label_model_recovers_known_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_tolerates_one_negative_vote_but_rejects_low_quality_text(spark):
    # Synthetic low-quality texts, plus a good text whose only flaw is a repeated short line.
    low_quality_texts = [prose(seed, 150).replace(" ", " ### ") for seed in range(10)]
    repeated_line_text = prose(99, 300) + "\nla" * 9
    texts = [
        repeated_line_text,
        *low_quality_texts,
        *(prose(seed, 150) for seed in range(10, 70)),
    ]
    classified_df = classify_quality(make_documents_df(spark, enumerate(texts)))
    assert -1 in classified_df.filter("doc_id = 0").first().votes
    assert collect_column(classified_df.filter("NOT kept"), "doc_id", "doc_id") == list(
        range(1, 11)
    )


def test_classification_handles_edge_case_and_empty_input(spark):
    classified_df = classify_quality(make_documents_df(spark, EDGE_CASE_ROWS))
    assert classified_df.filter(
        "quality BETWEEN 0 AND 1 AND kept IS NOT NULL"
    ).count() == len(EDGE_CASE_ROWS)
    assert classified_df.filter("n_words = 0 AND (kept OR NOT base_failed)").isEmpty()
    assert classify_quality(make_documents_df(spark, [])).isEmpty()


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        classify_quality(make_documents_df(spark, []), RULES * 2)
