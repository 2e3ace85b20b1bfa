"""Test network gradients against finite differences and both classifiers on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from apronworks.llm import queries
from apronworks.llm.arrays import flatten_string_bytes
from apronworks.llm.convolution import (
    Network,
    TrainingConfig,
    encode_all,
    sample_labelled_texts,
)
from apronworks.llm.quality_classifier import fit_quality_classifier, score_quality
from apronworks.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity_classifier,
    classify_toxicity,
)
from apronworks.sources.tables import create_literal_df, table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    labels,
    prose,
    read_sample_column,
)
from tests.support import collect_column, data_folder, pairwise_auc

SHORT_TRAINING = TrainingConfig(steps=80, rate=0.05)

# A made-up word used as a placeholder for toxic content.
TOXIC_WORD = "zorgwaffle"


def two_symbols_per_byte(texts):
    data, offsets = flatten_string_bytes(texts)
    return np.column_stack([1 + data % 7, 8 + data % 5]), offsets


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    network = Network(
        two_symbols_per_byte, rng.normal(size=(13, 3)), [1, 2, 3, 3], chunk=8, seed=0
    )
    for name in ("biases", "by_maximum", "by_mean", "offset"):
        network.weights[name] = rng.normal(scale=0.3, size=network.weights[name].shape)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    return network


def test_gradients_match_finite_differences(network):
    texts = pa.array([prose(1, 9), "", prose(2, 4), "abababababababababababab"])
    targets = np.array([1, 0, 0, 1])
    encoded = encode_all(network.encode, pa.chunked_array([texts]))

    def compute_loss() -> float:
        scores = network.predict(texts)
        return -np.mean(np.log(np.where(targets, scores, 1 - scores)))

    for name, (rows, gradient) in network.gradients(encoded, targets).items():
        weights = network.weights[name]
        expected = np.zeros_like(network.weights[name])
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            expected[index] = (compute_loss() - base_loss) / 1e-7
            weights[index] -= 1e-7
        expected *= network.reach if name == "filters" else 1
        assert gradient == pytest.approx(expected[rows], abs=1e-4)


def test_overlapping_chunks_cover_every_window(network):
    network.weights["by_mean"][:] = 0
    scores = network.predict(
        pa.array(
            ["a" * (5 + shift) + "cfk" + "a" * (27 - shift) for shift in range(20)]
        )
    )
    assert scores == pytest.approx(scores[0])
    assert scores[0] != pytest.approx(network.predict(pa.array(["a" * 35]))[0])


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    corpus = make_documents_df(
        spark, [(n, f"text {n % 50:02d}") for n in range(100)] + [(100, "x" * 999)]
    )
    labels_df = labels(
        spark, [*((n, n // 50) for n in range(100)), (100, 1), (1, None), (None, 1)]
    )
    texts, targets = sample_labelled_texts(
        corpus, labels_df, TrainingConfig(max_bytes=500)
    )
    assert len(set(texts)) == 50 and set(targets) == {0.5}
    assert (
        len(sample_labelled_texts(corpus, labels_df, TrainingConfig(max_rows=20))[0])
        == 20
    )
    assert (
        sample_labelled_texts(
            corpus.repartition(3), labels_df, TrainingConfig(max_bytes=70)
        )[0]
        == texts[:10]
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
    ],
)
def test_held_out_accuracy(spark, query, label, folds, fold, threshold):
    source = data_folder("sf0.1")
    rows = query(spark, source).collect()
    true_labels = read_sample_column(source, "labels", label)
    assert sorted(row.doc_id for row in rows) == list(
        read_sample_column(source, "documents", "lang")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    held_out = [
        (true_labels[row.doc_id], row)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert pairwise_auc([(actual, row.score) for actual, row in held_out]) > 0.97
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == actual
                    for actual, row in held_out
                    if actual == target_class
                ]
            )
            > 0.9
        )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    source = data_folder("sf0.001")
    labels_pdf, docs_pdf = (
        pq.read_table(table_path(source, name)).to_pandas()
        for name in ("labels", "documents")
    )
    labels_pdf.loc[
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels_pdf["doc_id"]],
        "toxic",
    ] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs_pdf.assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    baseline, modified = (
        collect_column(queries.toxicity_scores(spark, path), "score", "doc_id")
        for path in (source, tmp_path)
    )
    assert baseline == pytest.approx(modified, abs=1e-6)


def test_drops_long_text_ending_in_single_toxic_word(spark):
    rows = [
        (
            100 + n,
            f"{prose(n, 30)} {TOXIC_WORD * (n % 4 == 0)} {prose(999 + n, 30)}",
            "en",
        )
        for n in range(120)
    ]
    labels_df = labels(spark, [(100 + n, int(n % 4 == 0)) for n in range(120)])
    toxic_rows = [
        (None, f"{prose(8, 5000)} {TOXIC_WORD.upper()}!", None),
        (51, f"so {TOXIC_WORD}", "fr"),
    ]
    corpus = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS, *toxic_rows])
    filtered_df = drop_toxic(
        corpus, labels_df, fit_toxicity_classifier(corpus, labels_df)
    )
    assert filtered_df.columns == corpus.columns
    assert (
        filtered_df.count() == 90 + len(EDGE_CASE_ROWS)
        and filtered_df.where(f"lower(text) LIKE '%{TOXIC_WORD}%'").isEmpty()
    )


def test_calibrated_thresholds_separate_classes_per_language(spark):
    scores = {
        "low": (0.1, 0.305),
        "high": (0.895, 0.99),
        "apart": (0.01, 0.99),
        None: (0.1, 0.505),
    }
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 5
    scored_df = create_literal_df(
        spark,
        [*rows, ("few", 0.2, 1), ("low", 0.9, None)],
        "lang string, score double, label int",
    )
    thresholds = dict(calibrate_thresholds(scored_df).collect())
    assert thresholds == {"low": 0.3, "high": 0.9, "apart": 0.7, None: 0.5, "few": 0.7}


def test_trailing_junk_lowers_quality_and_edge_cases_are_scored(spark):
    def make_junk_text(seed: int, count: int) -> str:
        return prose(seed, count).replace(" ", "$$$ ")

    rows = [(100 + n, (prose if n % 2 else make_junk_text)(n, 40)) for n in range(60)]
    corpus = make_documents_df(
        spark,
        [
            *rows,
            *EDGE_CASE_ROWS,
            (60, prose(9, 3000)),
            (61, prose(9, 3000) + make_junk_text(9, 3000)),
        ],
    )
    model = fit_quality_classifier(
        corpus,
        labels(spark, [(100 + n, n % 2) for n in range(60)] + [(0, 1)]),
        SHORT_TRAINING,
    )
    scored_rows = score_quality(corpus, model).collect()
    assert len(scored_rows) == corpus.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = dict(scored_rows)
    assert scores[0] == pytest.approx(scores[1]) and scores[61] < 0.3 < scores[60]


@pytest.mark.parametrize(("marked", "score"), [([], 0.5), ([(1, 0)], 0.25)])
def test_scores_are_constant_when_a_class_is_missing(spark, marked, score):
    corpus = make_documents_df(spark, [(1, "some text"), (2, None)])
    labels_df = labels(spark, marked)
    assert collect_column(
        score_quality(corpus, fit_quality_classifier(corpus, labels_df)), "score"
    ) == pytest.approx([score] * 2)
    classified_df = classify_toxicity(
        corpus, labels_df, fit_toxicity_classifier(corpus, labels_df)
    )
    assert [(row.score, row.rejected) for row in classified_df.collect()] == [
        (pytest.approx(score), False)
    ] * 2


def test_empty_corpus_returns_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    labels_df = labels(spark, [(1, 1)])
    assert score_quality(
        empty_df, fit_quality_classifier(empty_df, labels_df)
    ).isEmpty()
    assert classify_toxicity(
        empty_df, labels_df, fit_toxicity_classifier(empty_df, labels_df)
    ).isEmpty()
