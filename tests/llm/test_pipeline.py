"""Validate each pipeline stage against the output of the previous stage."""

from collections import Counter
from string import ascii_letters

import pytest

import corpus_pipeline
from apronworks.llm.queries import PACKING_TOKENIZER
from apronworks.sources.tables import read_table, write_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    labels,
    read_sample_column,
)


def run_stages(spark, source_dir: str, output_dir: str) -> dict:
    corpus_pipeline.run(spark, source_dir, output_dir)
    stage_dfs = {
        name: read_table(spark, output_dir, name) for name, _ in corpus_pipeline.STAGES
    }
    *document_dfs, _ = stage_dfs.values()
    assert all(
        df.dtypes == read_table(spark, source_dir, "documents").dtypes
        for df in document_dfs
    )
    return {name: df.collect() for name, df in stage_dfs.items()}


@pytest.fixture(scope="module")
def after(spark, sample_source, tmp_path_factory):
    return run_stages(spark, sample_source, str(tmp_path_factory.mktemp("pipeline")))


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(sample_source, after):
    retained_ids = {row.doc_id for row in after["toxicity"]}
    toxicity_labels = read_sample_column(sample_source, "labels", "toxic")
    confusion_matrix = Counter(
        (toxic, doc_id in retained_ids) for doc_id, toxic in toxicity_labels.items()
    )
    assert (
        confusion_matrix[1, False] > 8 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 100 * confusion_matrix[0, False]
    )


def test_deduplication_keeps_first_document_per_cluster(after):
    components = brute_force.near_duplicate_components(
        {row.doc_id: row.text for row in after["toxicity"]}, 80
    )
    assert sorted(after["near_duplicates"]) == sorted(
        row for row in after["toxicity"] if row.doc_id in components.values()
    )


def test_removes_repeated_passages(after):
    rows = after["near_duplicates"]
    remaining_texts = {
        row.doc_id: "".join(
            segment.decode(errors="ignore")
            for segment in brute_force.without_spans(row.text, spans)
        )
        for row, spans in zip(
            rows, brute_force.long_repeated_spans([row.text for row in rows], 400, 51)
        )
    }
    expected = {doc_id: text for doc_id, text in remaining_texts.items() if text}
    assert {row.doc_id: row.text for row in after["repeated_passages"]} == expected
    assert all(
        row.n_chars == len(row.text)
        for row in after["repeated_passages"] + after["mixing"]
    )


def test_removes_only_repeats_of_at_least_51_words_or_400_bytes(spark):
    # Synthetic passages. The first has the minimum length for 51 words: 101 bytes.
    digits = "".join(map(str, range(1000, 1200)))
    long_passages = [
        " ".join(ascii_letters[:51]),
        "\t\n".join(f"é{n}" for n in range(51)),
        digits[:400],
    ]
    short_passages = [
        " ".join(f"w{n}" for n in range(50)),
        "\u00a0".join(f"v{n}" for n in range(60)),
        digits[400:799],
    ]
    text_parts = [
        (f"{2 * n}< ", passage, f" >{2 * n}")
        for n, passage in enumerate(long_passages + short_passages)
    ]
    text_parts += [
        (f"{2 * n + 1}[", passage, f"]{2 * n + 1}")
        for n, passage in enumerate(long_passages + short_passages)
    ]
    deduplicated_df = corpus_pipeline.remove_repeats(
        spark, make_documents_df(spark, enumerate(map("".join, text_parts))), ""
    )
    expected = [
        prefix + ("" if passage in long_passages else passage) + suffix
        for prefix, passage, suffix in text_parts
    ]
    assert deduplicated_df.orderBy("doc_id").select("text", "n_chars").collect() == [
        (text, len(text)) for text in expected
    ]


def test_deduplicated_documents_share_no_51_word_passage(after):
    document_frequencies = Counter()
    for row in after["repeated_passages"]:
        words = brute_force.split_words(row.text)
        document_frequencies.update(
            {" ".join(words[start : start + 51]) for start in range(len(words) - 50)}
        )
    assert max(document_frequencies.values()) == 1


def test_source_word_counts_match_mix_targets(after):
    input_sizes, mixed_sizes = Counter(), Counter()
    for word_counts, stage in (
        (input_sizes, "repeated_passages"),
        (mixed_sizes, "mixing"),
    ):
        for row in after[stage]:
            word_counts[row.source] += len(brute_force.split_words(row.text))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(input_sizes))}
    assert mixed_sizes == pytest.approx(
        brute_force.capped_targets(input_sizes, weights, 1.5, 2), abs=64
    )


def test_packing_preserves_token_counts(after):
    expected, actual = Counter(), Counter()
    for row in after["mixing"]:
        expected[row.doc_id] += len(brute_force.token_ids(row.text, PACKING_TOKENIZER))
    for row in after["packing"]:
        actual[row.doc_id] += len(row.ids) // 4
        assert row.offset + row.length <= 2048
    assert actual == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    documents_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    write_table(documents_df, str(tmp_path), "documents")
    write_table(
        labels(spark, [(3, 0), (4, None), (None, 1)]).toDF("doc_id", "toxic"),
        str(tmp_path),
        "labels",
    )
    stage_outputs = run_stages(spark, str(tmp_path), str(tmp_path / "output"))
    assert (len(stage_outputs["toxicity"]), len(stage_outputs["near_duplicates"])) == (
        len(rows),
        len(set(rows)),
    )
    assert {row.doc_id for row in stage_outputs["packing"]} == {
        row.doc_id for row in stage_outputs["mixing"]
    }
    assert bool(stage_outputs["packing"]) == bool(rows)
