"""Test near-duplicate clustering against exact all-pairs Jaccard similarity."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from apronworks.llm import queries
from apronworks.llm.components import connected_components
from apronworks.llm.minhash import (
    compute_parity_bitmaps,
    build_shingle_sets,
    compute_signatures,
)
from apronworks.llm.near_duplicates import (
    LSHForestConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from apronworks.llm.work import stored
from apronworks.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_column,
)


def mutate_text(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{seed}"
    return " ".join(words)


def assert_matches_brute_force(clusters_df, texts: dict, threshold_percent: int):
    components = brute_force.near_duplicate_components(texts, threshold_percent)
    expected = [
        (
            doc_id,
            len(brute_force.shingles(text)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    ]
    assert sorted(clusters_df.collect()) == expected


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [prose(0, 400), mutate_text(prose(0, 400), 1, 9)]
    shingles_a, shingles_b = map(brute_force.shingles, texts)
    signatures = compute_signatures(
        *build_shingle_sets(pa.array(texts), 5), length=5000, seed=0
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=0.02
    )


def test_parity_hamming_distance_is_lower_bound_on_symmetric_difference():
    texts = [
        mutate_text(prose(0, 400), n_changes, n_changes)
        for n_changes in range(0, 200, 2)
    ]
    bitmaps = compute_parity_bitmaps(*build_shingle_sets(pa.array(texts), 5))
    shingle_sets = [*map(brute_force.shingles, texts)]
    hamming_distances = np.bitwise_count((bitmaps ^ bitmaps[0]).view(np.uint64)).sum(
        axis=1
    )
    difference_sizes = np.array(
        [len(shingles ^ shingle_sets[0]) for shingles in shingle_sets]
    )
    assert all(hamming_distances <= difference_sizes) and all(
        hamming_distances[:5] >= 0.8 * difference_sizes[:5]
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:count]) for count in (24, 21)] + [
        " ".join(words[30:stop]) for stop in (134, 118)
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(150, 290, 8)]
    texts += [
        "Short ONE",
        "short\none",
        "short one too",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), LSHForestConfig(percent=85)
    )
    assert_matches_brute_force(clusters_df, dict(enumerate(texts)), 85)
    assert [row.component_id for row in sorted(clusters_df.collect())[:22]] == [
        0,
        0,
        2,
        3,
    ] + [4] * 18


@pytest.mark.parametrize(
    "forest",
    [
        LSHForestConfig(),
        LSHForestConfig(trees=10, min_depth=1, max_depth=2, region_size=1),
    ],
)
def test_clusters_in_dense_lsh_regions_match_brute_force(spark, forest):
    base_text_a = prose(1, 120)
    base_text_b = prose(2, 120)
    boilerplate = prose(3, 70)
    texts = [mutate_text(base_text_a, seed, seed % 5) for seed in range(150)]
    texts += [mutate_text(base_text_b, seed, 2) for seed in range(150)]
    texts += [
        f"{boilerplate} {prose(100 + seed // 2, 10 + seed // 4)} end{seed}"
        for seed in range(150)
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)), forest),
        dict(enumerate(texts)),
        80,
    )


def test_keeps_one_row_per_cluster_regardless_of_doc_ids(spark):
    documents_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (None, prose(1, 121)), (70, prose(4, 121)), (None, None)],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = {*EDGE_CASE_ROWS, (70, prose(4, 121))} - {(None, prose(4, 120))}
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(expected)


@pytest.mark.parametrize("texts", [[], [None, ""], [prose(1, 50), prose(2, 50)]])
def test_unmatched_documents_form_singleton_clusters(spark, texts):
    assert_matches_brute_force(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts))),
        dict(enumerate(texts)),
        80,
    )


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, 1001 + node) for node in range(200)
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(170)]
    actual = dict(
        connected_components(
            create_literal_df(spark, edges, "a long, b long"), stored, 20
        ).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert actual.keys() == expected.keys()
    assert len({(actual[node], expected[node]) for node in actual}) == len(
        set(expected.values())
    )
    assert all(
        expected[component] == expected[node] for node, component in actual.items()
    )


def test_sample_corpus_matches_brute_force(spark, sample_source):
    assert_matches_brute_force(
        queries.near_duplicates(spark, sample_source),
        read_sample_column(sample_source, "documents", "text"),
        85,
    )
