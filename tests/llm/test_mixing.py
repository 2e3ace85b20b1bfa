"""Test mixing invariants and compare targets and quotas with brute-force references."""

import re
from collections import Counter, defaultdict

import pytest

from apronworks.llm import queries
from apronworks.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
    allocate_shard_quotas,
)
from apronworks.session import session_settings
from apronworks.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    read_sample_column,
)
from tests.support import physical_plan, override_segment_size

RECIPE = MixConfig(scale=1.5, max_epochs=2, block_words=10, shards=4)
SOURCES = ["hot", "hot", "hot", "b", "É", None, "Z"]
ROWS = [
    (doc_id, prose(doc_id, 5 + doc_id * 7 % 90), "en", SOURCES[doc_id % 7])
    for doc_id in range(210)
]


def make_weights_df(spark, **weights):
    return create_literal_df(
        spark, list(weights.items()), "source string, weight double"
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(spark, ROWS)


@pytest.fixture(scope="module")
def weights(corpus):
    return assign_cyclic_weights(corpus, (5, 2, 1))


@pytest.fixture(scope="module")
def plan(corpus, weights):
    return plan_mix(corpus, weights, RECIPE)


def test_weights_cycle_by_code_point_with_null_last(weights):
    assert dict(weights.collect()) == {"Z": 5, "b": 2, "hot": 1, "É": 5, None: 2}


def test_shard_quotas_match_highest_averages_allocation(spark):
    targets = {
        "a": 5310.0,
        "b": 2400.0,
        "c": 2400.0,
        "d": 37.5,
        "e": 4.0,
        "f": 15.0,
        "g": 15.0,
    }
    targets_df = create_literal_df(
        spark, list(targets.items()), "source string, target double"
    )
    allocation = brute_force.allocate_seats(targets, 1018)
    with override_segment_size(spark, 5):
        quotas = allocate_shard_quotas(
            targets_df, MixConfig(block_words=10, shards=7)
        ).collect()
    assert len(quotas) == 49
    for source, shard, first_block, quota in quotas:
        start = shard * 1018 // 7
        stop = (shard + 1) * 1018 // 7
        assert (first_block, quota) == (
            allocation[:start].count(source),
            allocation[start:stop].count(source),
        )


def test_sample_corpus_mix_is_within_one_block_of_capped_targets(spark, sample_source):
    sources, texts = (
        read_sample_column(sample_source, "documents", name)
        for name in ("source", "text")
    )
    rows = queries.source_mix(spark, sample_source).collect()
    sizes = Counter()
    sampled_words = Counter()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        assert (
            0
            <= row.taken
            <= 2 * row.size
            == 2 * len(brute_force.split_words(texts[row.doc_id]))
        )
        sizes[sources[row.doc_id]] += row.size
        sampled_words[sources[row.doc_id]] += row.taken
    source_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))
    }
    targets = brute_force.capped_targets(sizes, source_weights, 1.5, 2)
    for row in rows:
        source = sources[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_words[source] - row.target) <= queries.MIX_CONFIG.block_words


def test_each_shard_preserves_source_proportions(plan):
    shard_word_counts = defaultdict(Counter)
    targets = {}
    for row in plan.collect():
        targets[row.row.source] = row.target
        positions = [
            (part.epoch, word_index)
            for part in row.slices
            for word_index in range(part.start, part.stop)
        ]
        assert len(set(positions)) == len(positions) == row.taken and all(
            word_index < row.size for _, word_index in positions
        )
        for part in row.slices:
            shard_word_counts[part.shard][row.row.source] += part.stop - part.start
    for shard in range(4):
        assert shard_word_counts[shard] == pytest.approx(
            {source: target / 4 for source, target in targets.items()}, abs=20
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, corpus, weights, plan):
    def collect_word_counts(plan_df):
        return dict(plan_df.select("row.doc_id", "taken").collect())

    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 3}
    ), override_segment_size(spark, 1):
        assert collect_word_counts(
            plan_mix(corpus.repartition(5), weights, RECIPE)
        ) == collect_word_counts(plan)
    assert collect_word_counts(
        plan_mix(corpus, weights, MixConfig(1.5, 2, 10, 4, seed=1))
    ) != collect_word_counts(plan)


def test_mixed_documents_match_planned_word_counts_without_python_udfs(
    corpus, weights, plan
):
    mixed_df = mix_documents(corpus, weights, RECIPE)
    word_counts = Counter()
    assert mixed_df.columns == corpus.columns
    for row in mixed_df.collect():
        assert ROWS[row.doc_id][1].startswith(row.text)
        word_counts[row.doc_id] += len(brute_force.split_words(row.text))
    assert word_counts == Counter(dict(plan.select("row.doc_id", "taken").collect()))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(mixed_df)
    )


def test_skips_unweighted_sources_and_respects_fractional_max_epochs(spark, corpus):
    plan_df = plan_mix(
        corpus,
        make_weights_df(spark, b=1.0, Z=0.0, absent=9.0),
        MixConfig(scale=5, max_epochs=1.5, block_words=1),
    )
    for source, size, sampled_words in (
        plan_df.groupBy("row.source").sum("size", "taken").collect()
    ):
        assert sampled_words == (int(1.5 * size) if source == "b" else 0)


def test_mix_includes_every_edge_case_row(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    plan_rows = plan_mix(
        documents_df,
        assign_cyclic_weights(documents_df, [1]),
        MixConfig(scale=2, max_epochs=2, block_words=1),
    ).collect()
    expected = [
        (doc_id, 2 * len(brute_force.split_words(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((row.row.doc_id, row.taken) for row in plan_rows) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_samples_no_words(spark, rows):
    documents_df = make_documents_df(spark, rows)
    plan_df = plan_mix(documents_df, assign_cyclic_weights(documents_df, [1]), RECIPE)
    assert plan_df.select("size", "target", "taken").collect() == [(0, 0, 0)] * len(
        rows
    )
