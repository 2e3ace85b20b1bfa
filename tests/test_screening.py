"""Tests that the screening pre-filter affects only which rows are shuffled, never which are returned."""

from collections import Counter

import pytest

from apronworks.operators import screening
from apronworks.sources.keyed_table import KeyedTable
from apronworks.sources.tables import create_literal_df
from tests.support import physical_plan

SCHEMA = "value int, key string"


@pytest.fixture(
    autouse=True,
    params=[1, 16, screening.FILTER_WORDS],
    ids=["full", "crowded", "roomy"],
)
def filter_words(request, monkeypatch):
    monkeypatch.setattr(screening, "FILTER_WORDS", request.param)


def test_removes_only_exact_duplicates(spark):
    rows = [(n % 2, f"k{n % 400}") for n in range(700)] + [
        (5, "k1"),
        (None, None),
        (None, None),
        (1, None),
        (1, ""),
    ]
    deduplicated_df = screening.drop_exact_duplicates(
        create_literal_df(spark, rows, SCHEMA), ["key"]
    )
    assert Counter(deduplicated_df.collect()) == Counter(set(rows))


def test_upsert_replaces_only_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(
        create_literal_df(spark, [(0, f"k{n}") for n in range(400)], SCHEMA), 0
    )
    table.upsert(
        create_literal_df(spark, [(1, f"k{n}") for n in range(200, 500)], SCHEMA), 1
    )
    assert Counter(table.read().collect()) == Counter(
        (int(n >= 200), f"k{n}") for n in range(500)
    )


def test_finds_replaced_rows_without_broadcasting_changed_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(
        create_literal_df(spark, [(0, f"k{n}") for n in range(400)], SCHEMA), 0
    )
    table.upsert(
        create_literal_df(spark, [(1, f"k{n}") for n in range(200, 500)], SCHEMA), 1
    )
    assert "BroadcastHashJoin [key" not in physical_plan(table.read())
    assert "BroadcastHashJoin [key" not in physical_plan(table.replaced(since=0))
    assert Counter(table.replaced(since=0).collect()) == Counter(
        (0, f"k{n}") for n in range(200, 400)
    )
