import pytest

from apronworks.plans.models import FLEET_MODELS, SHOP_MODELS, get_declared_checks
from apronworks.quality import queries
from apronworks.quality.checks import (
    AcceptedValues,
    Balance,
    Expression,
    NotNull,
    Relationship,
    Unique,
    quality_report,
)
from apronworks.quality.profiles import compute_control_totals
from apronworks.sources.tables import create_literal_df

EXPECTED_FAILURE_COUNTS = [
    (Unique("id"), 2),
    (NotNull("id"), 2),
    (AcceptedValues("id", ["a"]), 2),
    (Relationship("id", "parents", "key"), 3),
    (Relationship("id", "parents", "key", allow_null=False), 5),
    (Expression("small", "n < 2"), 3),
    (Balance("is_one", "n + 1", "2"), 3),
]


@pytest.fixture(scope="module")
def relations(spark):
    faulty_rows = [
        ("a", 1),
        ("a", 2),
        ("A", 1),
        ("", None),
        ("", 3),
        (None, 1),
        (None, 4),
    ]
    return {
        "faulty": create_literal_df(spark, faulty_rows, "id string, n int"),
        "clean": create_literal_df(spark, [("a", 1)], "id string, n int"),
        "parents": create_literal_df(
            spark, [("a",), ("a",), ("b",), (None,)], "key string"
        ),
    }


@pytest.mark.parametrize(("check", "failures"), EXPECTED_FAILURE_COUNTS)
def test_reported_failure_counts_match_failing_rows(relations, check, failures):
    report_df = quality_report(relations, [("faulty", check), ("clean", check)])
    assert sorted(report_df.select("relation", "failures", "passed").collect()) == [
        ("clean", 0, True),
        ("faulty", failures, False),
    ]
    assert check.offenders(relations["faulty"], relations).count() == failures
    assert check.offenders(relations["clean"], relations).isEmpty()


def test_all_checks_are_declared():
    assert (
        len(get_declared_checks(FLEET_MODELS)),
        len(get_declared_checks(SHOP_MODELS)),
    ) == (11, 27)


def test_null_foreign_keys_fail_when_allow_null_is_false(spark, messy_source):
    lenient_df = queries.orphaned_rows(spark, messy_source)
    strict_only_df = queries.orphaned_rows(
        spark, messy_source, allow_null=False
    ).exceptAll(lenient_df)
    assert strict_only_df.select("value").distinct().collect() == [(None,)]


def test_control_totals_by_type(spark):
    schema = "text string, n long, yes boolean, rate double"
    rows = [("é😀", 5, True, 0.5), ("é😀", -2, False, 0.5), (None, None, True, None)]
    tables = {
        "t": create_literal_df(spark, rows, schema),
        "empty": create_literal_df(spark, [], "text string"),
    }
    assert set(compute_control_totals(tables).collect()) == {
        ("t", "text", 3, 1, 1, 4),
        ("t", "n", 3, 1, 2, 3),
        ("t", "yes", 3, 0, 2, 2),
        ("t", "rate", 3, 1, 1, None),
        ("empty", "text", 0, 0, 0, 0),
    }
