import datetime
import hashlib
import json
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array

from apronworks import functions as fn
from apronworks.functions.columns import NULL_KEY_PART
from apronworks.functions.distributions import (
    chi_square_tail,
    t_p_value,
    two_sided_t_tail,
)
from apronworks.session import session_settings
from apronworks.sources.tables import create_literal_df


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


def test_iso_time_parses_only_complete_timestamps_without_timezone(spark):
    valid = {
        "2024-02-29T23:59:59": datetime.datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-29 00:00:00.000001": datetime.datetime(2024, 2, 29, microsecond=1),
        "2024-02-29T00:00:00.5": datetime.datetime(2024, 2, 29, microsecond=500_000),
    }
    invalid = [
        None,
        "",
        "2024-02-29",
        "2023-02-29T00:00:00",
        "0000-01-01T00:00:00",
        "2024-2-9T00:00:00",
        "2024-02-29T24:00:00",
        "2024-02-29T23:59:60",
        "2024-02-29T10:00",
        "2024-02-29T10:00:0Z",
        "2024-02-29T10:00:00Z",
        "2024-02-29T10:00:00.",
        "2024-02-29T10:00:00.1234567",
        " 2024-02-29T10:00:00",
        "2024-02-29T10:00:00\n",
    ]
    parsed = evaluate(spark, fn.iso_time("text"), "text string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_iso_date_parses_only_strict_iso_dates(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-02",
        "2024-2-9",
        "2024-02-29T00:00:00",
        "2024-02-29 ",
    ]
    parsed = evaluate(spark, fn.iso_date("text"), "text string", inputs)
    assert parsed == [datetime.date(2024, 2, 29), *[None] * 5]


@pytest.mark.parametrize(
    ("unit", "start", "end", "crossed"),
    [
        ("minute", "2024-01-01 10:00:59", "2024-01-01 10:01:00", 1),
        ("minute", "2024-01-01 10:00:00", "2024-01-01 10:00:59", 0),
        ("minute", "1969-12-31 23:59:30", "1970-01-01 00:00:30", 1),
        ("day", "2024-01-31 23:59:59", "2024-02-01 00:00:00", 1),
        ("month", "2024-01-31 00:00:00", "2024-02-01 00:00:00", 1),
        ("month", "2024-01-03 00:00:00", "2021-08-15 00:00:00", -29),
    ],
)
def test_boundary_diff_counts_boundaries_not_whole_units(
    spark, unit, start, end, crossed
):
    difference = fn.boundary_diff(unit, fn.iso_time("a"), fn.iso_time("b"))
    assert evaluate(spark, difference, "a string, b string", [(start, end)]) == [
        crossed
    ]


def test_boundary_diff_rejects_an_unknown_unit(spark):
    with pytest.raises(ValueError, match="fortnight"):
        fn.boundary_diff("fortnight", "a", "b")


def test_time_functions_ignore_session_timezone_and_dst(spark):
    start, end = fn.iso_time("a"), fn.iso_time("b")
    differences = array(
        fn.boundary_diff("minute", start, end),
        fn.epoch_micros(end) - fn.epoch_micros(start),
    )
    dst_rows = [("2024-03-10 01:30:00", "2024-03-10 02:30:00.000001")]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, differences, "a string, b string", dst_rows) == [
            [60, 3_600_000_001]
        ]


def test_cents_to_dollars_returns_exact_decimals(spark):
    dollars = evaluate(
        spark, fn.cents_to_dollars("c"), "c bigint", [1, -250, 999_999_999_999, None]
    )
    assert dollars == [
        Decimal("0.01"),
        Decimal("-2.50"),
        Decimal("9999999999.99"),
        None,
    ]


def test_safe_ratio_is_null_on_zero_and_rounds_half_up(spark):
    ratios = evaluate(
        spark,
        fn.safe_ratio("a", "b", 4),
        "a int, b int",
        [(1, 0), (1, 32), (2469, 20000)],
    )
    assert ratios == [None, 0.0313, 0.1235]


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    keys = evaluate(
        spark,
        fn.surrogate_key("a", "b"),
        "a string, b string",
        [("é", ""), ("é", None)],
    )
    assert keys == [
        hashlib.md5(text.encode()).hexdigest() for text in ("é-", f"é-{NULL_KEY_PART}")
    ]


def test_flag_is_never_null(spark):
    assert evaluate(spark, fn.flag("a", "x"), "a string", ["x", "X", None]) == [
        True,
        False,
        False,
    ]


def test_parse_object_nulls_only_the_field_with_a_type_mismatch(spark):
    parsed = fn.parse_object("doc", "a int, b int")
    pairs = evaluate(
        spark, array(parsed["a"], parsed["b"]), "doc string", ['{"a": [{}], "b": 2} ']
    )
    assert pairs == [[None, 2]]


def _is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_parse_object_accepts_only_well_formed_json_objects(spark):
    # The corrupted documents are synthetic and include every prefix and suffix, plus trailing content.
    valid_doc = '{"s": {"x": 1.5, "y": "\\u00e9"}, "skipped": [1, {"z": "}"}], "a": 7, "m": "q\\"r"}'
    docs = [
        part
        for offset in range(len(valid_doc) + 1)
        for part in (valid_doc[:offset], valid_doc[offset:])
    ]
    docs += [
        valid_doc + suffix
        for suffix in (
            " \n",
            " x",
            "}",
            "]",
            ",",
            valid_doc,
            f",{valid_doc}",
            f",{valid_doc}]",
        )
    ]
    docs += [
        "null",
        "5",
        '"{}"',
        "[]",
        f"[{valid_doc}]",
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        "{}",
    ]
    rng = random.Random(1)
    for _ in range(1500):
        position = rng.randrange(len(valid_doc))
        docs.append(
            valid_doc[:position]
            + rng.choice(["", *'{}[]",:x\\ '])
            + valid_doc[position + rng.randrange(3) :]
        )
    is_parsed = fn.parse_object(
        "doc", "s struct<x double, y double>, a int, m string"
    ).isNotNull()
    results = evaluate(spark, is_parsed, "doc string", docs)
    assert [
        doc for doc, accepted in zip(docs, results) if accepted != _is_json_object(doc)
    ] == []


def _integrate(density, low: float, high: float) -> float:
    nodes, weights = np.polynomial.legendre.leggauss(400)
    return (
        float(weights @ density(low + (nodes + 1) * (high - low) / 2))
        * (high - low)
        / 2
    )


@pytest.mark.parametrize("dof", [1, 2.5, 30, 195.04, 99_000, 101_000, 1e12])
@pytest.mark.parametrize("t", [0, 1e-4, -0.95, 2.2, 7])
def test_t_tail_equals_the_integral_of_the_density(t, dof):
    # With t = sqrt(dof) * tan(angle), the density is proportional to cos(angle) ** (dof - 1).
    def density(angle):
        return np.exp(-(dof - 1) / 2 * np.log1p(np.tan(angle) ** 2))

    central_mass = _integrate(density, 0, math.atan(abs(t) / math.sqrt(dof)))
    total_mass = _integrate(density, 0, min(math.pi / 2, 12 / math.sqrt(dof)))
    assert two_sided_t_tail(t, dof) == pytest.approx(
        1 - central_mass / total_mass, abs=2e-10
    )


@pytest.mark.parametrize("dof", [1, 2, 3, 8, 41])
@pytest.mark.parametrize("statistic", [0.02, 3.24, 45])
def test_chi_square_tail_equals_the_integral_of_the_density(statistic, dof):
    def chi_density(root):
        return (
            root ** (dof - 1)
            * np.exp(-root * root / 2)
            / 2 ** (dof / 2 - 1)
            / math.gamma(dof / 2)
        )

    cdf = _integrate(chi_density, 0, math.sqrt(statistic))
    assert chi_square_tail(statistic, dof) == pytest.approx(1 - cdf, abs=1e-11)


def test_p_value_is_null_for_a_null_input(spark):
    rows = [(1.0, 1.0), (None, 3.0), (1.0, None)]
    values = evaluate(spark, t_p_value("t", "dof"), "t double, dof double", rows)
    assert values == [pytest.approx(0.5), None, None]
