"""Tests that the significance tests match known values and brute-force results over the outcome rows."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col

from apronworks.functions.distributions import chi_square_tail, two_sided_t_tail
from apronworks.plain_sql import render_sql
from apronworks.sources.tables import create_literal_df
from apronworks.stats import queries
from apronworks.stats.labels import with_median_label
from apronworks.stats.protocols import ARMS, ab_report
from apronworks.stats.roc import roc_auc
from apronworks.stats.significance import chi_square_test, welch_t_test, wilson_interval
from tests.support import assert_same, collect_column, pairwise_auc, run_plain_sql

OUTCOME_SCHEMA = "maintenance_protocol string, failed int, avg_severity double"


def welch_by_hand(outcomes: list[dict]) -> dict:
    result, variance_terms = {}, []
    for arm, protocol in ARMS.items():
        values = [
            row["avg_severity"]
            for row in outcomes
            if row["maintenance_protocol"] == protocol
        ]
        values = [value for value in values if value is not None]
        result |= {
            f"{arm}_n": len(values),
            f"{arm}_mean": statistics.mean(values) if values else None,
        }
        if len(values) > 1:
            variance_terms.append(
                (statistics.variance(values) / len(values), len(values) - 1)
            )
    if len(variance_terms) < 2:
        return result | dict.fromkeys(["t_statistic", "dof", "p_value", "significant"])
    variance = sum(squared_se for squared_se, _ in variance_terms)
    t = (result["predictive_mean"] - result["standard_mean"]) / math.sqrt(variance)
    dof = variance**2 / sum(
        squared_se**2 / arm_dof for squared_se, arm_dof in variance_terms
    )
    p = two_sided_t_tail(t, dof)
    return result | {
        "t_statistic": t,
        "dof": dof,
        "p_value": p,
        "significant": p < 0.05,
    }


def chi_square_by_hand(outcomes: list[dict]) -> dict:
    pairs = [(row["maintenance_protocol"], row["failed"]) for row in outcomes]
    protocol_counts, label_counts = (Counter(values) for values in zip(*pairs))
    dof = (len(protocol_counts) - 1) * (len(label_counts) - 1)
    statistic = 0.0
    for protocol in protocol_counts:
        for label in label_counts:
            expected = protocol_counts[protocol] * label_counts[label] / len(pairs)
            deviation = abs(pairs.count((protocol, label)) - expected) - (
                0.5 if dof == 1 else 0
            )
            statistic += max(deviation, 0) ** 2 / expected
    p = chi_square_tail(statistic, dof)
    return {
        "n": len(pairs),
        "dof": dof,
        "statistic": statistic,
        "p_value": p,
        "significant": p < 0.05,
    }


def compute_expected_per_type(reference_fn, outcomes: list[dict]) -> list[dict]:
    return [
        {"component_type": component_type}
        | reference_fn(
            [row for row in outcomes if row["component_type"] == component_type]
        )
        for component_type in {row["component_type"] for row in outcomes} - {None}
    ]


@pytest.mark.parametrize("tables", ["messy_source", "sample_source", "empty_source"])
def test_significance_per_component_type_matches_brute_force(spark, request, tables):
    source = request.getfixturevalue(tables)
    outcomes = run_plain_sql(source, render_sql("component_outcomes"))
    assert_same(
        queries.severity_t_tests(spark, source),
        compute_expected_per_type(welch_by_hand, outcomes),
    )
    with_protocol = [
        outcome for outcome in outcomes if outcome["maintenance_protocol"] is not None
    ]
    assert_same(
        queries.failure_chi_square_tests(spark, source),
        compute_expected_per_type(chi_square_by_hand, with_protocol),
    )


def test_ab_report_matches_brute_force(spark, messy_source):
    outcomes = run_plain_sql(messy_source, render_sql("component_outcomes"))
    ab_outcomes = [
        outcome
        for outcome in outcomes
        if outcome["maintenance_protocol"] in ARMS.values()
    ]
    welch = welch_by_hand(ab_outcomes)
    chi_square = chi_square_by_hand(ab_outcomes)
    report = ab_report(queries.component_outcomes(spark, messy_source)).first()
    mean_difference = welch["standard_mean"] - welch["predictive_mean"]
    assert report[8:11] == pytest.approx(
        (mean_difference, welch["t_statistic"], welch["p_value"])
    )
    assert report[12:14] == pytest.approx(
        (chi_square["statistic"], chi_square["p_value"])
    )
    for arm, protocol in ARMS.items():
        labels = [
            outcome["failed"]
            for outcome in ab_outcomes
            if outcome["maintenance_protocol"] == protocol
        ]
        assert (report[f"{arm}_n"], report[f"{arm}_rate"]) == (
            len(labels),
            sum(labels) / len(labels),
        )
    assert report.absolute_reduction == abs(
        report.standard_rate - report.predictive_rate
    )


def test_metrics_that_depend_on_empty_arm_are_null(spark):
    rows = [("standard", 1, 3.0), ("standard", 0, 4.0), ("trial", 0, 1.0)]
    report = ab_report(create_literal_df(spark, rows, OUTCOME_SCHEMA)).first()
    assert (report.standard_n, report.standard_rate, report.predictive_n) == (2, 0.5, 0)
    assert set(report[5:]) == {None}


def test_well_separated_arms_are_significant_with_disjoint_intervals(spark):
    rows = [("standard", 1, 50.0 + n) for n in range(20)] + [
        ("predictive_v2", 0, n) for n in range(20)
    ]
    report = ab_report(create_literal_df(spark, rows, OUTCOME_SCHEMA)).first()
    assert (report.t_significant, report.chi_significant, report.intervals_overlap) == (
        True,
        True,
        False,
    )
    assert (
        report.standard_high,
        report.predictive_low,
        report.severity_difference,
    ) == (1, 0, 50)
    assert report.t_statistic < 0


def test_welch_t_test_returns_null_for_zero_variance_arms(spark):
    df = create_literal_df(
        spark, [("standard", 0, 0.1), ("predictive_v2", 0, 0.7)] * 7, OUTCOME_SCHEMA
    )
    result = welch_t_test(
        df.repartition(3), "maintenance_protocol", "avg_severity", ARMS
    ).first()
    assert result[4:] == (None, None, None, None)


def test_chi_square_applies_continuity_correction_to_2x2_table(spark):
    cell_counts = {("a", 0): 30, ("a", 1): 20, ("b", 0): 20, ("b", 1): 30}
    df = create_literal_df(
        spark, list(Counter(cell_counts).elements()), "arm string, label int"
    )
    result = chi_square_test(df, "arm", "label").first()
    assert result[:4] == pytest.approx((100, 1, 3.24, 0.0718606), abs=1e-7)


def test_wilson_interval_matches_known_bounds(spark):
    df = create_literal_df(spark, [(1,)] * 50 + [(0,)] * 48, "label int")
    interval = wilson_interval(df, "label").first()
    assert (interval.ci_low, interval.ci_high) == pytest.approx(
        (0.412730, 0.606908), abs=1e-6
    )


@pytest.mark.parametrize(
    ("counts", "labels"), [([1, 2, 3, 10], [0, 0, 1, 1]), ([0, 0, 0, 4], [1] * 4)]
)
def test_counts_at_or_above_median_are_labeled_failed(spark, counts, labels):
    df = create_literal_df(spark, [(count,) for count in counts], "critical_count long")
    assert collect_column(with_median_label(df), "failed", "critical_count") == labels


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark):
    labeled_scores = [(n * 7 % 3 == 0, float(n * n % 11)) for n in range(60)]
    df = create_literal_df(
        spark,
        [*labeled_scores, (True, None), (None, 3.0)],
        "label boolean, score double",
    )
    assert roc_auc(df, col("label"), "score").first() == pytest.approx(
        (20, 40, pairwise_auc(labeled_scores))
    )
    assert roc_auc(df.filter("label"), col("label"), "score").first().auc is None
