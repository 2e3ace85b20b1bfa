"""Tests for error-prone fleet business rules, using inputs small enough to verify by hand."""

import datetime
import math
from collections import defaultdict

import numpy as np
import pytest

from apronworks.fleet import costs, degradation, health, queries, survival, trends
from apronworks.fleet.staging import stage_components, stage_telemetry
from apronworks.fleet.vocabulary import STATUSES
from apronworks.plain_sql import render_sql
from apronworks.sources.tables import create_literal_df
from tests.support import (
    assert_same,
    collect_column,
    make_raw_df,
    make_reading,
    collect_records,
    run_plain_sql,
    override_segment_size,
)

NOON = "2024-06-01T12:00:00"


def make_staged_telemetry(spark, readings):
    return stage_telemetry(make_raw_df(spark, "raw_telemetry", readings))


def test_sensor_parsing_accepts_only_numbers_and_decimal_strings(spark):
    valid = {"1e3": 1000.0, "-1E-20": -1e-20, "7": 7.0, '"84.2"': 84.2, '"-3"': -3.0}
    invalid = [
        '"1e3"',
        '" 1"',
        '"NaN"',
        '"Infinity"',
        '"12d"',
        '""',
        "true",
        "null",
        "[1]",
        '{"x": 1}',
    ]
    template = '{"sensor_readings": {"pressure_psi": %s, "temp_c": 2e30}, "model": "M"}'
    values = [*valid, *invalid]
    df = make_staged_telemetry(
        spark,
        [make_reading(n, NOON, properties=template % v) for n, v in enumerate(values)],
    )
    assert collect_column(df, "pressure_psi", "reading_id") == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert df.select("temp_c", "model").distinct().collect() == [(2e30, "M")]


def test_staging_ignores_whitespace_around_properties(spark):
    payload = (
        ' {"sensor_readings": {"pressure_psi": "1.5", "temp_c": 2}, "model": "M"} \n'
    )
    df = make_staged_telemetry(spark, [make_reading(1, NOON, properties=payload)])
    assert df.select("pressure_psi", "temp_c", "model").collect() == [(1.5, 2, "M")]


def test_staging_rejects_an_unknown_field(spark):
    with pytest.raises(ValueError, match="altitude"):
        stage_telemetry(make_raw_df(spark, "raw_telemetry", []), ["altitude"])


def test_rolling_metrics_use_row_based_windows(spark):
    monthly_readings = [
        make_reading(
            n, f"2024-0{n}-01T00:00:00", sensors={"pressure_psi": n}, severity=n
        )
        for n in range(1, 9)
    ]
    rows = (
        trends.sensor_trends(make_staged_telemetry(spark, monthly_readings))
        .orderBy("reading_id")
        .collect()
    )
    assert (
        rows[-1].pressure_7d_avg,
        rows[-1].prev_pressure,
        rows[-1].recency_rank,
    ) == (5, 7, 1)
    assert [row.severity_14d_std for row in rows[:2]] == [
        None,
        pytest.approx(math.sqrt(0.5)),
    ]


def test_last_alert_lookback_differs_between_row_and_time_based_trends(spark):
    events = [("10:00:59", "WARNING"), ("10:01:00", "NORMAL"), ("10:05:00", "NORMAL")]
    df = make_staged_telemetry(
        spark,
        [
            make_reading(n, f"2024-06-01T{t}", status)
            for n, (t, status) in enumerate(events)
        ],
    )
    column_and_sort_key = ("minutes_since_last_alert", "reading_id")
    assert collect_column(trends.sensor_trends(df), *column_and_sort_key) == [
        None,
        1,
        None,
    ]
    assert collect_column(
        trends.compute_sensor_trends_by_time(df), *column_and_sort_key
    ) == [None, 1, 5]


@pytest.mark.parametrize(
    "function",
    [trends.sensor_trends, trends.latest_readings, degradation.alert_episodes],
)
def test_series_functions_accept_staged_readings(
    spark, messy_tables, messy_source, function
):
    with override_segment_size(spark, 40):
        actual_df = function(
            make_staged_telemetry(spark, messy_tables["raw_telemetry"])
        )
    assert_same(actual_df, run_plain_sql(messy_source, render_sql(function.__name__)))


def test_funnel_rate_can_exceed_one(spark):
    statuses = ["NORMAL", "ADVISORY", "ADVISORY"]
    df = make_staged_telemetry(
        spark,
        [
            make_reading(n, NOON, s, component_id=f"C{n}")
            for n, s in enumerate(statuses)
        ],
    )
    assert degradation.build_degradation_funnel(df).first()[1:] == (
        1,
        2,
        0,
        0,
        2.0,
        0.0,
        None,
    )


def test_alert_episode_ends_at_next_non_alert_reading(spark):
    statuses = ["WARNING", "unknown", "CRITICAL", "ADVISORY", "NORMAL", "WARNING"]
    rows = [
        make_reading(n, f"2024-06-01T0{n}:00:00", status)
        for n, status in enumerate(statuses)
    ]
    first, second = sorted(
        degradation.alert_episodes(
            make_staged_telemetry(spark, rows + rows[:1])
        ).collect()
    )
    assert (first.alerts, first.criticals, first.recovered_at.hour) == (2, 1, 3)
    assert (
        second.episode_number,
        second.recovered_at,
        second.hours_since_previous,
    ) == (2, None, 2)


def test_daily_health_counts_component_with_any_normal_reading_as_healthy(spark):
    daily_df = health.compute_daily_fleet_health(
        make_staged_telemetry(
            spark, [make_reading(1, NOON), make_reading(2, NOON, "CRITICAL")]
        )
    )
    assert daily_df.collect() == [(datetime.date(2024, 6, 1), 1.0, 1, 10.0, 1)]


def test_cost_tier_upper_bounds_are_inclusive(spark):
    costs_df = create_literal_df(
        spark, [(n,) for n in (0, 500, 5000, 5001, 50000, 50001, None)], "cost int"
    )
    tiers = collect_column(costs_df.withColumn("tier", costs.cost_tier("cost")), "tier")
    assert tiers == ["No Cost", "Low", "Low", "Medium", "Medium", "High", None]


def test_duplicate_readings_add_cost_but_count_as_one_event(spark):
    year_end = make_reading(1, "2024-12-31T23:59:59.9999", "CRITICAL")
    df = make_staged_telemetry(
        spark, [year_end, year_end, make_reading(2, "2025-01-01T00:00:00", "CRITICAL")]
    )
    assert costs.maintenance_costs(df).collect() == [
        ("A1", 50_000, 1, 0, 10.0, "Medium")
    ]
    day = datetime.date(2025, 1, 1)
    assert costs.compute_aircraft_costs(df, (day, day), {"CRITICAL": 7}).collect() == [
        ("A1", 7, "Low")
    ]


def test_inspection_shortlist_matches_sql_above_broadcast_threshold(
    spark, messy_source, monkeypatch
):
    monkeypatch.setattr("apronworks.fleet.components._BROADCAST_COMPONENTS", 0)
    expected = run_plain_sql(messy_source, render_sql("inspection_shortlist"))
    assert_same(queries.inspection_shortlist(spark, messy_source), expected)


def test_component_without_readings_is_censored(spark):
    components_df = make_raw_df(
        spark, "raw_components", [{"component_id": "C9", "install_date": "2020-01-01"}]
    )
    row = survival.component_survival(
        stage_components(components_df), make_staged_telemetry(spark, [])
    ).first()
    assert (row.censored, row.days_to_failure, row.months_to_failure) == (1, None, None)


def test_survival_curve_has_separate_steps_for_tied_durations(spark):
    rows = [
        (f"C{n}", "pump", months, int(months is None))
        for n, months in enumerate([1, 1, 3, 5, None])
    ]
    schema = "component_id string, component_type string, months_to_failure int, censored int"
    curve_df = survival.survival_curve(create_literal_df(spark, rows, schema))
    assert collect_column(curve_df, "survival_prob", "component_id") == [
        0.75,
        0.5,
        0.25,
        0.0,
    ]


@pytest.mark.parametrize("tables", ["messy_source", "sample_source"])
def test_weibull_estimates_solve_the_likelihood_equations(spark, request, tables):
    source = request.getfixturevalue(tables)
    subjects = defaultdict(list)
    for row in run_plain_sql(
        source, render_sql("survival_subjects") + " WHERE days > 0"
    ):
        subjects[row["component_type"]].append((row["days"], 1 - row["censored"]))
    fits = queries.weibull_lifetimes(spark, source).collect()
    assert {fit.component_type for fit in fits} == set(subjects)
    for fit in fits:
        days, failed = np.array(subjects[fit.component_type]).T
        assert (fit.subjects, fit.failures) == (len(days), failed.sum())
        if len(set(days[failed == 1])) < 2:
            assert fit[3:] == (None, None, None)
            continue
        ratio = days / fit.scale_days
        cumulative_hazard = ratio**fit.shape
        assert cumulative_hazard.sum() == pytest.approx(failed.sum(), rel=1e-10)
        assert (cumulative_hazard - failed) @ np.log(ratio) == pytest.approx(
            failed.sum() / fit.shape, rel=1e-9
        )
        assert (fit.median_days / fit.scale_days) ** fit.shape == pytest.approx(
            math.log(2)
        )


def test_weibull_fit_requires_two_distinct_failure_times(spark):
    rows = [
        ("same", 5, 3, 3),
        ("same", 9, 1, 0),
        ("close", 100_000, 1, 1),
        ("close", 100_001, 1, 1),
    ]
    lifetimes_df = create_literal_df(
        spark, rows, "component_type string, days int, subjects long, failures long"
    )
    close_fit, tied_fit = sorted(survival.fit_weibull_lifetimes(lifetimes_df).collect())
    assert tied_fit == ("same", 4, 3, None, None, None)
    assert 100_000 < close_fit.median_days < 100_001


@pytest.mark.parametrize("tables", ["messy_source", "sample_source"])
def test_operating_range_quantiles_are_within_rank_error_bound(spark, request, tables):
    source = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for row in run_plain_sql(
        source, render_sql("sensor_values") + " WHERE value IS NOT NULL"
    ):
        if row["status"] in STATUSES:
            groups[row["sensor"], row["status"]].append(row["value"])
    ranges = queries.sensor_operating_ranges(spark, source).collect()
    assert {(row.sensor, row.status) for row in ranges} == set(groups)
    for row in ranges:
        values = np.array(groups[row.sensor, row.status])
        assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
        for quantile, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), row[4:9]):
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_large_fleet_health_estimates_are_accurate_and_ignore_duplicates(spark):
    readings_df = spark.range(90_000).selectExpr(
        "concat('C', id) AS component_id",
        "concat('A', id DIV 3) AS aircraft_id",
        "if(id % 3 = 0, 'WARNING', 'NORMAL') AS status",
        "CAST(date_add(DATE '2024-01-31', CAST(id % 2 AS INT)) AS TIMESTAMP_NTZ) AS reading_timestamp",
    )
    estimates_df = health.estimate_fleet_health(readings_df)
    yearly_row = estimates_df.filter("grain = 'year'").first()
    assert yearly_row[2:] == pytest.approx(
        (90_000, 90_000, 60_000, 30_000, 2 / 3), rel=0.05
    )
    with_duplicates_df = health.estimate_fleet_health(
        readings_df.union(readings_df).repartition(5)
    )
    assert_same(
        with_duplicates_df.drop("readings"),
        collect_records(estimates_df.drop("readings")),
        tolerance=0,
    )
