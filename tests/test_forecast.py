"""Forecast tests: synthetic signal recovery, fit against a linear-plus-sinusoid baseline, and calibration."""

import datetime
from collections import defaultdict

import numpy as np
import pytest

from apronworks.fleet.health import count_daily_critical_readings
from apronworks.fleet.queries import reading_statuses
from apronworks.ml import queries
from apronworks.ml.forecast import backtest, forecast
from apronworks.plain_sql import render_sql
from apronworks.sources.tables import create_literal_df, read_table
from tests.support import (
    assert_same,
    collect_column,
    data_folder,
    collect_records,
    run_plain_sql,
)

START = datetime.date(2021, 1, 1)


def make_daily_df(spark, **series):
    rows = [
        (name, START + datetime.timedelta(days=day), round(y))
        for name, values in series.items()
        for day, y in enumerate(values)
    ]
    return create_literal_df(spark, rows, "name string, ds date, y long")


def true_trend_and_seasonality(days):
    trend = 100 + 0.1 * days + 0.2 * np.maximum(days - 600, 0)
    return trend, 30 * np.sin(2 * np.pi * days / 365.25) + 10 * np.cos(
        4 * np.pi * days / 365.25
    )


def make_noisy_series(num_days):
    return sum(true_trend_and_seasonality(np.arange(num_days))) + np.random.default_rng(
        0
    ).normal(0, 5, num_days)


def assert_forecast_invariants(rows, horizon=90):
    rows = sorted(rows, key=lambda row: row.ds)
    history, future = rows[:-horizon], rows[-horizon:]
    assert [(row.ds - history[-1].ds).days for row in future] == list(
        range(1, horizon + 1)
    )
    assert all(
        row.is_future == (row.y is None) == (row.ds > history[-1].ds) for row in rows
    )
    assert all(
        -np.inf < row.yhat_lower <= row.yhat <= row.yhat_upper < np.inf for row in rows
    )

    days, y, yhat = np.array(
        [((row.ds - rows[0].ds).days, row.y, row.yhat) for row in history]
    ).T
    angle = 2 * np.pi * days / 365.25
    design_matrix = np.column_stack(
        [np.ones_like(days), days, np.sin(angle), np.cos(angle)]
    )
    baseline_error = np.linalg.norm(
        y - design_matrix @ np.linalg.lstsq(design_matrix, y)[0]
    )
    assert np.linalg.norm(y - yhat) <= 1.05 * baseline_error + 1e-6
    if len(history) >= 365 and y.mean() >= 2:
        assert (
            0.7
            <= np.mean([row.yhat_lower <= row.y <= row.yhat_upper for row in history])
            <= 0.9
        )


def test_forecast_recovers_trend_and_seasonality_out_of_sample(spark):
    future = (
        forecast(make_daily_df(spark, fleet=make_noisy_series(1300)))
        .where("is_future")
        .orderBy("ds")
        .toPandas()
    )
    trend, seasonality = true_trend_and_seasonality(np.arange(1300, 1390))
    assert np.abs(future["trend"] - trend).max() < 3
    assert np.abs(future["yearly"] - seasonality).max() < 3
    assert np.diff(future["trend"], 2) == pytest.approx(0, abs=1e-9)


def test_backtest_beats_flat_baseline_with_calibrated_interval(spark):
    result = backtest(
        make_daily_df(spark, fleet=make_noisy_series(1300), short=[1, 2]), by=["name"]
    ).collect()
    assert [(row.name, row.days) for row in result] == [("fleet", 90)]
    assert result[0].mae < 5 < result[0].flat_mae
    assert 0.7 <= result[0].coverage <= 0.95


def test_short_and_flat_series_get_valid_independent_forecasts(spark):
    series = {
        "one": [4],
        "two": [1, 3],
        "five": [0, 9, 0, 2, 7],
        "flat": [3] * 20,
        "none": [0] * 9,
    }
    series["month"] = make_noisy_series(30)
    multi_series_df = forecast(make_daily_df(spark, **series), 10, ["name"])
    groups = defaultdict(list)
    for row in multi_series_df.collect():
        groups[row.name].append(row)
    assert set(groups) == set(series) - {"one"}
    for rows in groups.values():
        assert_forecast_invariants(rows, horizon=10)
    assert [row.yhat for row in groups["flat"]] == pytest.approx([3] * 30)
    single_series_df = forecast(make_daily_df(spark, five=series["five"]), 10, ["name"])
    assert_same(
        multi_series_df.where("name = 'five'"), collect_records(single_series_df)
    )


@pytest.mark.parametrize("days", [5, 14, 30, 60])
def test_short_stationary_series_forecast_is_bounded_and_interval_covers_mean(
    spark, days
):
    samples = np.random.default_rng(days).poisson(10, (50, days))
    series_df = make_daily_df(
        spark, **{f"trial{index}": values for index, values in enumerate(samples)}
    )
    future = forecast(series_df, by=["name"]).where("is_future").toPandas()
    assert future["yhat"].between(-10, 30).all()
    assert ((future["yhat_lower"] < 10) & (future["yhat_upper"] > 10)).mean() > 0.95


def test_short_volatile_series_forecast_does_not_diverge(spark):
    future = (
        forecast(make_daily_df(spark, fleet=[0, 9, 0, 2, 7]))
        .where("is_future")
        .orderBy("ds")
        .toPandas()
    )
    assert future["yhat"].between(0, 9).all()
    widths = future["yhat_upper"] - future["yhat_lower"]
    assert 9 < widths.iloc[0] < widths.iloc[-1] < 40


def test_forecast_fits_steep_noiseless_series_and_extrapolates_trend_linearly(spark):
    forecast_df = forecast(
        make_daily_df(
            spark,
            line=np.arange(12) * 5,
            wave=sum(true_trend_and_seasonality(np.arange(200))),
        ),
        by=["name"],
    )
    for name in ("line", "wave"):
        series = forecast_df.where(f"name = '{name}'").orderBy("ds").collect()
        assert_forecast_invariants(series)
        assert np.diff([row.trend for row in series[-91:]], 2) == pytest.approx(
            0, abs=1e-9
        )


def test_backtest_query_averages_nominal_coverage_across_component_types(spark):
    result_df = queries.forecast_backtest(spark, data_folder("sf0.1")).where(
        "days >= 80"
    )
    assert result_df.count() == 5
    assert np.mean(collect_column(result_df, "coverage")) == pytest.approx(
        0.8, abs=0.03
    )


def test_rolling_backtests_reach_nominal_coverage_per_component_type(spark):
    # Alerts are autocorrelated, so one quarter of one component type has too few independent days to estimate coverage.
    counts_df = count_daily_critical_readings(
        reading_statuses(spark, data_folder("sf0.1")), ["component_type"]
    )
    folds_df = counts_df.selectExpr("*", "explode(sequence(0, 315, 45)) AS back").where(
        "ds + back < '2025-04-01'"
    )
    backtests_df = backtest(folds_df, by=["component_type", "back"]).where("days >= 80")
    coverages = collect_column(
        backtests_df.groupBy("component_type").avg("coverage"), "avg(coverage)"
    )
    assert coverages == pytest.approx([0.8] * 5, abs=0.06)


@pytest.mark.parametrize("tables", ["messy_source", "sample_source"])
def test_forecast_invariants_hold_for_every_operator_and_component_type(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    reference_sql = render_sql("operator_type_history")
    result_df = queries.forecast_by_operator_type(spark, source)
    assert_same(
        result_df.where("NOT is_future").select(result_df.columns[:4]),
        run_plain_sql(source, reference_sql),
    )
    groups = defaultdict(list)
    for row in result_df.collect():
        groups[row.operator, row.component_type].append(row)
    for rows in groups.values():
        assert_forecast_invariants(rows)
