"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from apronworks.fleet import queries as fleet
from apronworks.quality import queries as quality
from apronworks.quality.checks import Relationship
from apronworks.session import session_settings
from apronworks.shop import marts
from apronworks.shop import queries as shop
from apronworks.stats import queries as stats
from tests.support import simulate_large_tables, physical_plan, override_segment_size


@pytest.fixture
def plan_of(spark, sample_source):
    """Yield a function that returns a query's physical plan, simulating a large table with more splits than cores."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with session_settings(spark, settings):
        yield lambda query: physical_plan(query(spark, sample_source))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (fleet.stg_telemetry, 0),
        (fleet.filter_alerts, 0),
        (fleet.earliest_readings, 0),
        (fleet.sensor_trends, 1),
        (fleet.high_risk_components, 1),
        (fleet.fleet_health_daily, 2),
        (fleet.maintenance_costs, 2),
        (fleet.degradation_funnel, 2),
        (quality.fleet_quality_report, 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expand_or_python_nodes(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Expand|Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        fleet.degradation_funnel,
        fleet.component_survival,
        fleet.mean_fleet_health,
        fleet.cost_summary,
        fleet.status_transitions,
        quality.repeated_keys,
    ],
)
def test_unused_properties_column_is_pruned(plan_of, query):
    assert "properties" not in plan_of(query)


def test_unused_json_fields_are_not_parsed(plan_of):
    assert "sensor_readings" not in plan_of(fleet.fleet_health_daily)


def test_simple_predicates_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(component_type", plan_of(fleet.filter_alerts)
    )


@pytest.mark.parametrize(
    "query",
    [
        fleet.maintenance_costs,
        fleet.cost_summary,
        fleet.filter_alerts,
        fleet.inspection_shortlist,
    ],
)
def test_both_date_range_bounds_are_pushed_down(plan_of, query):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: (.*?), ReadSchema", plan_of(query))
    )
    assert (
        "GreaterThanOrEqual(timestamp,2024-01-01)" in pushed_filters
        and "LessThan(timestamp,2025-01-01)" in pushed_filters
    )


@pytest.mark.parametrize("query", [fleet.latest_readings, fleet.inspection_shortlist])
def test_top_n_per_group_applies_limit_before_shuffle(plan_of, monkeypatch, query):
    # Materializing the shortlist would hide its upstream plan.
    monkeypatch.setattr("apronworks.fleet.components.materialize", lambda df: df)
    assert re.search("WindowGroupLimit .* Partial", plan_of(query))


def test_extra_scans_for_long_series_use_predicate_pushdown(spark, plan_of):
    with override_segment_size(spark, 1000):
        scan_filters = re.findall(
            r"PushedFilters: \[(.*?)\]", plan_of(fleet.sensor_trends)
        )
    assert ["component_id" in filters for filters in scan_filters] == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    "query",
    [fleet.cost_summary, stats.protocol_failure_table, shop.location_monthly_revenue],
)
def test_plan_has_no_cross_joins(plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query))


@pytest.mark.parametrize(
    "query", [fleet.stg_telemetry, fleet.sensor_trends, fleet.sensor_trends_by_time]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_source, capsys, query):
    with override_segment_size(spark, 1), session_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        query(spark, sample_source).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(0 < int(size) < 8000 for size in method_sizes)


def test_with_order_date_uses_skew_join_for_hot_key(spark):
    columns = ["uuid() AS order_item_id", "if(id % 3 = 0, 0, id) AS order_id"]
    items_df = spark.range(60_000, numPartitions=8).selectExpr(*columns)
    orders_df = spark.range(60_000).selectExpr(
        "id AS order_id", "DATE '2024-01-01' AS order_date"
    )
    with simulate_large_tables(spark):
        joined_df = marts.with_order_date(items_df, orders_df)
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in physical_plan(joined_df)


def test_relationship_check_uses_skew_join_for_hot_key(spark):
    orders_df = spark.range(60_000, numPartitions=8).selectExpr(
        "uuid() AS order_id", "if(id % 3 = 0, 0, id) AS buyer"
    )
    with simulate_large_tables(spark):
        orphans_df = Relationship("buyer", "customers", "id").offenders(
            orders_df, {"customers": spark.range(59_997)}
        )
        assert len(orphans_df.collect()) == 2
    assert "skew=true" in physical_plan(orphans_df)
