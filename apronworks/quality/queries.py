"""Predefined data quality queries. Each takes a session and the folder containing the raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from apronworks.fleet import queries as fleet
from apronworks.fleet.vocabulary import ATTRIBUTES, SENSORS, SEVERITY, STATUSES
from apronworks.functions import iso_date, iso_time
from apronworks.operators.reshape import union_all
from apronworks.plans.models import (
    FLEET_MODELS,
    MODELS,
    SHOP_MODELS,
    LazyRelations,
    get_declared_checks,
)
from apronworks.quality import profiles
from apronworks.quality.checks import (
    AcceptedValues,
    Balance,
    Check,
    NotNull,
    Relationship,
    Unique,
    quality_report,
)
from apronworks.sources.tables import read_table


def _row_id(relation: str) -> Column:
    return col(MODELS[relation].key).alias("row_id")


def _select_violations(
    relations: LazyRelations, relation: str, check: Check, *detail_columns: Column | str
) -> DataFrame:
    labels = (lit(relation).alias("relation"), lit(check.subject).alias("column_name"))
    return check.offenders(relations[relation], relations).select(
        *labels, *detail_columns
    )


def repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate keys in readings, order items and supplies."""
    relations = LazyRelations(spark, source)
    return union_all(
        _select_violations(relations, name, Unique(MODELS[name].key), "value", "n")
        for name in ("stg_telemetry", "stg_order_items", "stg_supplies")
    )


def missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Return readings with a null severity and items with a null order id."""
    relations = LazyRelations(spark, source)
    required_columns = {"stg_telemetry": SEVERITY, "stg_order_items": "order_id"}
    return union_all(
        _select_violations(relations, name, NotNull(column), _row_id(name))
        for name, column in required_columns.items()
    )


def unknown_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Return statuses outside the four accepted values, with their reading counts."""
    return AcceptedValues("status", STATUSES).offenders(
        fleet.reading_statuses(spark, source)
    )


def orphaned_rows(
    spark: SparkSession, source: str, allow_null: bool = True
) -> DataFrame:
    """Return components, items and orders that reference an unknown aircraft, order or customer.

    If ``allow_null`` is false, rows with a null foreign key are included too.
    """
    relations = LazyRelations(spark, source)
    foreign_keys = (
        ("stg_components", "aircraft_id", "stg_aircraft"),
        ("stg_order_items", "order_id", "stg_orders"),
        ("orders_mart", "customer_id", "stg_customers"),
    )
    return union_all(
        _select_violations(
            relations,
            child,
            Relationship(column, parent, column, allow_null),
            _row_id(child),
            col(column).alias("value"),
        )
        for child, column, parent in foreign_keys
    )


def unbalanced_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Return orders and customers whose amounts do not reconcile, with the difference."""
    relations = LazyRelations(spark, source)
    violations = union_all(
        _select_violations(relations, name, check, _row_id(name), "difference")
        for name, check in get_declared_checks(SHOP_MODELS)
        if isinstance(check, Balance)
    )
    return violations.withColumnRenamed("column_name", "rule")


def fleet_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the failure count of every check declared on the fleet models."""
    return quality_report(
        LazyRelations(spark, source), get_declared_checks(FLEET_MODELS)
    )


def shop_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the failure count of every check declared on the shop models."""
    return quality_report(
        LazyRelations(spark, source), get_declared_checks(SHOP_MODELS)
    )


def raw_table_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Profile the size, columns, missing values and time range of each growing raw table."""
    time_columns = {
        "raw_telemetry": iso_time("timestamp"),
        "raw_aircraft": iso_date("install_date"),
        "raw_components": iso_date("install_date"),
        "raw_orders": iso_time("ordered_at"),
        "raw_items": None,
        "raw_customers": None,
    }
    return union_all(
        profiles.profile_table(read_table(spark, source, name), time_column).select(
            lit(name).alias("table_name"), "*"
        )
        for name, time_column in time_columns.items()
    )


def telemetry_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return value counts for each categorical telemetry column, most frequent first."""
    telemetry = fleet.stg_telemetry(spark, source, ATTRIBUTES)
    return profiles.value_counts(telemetry, ["status", "component_type", *ATTRIBUTES])


def telemetry_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Return exact summary statistics for each sensor, severity and flight hours."""
    telemetry = fleet.stg_telemetry(spark, source, [*SENSORS, SEVERITY])
    return profiles.describe_columns(
        telemetry, [*SENSORS, SEVERITY, "flight_hours_at_reading"]
    )
