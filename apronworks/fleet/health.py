"""Daily fleet health metrics.

A component is healthy on a day if it has any NORMAL reading that day, even if it also has a CRITICAL one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from apronworks.fleet.vocabulary import (
    CRITICAL,
    NORMAL,
    SEVERITY,
    has_status,
    is_alert,
    reading_date,
)
from apronworks.functions import safe_ratio
from apronworks.operators.reshape import alias_columns
from apronworks.operators.selection import drop_nulls
from apronworks.operators.sketches import aggregate_in_stages

HEALTH_SCHEMA = (
    "date date, health_ratio double, aircraft_with_alerts bigint, fleet_avg_severity double, "
    "total_components_monitored bigint"
)


def distinct_count_inputs() -> dict[str, Column]:
    """Return the ID expression for each distinct-count metric, null for readings that do not qualify."""
    return {
        "components_monitored": col("component_id"),
        "healthy_components": when(has_status(NORMAL), col("component_id")),
        "aircraft_with_alerts": when(is_alert(), col("aircraft_id")),
    }


def compute_daily_fleet_health(telemetry: DataFrame) -> DataFrame:
    """Compute the healthy component ratio, number of aircraft with alerts and mean severity per date.

    Three distinct counts would make Spark shuffle every reading four times. Instead, readings are
    pre-aggregated by day and component, and alerts additionally by day and aircraft.
    """
    is_component_row = col("_of_component")
    grain_flags = when(is_alert(), lit([True, False])).otherwise(lit([True]))
    entity_id = when(is_component_row, col("component_id")).otherwise(
        col("aircraft_id")
    )
    severity = when(is_component_row, col(SEVERITY))
    daily_entities = (
        telemetry.withColumn("date", reading_date())
        .withColumn("_of_component", explode(grain_flags))
        .groupBy("date", is_component_row, entity_id.alias("member"))
        .agg(
            bool_or(has_status(NORMAL)).alias("healthy"),
            F.sum(severity).alias("severity_sum"),
            count(severity).alias("severity_count"),
        )
    )

    def count_entities(condition: Column) -> Column:
        return count(when(condition, col("member")))

    return daily_entities.groupBy("date").agg(
        safe_ratio(
            count_entities(col("healthy")), count_entities(is_component_row)
        ).alias("health_ratio"),
        count_entities(~is_component_row).alias("aircraft_with_alerts"),
        safe_ratio(F.sum("severity_sum"), F.sum("severity_count")).alias(
            "fleet_avg_severity"
        ),
        count_entities(is_component_row).alias("total_components_monitored"),
    )


def mean_fleet_health(health: DataFrame) -> DataFrame:
    """Return the count and unweighted mean of the non-null daily health ratios."""
    return health.agg(
        count("health_ratio").alias("days"),
        avg("health_ratio").alias("mean_health_ratio"),
    )


def estimate_fleet_health(telemetry: DataFrame, log_sketch_size: int = 13) -> DataFrame:
    """Estimate distinct counts per day, month and year without shuffling raw IDs.

    Daily theta sketches are merged into the longer periods. A sketch retains the smallest hashes,
    so duplicates and row order do not affect the result. It is exact up to 2 ** ``log_sketch_size``
    IDs; beyond that, the default has a standard error of 1.1%.
    """
    id_columns = distinct_count_inputs()
    log_size = lit(log_sketch_size)

    def merge_sketches(name: str) -> Column:
        return theta_union_agg(name, log_size)

    sketch_aggs = {
        name: (theta_sketch_agg(_hash_id(value), log_size), merge_sketches)
        for name, value in id_columns.items()
    }
    dated_readings = telemetry.withColumn("day", reading_date())
    estimates = {
        name: theta_sketch_estimate(merge_sketches(name)) for name in id_columns
    }
    return (
        aggregate_in_stages(
            dated_readings, ["day"], {"readings": (count("*"), F.sum)} | sketch_aggs
        )
        .withColumns({"month": trunc("day", "month"), "year": trunc("day", "year")})
        .unpivot(
            ["readings", *id_columns], ["day", "month", "year"], "grain", "period_start"
        )
        .filter(col("period_start").isNotNull())
        .groupBy("grain", "period_start")
        .agg(F.sum("readings").alias("readings"), *alias_columns(estimates))
        .withColumn(
            "healthy_components", least("healthy_components", "components_monitored")
        )
        .withColumn(
            "health_ratio", safe_ratio("healthy_components", "components_monitored")
        )
    )


def _hash_id(id_column: Column) -> Column:
    """Hash non-null IDs so that empty strings, which sketches skip like nulls, are still counted."""
    return when(id_column.isNotNull(), xxhash64(id_column))


def count_daily_critical_readings(
    telemetry: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count CRITICAL readings (``y``) for each date with readings (``ds``) and non-null ``by`` group."""
    daily_groups = telemetry.groupBy(*by, reading_date().alias("ds"))
    return drop_nulls(
        daily_groups.agg(count_if(has_status(CRITICAL)).alias("y")), [*by, "ds"]
    )
