"""Per-aircraft maintenance costs estimated from telemetry."""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from apronworks.fleet.vocabulary import (
    ADVISORY,
    CRITICAL,
    SEVERITY,
    WARNING,
    has_status,
    is_alert,
)
from apronworks.functions import ColumnOrName, as_column, safe_ratio
from apronworks.operators.quantiles import compute_box_plot_stats
from apronworks.operators.selection import DateRange, filter_rows

# Cost per reading in dollars, the inclusive upper bound of each tier, and the reporting period.
COST_BY_STATUS = {ADVISORY: 500, WARNING: 5_000, CRITICAL: 25_000}
TIER_LIMITS = {"No Cost": 0, "Low": 5_000, "Medium": 50_000}
TOP_TIER = "High"
REPORT_PERIOD = (datetime.date(2024, 1, 1), datetime.date(2024, 12, 31))


def reading_cost(cost_by_status: Mapping[str, int] = COST_BY_STATUS) -> Column:
    """Return the cost of a reading, or 0 if its status is not in ``cost_by_status``."""
    cost_exprs = [
        when(has_status(status), cost) for status, cost in cost_by_status.items()
    ]
    return coalesce(*cost_exprs, lit(0))


def cost_tier(cost: ColumnOrName) -> Column:
    """Return the first tier whose upper bound the cost does not exceed."""
    tier_exprs = [
        when(as_column(cost) <= limit, tier) for tier, limit in TIER_LIMITS.items()
    ]
    return coalesce(*tier_exprs, when(as_column(cost).isNotNull(), TOP_TIER))


def compute_aircraft_costs(
    telemetry: DataFrame,
    period: DateRange = REPORT_PERIOD,
    cost_by_status: Mapping[str, int] = COST_BY_STATUS,
) -> DataFrame:
    """Compute only the cost and tier of :func:`maintenance_costs`; needs no properties or reading IDs."""
    return (
        filter_rows(telemetry, date_range={"reading_timestamp": period})
        .groupBy("aircraft_id")
        .agg(F.sum(reading_cost(cost_by_status)).alias("annual_maintenance_cost"))
        .withColumn("cost_tier", cost_tier("annual_maintenance_cost"))
    )


def maintenance_costs(
    telemetry: DataFrame,
    period: DateRange = REPORT_PERIOD,
    cost_by_status: Mapping[str, int] = COST_BY_STATUS,
) -> DataFrame:
    """Compute each aircraft's cost, event counts, mean severity and cost tier over the period.

    Costs include duplicate rows, but event counts are deduplicated by reading ID.
    """
    events = (
        filter_rows(telemetry, date_range={"reading_timestamp": period})
        .groupBy(
            "aircraft_id",
            "status",
            when(is_alert(), col("reading_id")).alias("alert_id"),
        )
        .agg(
            count("*").alias("deliveries"),
            F.sum(SEVERITY).alias("severity_sum"),
            count(SEVERITY).alias("severity_count"),
        )
    )
    costs = events.groupBy("aircraft_id").agg(
        F.sum(reading_cost(cost_by_status) * col("deliveries")).alias(
            "annual_maintenance_cost"
        ),
        count_if(has_status(CRITICAL)).alias("unplanned_events"),
        count_if(has_status(WARNING)).alias("warning_events"),
        safe_ratio(F.sum("severity_sum"), F.sum("severity_count")).alias(
            "avg_severity"
        ),
    )
    return costs.withColumn("cost_tier", cost_tier("annual_maintenance_cost"))


def cost_summary(costs: DataFrame) -> DataFrame:
    """Count aircraft per cost tier and add the fleet-wide total and mean cost to each row."""
    tier_totals = costs.groupBy("cost_tier").agg(
        count("*").alias("aircraft_count"),
        F.sum("annual_maintenance_cost").alias("cost"),
    )
    fleet_totals = tier_totals.agg(
        collect_list(struct("cost_tier", "aircraft_count")).alias("tiers"),
        F.sum("cost").alias("fleet_total_cost"),
        safe_ratio(F.sum("cost"), F.sum("aircraft_count")).alias(
            "mean_cost_per_aircraft"
        ),
    )
    return fleet_totals.select(
        inline("tiers"), "fleet_total_cost", "mean_cost_per_aircraft"
    )


def cost_distribution(costs: DataFrame) -> DataFrame:
    """Compute box plot statistics of aircraft cost for each tier."""
    box_stats = compute_box_plot_stats(costs, ["cost_tier"], "annual_maintenance_cost")
    return box_stats.withColumnRenamed("n", "aircraft_count")
