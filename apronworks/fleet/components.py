"""Per-component telemetry aggregates: outcomes, model features and risk."""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    current_date,
    desc,
    lit,
    stddev_samp,
)

from apronworks.fleet.staging import expand_properties
from apronworks.fleet.vocabulary import (
    CRITICAL,
    SEVERITY,
    STATUSES,
    WARNING,
    has_status,
    is_alert,
)
from apronworks.functions import boundary_diff
from apronworks.operators.reshape import alias_columns
from apronworks.operators.selection import top_n_per_group
from apronworks.sources.scratch import materialize

FEATURE_FIELDS = ("pressure_psi", "temp_c", SEVERITY)
RISK_FIELDS = (SEVERITY, "maintenance_protocol", "model", "operator")
_OUTCOME_KEYS = ("component_id", "component_type", "maintenance_protocol")
_BROADCAST_COMPONENTS = 100_000


def _status_count_columns(*statuses: str) -> dict[str, Column]:
    return {
        f"{status.lower()}_count": count_if(has_status(status)) for status in statuses
    }


def _aggregate_by_component(
    registry: DataFrame,
    telemetry: DataFrame,
    counts: Mapping[str, Column],
    statistics: Mapping[str, Column],
) -> DataFrame:
    """Aggregate, then join to the registry. Components without readings get 0 counts and null statistics."""
    summary = telemetry.groupBy("component_id").agg(
        *alias_columns(counts), *alias_columns(statistics)
    )
    return registry.join(summary, "component_id", "left").fillna(0, list(counts))


def count_critical_readings(components: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compute only the ``critical_count`` of :func:`component_outcomes`; needs no properties."""
    return _aggregate_by_component(
        components.select(*_OUTCOME_KEYS),
        telemetry,
        _status_count_columns(CRITICAL),
        {},
    )


def component_outcomes(components: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compute outcome metrics per registered component. ``any_failure`` is the alert count."""
    return _aggregate_by_component(
        components.select(*_OUTCOME_KEYS),
        telemetry,
        _status_count_columns(CRITICAL) | {"any_failure": count_if(is_alert())},
        {"avg_severity": avg(SEVERITY), "max_severity": F.max(SEVERITY)},
    )


def build_component_features(
    components: DataFrame, telemetry: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Build one feature row per registered component, with recency at ``as_of`` (default today)."""
    features = _aggregate_by_component(
        components.select(*_OUTCOME_KEYS, "aircraft_id"),
        telemetry,
        {"total_readings": count("*")} | _status_count_columns(*reversed(STATUSES)),
        {
            "avg_severity": avg(SEVERITY),
            "max_severity": F.max(SEVERITY),
            "min_severity": F.min(SEVERITY),
            "std_severity": stddev_samp(SEVERITY),
            "avg_pressure": avg("pressure_psi"),
            "avg_temp": avg("temp_c"),
            "last_reading": F.max("reading_timestamp"),
        },
    )
    reference_date = current_date() if as_of is None else lit(as_of)
    return features.withColumn(
        "recency_days", boundary_diff("day", "last_reading", reference_date)
    )


def summarize_component_risk(telemetry: DataFrame) -> DataFrame:
    """Aggregate severity and alert counts by component and reported attributes, with no risk threshold."""
    keys = ("component_id", "aircraft_id", "component_type", "model", "operator")
    return telemetry.groupBy(*keys, "maintenance_protocol").agg(
        F.max(SEVERITY).alias("max_severity"),
        avg(SEVERITY).alias("avg_severity"),
        *alias_columns(_status_count_columns(CRITICAL, WARNING)),
    )


def inspection_shortlist(
    components: DataFrame,
    aircraft: DataFrame,
    telemetry: DataFrame,
    costs: DataFrame,
    max_per_operator: int = 10,
) -> DataFrame:
    """Return each operator's top components by CRITICAL count, joined with their aircraft's cost.

    Ranking needs only statuses, so unparsed properties are parsed only for shortlisted components,
    provided the shortlist is small enough to broadcast.
    """
    grouped_alerts = telemetry.filter(is_alert()).groupBy("component_id")
    counts = grouped_alerts.agg(
        *alias_columns(_status_count_columns(CRITICAL, WARNING))
    ).filter(col("critical_count") > 0)
    aircraft_lookup = aircraft.select("aircraft_id", "operator", "model").dropna(
        subset="operator"
    )
    candidates = components.join(counts, "component_id").join(
        aircraft_lookup, "aircraft_id"
    )
    risk_order = [desc("critical_count"), desc("warning_count"), "component_id"]
    shortlist = materialize(
        top_n_per_group(
            candidates, ["operator"], risk_order, max_per_operator, "position"
        )
    )

    if shortlist.count() <= _BROADCAST_COMPONENTS:
        telemetry = telemetry.join(broadcast(shortlist), "component_id", "left_semi")
    grouped_severities = expand_properties(telemetry, [SEVERITY]).groupBy(
        "component_id"
    )
    max_severities = grouped_severities.agg(F.max(SEVERITY).alias("max_severity"))
    return (
        shortlist.join(max_severities, "component_id")
        .join(costs, "aircraft_id", "left")
        .select(
            "operator",
            "position",
            "component_id",
            "component_type",
            "aircraft_id",
            "model",
            "critical_count",
            "warning_count",
            "max_severity",
            "annual_maintenance_cost",
        )
    )
