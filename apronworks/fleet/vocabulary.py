"""Shared telemetry constants and column expressions. String comparisons are always exact."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# Statuses in order of increasing severity; the last two are alerts.
NORMAL, ADVISORY, WARNING, CRITICAL = STATUSES = (
    "NORMAL",
    "ADVISORY",
    "WARNING",
    "CRITICAL",
)
ALERT_STATUSES = (WARNING, CRITICAL)

# The two arms of the maintenance experiment.
STANDARD_PROTOCOL = "standard"
PREDICTIVE_PROTOCOL = "predictive_v2"

# Fields in a reading's properties JSON. Each component type reports two of the sensors.
SENSORS = (
    "pressure_psi",
    "temp_c",
    "flow_rate_gph",
    "contamination_ppm",
    "vibration_hz",
    "temp_reading_c",
    "sensor_drift_pct",
    "oil_pressure_psi",
    "leakage_rate_ml_hr",
    "frequency_drift_hz",
)
SEVERITY = "alert_severity_score"
ATTRIBUTES = ("maintenance_protocol", "model", "operator", "base_location")
PROPERTY_FIELDS = (*SENSORS, SEVERITY, *ATTRIBUTES)


def has_status(*statuses: str) -> Column:
    """Return whether a reading has one of the given statuses; null if its status is null."""
    return col("status").isin(*statuses)


def is_alert() -> Column:
    """Return whether a reading's status is WARNING or CRITICAL."""
    return has_status(*ALERT_STATUSES)


def reading_date() -> Column:
    """Return the calendar date of a staged reading."""
    return col("reading_timestamp").cast("date")
