"""Maintenance experiment metrics, grouped by the protocol and component type reported in telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, unix_date, when

from apronworks.fleet.vocabulary import (
    CRITICAL,
    SEVERITY,
    WARNING,
    has_status,
    reading_date,
)
from apronworks.functions import safe_ratio
from apronworks.operators.selection import drop_nulls

EXPERIMENT_FIELDS = (SEVERITY, "maintenance_protocol")
_GROUP_KEYS = ("maintenance_protocol", "component_type")


def summarize_maintenance_experiment(
    telemetry: DataFrame, components: DataFrame
) -> DataFrame:
    """Count registered and alerting components per protocol and type, with mean severity and age.

    Both means are weighted by reading count. Dates are summed as days since the Unix epoch, so
    readings can be pre-aggregated by component before joining the registry's install dates.
    """
    per_component = telemetry.groupBy("component_id", *_GROUP_KEYS).agg(
        bool_or(has_status(CRITICAL)).alias("had_critical"),
        bool_or(has_status(WARNING)).alias("had_warning"),
        F.sum(SEVERITY).alias("severity_sum"),
        count(SEVERITY).alias("severity_count"),
        F.sum(unix_date(reading_date())).alias("day_sum"),
        count("reading_timestamp").alias("day_count"),
    )
    age_count = when(col("install_date").isNotNull(), col("day_count"))
    age_sum = col("day_sum") - age_count * unix_date("install_date")
    registered = per_component.join(
        components.select("component_id", "install_date"), "component_id"
    )
    return registered.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("total_components"),
        count_if("had_critical").alias("critical_failures"),
        count_if("had_warning").alias("warnings"),
        safe_ratio(F.sum("severity_sum"), F.sum("severity_count")).alias(
            "avg_severity"
        ),
        safe_ratio(F.sum(age_sum), F.sum(age_count)).alias("avg_component_age_days"),
    )


def experiment_rates(experiment: DataFrame) -> DataFrame:
    """Compute the fraction of each group's components with a critical failure, and with a warning."""
    return experiment.select(
        *_GROUP_KEYS,
        safe_ratio("critical_failures", "total_components").alias("critical_rate"),
        safe_ratio("warnings", "total_components").alias("warning_rate"),
        "avg_severity",
    )


def experiment_overall(experiment: DataFrame) -> DataFrame:
    """Roll up to one row per non-null protocol. Severity is the unweighted mean of the per-type means."""
    count_columns = ("critical_failures", "warnings", "total_components")
    per_protocol = experiment.groupBy("maintenance_protocol").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        avg("avg_severity").alias("avg_severity"),
    )
    non_null_protocols = drop_nulls(per_protocol, ["maintenance_protocol"])
    return non_null_protocols.withColumn(
        "failure_rate", safe_ratio("critical_failures", "total_components")
    )
