"""Predefined fleet queries. Each takes a SparkSession and the folder containing the raw tables."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from apronworks.fleet import (
    components,
    costs,
    degradation,
    experiment,
    health,
    sensors,
    staging,
    survival,
    trends,
)
from apronworks.fleet.vocabulary import (
    ALERT_STATUSES,
    PROPERTY_FIELDS,
    SENSORS,
    SEVERITY,
    STANDARD_PROTOCOL,
)
from apronworks.operators.selection import (
    DateRange,
    filter_without_pushdown,
    filter_rows,
    top_n_with_position,
)
from apronworks.sources.files import read_csv
from apronworks.sources.schemas import FLAT_TELEMETRY, FLAT_TELEMETRY_SCHEMA
from apronworks.sources.scratch import exists
from apronworks.sources.tables import read_table, table_path, ensure_min_parallelism

# Fixed reference date for recency, so that query results are reproducible.
AS_OF = datetime.date(2025, 4, 1)


def _read_telemetry(
    spark: SparkSession, source: str, period: DateRange | None = None
) -> DataFrame:
    """Read telemetry from the raw table, falling back to the staged table and then the flat files.

    Raw readings outside ``period`` may be filtered out.
    """
    if not exists(spark, table_path(source, "raw_telemetry")):
        if exists(spark, table_path(source, "stg_telemetry")):
            return read_table(spark, source, "stg_telemetry")
        if exists(spark, f"{source}/{FLAT_TELEMETRY}.csv"):
            return stg_flat_telemetry(spark, source)
    raw = read_table(spark, source, "raw_telemetry")
    return staging.prefilter_by_period(raw, period) if period else raw


def _read_timestamped_telemetry(
    spark: SparkSession, source: str, period: DateRange | None = None
) -> DataFrame:
    return staging.parse_reading_timestamps(
        ensure_min_parallelism(_read_telemetry(spark, source, period), "reading_id")
    )


def _count_readings(spark: SparkSession, source: str) -> int:
    """Count the readings. For Parquet, this uses footer metadata instead of a full scan."""
    return _read_telemetry(spark, source).count()


def stg_telemetry(
    spark: SparkSession, source: str, fields: Sequence[str] = PROPERTY_FIELDS
) -> DataFrame:
    """Load typed readings with the given property fields extracted as columns."""
    reader = _read_timestamped_telemetry if fields else _read_telemetry
    return staging.stage_telemetry(reader(spark, source), fields)


def stg_flat_telemetry(spark: SparkSession, source: str) -> DataFrame:
    """Typed readings from the flat CSV data set ``telemetry_flat.csv``, in which empty text is null."""
    return staging.stage_flat_telemetry(
        read_csv(spark, source, FLAT_TELEMETRY, FLAT_TELEMETRY_SCHEMA)
    )


def reading_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Load typed readings without scanning or parsing their properties."""
    return stg_telemetry(spark, source, ())


def reading_severities(spark: SparkSession, source: str) -> DataFrame:
    """Load typed readings with only severity parsed, at about half the cost of parsing all properties."""
    return stg_telemetry(spark, source, [SEVERITY])


def stg_aircraft(spark: SparkSession, source: str) -> DataFrame:
    """Load the aircraft registry with typed columns."""
    return staging.stage_aircraft(read_table(spark, source, "raw_aircraft"))


def stg_components(spark: SparkSession, source: str) -> DataFrame:
    """Load the component registry with typed columns."""
    return staging.stage_components(read_table(spark, source, "raw_components"))


def filter_alerts(
    spark: SparkSession,
    source: str,
    component_type: str = "hydraulic_pump",
    protocol: str = STANDARD_PROTOCOL,
    period: DateRange = costs.REPORT_PERIOD,
) -> DataFrame:
    """Return the alerts for one component type and protocol within a period."""
    raw = _read_telemetry(spark, source, period)
    alerts = filter_rows(
        staging.stage_telemetry(raw, [*trends.TREND_FIELDS, "maintenance_protocol"]),
        equals={"component_type": component_type},
        isin={"status": ALERT_STATUSES},
        date_range={"reading_timestamp": period},
    )
    # Filter on protocol last because it is the only predicate that requires parsing the JSON.
    return filter_without_pushdown(
        alerts, col("maintenance_protocol") == protocol
    ).select(
        "reading_id",
        "component_id",
        "aircraft_id",
        "reading_timestamp",
        "status",
        SEVERITY,
        "pressure_psi",
        "temp_c",
    )


def earliest_readings(spark: SparkSession, source: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` readings by timestamp (nulls last), parsing properties only for those rows."""
    readings = staging.parse_reading_timestamps(_read_telemetry(spark, source))
    head = top_n_with_position(
        readings, [asc_nulls_last("reading_timestamp"), "reading_id"], count
    )
    return staging.expand_properties(head, [SEVERITY]).select(
        "position",
        "reading_id",
        "component_id",
        "reading_timestamp",
        "status",
        SEVERITY,
    )


def sensor_trends(spark: SparkSession, source: str) -> DataFrame:
    """Return each reading with its component's lagged values, rolling statistics and recency rank."""
    return trends.sensor_trends(
        _read_timestamped_telemetry(spark, source), _count_readings(spark, source)
    )


def sensor_trends_by_time(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated readings with rolling statistics over 7-day and 14-day time windows."""
    telemetry = _read_timestamped_telemetry(spark, source)
    return trends.compute_sensor_trends_by_time(
        telemetry, _count_readings(spark, source)
    )


def latest_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest reading for each component."""
    return trends.latest_readings(
        staging.parse_reading_timestamps(_read_telemetry(spark, source))
    )


def status_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the first-seen date and reading count per component and status."""
    return degradation.build_status_history(reading_statuses(spark, source))


def degradation_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the components ever seen in each status, per component type."""
    return degradation.build_degradation_funnel(reading_statuses(spark, source))


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Compute status transition counts and probabilities per component type."""
    telemetry = reading_statuses(spark, source)
    return degradation.compute_status_transitions(
        telemetry, _count_readings(spark, source)
    )


def alert_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group each component's consecutive alerts into episodes."""
    telemetry = _read_timestamped_telemetry(spark, source)
    return degradation.alert_episodes(telemetry, _count_readings(spark, source))


def first_alert(spark: SparkSession, source: str) -> DataFrame:
    """Return the time of the first alert per component and aircraft."""
    return survival.find_first_alerts(reading_statuses(spark, source))


def component_survival(spark: SparkSession, source: str) -> DataFrame:
    """Compute the time from installation to first alert for each registered component."""
    return survival.component_survival(
        stg_components(spark, source), reading_statuses(spark, source)
    )


def survival_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly survival curve per component type, using only components that failed."""
    return survival.survival_curve(component_survival(spark, source))


def mtbf(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and median days to first alert per component type."""
    return survival.mtbf(component_survival(spark, source))


def _load_life_table(spark: SparkSession, source: str) -> DataFrame:
    return survival.build_life_table(
        stg_components(spark, source), reading_statuses(spark, source)
    )


def kaplan_meier_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate Kaplan-Meier survival per type, treating components with no alert as right-censored."""
    return survival.fit_kaplan_meier(_load_life_table(spark, source))


def weibull_lifetimes(spark: SparkSession, source: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per component type."""
    return survival.fit_weibull_lifetimes(_load_life_table(spark, source))


def maintenance_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Summarize component counts, failures, severity and age per protocol and type."""
    telemetry = stg_telemetry(spark, source, experiment.EXPERIMENT_FIELDS)
    return experiment.summarize_maintenance_experiment(
        telemetry, stg_components(spark, source)
    )


def experiment_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute failure and warning rates per protocol and type."""
    return experiment.experiment_rates(maintenance_experiment(spark, source))


def experiment_overall(spark: SparkSession, source: str) -> DataFrame:
    """Roll up the experiment results to one row per protocol."""
    return experiment.experiment_overall(maintenance_experiment(spark, source))


def fleet_health_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily fleet health metrics."""
    return health.compute_daily_fleet_health(reading_severities(spark, source))


def mean_fleet_health(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean daily health ratio."""
    return health.mean_fleet_health(fleet_health_daily(spark, source))


def approx_fleet_health(spark: SparkSession, source: str) -> DataFrame:
    """Estimate fleet health per day, month and year."""
    return health.estimate_fleet_health(reading_statuses(spark, source))


def daily_critical_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count CRITICAL readings per day."""
    return health.count_daily_critical_readings(reading_statuses(spark, source))


def maintenance_costs(
    spark: SparkSession, source: str, period: DateRange = costs.REPORT_PERIOD
) -> DataFrame:
    """Compute each aircraft's cost, event counts and tier for a period (default: the reporting year)."""
    readings = staging.stage_telemetry(
        _read_timestamped_telemetry(spark, source, period), [SEVERITY]
    )
    return costs.maintenance_costs(readings, period)


def _load_aircraft_costs(spark: SparkSession, source: str) -> DataFrame:
    return costs.compute_aircraft_costs(
        staging.parse_reading_timestamps(
            _read_telemetry(spark, source, costs.REPORT_PERIOD)
        )
    )


def cost_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count aircraft per cost tier, with the fleet-wide total and mean cost."""
    return costs.cost_summary(_load_aircraft_costs(spark, source))


def cost_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of aircraft cost for each tier."""
    return costs.cost_distribution(_load_aircraft_costs(spark, source))


def high_risk_components(spark: SparkSession, source: str) -> DataFrame:
    """Summarize every component's severity and alert counts for risk review."""
    return components.summarize_component_risk(
        stg_telemetry(spark, source, components.RISK_FIELDS)
    )


def component_features(
    spark: SparkSession, source: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Build one feature row per registered component."""
    telemetry = stg_telemetry(spark, source, components.FEATURE_FIELDS)
    return components.build_component_features(
        stg_components(spark, source), telemetry, as_of
    )


def inspection_shortlist(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten highest-risk components for each operator."""
    return components.inspection_shortlist(
        stg_components(spark, source),
        stg_aircraft(spark, source),
        staging.parse_reading_timestamps(_read_telemetry(spark, source)),
        _load_aircraft_costs(spark, source),
    )


def sensor_operating_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quantiles per sensor and status."""
    return sensors.compute_operating_ranges(stg_telemetry(spark, source, SENSORS))


def sensor_alert_separation(spark: SparkSession, source: str) -> DataFrame:
    """Compute each sensor's ROC AUC for distinguishing alerts from other readings."""
    return sensors.compute_sensor_auc(stg_telemetry(spark, source, SENSORS))
