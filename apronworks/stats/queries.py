"""Experiment statistics queries. Each takes a Spark session and the folder containing the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from apronworks.fleet import components
from apronworks.fleet import queries as fleet
from apronworks.stats import significance
from apronworks.stats.labels import LABEL, with_median_label
from apronworks.stats.protocols import ARMS, PROTOCOL

_BY_TYPE = ["component_type"]


def _unlabelled_outcomes(spark: SparkSession, source: str) -> DataFrame:
    registry = fleet.stg_components(spark, source)
    return components.component_outcomes(
        registry, fleet.reading_severities(spark, source)
    )


def component_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return each registered component's outcome, labelled failed if its critical count is at least the median."""
    return with_median_label(_unlabelled_outcomes(spark, source))


def component_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the same labels as ``component_outcomes``, omitting severities to avoid reading JSON."""
    registry = fleet.stg_components(spark, source)
    telemetry = fleet.reading_statuses(spark, source)
    return with_median_label(components.count_critical_readings(registry, telemetry))


def severity_t_tests(spark: SparkSession, source: str) -> DataFrame:
    """Test whether mean severity differs between the two protocols, per component type."""
    outcomes = _unlabelled_outcomes(spark, source).dropna(subset=_BY_TYPE)
    return significance.welch_t_test(outcomes, PROTOCOL, "avg_severity", ARMS, _BY_TYPE)


def protocol_failure_table(spark: SparkSession, source: str) -> DataFrame:
    """Return observed and expected component counts for each protocol and label."""
    return significance.contingency_table(
        component_labels(spark, source), PROTOCOL, LABEL
    )


def failure_chi_square_tests(spark: SparkSession, source: str) -> DataFrame:
    """Test whether failure is independent of the protocol, per component type."""
    labels = component_labels(spark, source).dropna(subset=_BY_TYPE)
    return significance.chi_square_test(labels, PROTOCOL, LABEL, _BY_TYPE)


def failure_rate_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return the failure rate and its 95% confidence interval per protocol and component type."""
    group_cols = [PROTOCOL, *_BY_TYPE]
    labels = component_labels(spark, source).dropna(subset=group_cols)
    return significance.wilson_interval(labels, LABEL, group_cols)
