"""Predefined model queries. Each takes a SparkSession and the folder containing the raw tables.

Queries that fit a model also write it to ``output``, which defaults to a new subfolder of the shared
scratch folder.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from apronworks.fleet import health
from apronworks.fleet import queries as fleet
from apronworks.ml import effects, forecast
from apronworks.ml.logistic import fit_logistic
from apronworks.sources.scratch import materialize, resolve_output_folder
from apronworks.sources.tables import write_table
from apronworks.stats.labels import LABEL, with_median_label
from apronworks.stats.queries import component_labels, component_outcomes


def failure_effects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the effects of severity and protocol, and write the holdout scores to a table."""
    result = effects.fit_effects_with_holdout(component_outcomes(spark, source))
    write_table(
        result.held_out,
        resolve_output_folder(spark, output, "effects"),
        "held_out_scores",
    )
    return result.terms


def converged_failure_effects(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the effects of severity and protocol using all components."""
    return effects.fit_effects_on_all_data(component_outcomes(spark, source))


def forecast_by_operator_type(spark: SparkSession, source: str) -> DataFrame:
    """Forecast daily CRITICAL reading counts 90 days ahead for each operator and component type."""
    series_keys = ["operator", "component_type"]
    daily_df = health.count_daily_critical_readings(
        fleet.stg_telemetry(spark, source, ["operator"]), series_keys
    )
    return forecast.forecast(daily_df, by=series_keys).drop("trend", "yearly")


def forecast_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the forecast on the last 90 days for each component type."""
    series_keys = ["component_type"]
    daily_df = health.count_daily_critical_readings(
        fleet.reading_statuses(spark, source), series_keys
    )
    return forecast.backtest(daily_df, by=series_keys)
