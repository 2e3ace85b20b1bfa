"""Survival analysis of the time from component installation to first alert."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile,
    product,
    when,
)

from apronworks.fleet.vocabulary import is_alert, reading_date
from apronworks.functions import boundary_diff, safe_ratio
from apronworks.operators.segments import with_row_numbers

_WEIBULL_SCHEMA = "component_type string, subjects bigint, failures bigint, shape double, scale_days double"


def find_first_alerts(telemetry: DataFrame) -> DataFrame:
    """Return the first alert time for each combination of component, type and aircraft."""
    return (
        telemetry.where(is_alert())
        .groupBy("component_id", "component_type", "aircraft_id")
        .agg(F.min("reading_timestamp").alias("first_alert_time"))
        .withColumn("first_alert_date", col("first_alert_time").cast("date"))
    )


def component_survival(components: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compute each registered component's time to first dated alert; ``censored`` if it has none."""
    grouped_alerts = telemetry.where(is_alert()).groupBy("component_id")
    first_alerts_df = grouped_alerts.agg(
        F.min(reading_date()).alias("first_alert_date")
    )
    return components.join(first_alerts_df, "component_id", "left").select(
        "component_id",
        "component_type",
        "aircraft_id",
        "install_date",
        "first_alert_date",
        boundary_diff("day", "install_date", "first_alert_date").alias(
            "days_to_failure"
        ),
        boundary_diff("month", "install_date", "first_alert_date").alias(
            "months_to_failure"
        ),
        col("first_alert_date").isNull().cast("int").alias("censored"),
    )


def _filter_uncensored(survival: DataFrame) -> DataFrame:
    return survival.where((col("censored") == 0) & col("component_type").isNotNull())


def survival_curve(survival: DataFrame) -> DataFrame:
    """Compute the empirical survival curve per component type, with one step per failed component.

    Censored components are dropped, so every curve ends at 0. :func:`fit_kaplan_meier` includes them.
    """
    failed_df = _filter_uncensored(survival).select(
        "component_id", "component_type", "months_to_failure"
    )
    flagged_df = failed_df.withColumn("_unknown", col("months_to_failure").isNull())
    ranked_df = with_row_numbers(
        flagged_df,
        ["component_type"],
        ["_unknown", "months_to_failure", "component_id"],
        "step",
    )
    survival_prob = 1 - col("step") / col("step_total")
    return ranked_df.select(*failed_df.columns, survival_prob.alias("survival_prob"))


def mtbf(survival: DataFrame) -> DataFrame:
    """Compute the mean and exact median days to first alert per type, excluding censored components.

    Durations are pre-aggregated into counts, so the median's memory use is bounded by the number of
    distinct durations in days.
    """
    days = col("days_to_failure")
    frequency = col("tally")
    counts_df = (
        _filter_uncensored(survival)
        .groupBy("component_type", days)
        .agg(count(days).alias("tally"))
    )
    return counts_df.groupBy("component_type").agg(
        safe_ratio(F.sum(days * frequency), F.sum(frequency)).alias("mtbf_days"),
        percentile(days, 0.5, frequency).alias("median_days"),
        F.sum(frequency).alias("failure_count"),
    )


def build_life_table(components: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Count ``subjects`` leaving the risk set and their ``failures``, per type and duration in ``days``.

    A component fails at its first alert, or is censored at its last reading. Regardless of fleet
    size, each type has at most one row per day of the longest lifetime.
    """
    end_dates_df = telemetry.groupBy("component_id").agg(
        F.min(when(is_alert(), reading_date())).alias("failed_on"),
        F.max(reading_date()).alias("last_seen"),
    )
    days = boundary_diff("day", "install_date", coalesce("failed_on", "last_seen"))
    return (
        components.join(end_dates_df, "component_id")
        .where(col("component_type").isNotNull() & (days >= 0))
        .groupBy("component_type", days.alias("days"))
        .agg(count("*").alias("subjects"), count("failed_on").alias("failures"))
    )


def fit_kaplan_meier(lives: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate at each failure time from :func:`build_life_table` output."""
    type_window = Window.partitionBy("component_type")
    conditional_survival = 1 - col("failures") / col("at_risk")
    return (
        lives.withColumn(
            "at_risk", F.sum("subjects").over(type_window.orderBy(desc("days")))
        )
        .where(col("failures") > 0)
        .withColumn(
            "survival_prob",
            product(conditional_survival).over(type_window.orderBy("days")),
        )
        .select("component_type", "days", "at_risk", "failures", "survival_prob")
    )


def fit_weibull_lifetimes(lives: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood Weibull distribution per type from :func:`build_life_table` output.

    The estimates are null for a type with fewer than two distinct failure durations.
    """
    grouped_by_type = lives.where(col("days") > 0).groupBy("component_type")
    median = col("scale_days") * F.pow(lit(math.log(2)), 1 / col("shape"))
    return grouped_by_type.applyInPandas(_fit_weibull, _WEIBULL_SCHEMA).withColumn(
        "median_days", median
    )


def _fit_weibull(lives: pd.DataFrame) -> pd.DataFrame:
    """Fit one type by bisection on the profile log-likelihood's derivative, which decreases with shape."""
    days, subjects, failures = (
        lives[c].to_numpy(float) for c in ("days", "subjects", "failures")
    )
    shape = scale = None
    if np.count_nonzero(failures) > 1:
        # Normalise by the longest lifetime so that powers of a duration cannot overflow.
        log_durations = np.log(days / days.max())
        mean_log_failure_time = np.average(log_durations, weights=failures)
        low, high = 1e-6, 1e18
        while high / low > 1 + 1e-14:
            shape = math.sqrt(low * high)
            exposure = subjects * np.exp(shape * log_durations)
            gradient = (
                1 / shape
                + mean_log_failure_time
                - np.average(log_durations, weights=exposure)
            )
            low, high = (shape, high) if gradient > 0 else (low, shape)
        scale = days.max() * (exposure.sum() / failures.sum()) ** (1 / shape)
    totals = lives[["subjects", "failures"]].sum()
    return pd.DataFrame([(lives["component_type"].iloc[0], *totals, shape, scale)])
