"""A/B test report comparing the predictive and standard maintenance protocols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from apronworks.fleet.vocabulary import PREDICTIVE_PROTOCOL, STANDARD_PROTOCOL
from apronworks.operators.reshape import attach
from apronworks.stats.labels import LABEL
from apronworks.stats.significance import (
    ALPHA,
    chi_square_test,
    welch_t_test,
    wilson_interval,
)

PROTOCOL = "maintenance_protocol"
ARMS = {"predictive": PREDICTIVE_PROTOCOL, "standard": STANDARD_PROTOCOL}


def filter_to_experiment_arms(outcomes: DataFrame) -> DataFrame:
    """Filter to components assigned to one of the two protocols under test."""
    return outcomes.filter(col(PROTOCOL).isin(*ARMS.values()))


def ab_report(outcomes: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Summarise labelled outcomes in one row: per-arm failure rates and intervals, t-test and chi-square test.

    ``severity_difference`` is standard minus predictive, while the t-statistic is predictive minus standard.
    Metrics that depend on an empty arm or a missing label are null.
    """
    arm_outcomes = filter_to_experiment_arms(outcomes)
    metric_cols = {"n": "n", "rate": "failure_rate", "low": "ci_low", "high": "ci_high"}
    rates = wilson_interval(arm_outcomes, LABEL, [PROTOCOL], alpha).agg(
        *[
            F.max(when(col(PROTOCOL) == ARMS[arm], col(metric_col))).alias(
                f"{arm}_{suffix}"
            )
            for arm in ("standard", "predictive")
            for suffix, metric_col in metric_cols.items()
        ]
    )
    severity_test = welch_t_test(
        arm_outcomes, PROTOCOL, "avg_severity", ARMS, alpha=alpha
    ).select(
        (col("standard_mean") - col("predictive_mean")).alias("severity_difference"),
        "t_statistic",
        col("p_value").alias("t_p_value"),
        col("significant").alias("t_significant"),
    )
    independence_test = chi_square_test(
        arm_outcomes, PROTOCOL, LABEL, alpha=alpha
    ).filter(col("dof") == 1)
    failure_test = independence_test.select(
        col("statistic").alias("chi_square"),
        col("p_value").alias("chi_p_value"),
        col("significant").alias("chi_significant"),
    )
    overlap = (col("standard_low") <= col("predictive_high")) & (
        col("predictive_low") <= col("standard_high")
    )
    reduction = F.abs(col("standard_rate") - col("predictive_rate"))
    report = attach(attach(rates, severity_test, ()), failure_test, ()).fillna(
        0, ["standard_n", "predictive_n"]
    )
    return report.withColumns(
        {"intervals_overlap": overlap, "absolute_reduction": reduction}
    )
