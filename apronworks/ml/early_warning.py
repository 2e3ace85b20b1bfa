"""Predict CRITICAL readings from point-in-time features.

The failure classifiers compute features and labels over the same period. This model instead computes
features before a cutoff date and the label from that date on, and is tested on later cutoffs.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from apronworks.fleet.vocabulary import (
    CRITICAL,
    SEVERITY,
    WARNING,
    has_status,
    reading_date,
)
from apronworks.ml.examples import Examples
from apronworks.ml.features import KEY, TEST, TRAIN, Encoding
from apronworks.operators.reshape import alias_columns
from apronworks.session import estimate_task_count
from apronworks.stats.labels import LABEL

# The first day of each month from April 2023 to March 2025. The last seven form the test set.
CUTOFFS = tuple(
    datetime.date(2023 + month // 12, month % 12 + 1, 1) for month in range(3, 27)
)
TEST_START_DATE = datetime.date(2024, 9, 1)
DAYS_BACK, DAYS_AHEAD = 90, 30

# Model inputs derived from the six features. Counts are log-transformed or converted to ratios
# because one component may report a thousand times as often as another.
MODEL_INPUTS = {
    "log_total_readings": "ln(total_readings)",
    "log_critical_count": "log1p(critical_count)",
    "log_warning_count": "log1p(warning_count)",
    "critical_share": "critical_count / total_readings",
    "filled_avg_severity": "avg_severity",
    "filled_max_severity": "max_severity",
    "age_years": "age_days / 365.25D",
}


def build_warning_features(
    components: DataFrame,
    telemetry: DataFrame,
    cutoffs: Sequence[datetime.date] = CUTOFFS,
    test_start_date: datetime.date = TEST_START_DATE,
    days_back: int = DAYS_BACK,
    days_ahead: int = DAYS_AHEAD,
) -> DataFrame:
    """Build one feature row per cutoff and registered component with readings in the lookback window.

    ``label`` is 1 if the component has a CRITICAL reading in the ``days_ahead`` days starting at the
    cutoff. Readings are pre-aggregated by day, so only daily rows are exploded across cutoffs. These
    rows, at most one per component and date, are repartitioned by component first, so the exploded
    rows are aggregated in the same task and never shuffled.
    """
    num_partitions = estimate_task_count(telemetry.sparkSession, telemetry.count())
    daily_df = telemetry.groupBy(KEY, reading_date().alias("date")).agg(
        count("*").alias("total_readings"),
        count_if(has_status(CRITICAL)).alias("critical_count"),
        count_if(has_status(WARNING)).alias("warning_count"),
        F.sum(SEVERITY).alias("severity_sum"),
        count(SEVERITY).alias("severity_count"),
        F.max(SEVERITY).alias("max_severity"),
    )
    matching_cutoffs = F.filter(
        lit(sorted(set(cutoffs))),
        lambda cutoff: datediff("date", cutoff).between(-days_back, days_ahead - 1),
    )
    is_past = col("date") < col("cutoff")
    past_cols = {name: when(is_past, col(name)) for name in daily_df.columns[2:]}
    feature_aggs = {
        name: F.sum(past_cols[name])
        for name in ("total_readings", "critical_count", "warning_count")
    }
    feature_aggs["avg_severity"] = try_divide(
        F.sum(past_cols["severity_sum"]), F.sum(past_cols["severity_count"])
    )
    feature_aggs["max_severity"] = F.max(past_cols["max_severity"])
    label = F.max(~is_past & (col("critical_count") > 0)).cast("int")
    return (
        daily_df.repartition(num_partitions, KEY)
        .withColumn("cutoff", explode(matching_cutoffs))
        .groupBy(KEY, "cutoff")
        .agg(*alias_columns(feature_aggs), label.alias("label"))
        .filter(col("total_readings") > 0)
        .join(components.select(KEY, "install_date"), KEY)
        .select(
            KEY,
            "cutoff",
            *feature_aggs,
            datediff("cutoff", "install_date").alias("age_days"),
            "label",
            when(col("cutoff") >= test_start_date, TEST)
            .otherwise(TRAIN)
            .alias("split"),
        )
    )


def prepare_warning_examples(features: DataFrame) -> Examples:
    """Add the model inputs to the feature rows. Missing values are imputed from the training split only."""
    inputs = {name: expr(formula) for name, formula in MODEL_INPUTS.items()}
    df = features.withColumns(inputs | {LABEL: col("label")})
    encoding = Encoding.fit(df.filter(col("split") == TRAIN), list(inputs), ())
    return Examples.of(encoding.apply(df), encoding)
