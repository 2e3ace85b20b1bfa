"""Distributed exact quantiles that do not load a whole group into one task.

Spark's exact ``percentile`` keeps all distinct values of a group in one task's memory. This module
counts each value, computes cumulative counts across segments, and selects the rows at the quantile
positions with a regular aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    median,
    sqrt,
    try_divide,
    when,
)

from apronworks.operators.reshape import attach, melt, alias_columns
from apronworks.operators.segments import with_running_totals, get_max_segment_rows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def rank_value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the count and cumulative count of each non-null ``value`` per group.

    ``tally`` counts the rows equal to the value, and ``rank`` those less than or equal to it.
    ``rank_total`` and ``mass_total`` are the count and sum of the group's non-null values.
    """
    counts_df = (
        df.groupBy(*keys, col(column).cast("double").alias("value"))
        .agg(F.count("*").alias("tally"))
        .filter(col("value").isNotNull())
    )
    count = col("tally")
    return with_running_totals(
        counts_df, keys, ["value"], {"rank": count, "mass": count * col("value")}
    )


def quantile(probability: float) -> Column:
    """Aggregate :func:`rank_value_counts` to the interpolated value at position ``probability * (n - 1)``."""
    position = probability * (col("rank_total") - 1)
    lower = F.min(when(col("rank") > floor(position), col("value")))
    upper = F.min(when(col("rank") > ceil(position), col("value")))
    interpolated = lower + (upper - lower) * F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(interpolated)


def summarize(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``n``, mean, sample standard deviation, min, max and exact quartiles per group.

    Groups with only null values are omitted.
    """
    mean = col("mass_total") / col("rank_total")
    sum_of_squares = F.sum(col("tally") * (col("value") - mean) ** 2)
    has_variance = F.min("value") < F.max("value")
    return (
        rank_value_counts(df, keys, column)
        .groupBy(*keys)
        .agg(
            F.sum("tally").alias("n"),
            F.max(mean).alias("mean"),
            sqrt(
                try_divide(
                    when(has_variance, sum_of_squares).otherwise(0), F.sum("tally") - 1
                )
            ).alias("std"),
            F.min("value").alias("min"),
            *alias_columns(
                {name: quantile(probability) for name, probability in QUARTILES.items()}
            ),
            F.max("value").alias("max"),
        )
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None if it has no non-null values. Scans ``df`` twice."""
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    num_rows = numeric_df.count()
    if num_rows <= get_max_segment_rows(df.sparkSession, num_rows):
        return dict(zip(columns, numeric_df.agg(*map(median, columns)).first()))
    counts_df = rank_value_counts(
        melt(numeric_df, columns, "column_name"), ["column_name"], "value"
    )
    medians = dict(counts_df.groupBy("column_name").agg(quantile(0.5)).collect())
    return {name: medians.get(name) for name in columns}


def compute_box_plot_stats(
    df: DataFrame, keys: Sequence[str], column: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute ``n``, quartiles, whiskers and the outlier count per group.

    Each whisker extends to the furthest value within ``iqr_factor`` times the interquartile range
    from the box, or ends at the quartile if there is none.
    """
    counts_df = rank_value_counts(df, keys, column)
    quartiles_df = counts_df.groupBy(*keys).agg(
        *alias_columns({name: quantile(p) for name, p in QUARTILES.items()})
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_inlier = value.between(q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))
    return (
        attach(counts_df, quartiles_df, keys)
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.sum("tally").alias("n"),
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("tally"))).alias("outlier_count"),
        )
        .select(*keys, "n", *QUARTILES, "whisker_low", "whisker_high", "outlier_count")
    )
