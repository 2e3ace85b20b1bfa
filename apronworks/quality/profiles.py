"""Data profiling. Each profile scans its table once, regardless of the number of columns."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, IntegralType, StringType, StructField

from apronworks.operators.quantiles import summarize
from apronworks.operators.reshape import melt, union_all, fill_missing_groups
from apronworks.operators.segments import with_row_numbers
from apronworks.sources.tables import create_literal_df


def missing_cells(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that counts nulls across the given columns."""
    return reduce(operator.add, [count_if(col(name).isNull()) for name in columns])


def profile_table(df: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Return one row with the table's size, columns, null count and ``timestamp`` range, if given."""
    timestamp = (lit(None) if timestamp is None else timestamp).cast("timestamp_ntz")
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        lit(",".join(df.columns)).alias("column_names"),
        missing_cells(df.columns).alias("missing_cells"),
        F.min(timestamp).alias("earliest"),
        F.max(timestamp).alias("latest"),
    )


def compute_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each non-null ``value`` of each column."""
    melted_df = melt(df, columns, "column_name")
    return melted_df.groupBy("column_name", "value").agg(count("*").alias("n"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`compute_frequencies` with each value's ``position`` by descending frequency."""
    counts_df = compute_frequencies(df, columns).withColumn("_rarity", -col("n"))
    ranked_df = with_row_numbers(counts_df, ["column_name"], ["_rarity", "value"])
    return ranked_df.select("column_name", "value", "n", "position")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each numeric column."""
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    summary_df = summarize(
        melt(numeric_df, columns, "column_name"), ["column_name"], "value"
    )
    return fill_missing_groups(summary_df, "column_name", columns, counts=["n"])


def _control_total_term(field: StructField) -> Column | None:
    """Return the expression to sum for a control total, if any. Floats are excluded as inexact."""
    if isinstance(field.dataType, StringType):
        return length(field.name)
    return (
        col(field.name)
        if isinstance(field.dataType, (IntegralType, BooleanType))
        else None
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute reconciliation metrics per table and column, to detect lost or changed data in a copy.

    The metrics are row, null and exact distinct counts, and a control total: the sum of lengths for
    strings, the sum of values for integers, or the true count for booleans. Other types have no total.
    """
    column_metadata, melted_dfs = [], []
    for table_name, df in tables.items():
        records = []
        for field in df.schema:
            amount = _control_total_term(field)
            column_metadata.append(
                (
                    len(column_metadata),
                    table_name,
                    field.name,
                    None if amount is None else 0,
                )
            )
            record = struct(
                lit(len(column_metadata) - 1).alias("number"),
                col(field.name).cast("string").alias("value"),
                lit(amount).cast("long").alias("amount"),
            )
            records.append(record)
        melted_dfs.append(df.select(inline(array(*records))))

    totals_df = (
        union_all(melted_dfs)
        .groupBy("number", "value")
        .agg(count("*").alias("n"), F.sum("amount").alias("amount"))
        .groupBy("number")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(when(col("value").isNull(), col("n"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum("amount").alias("amount"),
        )
    )
    schema = "number int, table_name string, column_name string, empty_total bigint"
    count_cols = ["row_count", "null_count", "distinct_count"]
    stats_df = create_literal_df(totals_df.sparkSession, column_metadata, schema).join(
        totals_df, "number", "left"
    )
    control_total = coalesce("amount", "empty_total").alias("control_total")
    return stats_df.fillna(0, count_cols).select(
        "table_name", "column_name", *count_cols, control_total
    )
