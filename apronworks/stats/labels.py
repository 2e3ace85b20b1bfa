"""Derive a binary label from a count column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from apronworks.operators.quantiles import compute_medians
from apronworks.sources.scratch import materialize

LABEL = "failed"


def with_median_label(df: DataFrame, column: str = "critical_count") -> DataFrame:
    """Add ``threshold`` (the column's exact median) and ``failed`` (1 at or above the threshold).

    If more than half the values equal the minimum, every row is labelled failed.
    """
    materialized = materialize(df)
    threshold = lit(compute_medians(materialized, [column])[column]).cast("double")
    return materialized.withColumns(
        {"threshold": threshold, LABEL: (col(column) >= threshold).cast("int")}
    )
