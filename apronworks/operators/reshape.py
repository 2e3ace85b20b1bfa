"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from apronworks.sources.tables import create_literal_df


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame, columns: Sequence[str], name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null ``value``, with the source column name in ``name``.

    This allows any number of columns to be processed with one scan and one shuffle.
    """
    return df.unpivot(list(keep), list(columns), name, "value").filter(
        col("value").isNotNull()
    )


def attach(df: DataFrame, summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``summary_df``, which has one row per group, to ``df`` on ``keys``.

    The join is null-safe. Without keys, the single summary row is read as a scalar subquery.
    """
    summary_cols = [name for name in summary_df.columns if name not in keys]
    if not keys:
        summary_struct = summary_df.select(struct(*summary_cols)).scalar()
        return df.withColumn("_summary", summary_struct).select(
            *df.columns, "_summary.*"
        )
    aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    joined_df = df.join(summary_df.withColumnsRenamed(aliases), join_conditions, "left")
    return joined_df.select(*df.columns, *summary_cols)


def fill_missing_groups(
    summary_df: DataFrame, column: str, names: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Return one summary row per name. Missing groups get 0 in the ``counts`` columns and null elsewhere."""
    expected_df = create_literal_df(
        summary_df.sparkSession, [(name,) for name in names], f"{column} string"
    )
    return expected_df.join(summary_df, column, "left").fillna(0, list(counts))
