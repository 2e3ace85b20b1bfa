"""Row selection: filters, sampling, global top N and top N per group."""

import datetime
import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, when

from apronworks.functions import ColumnOrName

DateRange = tuple[datetime.date, datetime.date]


def filter_rows(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    isin: Mapping[str, Collection] | None = None,
    date_range: Mapping[str, DateRange] | None = None,
) -> DataFrame:
    """Keep the rows that meet every condition. Date ranges are inclusive at both ends."""
    for name, value in (equals or {}).items():
        df = df.filter(col(name) == value)
    for name, values in (isin or {}).items():
        df = df.filter(col(name).isin(*values))
    for name, (start_date, end_date) in (date_range or {}).items():
        df = df.filter(col(name).cast("date").between(start_date, end_date))
    return df


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Spark would push a plain filter down to the scan and parse the columns a second time there. A
    generator that emits each row zero or one times is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns, using :func:`filter_without_pushdown`."""
    return filter_without_pushdown(
        df, reduce(operator.and_, [col(c).isNotNull() for c in columns])
    )


def top_n_with_position(
    df: DataFrame, order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows with ``position`` first. Each task keeps only its local top ``n``."""
    position = row_number().over(Window.orderBy(*order)).alias("position")
    return df.orderBy(*order).limit(n).select(position, "*")


def sample_by_lowest_hash(
    df: DataFrame, row_hash: Column, n: int, row_count: int
) -> DataFrame:
    """Sample ``n`` of ``row_count`` rows by lowest ``row_hash``, a uniformly distributed long.

    Hashes far too high to qualify are filtered out first; otherwise every task would send ``n`` rows.
    """
    fraction = min((2 * n + 100) / max(row_count, 1), 1)
    return (
        df.filter(row_hash <= (2 * fraction - 1) * 2.0**63).orderBy(row_hash).limit(n)
    )


def sort_prefix(keys: Sequence[str]) -> Column:
    """Return a hash of the keys to use as a window's first partition column.

    Spark sorts fastest when rows differ in their first eight bytes, which is rarely true of IDs.
    """
    return F.hash(*keys) if keys else lit(0)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    position_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with row numbers in ``position_col`` if given.

    Spark also applies the limit before the shuffle (for ``n`` up to its
    ``windowGroupLimitThreshold``), so the largest group shuffles only ``n`` rows per input task.
    """
    rank_col = position_col or "_position"
    window = Window.partitionBy(sort_prefix(keys), *keys).orderBy(*order)
    top_df = df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= n
    )
    return top_df if position_col else top_df.drop(rank_col)
