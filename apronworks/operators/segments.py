"""Skew-resistant ordered windows over series of any length.

``Window.partitionBy(key)`` sends a whole series to one task, which fails when one key holds a large
share of a table. :class:`Segments` range-partitions long series into segments of about equal size
and runs the window per segment. The state a segment needs from its neighbours (a few preceding rows,
or their totals) is small and is passed separately. Short series are not split and add no overhead.

Segment boundaries come from a sample, but they only affect partitioning, never the results.
"""

import json
import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    from_json,
    get,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from apronworks.operators.reshape import attach, alias_columns
from apronworks.operators.selection import sort_prefix, top_n_per_group
from apronworks.sources.scratch import materialize

SEGMENT_ROWS_SETTING = "spark.apronworks.segmentRows"
MIN_SEGMENT_ROWS = 100_000

# Bounds everything that is collected or broadcast here, regardless of table size.
MAX_SEGMENTS = 8_192

SEGMENT = "_segment"
FIRST_SEGMENT = "_first_segment"
LAST_SEGMENT = "_last_segment"

# Several segments per shuffle partition balance the load. Tables with very few segments are not split.
_SEGMENTS_PER_PARTITION = 4
_MIN_SEGMENTS = 4

_SAMPLES_PER_SEGMENT = 32
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def get_max_segment_rows(spark: SparkSession, row_count: int) -> int:
    """Return the target maximum number of rows per segment for a table of ``row_count`` rows."""
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    default_size = max(
        MIN_SEGMENT_ROWS, row_count // (_SEGMENTS_PER_PARTITION * num_partitions)
    )
    configured_size = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(default_size)))
    return max(configured_size, math.ceil(row_count / MAX_SEGMENTS))


def file_position(df: DataFrame) -> Column | None:
    """Return a hash of each row's index in its Parquet file, or None if not read directly from one.

    The hash distinguishes exact duplicates and is deterministic across scans and task retries.
    """
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
        df.select(row_index)
    except AnalysisException:
        return None
    return F.hash(row_index)


@dataclass(frozen=True, eq=False)
class Segments:
    """A plan for splitting series into segments. A series shares ``keys`` and ascends by ``order``.

    Nulls sort first. Rows that tie on keys and order must be interchangeable. ``cuts`` holds the
    segments' upper boundaries (keys and order), ascending, and ``is_long`` matches the split series.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[dict] = ()
    cut_type: StructType | None = None
    is_long: Column | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> "Segments":
        """Compute segment boundaries, if any are needed, from a sample of the key and order columns.

        ``row_count`` may be exact or an upper bound. If it is omitted, the rows are counted.
        """
        row_count = df.count() if row_count is None else row_count
        segment_size = get_max_segment_rows(df.sparkSession, row_count)
        if row_count <= _MIN_SEGMENTS * segment_size:
            return cls(keys, order)

        stride = min(_SAMPLES_PER_SEGMENT, segment_size)
        sample_df = df.select(*keys, *order).sample(stride / segment_size, seed=0)
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        boundaries_df = sample_df.withColumn("_number", row_number).filter(
            col("_number") % stride == 0
        )
        # Also match composite keys by hash, or any combination of their values would count as long.
        key_exprs = [*map(col, keys), *([xxhash64(*keys)] if len(keys) > 1 else [])]
        boundaries_json, *long_keys = boundaries_df.agg(
            to_json(
                sort_array(collect_list(struct(*keys, *order))), _LOSSLESS_JSON_OPTIONS
            ),
            *[collect_set(struct(expr)) for expr in key_exprs],
        ).first()
        # As plan literals, the boundaries need no join and this filter is pushed down to the scan.
        filters = [
            _isin_null_safe(expr, [row[0] for row in rows])
            for expr, rows in zip(key_exprs, long_keys)
        ]
        is_long = reduce(operator.and_, filters, lit(True))
        return cls(keys, order, json.loads(boundaries_json), sample_df.schema, is_long)

    @property
    def partition(self) -> list[str]:
        """The partition columns that identify one segment of a series."""
        return [SEGMENT, *self.keys]

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one segment of a series."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def place(self, df: DataFrame, salt: Column | None = None) -> DataFrame:
        """Assign each row to a segment. The other methods expect this output.

        Tied rows that overflow a segment fit any from ``FIRST_SEGMENT`` to ``LAST_SEGMENT``. The
        numeric ``salt`` distributes them across that range; without it, ties stay together.
        """
        default_segment = sort_prefix(self.keys)
        if not self.cuts:
            return df.withColumn(SEGMENT, default_segment)

        # Binary search for the number of boundaries before the row, unrolled for code generation.
        # Each step determines one bit and embeds only the boundaries that it could compare against.
        row_key = col("_row")
        first = col(FIRST_SEGMENT)
        last = col(LAST_SEGMENT)
        search_key = when(self.is_long, struct(*self.keys, *self.order))
        df = df.withColumns({"_row": search_key, FIRST_SEGMENT: lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = _array_literal(
                self.cuts[2**bit - 1 :: 2 ** (bit + 1)], self.cut_type
            )
            is_after = (get(midpoints, first) < row_key).eqNullSafe(True)
            df = df.withColumn(
                FIRST_SEGMENT, shiftleft(first, 1).bitwiseOR(is_after.cast("int"))
            )

        tie_count, segment = lit(0), first
        run_lengths = [len(list(run)) for _, run in groupby(self.cuts)]
        if max(run_lengths) > 1 and salt is not None:
            repeat_counts = _array_literal(
                [n for n in run_lengths for _ in range(n)], IntegerType()
            )
            is_tied = get(_array_literal(self.cuts, self.cut_type), first) == row_key
            tie_count = when(is_tied, get(repeat_counts, first)).otherwise(0)
            segment = first + pmod(salt, last - first + 1).cast("int")
        df = df.withColumn(LAST_SEGMENT, first + tie_count)
        return df.withColumn(
            SEGMENT, when(row_key.isNull(), default_segment).otherwise(segment)
        ).drop("_row")

    def look_back(
        self,
        segmented_df: DataFrame,
        max_lag: int,
        lag_columns: Sequence[str],
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Add ``build_columns(window)``, which may read ``lag_columns`` up to ``max_lag`` rows back.

        Each segment is padded with its preceding rows, which are dropped after the window is applied.
        Put expensive per-row work in ``prepare``, which runs after those overlap rows are selected.
        """
        if not self.cuts:
            return prepare(segmented_df).withColumns(build_columns(self.window))

        narrow_df = segmented_df.filter(self.is_long).select(
            *self.partition, *self.order, *lag_columns
        )
        tails_df = top_n_per_group(
            narrow_df, self.partition, [desc(name) for name in self.order], max_lag
        )
        lookahead = (
            Window.partitionBy(*self.keys)
            .orderBy(SEGMENT, *self.order)
            .rowsBetween(1, max_lag)
        )
        overlap_df = (
            tails_df.withColumn("_borrowers", collect_set(SEGMENT).over(lookahead))
            .withColumn(SEGMENT, explode(array_remove("_borrowers", col(SEGMENT))))
            .select(*narrow_df.columns, lit(False).alias("_own"))
        )
        padded_df = segmented_df.withColumn("_own", lit(True)).unionByName(
            overlap_df, allowMissingColumns=True
        )
        window = Window.partitionBy(*self.partition).orderBy(*self.order, "_own")
        return (
            prepare(padded_df)
            .withColumns(build_columns(window))
            .filter("_own")
            .drop("_own")
        )

    def with_offsets(
        self, df: DataFrame, segmented_df: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Add ``<name>_before`` and ``<name>_after`` to ``df``, which must have a segment column.

        They sum each amount over the earlier and later segments of the series in ``segmented_df``.
        """
        preceding_window = Window.partitionBy(*self.keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_exprs = {
            f"{name}_{suffix}": F.sum(name).over(preceding_window.orderBy(order))
            for name in amounts
            for suffix, order in (("before", asc(SEGMENT)), ("after", desc(SEGMENT)))
        }
        if not self.cuts:
            return df.withColumns({name: lit(0) for name in offset_exprs})

        sums = {name: F.sum(amount) for name, amount in amounts.items()}
        offsets_df = (
            segmented_df.filter(self.is_long)
            .groupBy(self.partition)
            .agg(*alias_columns(sums))
            .select(*self.partition, *alias_columns(offset_exprs))
        )
        # Safe to broadcast: there is one row per segment, so the size is bounded.
        joined_df = attach(df, broadcast(offsets_df), self.partition)
        return joined_df.withColumns(
            {name: coalesce(name, lit(0)) for name in offset_exprs}
        )

    def running_totals(
        self, segmented_df: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Compute the running total of each non-null amount within its series.

        Adds ``<name>``, the sum up to and including the row, and ``<name>_total``, the sum of the
        whole series. An amount of 1 gives the row number and the length of the series.
        """
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {}
        for name, amount in amounts.items():
            before = col(f"{name}_before")
            after = col(f"{name}_after")
            totals[name] = before + F.sum(amount).over(running_window)
            totals[f"{name}_total"] = before + F.sum(amount).over(full_window) + after
        return self.with_offsets(segmented_df, segmented_df, amounts).select(
            *segmented_df.columns, *alias_columns(totals)
        )


def _array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal from JSON, so that it is a single plan node regardless of length."""
    return from_json(
        lit(json.dumps(values)), ArrayType(element_type), _LOSSLESS_JSON_OPTIONS
    )


def _isin_null_safe(column: Column, values: Sequence) -> Column:
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def drop_segment_columns(segmented_df: DataFrame) -> DataFrame:
    """Drop the columns that :meth:`Segments.place` added."""
    return segmented_df.drop(SEGMENT, FIRST_SEGMENT, LAST_SEGMENT)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Materialize ``df`` to avoid recomputing it, then apply :meth:`Segments.running_totals`."""
    materialized_df = materialize(df)
    segments = Segments.plan(materialized_df, keys, order)
    return drop_segment_columns(
        segments.running_totals(segments.place(materialized_df), amounts)
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Number each group's rows from 1 in column ``name``; ``<name>_total`` is the group's size."""
    return with_running_totals(df, keys, order, {name: lit(1)})
