"""Metrics over trailing time windows, for series of any length and density.

Spark re-aggregates a sliding frame for every row, which is quadratic in a dense series. Here a window
sum is the difference of two running sums, which is linear. Values are split into parts whose sums
can be subtracted without losing precision.

A long series is segmented by *phase*, the time modulo a period that divides every window length: with
weekly windows, one segment might hold every Monday morning. Both ends of a row's window then fall in
its own segment, and other segments' rows between two Monday mornings lie entirely inside or outside
the window. A few summary rows per period can replace them, so no row is sent to more than one task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lead,
    lit,
    pmod,
    rint,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from apronworks.functions.temporal import MICROS_PER_DAY, epoch_micros
from apronworks.operators.reshape import alias_columns
from apronworks.operators.segments import FIRST_SEGMENT, LAST_SEGMENT, SEGMENT, Segments
from apronworks.operators.selection import drop_nulls

_EVENT_TIME = "_at"
_PHASE = "_phase"
_OUTLIER_THRESHOLD = 1e9

AggregateFunction = Callable[[Column | str], Column]


@dataclass(frozen=True, eq=False)
class TrailingMetric:
    """A trailing metric: per-row ``parts`` to aggregate, and a ``finish`` function for the result.

    With ``days``, parts are summed over the interval ``(t - days, t]``, where ``t`` is the row's
    timestamp. Otherwise, each part's maximum over all strictly earlier rows is used.
    """

    parts: Sequence[Column]
    finish: Callable[..., Column]
    days: int = 0

    @property
    def combine(self) -> AggregateFunction:
        """The aggregate function applied to each part."""
        return F.sum if self.days else F.max

    def total(self, part: str, window: WindowSpec) -> Column:
        """Return a part's trailing aggregate. ``window`` must be ordered by time in microseconds."""

        def aggregate_up_to(offset: int) -> Column:
            return self.combine(part).over(
                window.rangeBetween(Window.unboundedPreceding, offset)
            )

        if not self.days:
            return aggregate_up_to(-1)
        current, expired = (
            coalesce(aggregate_up_to(-n * MICROS_PER_DAY), lit(0))
            for n in (0, self.days)
        )
        return current - expired


def trailing_mean(column: str, days: int) -> TrailingMetric:
    """Define the mean of the column's non-null values over the last ``days`` days."""
    value = col(column)
    # Integer parts sum exactly, and the fractional remainders stay small. Outliers are summed
    # separately, so that they cause no rounding error after they leave the window.
    inlier = when(F.abs(value) < _OUTLIER_THRESHOLD, value)
    outlier = when(inlier.isNull(), value)

    def finalize(
        count: Column,
        n_outliers: Column,
        int_sum: Column,
        frac_sum: Column,
        outlier_sum: Column,
    ):
        return try_divide(
            int_sum + frac_sum + when(n_outliers > 0, outlier_sum).otherwise(0), count
        )

    counts = [part.isNotNull().cast("long") for part in (value, outlier)]
    return TrailingMetric(
        [*counts, rint(inlier), inlier - rint(inlier), outlier], finalize, days
    )


def trailing_stddev(column: str, days: int) -> TrailingMetric:
    """Define the sample standard deviation of a 32-bit integer column over the last ``days`` days."""
    value = col(column).cast("long")

    def finalize(count: Column, *sums: Column) -> Column:
        total, high, low = (part.cast("decimal(38,0)") for part in sums)
        numerator = (count * (high * 2**31 + low) - total * total).cast("double")
        return when(count > 1, sqrt(numerator / count / (count - 1)))

    # Sum the high and low bits of the squares separately to avoid overflow.
    square_parts = [shiftright(value * value, 31), value * value % 2**31]
    return TrailingMetric(
        [value.isNotNull().cast("long"), value, *square_parts], finalize, days
    )


def preceding_max(value: Column) -> TrailingMetric:
    """Define the maximum value over all strictly earlier rows."""
    return TrailingMetric([value], lambda max_value: max_value)


def with_trailing_metrics(
    df: DataFrame,
    key: str,
    time_col: str,
    metrics: Mapping[str, TrailingMetric],
    row_count: int | None = None,
) -> DataFrame:
    """Deduplicate the rows and add the trailing metrics, computed per ``key``.

    ``time_col`` is a timestamp without a time zone. Rows with a null key or timestamp are dropped.
    See :meth:`Segments.plan` for ``row_count``.
    """
    period = (
        math.gcd(*[metric.days for metric in metrics.values()]) or 1
    ) * MICROS_PER_DAY

    def with_time_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(_EVENT_TIME, epoch_micros(time_col)).withColumn(
            _PHASE, pmod(_EVENT_TIME, period)
        )

    part_names = {
        n: [f"_{n}_{i}" for i in range(len(m.parts))] for n, m in metrics.items()
    }
    parts = {
        p: part for n, m in metrics.items() for p, part in zip(part_names[n], m.parts)
    }
    agg_funcs = {
        p: metric.combine for n, metric in metrics.items() for p in part_names[n]
    }

    segments = Segments.plan(with_time_columns(df), [key], [_PHASE], row_count)
    events_df = with_time_columns(drop_nulls(df, [key, time_col]).distinct())
    segmented_df = segments.place(events_df, xxhash64(*df.columns))
    segmented_df = segmented_df.withColumns(parts | {"_own": lit(True)})
    if segments.cuts:
        # Rows whose timestamp is salted across segments contribute only through their summary row.
        is_unsplit = col(FIRST_SEGMENT) == col(LAST_SEGMENT)
        masked_df = segmented_df.withColumns(
            {name: when(is_unsplit, col(name)) for name in parts}
        )
        summaries_df = _build_segment_summaries(
            segmented_df.filter(segments.is_long), key, agg_funcs
        )
        segmented_df = masked_df.unionByName(summaries_df, allowMissingColumns=True)

    window = Window.partitionBy(*segments.partition).orderBy(_EVENT_TIME)
    totals = {
        p: metric.total(p, window)
        for n, metric in metrics.items()
        for p in part_names[n]
    }
    results = {
        n: metric.finish(*map(col, part_names[n])) for n, metric in metrics.items()
    }
    return (
        segmented_df.withColumns(totals)
        .filter("_own")
        .select(*df.columns, *alias_columns(results))
    )


def _build_segment_summaries(
    segmented_df: DataFrame, key: str, agg_funcs: Mapping[str, AggregateFunction]
) -> DataFrame:
    """For each segment and period, build rows that summarize the other segments' data in that period."""
    first = col(FIRST_SEGMENT)
    last = col(LAST_SEGMENT)
    period_start = (col(_EVENT_TIME) - col(_PHASE)).alias("_period")
    partials_df = segmented_df.groupBy(key, period_start, first, last).agg(
        F.min(_EVENT_TIME).alias(_EVENT_TIME),
        *alias_columns({name: agg(name) for name, agg in agg_funcs.items()}),
    )

    def build_summary(
        min_segment: Column, max_segment: Column, window: WindowSpec
    ) -> Column:
        totals = {name: agg(name).over(window) for name, agg in agg_funcs.items()}
        return struct(
            min_segment.alias("lowest"),
            max_segment.alias("highest"),
            *alias_columns(totals),
        )

    key_window = Window.partitionBy(key)
    asc_window = Window.partitionBy(key, "_period").orderBy(_EVENT_TIME)
    desc_window = Window.partitionBy(key, "_period").orderBy(desc(_EVENT_TIME))
    next_last = coalesce(lead(last).over(asc_window), F.max(last).over(key_window))
    previous_first = coalesce(
        lead(first).over(desc_window), F.min(first).over(key_window)
    )
    summaries = array(
        build_summary(last + 1, next_last, asc_window),
        build_summary(previous_first, first - 1, desc_window),
        build_summary(when(first < last, first), last, asc_window.rowsBetween(0, 0)),
    )
    return (
        partials_df.select(key, _EVENT_TIME, summaries.alias("_messages"))
        .select(key, _EVENT_TIME, inline("_messages"))
        .filter(col("lowest") <= col("highest"))
        .select(
            key,
            _EVENT_TIME,
            *agg_funcs,
            explode(sequence("lowest", "highest")).alias(SEGMENT),
        )
    )
