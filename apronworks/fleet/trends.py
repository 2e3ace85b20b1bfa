"""Time series trends of each component's readings.

A component's readings form a series, ordered by timestamp (nulls first) and then by id. The data
can be heavily skewed towards one component, so no function here relies on a single task to process
a whole series.

The functions accept staged readings, or timestamp-parsed readings whose properties they parse as
late as possible. ``total`` is an upper bound on the row count; passing it avoids a count action.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lag,
    lit,
    min_by,
    row_number,
    stddev_samp,
    when,
)

from apronworks.fleet.staging import expand_properties
from apronworks.fleet.vocabulary import PROPERTY_FIELDS, SEVERITY, is_alert
from apronworks.functions import boundary_diff
from apronworks.operators.segments import Segments, file_position
from apronworks.operators.selection import sort_prefix, top_n_per_group
from apronworks.operators.trailing import (
    preceding_max,
    trailing_mean,
    trailing_stddev,
    with_trailing_metrics,
)
from apronworks.session import estimate_task_count

SERIES_KEYS = ("component_id",)
SERIES_ORDER = ("reading_timestamp", "reading_id")
TREND_FIELDS = ("pressure_psi", "temp_c", SEVERITY)

# Rolling window sizes: in rows, or in days for the time-based trends.
MEAN_WINDOW_SIZE = 7
STDDEV_WINDOW_SIZE = 14

_TREND_BASE_COLUMNS = (
    "reading_id",
    "component_id",
    "aircraft_id",
    "component_type",
    "reading_timestamp",
    "status",
)


def previous_values(window: WindowSpec) -> dict[str, Column]:
    """Return the previous reading's pressure, temperature and severity, without skipping nulls."""
    names = ("prev_pressure", "prev_temp", "prev_severity")
    return {name: lag(field).over(window) for name, field in zip(names, TREND_FIELDS)}


def rolling_mean(
    column: str, window: WindowSpec, window_size: int = MEAN_WINDOW_SIZE
) -> Column:
    """Return the mean over up to ``window_size`` rows ending at the current row."""
    return avg(column).over(window.rowsBetween(1 - window_size, 0))


def rolling_stddev(
    column: str, window: WindowSpec, window_size: int = STDDEV_WINDOW_SIZE
) -> Column:
    """Return the sample standard deviation over up to ``window_size`` rows ending at the current row."""
    return stddev_samp(column).over(window.rowsBetween(1 - window_size, 0))


def minutes_since_last_alert(window: WindowSpec) -> Column:
    """Count the minute boundaries crossed since the previous reading; null unless it was an alert."""
    return boundary_diff("minute", lag(_alert_time()).over(window), "reading_timestamp")


def recency_rank(window: WindowSpec) -> Column:
    """Rank readings from newest to oldest without a second sort."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count("*").over(unbounded_window) - row_number().over(window) + 1


def _alert_time() -> Column:
    return when(is_alert(), col("reading_timestamp"))


def sensor_trends(telemetry: DataFrame, total: int | None = None) -> DataFrame:
    """Add lagged values, rolling metrics and a ``recency_rank`` (newest is 1) to each reading.

    Despite their names, the 7d and 14d columns use row-based windows, and include duplicates. For
    time-based windows see :func:`compute_sensor_trends_by_time`.
    """

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        return previous_values(window) | {
            "pressure_7d_avg": rolling_mean("pressure_psi", window),
            "temp_7d_avg": rolling_mean("temp_c", window),
            "severity_14d_std": rolling_stddev(SEVERITY, window),
            "minutes_since_last_alert": minutes_since_last_alert(window),
            "recency_rank": recency_rank(window),
        }

    lookback_columns = [
        name
        for name in ("status", "properties", *TREND_FIELDS)
        if name in telemetry.columns
    ]
    segments = Segments.plan(telemetry, SERIES_KEYS, SERIES_ORDER, total)
    segmented_df = segments.place(telemetry, file_position(telemetry))
    trends_df = segments.look_back(
        segmented_df,
        STDDEV_WINDOW_SIZE - 1,
        lookback_columns,
        build_trend_columns,
        expand_properties,
    )
    trend_columns = [
        name
        for name in trends_df.columns
        if name not in (*segmented_df.columns, *PROPERTY_FIELDS)
    ]
    return (
        segments.with_offsets(trends_df, segmented_df, {"readings": lit(1)})
        .withColumn("recency_rank", col("recency_rank") + col("readings_after"))
        .select(*_TREND_BASE_COLUMNS, *PROPERTY_FIELDS, *trend_columns)
    )


def compute_sensor_trends_by_time(
    telemetry: DataFrame, total: int | None = None
) -> DataFrame:
    """Compute rolling 7-day and 14-day metrics, and the minutes since the most recent prior alert.

    Duplicates count once, and readings with a null component or timestamp are excluded.
    """
    base_columns = ["reading_id", "component_id", "reading_timestamp"]
    readings_df = expand_properties(telemetry, TREND_FIELDS).select(
        *base_columns, "status", *TREND_FIELDS
    )
    rolling_metrics = {
        "pressure_7d_avg": trailing_mean("pressure_psi", MEAN_WINDOW_SIZE),
        "temp_7d_avg": trailing_mean("temp_c", MEAN_WINDOW_SIZE),
        "severity_14d_std": trailing_stddev(SEVERITY, STDDEV_WINDOW_SIZE),
    }
    metrics = rolling_metrics | {"last_alert": preceding_max(_alert_time())}
    minutes_since_alert = boundary_diff("minute", "last_alert", "reading_timestamp")
    trends_df = with_trailing_metrics(
        readings_df, "component_id", "reading_timestamp", metrics, total
    )
    return trends_df.select(
        *base_columns,
        *rolling_metrics,
        minutes_since_alert.alias("minutes_since_last_alert"),
    )


def latest_readings(telemetry: DataFrame, total: int | None = None) -> DataFrame:
    """Return each component's latest reading, with the same rolling metrics as :func:`sensor_trends`.

    Readings are first range-partitioned evenly by series and time, so each task sorts a bounded
    number of rows and emits only the latest few of each series.
    """
    num_partitions = estimate_task_count(
        telemetry.sparkSession, telemetry.count() if total is None else total
    )
    position = file_position(telemetry)
    readings_df = (
        telemetry.withColumn("_copy", lit(0) if position is None else position)
        .filter(col("component_id").isNotNull())
        .repartitionByRange(
            num_partitions, sort_prefix(SERIES_KEYS), *SERIES_ORDER, "_copy"
        )
    )
    newest_first = [desc(name) for name in SERIES_ORDER]
    recent_df = top_n_per_group(
        readings_df, SERIES_KEYS, newest_first, STDDEV_WINDOW_SIZE, "_rank"
    )

    def mask_outside_window(window_size: int, column: str) -> Column:
        return when(col("_rank") <= window_size, col(column))

    latest_columns = ("reading_id", "reading_timestamp", "status", SEVERITY)
    return (
        expand_properties(recent_df, TREND_FIELDS)
        .groupBy(*SERIES_KEYS)
        .agg(
            *[min_by(name, "_rank").alias(name) for name in latest_columns],
            avg(mask_outside_window(MEAN_WINDOW_SIZE, "pressure_psi")).alias(
                "pressure_7d_avg"
            ),
            avg(mask_outside_window(MEAN_WINDOW_SIZE, "temp_c")).alias("temp_7d_avg"),
            stddev_samp(SEVERITY).alias("severity_14d_std"),
        )
    )
